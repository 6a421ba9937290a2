"""Tests for SimHash fingerprints, the trie self-join and connected components."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from batchyard.llm import hamming_trie, queries, simhash
from batchyard.llm.components import connected_components
from batchyard.runtime.small_tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    load_texts,
)
from tests.support import to_multiset, collect_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(edges, nodes=()):
    components = {
        node: frozenset([node])
        for node in (*nodes, *(endpoint for edge in edges for endpoint in edge))
    }
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def pairs_within_distance(keys, max_distance):
    return [
        (a, b)
        for a, b in combinations(keys, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_keys(seed, centres, each):
    rng = random.Random(seed)
    return sorted(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(centres))]
            for _ in range(each)
        }
    )


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS, "a b c d", "a b c " * 9], ids=repr)
def test_fingerprints_match_reference(text):
    assert simhash.simhash((text or "").encode()) % 2**64 == reference_simhash(text)


def test_long_text_is_fingerprinted_without_truncation():
    text = "echo " * 70_000 + random_prose(0, 80_000)
    assert simhash.simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    result = simhash.with_fingerprint(documents(spark, ["Tiny\t café"]))
    assert (
        result.filter(F.col("fingerprint") == F.xxhash64(F.lit("tiny café"))).count()
        == 1
    )


@pytest.mark.parametrize("root_bits", [1, 16, 64])
@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_finds_each_pair_within_distance_once(monkeypatch, root_bits, distance):
    monkeypatch.setattr(hamming_trie, "PAIRS_AT_ONCE", 50)
    keys = make_clustered_keys(1, centres=6, each=40)
    actual_pairs = [
        tuple(sorted((keys[a], keys[b])))
        for left, right in hamming_trie.find_pairs_within_distance(
            np.array(keys, np.uint64), root_bits, distance
        )
        for a, b in zip(left, right)
    ]
    same_prefix_pairs = [
        (a, b)
        for a, b in pairs_within_distance(keys, distance)
        if a ^ b < 2**64 >> root_bits
    ]
    assert sorted(actual_pairs) == same_prefix_pairs


@pytest.mark.parametrize(
    "distance, keys_per_subtree", [(3, 10_000), (3, 25), (4, 40), (0, 25)]
)
def test_splitting_skewed_subtrees_preserves_connectivity(
    spark, distance, keys_per_subtree
):
    keys = [key - 2**63 for key in make_clustered_keys(2, centres=3, each=120)]
    fingerprints_df = create_local_df(spark, zip(keys), "fingerprint bigint")
    edges = collect_rows(
        simhash.find_spanning_edges(fingerprints_df, distance, keys_per_subtree)
    )
    assert reference_components(edges) == reference_components(
        pairs_within_distance(keys, distance)
    )


@pytest.mark.parametrize("links_per_task", [5, 1_000_000])
def test_connected_components_of_chain_star_and_pair(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-1, -n) for n in range(2, 90)]
        + [(500, 501)] * 2
    )
    edges_df = create_local_df(spark, edges, "one bigint, other bigint")
    labels = collect_rows(connected_components(edges_df, links_per_task))
    assert len(labels) == 61 + 89 + 2
    assert len({component for _, component in labels}) == 3
    assert reference_components(labels) == reference_components(edges)


def test_query_matches_all_pairs_comparison(spark, sample, tiny_tasks, tmp_path):
    rows = load_texts(spark, sample) + [
        (-n, f"{random_prose(0, 600)} {random_prose(n, n)}") for n in range(1, 40)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(component))
        for component in reference_components(edges, fingerprints)
        for doc_id in component
    ]
    assert to_multiset(queries.near_duplicates(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_null_and_blank_texts_are_grouped_as_duplicates(spark):
    groups_df = simhash.near_duplicate_groups(
        documents(spark, ["some words", None, "", " \n"])
    )
    assert collect_by_id(groups_df, "component_id") == {0: 0, 1: 1, 2: 1, 3: 1}


def test_keeps_one_row_per_duplicate_group(spark):
    a, b, c = (random_prose(seed, 50) for seed in range(3))
    rows = [
        (7, a),
        (3, a.upper()),
        (3, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (3, c),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df) == to_multiset(
        [(3, a.upper()), (None, b), (3, c)]
    )
