"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

The texts are scanned once, and only fingerprints are shuffled. Identical fingerprints are
deduplicated first. Two fingerprints within Hamming distance ``d`` match in at least one of
``d + 1`` bit blocks, so the trie is built once with each block as the prefix, and tasks self-join
the subtrees under that prefix. Subtrees too large for a task are split recursively in the same way
on their remaining bits.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from batchyard.errors import require_positive
from batchyard.llm.components import connected_components, union_sets
from batchyard.llm.hamming_trie import find_pairs_within_distance
from batchyard.llm.tasks import annotate_rows, row_key, to_utf8_bytes
from batchyard.operators.skew import TableSize, lookup_join, skew_join
from batchyard.runtime.session import get_shuffle_partitions
from batchyard.runtime.storage import unique_name
from batchyard.runtime.workspace import materialize

logger = logging.getLogger(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
GREATEST_DISTANCE = 7
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
KEYS_PER_SUBTREE = 1 << 14
KEYS_PER_GROUP = 1 << 17


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column computed from each full text.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle; null and blank texts have fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    return annotate_rows(
        docs,
        [to_utf8_bytes()],
        "fingerprint bigint",
        lambda text: (simhash(text, shingle_words),),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns the columns of ``docs`` except ``text``, plus ``fingerprint``, ``component_id`` (the
    group's minimum ``doc_id``) and ``component`` (a representative fingerprint). Null and empty
    texts are duplicates of each other. Rows with a null id are grouped like any other row;
    ``component_id`` is null if every id in the group is null.
    """
    hashed = with_fingerprint(docs, shingle_words).drop(
        "text", "component_id", "component"
    )
    hashed = materialize(hashed, "fingerprints")
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = materialize(distinct, "distinct-fingerprints")

    components = connected_components(find_spanning_edges(distinct, max_distance))
    members = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    members = materialize(members, "members")
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = skew_join(members, component_ids, ["component"]).drop("first_id")

    rows = hashed.select("fingerprint", "doc_id", F.struct("*").alias("row"))
    joined = skew_join(rows, assignments, ["fingerprint"], identity=["doc_id"])
    return joined.select("row.*", "component_id", "component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Exactly one row is kept per group, even with duplicate rows, duplicate ids or null ids.
    """
    # Use a string key: a struct would be cast for the join, shuffling the texts a second time.
    key_expr = row_key().cast("string")
    keyed = docs.select("doc_id", "text", key_expr.alias("key"))
    groups = near_duplicate_groups(keyed, shingle_words, max_distance)
    min_id_rows = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    join_key = unique_name("key")
    retained_keys = (
        min_id_rows.groupBy("component")
        .agg(F.min("key").alias(join_key))
        .select(join_key)
    )
    deduplicated = docs.withColumn(join_key, key_expr).dropDuplicates([join_key])
    return deduplicated.join(retained_keys, join_key).drop(join_key)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    keys_per_subtree: int = KEYS_PER_SUBTREE,
) -> DataFrame:
    """Return ``(one, other)`` edges with the same connectivity as all pairs within the distance.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. Each task
    reduces its pairs to one edge per fingerprint, which avoids quadratic output for dense groups.
    """
    if not 0 <= max_distance <= GREATEST_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {GREATEST_DISTANCE}, not {max_distance}"
        )
    levels = _iter_subtrees(fingerprints, max_distance + 1, keys_per_subtree)
    return reduce(
        DataFrame.union, (_self_join_subtrees(*level, max_distance) for level in levels)
    )


def _iter_subtrees(
    fingerprints: DataFrame, num_blocks: int, keys_per_subtree: int
) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield ``(keys, prefix bits, row count)`` for each level's subtrees that fit in a task."""
    subtree_cols = ["layout", "root"]
    pending = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS key", "0L AS layout"
    )
    num_rows, prefix_bits = pending.count(), 0
    while True:
        remaining_bits = 64 - prefix_bits
        block_bits = remaining_bits // num_blocks
        prefix_bits = prefix_bits + block_bits
        num_rows = num_rows * num_blocks
        rotations = [
            _rotate_low_bits(F.col("key"), remaining_bits, block * block_bits)
            for block in range(num_blocks)
        ]
        rotated = pending.select(
            "fingerprint", "layout", F.posexplode(F.array(*rotations))
        ).select(
            "fingerprint",
            F.col("col").alias("key"),
            (F.col("layout") * num_blocks + F.col("pos")).alias("layout"),
            F.shiftrightunsigned("col", 64 - prefix_bits).alias("root"),
        )
        oversized = (
            rotated.groupBy(*subtree_cols)
            .count()
            .filter(F.col("count") > keys_per_subtree)
        )
        num_oversized, num_oversized_rows = oversized.agg(
            F.count("*"), F.sum("count")
        ).first()
        # With fewer remaining bits than blocks, a subtree has too few keys to need splitting.
        if not num_oversized or 64 - prefix_bits < num_blocks:
            yield rotated, prefix_bits, num_rows
            return
        logger.info("splitting %d subtrees below %d bits", num_oversized, prefix_bits)
        oversized = materialize(oversized.select(*subtree_cols), "crowded")
        size = TableSize(num_oversized)
        within_limit = lookup_join(rotated, oversized, subtree_cols, "left_anti", size)
        yield within_limit, prefix_bits, num_rows - num_oversized_rows
        pending = materialize(
            lookup_join(rotated, oversized, subtree_cols, "left_semi", size), "subtrees"
        )
        num_rows = num_oversized_rows


def _rotate_low_bits(key: Column, low_bits: int, by: int) -> Column:
    """Rotate the low bits of the key to the left, which preserves Hamming distances."""
    if by == 0:
        return key
    mask = -1 if low_bits == 64 else (1 << low_bits) - 1
    low = key.bitwiseAND(mask)
    rotated = F.shiftleft(low, by).bitwiseOR(F.shiftrightunsigned(low, low_bits - by))
    return key.bitwiseAND(~mask).bitwiseOR(rotated.bitwiseAND(mask))


def _self_join_subtrees(
    keys: DataFrame, prefix_bits: int, num_rows: int, max_distance: int
) -> DataFrame:
    def join_subtrees(group: pa.Table) -> pa.Table:
        layouts = group["layout"].to_numpy()
        keys = group["key"].to_numpy().view(np.uint64)
        roots = np.arange(len(keys))
        for layout in np.unique(layouts):
            indices = np.flatnonzero(layouts == layout)
            indices = indices[np.argsort(keys[indices])]
            for left, right in find_pairs_within_distance(
                keys[indices], prefix_bits, max_distance
            ):
                union_sets(roots, indices[left], indices[right])
        fingerprints = group["fingerprint"].to_numpy()
        non_roots = np.flatnonzero(roots != np.arange(len(keys)))
        return pa.table(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )

    num_groups = max(
        get_shuffle_partitions(keys.sparkSession), math.ceil(num_rows / KEYS_PER_GROUP)
    )
    group = F.pmod(F.xxhash64("layout", "root"), F.lit(num_groups)).alias("group")
    grouped = keys.select(group, "layout", "key", "fingerprint").groupBy("group")
    return grouped.applyInArrow(join_subtrees, "one bigint, other bigint")
