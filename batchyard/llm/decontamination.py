"""Detect and remove benchmark passages from training text.

Benchmark items are compiled into a suffix automaton that is shipped to the tasks and scans each
document once. The corpus is not shuffled. A benchmark too large for one automaton is split across
several, which are built by tasks and materialized as a table. A prefilter then selects candidate
documents, only those are scanned by every automaton, and their hits are joined back to the corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.llm.suffix_automaton import WindowMatcher
from batchyard.llm.tasks import annotate_rows, row_key, to_utf8_bytes
from batchyard.llm.window_sieve import WindowPrefilter, compute_probes
from batchyard.operators.running import Frame, total, with_running_aggregates
from batchyard.operators.skew import TableSize, broadcast_if_small
from batchyard.runtime.storage import unique_name
from batchyard.runtime.workspace import materialize

WINDOW_WORDS = 13
MAX_COVERAGE = 0.05
WORDS_PER_AUTOMATON = 250_000
WORDS_PER_CHUNK = 10_000
PROBES_PER_SIEVE = 4_000_000
BYTES_PER_BUNDLE = 16 << 20

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 32 for byte in range(256)
).lower()
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_HITS_SCHEMA = (
    "hits array<struct<row: struct<id: bigint, text: bigint>, "
    f"spans: {_SPANS_TYPE}, item_ids: array<string>>>"
)
# Approximate Python memory overhead per document in a batch, excluding its text.
_BYTES_PER_MEMBER = 500
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>, "
    "contaminated boolean, clean_text string"
)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """Remove each span from its first word through its last, preserving the surrounding text."""
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    segments, cursor = [], 0
    for start, end in spans:
        segments.append(text[cursor : word_offsets[start][0]])
        cursor = word_offsets[end - 1][1]
    return b"".join([*segments, text[cursor:]]).decode(errors="replace")


def _materialize_benchmark_chunks(
    benchmark: DataFrame, window: int, stride: int
) -> DataFrame:
    """Materialize the items as chunks of ``words``, each with its ``size`` and a unique ``number``.

    Long items are split every ``stride`` words, with an overlap of ``window - 1`` words.
    """

    def split_item(text: bytes) -> tuple[list]:
        words = _words(text)
        starts = range(0, max(1, len(words) - window + 1), stride)
        chunks = (words[start : start + stride + window - 1] for start in starts)
        return ([(len(chunk), b" ".join(chunk)) for chunk in chunks if chunk],)

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = annotate_rows(
        items,
        [to_utf8_bytes()],
        "cut array<struct<size: bigint, words: binary>>",
        split_item,
    )
    chunks = items.select("item_id", F.inline("cut"))
    return materialize(
        chunks.withColumn("number", F.monotonically_increasing_id()), "stretches"
    )


def _pack_groups(
    rows: DataFrame, group: Column, num_groups: int, *columns: str
) -> DataFrame:
    """Collect each group's ``members`` into one row in its own partition. Group ids start at 0."""
    partitioned = rows.withColumn("group", group.cast("int")).repartitionById(
        num_groups, "group"
    )
    return partitioned.groupBy("group").agg(
        F.collect_list(F.struct(*columns)).alias("members")
    )


def _build_matcher(chunks: Iterable, window: int) -> WindowMatcher:
    items = ((chunk["item_id"], bytes(chunk["words"]).split()) for chunk in chunks)
    return WindowMatcher(items, window)


def _materialize_matchers(
    chunks: DataFrame, window: int, size: int, words_per_matcher: int
) -> DataFrame:
    """Materialize pickled automata covering ``size`` words in total, about ``words_per_matcher`` each."""

    def build_pickled_matcher(group_chunks: list[dict]) -> tuple[bytes]:
        return (cloudpickle.dumps(_build_matcher(group_chunks, window)),)

    with_offsets = with_running_aggregates(
        chunks, ["number"], before=total("size", Frame.BEFORE)
    )
    group = F.expr(f"before div {words_per_matcher}")
    num_groups = math.ceil(size / words_per_matcher)
    grouped = _pack_groups(with_offsets, group, num_groups, "item_id", "words")
    matchers = annotate_rows(
        grouped, [F.col("members")], "matcher binary", build_pickled_matcher
    )
    return materialize(matchers.select("matcher"), "automata")


def _build_prefilters(benchmark: DataFrame, window: int) -> Iterator[WindowPrefilter]:
    """Yield one or more prefilters covering all items, with about ``PROBES_PER_SIEVE`` probes each."""
    items = benchmark.select("text")
    schema = "length int, hashes array<bigint>"
    item_probes = annotate_rows(
        items,
        [to_utf8_bytes()],
        schema,
        lambda text: compute_probes(_words(text), window),
    )
    probes = item_probes.select("length", F.explode("hashes").alias("hash")).distinct()
    probes = materialize(probes, "probes")
    num_shards = max(1, math.ceil(probes.count() / PROBES_PER_SIEVE))
    for shard in range(num_shards):
        shard_probes = probes.filter(
            F.pmod("hash", F.lit(num_shards)) == shard
        ).toArrow()
        yield WindowPrefilter(
            shard_probes["length"].unique().to_pylist(), shard_probes["hash"].to_numpy()
        )


def _materialize_candidates(docs: DataFrame, prefilter: WindowPrefilter) -> DataFrame:
    """Materialize the documents that ``prefilter`` flags as possible matches."""

    def is_candidate(text: bytes) -> tuple[bool]:
        return (prefilter.may_match(_words(text)),)

    flagged = annotate_rows(
        docs.select("doc_id", "text"),
        [to_utf8_bytes()],
        "suspect boolean",
        is_candidate,
    )
    return materialize(flagged.filter("suspect"), "suspects")


def _materialize_candidate_batches(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates and batch them into rows large enough to amortize loading an automaton."""
    deduplicated = candidates.select(
        row_key().alias("row"), to_utf8_bytes().alias("text")
    ).distinct()
    deduplicated = materialize(deduplicated, "distinct-suspects")
    [(total_bytes,)] = deduplicated.agg(
        F.sum(F.length("text") + _BYTES_PER_MEMBER)
    ).collect()
    num_batches = math.ceil((total_bytes or 1) / BYTES_PER_BUNDLE)
    batch_id = F.pmod(F.xxhash64("row"), F.lit(num_batches))
    return materialize(
        _pack_groups(deduplicated, batch_id, num_batches, "row", "text"), "bundles"
    )


def _find_hits(batches: DataFrame, matchers: DataFrame) -> DataFrame:
    """Return one row of hits for each automaton and document pair with at least one match."""

    def match_batch(pickled_matcher: bytes, batch: list[dict]) -> tuple[list]:
        matcher = cloudpickle.loads(pickled_matcher)
        hits = []
        for doc in batch:
            occurrences, item_ids = matcher.find(_words(doc["text"]))
            if occurrences:
                hits.append((doc["row"], _merge_spans(occurrences), list(item_ids)))
        return (hits,)

    # Tasks read both sides from storage; a broadcast join would route one through the driver.
    pairs = matchers.hint("shuffle_replicate_nl").crossJoin(batches)
    matches = annotate_rows(
        pairs, [F.col("matcher"), F.col("members")], _HITS_SCHEMA, match_batch
    )
    return matches.select(F.inline("hits"))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """Flag and remove the passages that documents share with benchmark items.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. A word is a hit if it is part of a sequence matching
    ``window`` consecutive words of an item, or an entire shorter item. Added columns:

    - ``n_words`` and ``n_hit``; ``hit_spans``, the merged hit ranges as zero-based word offsets;
    - ``item_ids``, the distinct ids of the matched items, as sorted strings;
    - ``contaminated``, whether there are hits and they cover at least ``max_coverage`` of the words;
    - ``clean_text``, the text with the hit spans removed.

    Null text has no words and stays null. Items without words match nothing, and items with a
    null id produce hits but are omitted from ``item_ids``.
    """
    require_positive(window=window, words_per_automaton=words_per_automaton)
    threshold = Fraction(str(max_coverage))
    chunks = _materialize_benchmark_chunks(
        benchmark, window, min(words_per_automaton, WORDS_PER_CHUNK)
    )
    [(total_words,)] = chunks.agg(F.zeroifnull(F.sum("size"))).collect()
    fits_one_automaton = total_words <= words_per_automaton
    matcher = _build_matcher(chunks.collect() if fits_one_automaton else [], window)

    def decontaminate_text(text: bytes, precomputed_hits: dict | None = None) -> tuple:
        words = _words(text)
        occurrences, item_ids = matcher.find(words)
        if precomputed_hits:
            occurrences += [
                (span["start"], span["end"]) for span in precomputed_hits["spans"]
            ]
            item_ids.update(precomputed_hits["item_ids"])
        if not occurrences:
            return len(words), 0, [], [], False, None
        spans = _merge_spans(occurrences)
        n_hit = sum(end - start for start, end in spans)
        contaminated = n_hit >= threshold * len(words)
        sorted_ids = sorted(item_ids - {None})
        return (
            len(words),
            n_hit,
            spans,
            sorted_ids,
            contaminated,
            _remove_spans(text, spans),
        )

    input_cols = [to_utf8_bytes()]
    key_col = unique_name("row")
    hits_col = unique_name("found")
    if not fits_one_automaton:
        candidates = (
            _materialize_candidates(docs, prefilter)
            for prefilter in _build_prefilters(benchmark, window)
        )
        batches = _materialize_candidate_batches(reduce(DataFrame.union, candidates))
        matchers = _materialize_matchers(
            chunks, window, total_words, words_per_automaton
        )
        agg_exprs = [
            F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
        ]
        doc_hits = (
            _find_hits(batches, matchers).groupBy("row").agg(F.struct(*agg_exprs))
        )
        doc_hits = materialize(doc_hits.toDF(key_col, hits_col), "gathered-hits")
        doc_hits = broadcast_if_small(doc_hits, TableSize.of(doc_hits))
        docs = docs.join(doc_hits, row_key() == F.col(key_col), "left")
        input_cols.append(F.col(hits_col))
    annotated = annotate_rows(
        docs, input_cols, _RESULT_SCHEMA, decontaminate_text
    ).drop(key_col, hits_col)
    # The Python worker returns null for unmodified text, so fall back to the original.
    return annotated.withColumn("clean_text", F.coalesce("clean_text", "text"))
