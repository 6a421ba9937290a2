"""Removing passages that repeat across documents, by a depth-limited sort of their suffixes.

A suffix array of the corpus would be many times its size, so no task ever holds or exchanges one.
The documents are shuffled once, into blocks, and each block puts two questions to the shards that
own ranges of hashes:

1. Which of my anchors (see ``text_block``) does another document have? That leaves only the
   suffixes that can begin a repeat, at about half a byte of traffic per byte of text.
2. Which of those begin like a suffix of a smaller document? The shards radix-sort the bytes
   themselves through the window's length, so the result is exact whatever the hashes do.

A row of these exchanges packs everything that one block and one shard say to each other into
compressed arrays. Answers come in the order of the questions and so need no keys.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchyard.errors import require_positive
from batchyard.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from batchyard.llm.suffix_sort import PADDING, min_per_group, find_repeated_windows
from batchyard.llm.tasks import annotate_rows, to_utf8_bytes
from batchyard.llm.text_block import HOT, SHARED, UNIQUE, WINDOWS_PER_SORT, TextBlock
from batchyard.runtime.arrow import arrow_schema
from batchyard.runtime.session import get_shuffle_partitions

WINDOW_BYTES = 50
BLOCK_BYTES = 8 << 20
HOT_LOAD_THRESHOLD = 1 << 14

_MAX_ID = 2**63 - 1
_MAX_LOAD = 2**16 - 1
_ROUTING_SCHEMA = "block bigint, shard bigint"
_ANCHORS_SCHEMA = f"{_ROUTING_SCHEMA}, anchors binary, in_several binary, loads binary"
_SEGMENTS_SCHEMA = (
    f"{_ROUTING_SCHEMA}, data binary, windows binary, doc_ids binary, lanes binary"
)
_RESPONSES_SCHEMA = f"{_ROUTING_SCHEMA}, answers binary"
_RESULT_SCHEMA = (
    "n_bytes bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>, "
    "kept_bytes binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_load: int = HOT_LOAD_THRESHOLD,
) -> DataFrame:
    """Remove every byte in a string of ``window`` bytes that a smaller ``doc_id`` has too.

    Texts are UTF-8 bytes, and strings are judged on the input, never across two documents. Returns
    the columns of ``docs`` except ``text``, with ``n_bytes``, ``n_removed``, the maximal
    ``removed_spans`` and the remaining ``kept_bytes``. Those are binary, as a span may end inside
    a character. A null text is empty. Rows that share an id remove nothing from each other, and a
    null id counts as the greatest.

    ``block_bytes`` and ``hot_load`` bound a task's memory and do not change the result.
    """
    require_positive(block_bytes=block_bytes, hot_load=hot_load)
    if window < 2:
        raise ValueError(f"window must be at least 2, not {window}")
    results = StructType.fromDDL(_RESULT_SCHEMA)
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        to_utf8_bytes().alias("text"),
        F.struct(docs.drop("text", *results.names)["*"]).alias("row"),
    )
    # Each row counts for something, so that many empty texts make many blocks too.
    [(size,)] = rows.agg(F.sum(F.length("text") + window)).collect()
    tasks = get_shuffle_partitions(docs.sparkSession)
    count = tasks * math.ceil((size or 1) / block_bytes / tasks)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(count))
    # All three visits read this one shuffle.
    blocks = (
        rows.withColumn("block", block).repartition(tasks, "block").groupBy("block")
    )
    declared = StructType([rows.schema["row"], *results])
    schema = arrow_schema(declared)

    verdicts = (
        blocks.applyInArrow(
            lambda own: _build_anchor_requests(own, window, count), _ANCHORS_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            lambda asked: _classify_anchors(asked, hot_load), _RESPONSES_SCHEMA
        )
    )
    marks = (
        blocks.cogroup(verdicts.groupBy("block"))
        .applyInArrow(
            lambda own, told: _build_segment_requests(own, told, window, count),
            _SEGMENTS_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(
            lambda asked: _mark_duplicate_windows(asked, window), _RESPONSES_SCHEMA
        )
    )
    answers = verdicts.withColumn("is_mark", F.lit(False)).union(
        marks.select("*", F.lit(True))
    )
    cut = blocks.cogroup(answers.groupBy("block")).applyInArrow(
        lambda own, told: _remove_duplicate_spans(own, told, window, schema), declared
    )
    return cut.select("row.*", *results.names)


def deduplicate_passages(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the passages that a smaller ``doc_id`` has too, and give the rest as ``kept_text``.

    This is ``remove_repeated_passages`` with text in place of its ``kept_bytes``. A character that
    a span cuts in two goes whole, as do bytes that were no UTF-8. A null text becomes empty.
    """
    cut = remove_repeated_passages(docs, window)
    inputs = [F.col("kept_bytes"), F.col("removed_spans")]
    return annotate_rows(cut, inputs, "kept_text string", _decode_retained_bytes).drop(
        "kept_bytes"
    )


def _decode_retained_bytes(kept: bytes, spans: list[dict]) -> tuple[str]:
    """Decode each stretch by itself, so that the halves around a span form no character."""
    seams, removed = [0], 0
    for span in spans:
        seams.append(span["start"] - removed)
        removed += span["end"] - span["start"]
    stretches = (kept[start:end] for start, end in pairwise([*seams, len(kept)]))
    return ("".join(stretch.decode(errors="ignore") for stretch in stretches),)


def _build_anchor_requests(rows: pa.Table, window: int, shards: int) -> pa.Table:
    anchors, in_several, loads = _open(rows, window)[1].anchors()
    address, bounds = _route_to_shards(rows, anchors, shards)
    loads = np.minimum(loads, _MAX_LOAD).astype(np.uint16)
    columns = {"anchors": anchors, "in_several": in_several, "loads": loads}
    return pa.table(
        address | {name: _pack(array, bounds) for name, array in columns.items()}
    )


def _classify_anchors(asked: pa.Table, hot_load: int) -> pa.Table:
    anchors, bounds = _unpack(asked["anchors"], np.uint64)
    _, numbers, blocks = np.unique(anchors, return_inverse=True, return_counts=True)
    in_several = np.bincount(numbers, _unpack(asked["in_several"], bool)[0])
    loads = np.bincount(numbers, _unpack(asked["loads"], np.uint16)[0])
    verdicts = np.where(loads >= min(hot_load, _MAX_LOAD), HOT, SHARED).astype(np.uint8)
    verdicts[blocks + in_several == 1] = UNIQUE
    return _build_responses(asked, verdicts[numbers], bounds)


def _build_segment_requests(
    rows: pa.Table, verdicts: pa.Table, window: int, shards: int
) -> pa.Table:
    rows, block = _open(rows, window)
    pieces = block.pieces(_unpack_responses(verdicts, np.uint8))
    address, bounds = _route_to_shards(rows, pieces.routes, shards)
    sizes = pieces.windows + window - 1
    places = map(slice, pieces.starts.tolist(), (pieces.starts + sizes).tolist())
    data = np.frombuffer(b"".join(map(block.data.__getitem__, places)), np.uint8)
    columns = {
        "data": _pack(data, lengths_to_offsets(sizes)[bounds]),
        "windows": _pack(pieces.windows.astype(np.int32), bounds),
        "doc_ids": _pack(block.doc_ids[block.text_at(pieces.starts)], bounds),
        "lanes": _pack(pieces.routes.astype(np.uint8), bounds),
    }
    return pa.table(address | columns)


def _mark_duplicate_windows(asked: pa.Table, window: int) -> pa.Table:
    """Sort a shard's suffixes. Equal windows share a lane, so a few lanes are sorted at a time."""
    data = _unpack(asked["data"], np.uint8)[0].tobytes() + PADDING
    windows, bounds = _unpack(asked["windows"], np.int32)
    doc_ids = _unpack(asked["doc_ids"], np.int64)[0]
    places = lengths_to_offsets(windows)
    starts = lengths_to_offsets(windows + window - 1)

    sorts = math.ceil(places[-1] / WINDOWS_PER_SORT)
    sort_of_piece = _unpack(asked["lanes"], np.uint8)[0].astype(np.int64) * sorts >> 8
    is_late = np.zeros(places[-1], bool)
    for sort in np.unique(sort_of_piece):
        some = np.flatnonzero(sort_of_piece == sort)
        members, heads = find_repeated_windows(
            data, concat_ranges(starts[some], windows[some]), window
        )
        owners = np.repeat(doc_ids[some], windows[some])[members]
        late = members[owners > min_per_group(owners, heads)]
        is_late[concat_ranges(places[some], windows[some])[late]] = True
    return _build_responses(asked, is_late, places[bounds])


def _remove_duplicate_spans(
    rows: pa.Table, answers: pa.Table, window: int, schema: pa.Schema
) -> pa.Table:
    rows, block = _open(rows, window)
    is_mark = answers["is_mark"].to_numpy(zero_copy_only=False).astype(bool)
    pieces = block.pieces(_unpack_responses(answers.filter(~is_mark), np.uint8))
    starts, ends = block.covered(
        pieces, _unpack_responses(answers.filter(is_mark), bool)
    )

    first_span = np.searchsorted(starts, block.offsets)
    removed_before = lengths_to_offsets(ends - starts)[first_span]
    origins = block.offsets[block.text_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    between = map(slice, [0, *ends.tolist()], [*starts.tolist(), block.offsets[-1]])
    kept = b"".join(map(block.data.__getitem__, between))
    columns = [
        rows["row"],
        np.diff(block.offsets),
        np.diff(removed_before),
        pa.ListArray.from_arrays(first_span, spans),
        [kept[start:end] for start, end in pairwise(block.offsets - removed_before)],
    ]
    return pa.table(columns, schema=schema)


def _open(rows: pa.Table, window: int) -> tuple[pa.Table, TextBlock]:
    """A block comes out the same on every visit, in whatever order its rows arrive."""
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    return rows, TextBlock(rows["id"].to_numpy(), rows["text"].to_pylist(), window)


def _route_to_shards(
    rows: pa.Table, hashes: np.ndarray, shards: int
) -> tuple[dict, np.ndarray]:
    """The ``block`` and ``shard`` of the rows for ascending hashes, and where each row begins."""
    owners = ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int64
    )
    firsts = np.flatnonzero(run_start_mask(owners))
    address = {
        "block": pa.repeat(rows["block"][0], len(firsts)),
        "shard": owners[firsts],
    }
    return address, np.append(firsts, len(hashes))


def _build_responses(
    asked: pa.Table, answers: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return asked.select(["block", "shard"]).append_column(
        "answers", _pack(answers, bounds)
    )


def _unpack_responses(replies: pa.Table, dtype: type) -> np.ndarray:
    return _unpack(replies.sort_by("shard")["answers"], dtype)[0]


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of an array between consecutive bounds, each as one binary value."""
    compress = zstandard.ZstdCompressor(level=1).compress
    stretches = (
        values[start:end].tobytes() for start, end in pairwise(bounds.tolist())
    )
    return pa.array(list(map(compress, stretches)), pa.binary())


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``_pack``."""
    parts = list(map(zstandard.ZstdDecompressor().decompress, packed.to_pylist()))
    values = np.frombuffer(b"".join(parts), dtype)
    return (
        values,
        lengths_to_offsets(np.fromiter(map(len, parts), np.int64)) // values.itemsize,
    )
