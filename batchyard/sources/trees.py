"""List, read and write individual files in directory trees using parallel tasks.

Spark's built-in data sources generate output file names and skip hidden and empty files on read.
Mirrors, archives and log collections need to preserve exact names and include every file.
"""

from __future__ import annotations

import bz2
import hashlib
import io
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.rows import union_all
from batchyard.operators.slicing import SliceBoundaries, composite_key
from batchyard.runtime import storage
from batchyard.runtime.arrow import (
    BLOCK_BYTES,
    to_arrow_batches,
    arrow_schema,
    batch_rows,
    split_batches_by_key,
    join_lines,
    split_lines,
)
from batchyard.runtime.session import compute_task_count
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.workspace import materialize
from batchyard.sources.text import BYTE_ORDER_MARK

LISTING_SCHEMA = "rel_path string, is_dir boolean, size_bytes bigint"
SPLIT_BYTES = 128 << 20
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
OPEN_COST_BYTES = 64 << 10
# Maps Spark URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Compressors by file extension, matching the codecs that text readers expect.
COMPRESSORS = {
    ".gz": partial(zlib.compressobj, wbits=zlib.MAX_WBITS + 16),
    ".deflate": zlib.compressobj,
    ".bz2": bz2.BZ2Compressor,
}


@dataclass(frozen=True)
class FileTree:
    """A directory handle for tasks. Files are staged in ``drafts`` and moved in once complete."""

    uri: str
    drafts: FileTree | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> FileTree:
        """Return a tree rooted at ``path`` for reading."""
        return cls(storage.qualified_uri(spark, path))

    @cached_property
    def _root(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self.uri.partition(":")
        return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")

    def locate(self, rel_path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a relative path to its filesystem and full path."""
        if rel_path.startswith("/") or ".." in rel_path.split("/"):
            raise ValueError(f"path leads out of its tree: {rel_path!r}")
        filesystem, root = self._root
        return filesystem, posixpath.join(root, rel_path)

    def entries(self, rel_dir: str) -> Iterator[tuple[str, bool, int]]:
        """Yield ``(rel_path, is_dir, size_bytes)`` for each direct child of ``rel_dir``."""
        filesystem, path = self.locate(rel_dir)
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            yield posixpath.join(
                rel_dir, info.base_name
            ), not info.is_file, info.size or 0

    def open(self, rel_path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self.locate(rel_path)
        return filesystem.open_input_file(path)

    def blocks(self, rel_path: str) -> Iterator[bytes]:
        """Yield a file's contents in blocks of up to ``BLOCK_BYTES``."""
        with self.open(rel_path) as file:
            yield from read_byte_range(file, 0, file.size())

    def make_folder(self, rel_path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        filesystem, path = self.locate(rel_path)
        filesystem.create_dir(path)

    def move_if_present(
        self, rel_path: str, target: FileTree, target_path: str
    ) -> None:
        """Move a file to another tree. Skip it if missing, as a prior attempt may have moved it."""
        filesystem, path = self.locate(rel_path)
        if filesystem.get_file_info(path).is_file:
            target.make_folder(posixpath.dirname(target_path))
            filesystem.move(path, target.locate(target_path)[1])

    def write(
        self, rel_path: str, blocks: Iterable[bytes], check: bool = False
    ) -> tuple[int, str]:
        """Write to a staging file, move it into place once complete, and return its size and MD5.

        If ``check`` is set, read the file back and verify its size and checksum before the move.
        """
        staging_name = uuid.uuid4().hex
        checksum = ChecksumTracker()
        filesystem, staging_path = self.drafts.locate(staging_name)
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            for block in blocks:
                stream.write(checksum.add(block))
        if check and measure(self.drafts.blocks(staging_name)) != checksum.reading():
            raise OSError(f"{rel_path} was damaged while being written")
        self.make_folder(posixpath.dirname(rel_path))
        filesystem.move(staging_path, self.locate(rel_path)[1])
        return checksum.reading()


def read_byte_range(file: pa.NativeFile, start: int, size: int) -> Iterator[bytes]:
    """Yield a byte range of an open file in blocks of up to ``BLOCK_BYTES``."""
    for offset in range(0, size, BLOCK_BYTES):
        yield file.read_at(min(BLOCK_BYTES, size - offset), start + offset)


class ChecksumTracker:
    """Tracks the running size and MD5 of a byte stream."""

    def __init__(self) -> None:
        self.size = 0
        self._digest = hashlib.md5(usedforsecurity=False)

    def add(self, block: bytes) -> bytes:
        """Update the size and checksum, and return the block unchanged."""
        self.size += len(block)
        self._digest.update(block)
        return block

    def reading(self) -> tuple[int, str]:
        """Return the current size and hex digest."""
        return self.size, self._digest.hexdigest()


def measure(blocks: Iterable[bytes]) -> tuple[int, str]:
    """Compute the total size and MD5 of a stream of blocks."""
    checksum = ChecksumTracker()
    for block in blocks:
        checksum.add(block)
    return checksum.reading()


@contextmanager
def writable_tree(spark: SparkSession, path: str) -> Iterator[FileTree]:
    """Yield a writable tree at ``path``, with a sibling staging directory removed on exit."""
    storage.make_folder(spark, path)
    with storage.temporary_folder(spark, f"{path.rstrip('/')}.drafts") as staging_dir:
        yield FileTree(
            storage.qualified_uri(spark, path), FileTree.at(spark, staging_dir)
        )


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the results. Intended for file I/O only."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = chain.from_iterable(
            func(*row) for b in batches for row in batch_rows(b)
        )
        return to_arrow_batches(results, output_schema)

    return df.mapInArrow(map_batches, schema)


def run_for_each(df: DataFrame, func: Callable[..., object]) -> None:
    """Eagerly call ``func`` with each row's values for side effects. Retries may repeat calls."""

    def process_row(*values: object) -> tuple:
        func(*values)
        return ()

    flat_map_rows(df, process_row, "nothing int").collect()


def repartition_by_file_size(files: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by ``key_cols``, deriving the partition count from the total ``size_bytes``."""
    [(cost_bytes,)] = files.agg(
        F.sum(F.zeroifnull("size_bytes") + OPEN_COST_BYTES)
    ).collect()
    num_tasks = compute_task_count(
        files.sparkSession, cost_bytes or 0, least=BLOCK_BYTES, most=4 * SPLIT_BYTES
    )
    return files.repartition(num_tasks, *key_cols)


def list_tree(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list files and directories under ``path``, including hidden ones.

    The traversal is breadth-first, and each level is listed in parallel.
    """
    storage.require_input_exists(spark, path)
    tree = FileTree.at(spark, path)
    dirs = create_local_df(spark, [("",)], "rel_path string")
    num_dirs = 1
    levels = []
    while num_dirs:
        dirs = dirs.repartition(
            compute_task_count(spark, num_dirs, least=8, most=1000), "rel_path"
        )
        levels.append(
            materialize(flat_map_rows(dirs, tree.entries, LISTING_SCHEMA), "listing")
        )
        dirs = levels[-1].filter("is_dir").select("rel_path")
        num_dirs = dirs.count()
    return union_all(levels)


def _compress_by_extension(rel_path: str, blocks: Iterator[bytes]) -> Iterator[bytes]:
    first_block = next(blocks)
    bom = BYTE_ORDER_MARK.encode()
    blocks = chain(
        [bom] if bytes(first_block[: len(bom)]) == bom else [], [first_block], blocks
    )
    if compressor_factory := COMPRESSORS.get(posixpath.splitext(rel_path)[1]):
        compressor = compressor_factory()
        yield from map(compressor.compress, blocks)
        yield compressor.flush()
    else:
        yield from blocks


def write_tree(
    lines: DataFrame,
    path: str,
    order: Sequence[str] = ("line_id",),
    for_read_lines: bool = False,
) -> None:
    """Write ``line`` values to a new tree, one text file per ``rel_path``, sorted by ``order``.

    Lines are range-partitioned into balanced slices. A file that spans a slice boundary, as any
    very large file does, is written in chunks that are then concatenated byte for byte.

    If ``for_read_lines`` is set, the output round-trips through ``read_lines``: files are
    compressed according to their extension, and a leading BOM (U+FEFF) is escaped.
    """
    spark = lines.sparkSession
    storage.require_output_absent(spark, path)
    boundaries = SliceBoundaries.sample(lines, composite_key(["rel_path", *order]))
    boundary_paths = [
        F.get(boundaries.cuts()["k0"], F.col("slice") + offset) for offset in (-1, 0)
    ]
    chunk_id_col = F.when(
        F.col("rel_path").isin(*boundary_paths), F.col("slice")
    ).alias("piece_no")
    sorted_df = boundaries.distribute(lines, "slice").sortWithinPartitions(
        "rel_path", *order
    )

    with writable_tree(spark, path) as tree:
        chunk_tree = FileTree(tree.drafts.uri, tree.drafts)

        def write_file(rel_path: str, blocks: Iterator[bytes]) -> None:
            tree.write(
                rel_path,
                _compress_by_extension(rel_path, blocks) if for_read_lines else blocks,
            )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keyed_batches = split_batches_by_key(batches, ["rel_path", "piece_no"])
            for (rel_path, chunk_id), group in groupby(keyed_batches, itemgetter(0)):
                blocks = (join_lines(batch["line"]) for _, batch in group)
                if chunk_id is None:
                    write_file(rel_path, blocks)
                else:
                    chunk_tree.write(f"{chunk_id}/{rel_path}", blocks)
                    yield pa.record_batch(
                        {"rel_path": [rel_path], "piece_no": [chunk_id]}
                    )

        def concat_chunks(rel_path: str, chunk_ids: list[int]) -> None:
            blocks = (
                chunk_tree.blocks(f"{chunk_id}/{rel_path}")
                for chunk_id in sorted(chunk_ids)
            )
            write_file(rel_path, chain.from_iterable(blocks))

        chunked_files = (
            sorted_df.select("rel_path", chunk_id_col, "line")
            .mapInArrow(write_partition, "rel_path string, piece_no bigint")
            .repartition(boundaries.count, "rel_path")
            .groupBy("rel_path")
            .agg(F.collect_list("piece_no"))
        )
        run_for_each(chunked_files, concat_chunks)


def read_tree_lines(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read uncompressed, LF-delimited files, including hidden ones, as ``rel_path`` and ``line``.

    Large files are read in splits; a line belongs to the split in which it begins.
    """
    tree = FileTree.at(spark, path)
    split_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("size_bytes") - 1, F.lit(split_bytes)
    )
    splits = (
        list_tree(spark, path)
        .filter("NOT is_dir AND size_bytes > 0")
        .select("rel_path", F.explode(split_starts).alias("start"), "size_bytes")
        .withColumn(
            "size_bytes",
            F.least(F.col("size_bytes") - F.col("start"), F.lit(split_bytes)),
        )
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rel_path, start, size in chain.from_iterable(map(batch_rows, batches)):
            with io.BufferedReader(tree.open(rel_path), OPEN_COST_BYTES) as file:
                if start:
                    file.seek(start - 1)
                    file.readline()
                while block := file.read(
                    max(0, min(BLOCK_BYTES, start + size - file.tell()))
                ):
                    lines = split_lines(
                        block if block.endswith(b"\n") else block + file.readline()
                    )
                    paths = pa.repeat(rel_path, len(lines))
                    yield pa.record_batch({"rel_path": paths, "line": lines})

    partitioned_splits = repartition_by_file_size(splits, "rel_path", "start")
    return partitioned_splits.mapInArrow(read_splits, "rel_path string, line string")
