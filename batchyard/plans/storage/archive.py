"""Pack many small files into a few large data files, with an index for lookup by path."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import require_positive, verify
from batchyard.functions.numbers import trunc_div
from batchyard.operators.running import Frame, total, with_running_aggregates
from batchyard.runtime import storage
from batchyard.runtime.arrow import to_arrow_batch, arrow_schema, batch_rows
from batchyard.runtime.workspace import materialize
from batchyard.sources.trees import (
    ChecksumTracker,
    FileTree,
    read_byte_range,
    flat_map_rows,
    list_tree,
    measure,
    run_for_each,
    repartition_by_file_size,
    writable_tree,
)

DATA_FILE_BYTES = 256 << 20
# Nominal overhead added to each file's size to bound the number of empty files per data file.
ENTRY_BYTES = 512
INDEX_SCHEMA = "rel_path string, size_bytes bigint, md5_hex string, data_file string, start_byte bigint"


class Archive:
    """A directory with data files under ``data`` and a Parquet ``index`` of file locations."""

    def __init__(self, spark: SparkSession, path: str):
        self.index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
        self._data = FileTree.at(spark, f"{path}/data")

    def read(self, rel_path: str) -> bytes:
        """Return the contents of an archived file."""
        entry = self.index.filter(F.col("rel_path") == rel_path).first()
        if entry is None:
            raise FileNotFoundError(rel_path)
        with self._data.open(entry.data_file) as file:
            return b"".join(read_byte_range(file, entry.start_byte, entry.size_bytes))

    def read_back(self) -> DataFrame:
        """Return the index, verifying each file's size and MD5. A mismatch fails the job."""
        data_tree = self._data

        def verify_entry(
            rel_path: str, size: int, md5: str, data_file: str, offset: int
        ) -> Iterator:
            with data_tree.open(data_file) as file:
                actual = measure(read_byte_range(file, offset, size))
            verify(actual == (size, md5), f"{rel_path} is damaged in {data_file}")
            yield rel_path, *actual, data_file, offset

        return flat_map_rows(
            repartition_by_file_size(self.index, "rel_path"), verify_entry, INDEX_SCHEMA
        )

    def extract(self, target: str, folder: str = "") -> None:
        """Extract all files, or only those under ``folder``, to the new directory ``target``."""
        spark = self.index.sparkSession
        data_tree = self._data
        storage.require_output_absent(spark, target)
        entries = self.index.filter(
            F.col("rel_path").startswith(posixpath.join(folder, ""))
        )
        with writable_tree(spark, target) as target_tree:

            def extract_file(
                rel_path: str, size: int, md5: str, data_file: str, offset: int
            ) -> None:
                with data_tree.open(data_file) as file:
                    actual = target_tree.write(
                        rel_path, read_byte_range(file, offset, size)
                    )
                verify(actual == (size, md5), f"{rel_path} is damaged in {data_file}")

            run_for_each(repartition_by_file_size(entries, "rel_path"), extract_file)


def run_archive(
    spark: SparkSession,
    source: str,
    archive: str,
    data_file_bytes: int = DATA_FILE_BYTES,
) -> DataFrame:
    """Pack all files under ``source`` into a new archive, verify them and return the index."""
    require_positive(data_file_bytes=data_file_bytes)
    storage.require_output_absent(spark, archive)
    source_tree = FileTree.at(spark, source)
    files = list_tree(spark, source).filter("NOT is_dir")
    padded_size = F.col("size_bytes") + ENTRY_BYTES
    [(total_bytes,)] = files.agg(F.zeroifnull(F.sum(padded_size))).collect()
    partition_id = trunc_div(F.col("offset"), data_file_bytes).cast("int")
    assigned = (
        with_running_aggregates(
            files, ["rel_path"], offset=total(padded_size, Frame.BEFORE)
        )
        .repartitionById(total_bytes // data_file_bytes + 1, partition_id)
        .select(F.format_string("part-%08d", partition_id), "rel_path")
        .sortWithinPartitions("rel_path")
    )
    schema = arrow_schema(INDEX_SCHEMA)

    with writable_tree(spark, f"{archive}/data") as data_tree:

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(map(batch_rows, batches))
            for name, members in groupby(rows, lambda row: row[0]):
                yield to_arrow_batch(
                    _pack_files(
                        source_tree, (path for _, path in members), data_tree, name
                    ),
                    schema,
                )

        assigned.mapInArrow(pack_partition, INDEX_SCHEMA).write.parquet(
            f"{archive}/index"
        )

    verified_index = materialize(Archive(spark, archive).read_back(), "confirmed")
    storage.mark_complete(spark, archive)
    return verified_index


def run_extract(
    spark: SparkSession, archive: str, target: str, folder: str = ""
) -> None:
    """Extract an archive, or only the files under ``folder``, to a new directory."""
    Archive(spark, archive).extract(target, folder)


def _pack_files(
    source_tree: FileTree, rel_paths: Iterable[str], data_tree: FileTree, data_file: str
) -> list[tuple]:
    """Concatenate files into one data file and return their index entries."""
    entries = []

    def iter_blocks() -> Iterator[bytes]:
        offset = 0
        for rel_path in rel_paths:
            tracker = ChecksumTracker()
            yield from map(tracker.add, source_tree.blocks(rel_path))
            entries.append((rel_path, *tracker.reading(), data_file, offset))
            offset += tracker.size

    data_tree.write(data_file, iter_blocks())
    return entries
