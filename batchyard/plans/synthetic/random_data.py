"""Generate a target volume of random sentences or random binary records.

The volume is split across numbered writers. Each writer's RNG is seeded with the job seed and the
writer number, so the data is deterministic regardless of which task generates it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.draws import SYLLABLES
from batchyard.runtime.session import compute_task_count
from batchyard.runtime.storage import write_text_atomic
from batchyard.sources.sequence import read_sequence, write_sequence
from batchyard.sources.text import read_key_values, write_fields

logger = logging.getLogger(__name__)

Range = tuple[int, int]
"""Half-open interval ``[low, high)``."""
ArraySampler = Callable[[np.random.Generator, np.ndarray], pa.Array]

BYTES_PER_WRITER = 256 << 20
BYTES_PER_BATCH = 4 << 20


def build_vocabulary() -> list[str]:
    """Return 1,000 distinct synthetic three-syllable words, some with a suffix."""
    stems = map("".join, product(SYLLABLES[::8], repeat=3))
    return [stem + ("", "n", "sh")[i % 3] for i, stem in enumerate(stems)]


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _generate_records(
    spark: SparkSession,
    writers: int,
    bytes_per_writer: int,
    seed: int,
    ranges: tuple[Range, Range],
    sampler: ArraySampler,
    data_type: str,
) -> DataFrame:
    """Generate records for each writer until its keys and values reach ``bytes_per_writer``."""
    if any(not 0 <= low < high for low, high in ranges) or all(
        high == 1 for _, high in ranges
    ):
        raise ValueError(
            f"lengths must be drawn from non-empty ranges, not all of zero: {ranges}"
        )
    avg_record_length = sum(low + high for low, high in ranges) // 2
    batch_size = max(
        1, min(BYTES_PER_BATCH, bytes_per_writer) // avg_record_length // 4
    )

    def generate_writer_batches(writer_no: int) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed % 2**64, writer_no])
        total_rows = total_bytes = 0
        while total_bytes < bytes_per_writer:
            key, value = (
                sampler(rng, rng.integers(*bounds, batch_size)) for bounds in ranges
            )
            end_offsets = total_bytes + np.cumsum(
                pc.add(pc.binary_length(key), pc.binary_length(value))
            )
            count = min(
                batch_size, int(np.searchsorted(end_offsets, bytes_per_writer)) + 1
            )
            id_columns = [
                np.full(count, writer_no),
                np.arange(total_rows, total_rows + count),
            ]
            names = ["writer_no", "record_no", "rec_key", "rec_value"]
            yield pa.record_batch([*id_columns, key[:count], value[:count]], names)
            total_rows = total_rows + count
            total_bytes = end_offsets[count - 1]

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for writer_no in batch["id"].to_pylist():
                yield from generate_writer_batches(writer_no)

    num_tasks = compute_task_count(
        spark, writers * bytes_per_writer, least=1 << 20, most=BYTES_PER_WRITER
    )
    schema = f"writer_no bigint, record_no bigint, rec_key {data_type}, rec_value {data_type}"
    return spark.range(0, writers, 1, max(1, min(writers, num_tasks))).mapInArrow(
        generate_partition, schema
    )


def generate_random_text(
    spark: SparkSession,
    writers: int,
    bytes_per_writer: int = BYTES_PER_WRITER,
    key_words: Range = (5, 10),
    value_words: Range = (10, 100),
    seed: int = 0,
) -> DataFrame:
    """Generate key/value pairs of random sentences. Every word is followed by one space."""
    words = pa.array(f"{word} " for word in build_vocabulary())

    def sample_sentences(rng: np.random.Generator, lengths: np.ndarray) -> pa.Array:
        sampled_words = words.take(rng.integers(len(words), size=lengths.sum()))
        return pc.binary_join(
            pa.ListArray.from_arrays(_lengths_to_offsets(lengths), sampled_words), ""
        )

    ranges = (key_words, value_words)
    return _generate_records(
        spark, writers, bytes_per_writer, seed, ranges, sample_sentences, "string"
    )


def generate_random_bytes(
    spark: SparkSession,
    writers: int,
    bytes_per_writer: int = BYTES_PER_WRITER,
    key_bytes: Range = (10, 1000),
    value_bytes: Range = (0, 20_000),
    seed: int = 0,
) -> DataFrame:
    """Generate key/value pairs of random byte strings."""

    def sample_bytes(rng: np.random.Generator, lengths: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(_lengths_to_offsets(lengths)),
            pa.py_buffer(rng.bytes(lengths.sum())),
        ]
        return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)

    ranges = (key_bytes, value_bytes)
    return _generate_records(
        spark, writers, bytes_per_writer, seed, ranges, sample_bytes, "binary"
    )


def _write_report(written_df: DataFrame, output: str) -> None:
    """Write the output's record count and total key/value bytes to ``_report.json``."""
    size = F.octet_length("rec_key") + F.octet_length("rec_value")
    [(count, total_bytes)] = written_df.agg(
        F.count("*"), F.zeroifnull(F.sum(size))
    ).collect()
    report = json.dumps({"records": count, "bytes": total_bytes})
    write_text_atomic(written_df.sparkSession, f"{output}/_report.json", report)
    logger.info("wrote %d records of %d bytes to %s", count, total_bytes, output)


def run_random_text(
    spark: SparkSession,
    output: str,
    writers: int,
    bytes_per_writer: int = BYTES_PER_WRITER,
    key_words: Range = (5, 10),
    value_words: Range = (10, 100),
    seed: int = 0,
) -> DataFrame:
    """Write the requested volume of random sentences as 'key TAB value' lines."""
    records = generate_random_text(
        spark, writers, bytes_per_writer, key_words, value_words, seed
    )
    write_fields(records, ["rec_key", "rec_value"], output)
    _write_report(read_key_values(spark, output), output)
    return records


def run_random_bytes(
    spark: SparkSession,
    output: str,
    writers: int,
    bytes_per_writer: int = BYTES_PER_WRITER,
    key_bytes: Range = (10, 1000),
    value_bytes: Range = (0, 20_000),
    seed: int = 0,
) -> DataFrame:
    """Write the requested volume of random binary records as SequenceFiles."""
    records = generate_random_bytes(
        spark, writers, bytes_per_writer, key_bytes, value_bytes, seed
    )
    write_sequence(records, output)
    _write_report(read_sequence(spark, output), output)
    return records
