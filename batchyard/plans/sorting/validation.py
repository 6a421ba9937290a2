"""Validate a sort job by comparing its input and output files."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import verify
from batchyard.functions.hashing import bulk_bytes_hash, partition_by_hash
from batchyard.operators.audits import audit_files
from batchyard.operators.rows import with_counters
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.storage import require_output_absent, write_text_atomic
from batchyard.runtime.workspace import write_and_reload_report
from batchyard.sources.file_order import part_number
from batchyard.sources.sequence import read_sequence


def fingerprint_aggregates(
    key: str = "rec_key", value: str = "rec_value"
) -> dict[str, Column]:
    """Return the order-independent ``records``, ``bytes`` and ``checksum`` aggregates of pairs."""
    size = F.octet_length(key) + F.octet_length(value)
    return {
        "records": F.count(size),
        "bytes": F.zeroifnull(F.sum(size)),
        "checksum": F.zeroifnull(F.bit_xor(F.xxhash64(key, value))),
    }


def validate_sort(
    source: DataFrame | Mapping[str, int],
    output_df: DataFrame,
    report: str,
    hash_parts: int | None = None,
) -> DataFrame:
    """Verify that ``output_df`` holds the pairs of ``source`` in sorted order, raising otherwise.

    ``source`` is the input DataFrame, or its ``fingerprint_aggregates`` values if they were
    collected at write time. ``output_df`` must be read directly from numbered part files. The
    files must be globally sorted or, if ``hash_parts`` is set, individually sorted and correctly
    hash-partitioned.

    Writes ``violations`` and ``totals.json`` to the new directory ``report`` and returns per-file
    statistics. All checks share one scan of the output, and no records are shuffled.
    """
    spark = output_df.sparkSession
    metrics = fingerprint_aggregates()
    require_output_absent(spark, report)
    partition_ok = F.lit(True)
    if hash_parts:
        partition_ok = F.col("file_no").eqNullSafe(
            partition_by_hash(bulk_bytes_hash("rec_key"), hash_parts)
        )
    output_df = output_df.withColumns(
        {"side": F.lit("output"), "file_no": part_number()}
    )
    output_df, observation = with_counters(
        output_df.withColumn("is_misplaced", ~partition_ok),
        misplaced=F.count_if("is_misplaced"),
        **metrics,
    )

    def get_input_fingerprint() -> Mapping[str, int]:
        if isinstance(source, Mapping):
            return source
        return source.agg(*metrics.values()).toDF(*metrics).first().asDict()

    def check_order() -> tuple[DataFrame, int]:
        file_stats, violations = audit_files(output_df, ["side"], "file_no", "rec_key")
        if hash_parts:
            file_stats = file_stats.drop("boundary_ok")
            violations = violations.filter("NOT at_boundary")
        return (
            file_stats.drop("side"),
            write_and_reload_report(violations, f"{report}/violations").count(),
        )

    expected, (file_stats, num_violations) = run_concurrently(
        spark, get_input_fingerprint, check_order
    )
    actual = observation.get
    stats_by_side = {"in": expected, "out": actual}
    totals = {
        f"{name}_{side}": stats[name]
        for name in metrics
        for side, stats in stats_by_side.items()
    }
    fingerprints_match = all(expected[name] == actual[name] for name in metrics)
    totals |= {
        "intact": fingerprints_match,
        "misorders": num_violations,
        "misplaced": actual["misplaced"],
    }
    write_text_atomic(spark, f"{report}/totals.json", json.dumps(totals))
    is_valid = fingerprints_match and not num_violations and not actual["misplaced"]
    verify(is_valid, f"the sort is invalid, see {report}: {totals}")
    return file_stats


def run_sort_validation(
    spark: SparkSession,
    input: str,
    output: str,
    report: str,
    hash_parts: int | None = None,
) -> DataFrame:
    """Validate a sequence file sort, either total-order or with ``hash_parts`` hash partitions."""
    input_df = read_sequence(spark, input)
    output_df = read_sequence(spark, output)
    return validate_sort(input_df, output_df, report, hash_parts)
