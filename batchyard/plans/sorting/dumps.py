"""Audit past sort runs using dumps of their input and reported output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.functions.hashing import bulk_bytes_hash
from batchyard.functions.text import to_hex
from batchyard.operators.audits import audit_order, compare_fingerprints, reconcile
from batchyard.operators.numbering import number_rows
from batchyard.operators.skew import skew_join
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import write_and_reload_report, write_and_reload_table
from batchyard.sources.text import write_lines

_FILE = ["run_id", "side", "file_no"]


def _audit_dump_order(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    return audit_order(dumps, ["run_id", "side"], "file_no", "record_id", "rec_key")


def format_order_violation() -> Column:
    """Format a sort order violation as an error message with both keys in hex."""
    return F.format_string(
        "%s file %d: key '%s' follows '%s'",
        F.when(F.col("at_boundary"), "at the start of").otherwise("within"),
        "file_no",
        to_hex(F.col("next_key")),
        to_hex(F.col("previous_key")),
    )


def store_order_audit(dumps: DataFrame, output: str) -> DataFrame:
    """Write an error line for each order violation in an output file and return per-file stats."""
    require_output_absent(dumps.sparkSession, output)
    file_stats, violations = _audit_dump_order(dumps)
    error_line = F.format_string("run %d, %s", "run_id", format_order_violation())
    write_lines(violations.filter("side = 'output'"), error_line, output)
    return file_stats


def fingerprints(dumps: DataFrame) -> DataFrame:
    """Compare record count, byte count and checksum between each run's input and output.

    The ``intact`` column indicates whether they match.
    """
    key, value = F.col("rec_key"), F.col("rec_value")
    record_hash = bulk_bytes_hash(key).bitwiseXOR(bulk_bytes_hash(value))
    return compare_fingerprints(
        dumps, ["run_id"], F.length(key) + F.length(value), record_hash
    )


def store_reconciliation(dumps: DataFrame, output: str) -> DataFrame:
    """Write input/output mismatches to ``differences`` and per-run pass/fail status to ``runs``."""
    require_output_absent(dumps.sparkSession, output)
    mismatches = reconcile(dumps, ["run_id", "rec_key", "rec_value"])
    differences = write_and_reload_table(mismatches, f"{output}/differences")
    counts = differences.groupBy("run_id").agg(F.count("*").alias("differences"))
    runs = dumps.select("run_id").distinct().join(counts, "run_id", "left").fillna(0)
    status = F.when(F.col("differences") == 0, "passed").otherwise("failed")
    write_and_reload_report(runs.withColumn("verdict", status), f"{output}/runs")
    return differences


def store_merged_runs(dumps: DataFrame, output: str) -> DataFrame:
    """Merge sorted files into ``merged`` and list unsorted files in ``rejected``.

    Returns the records of the accepted files, each with its ``merged_pos``.
    """
    require_output_absent(dumps.sparkSession, output)
    unsorted_files = (
        _audit_dump_order(dumps)[0].filter("misorders > 0").select(*_FILE, "misorders")
    )
    rejected_files = write_and_reload_report(unsorted_files, f"{output}/rejected")
    accepted_records = skew_join(dumps, rejected_files, _FILE, "left_anti").drop(*_FILE)
    merged_records = number_rows(
        accepted_records.orderBy("rec_key", "record_id"), "merged_pos"
    )
    return write_and_reload_table(merged_records, f"{output}/merged")
