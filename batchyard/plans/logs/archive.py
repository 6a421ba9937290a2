"""Archive node logs, search the archive, and route log lines to named outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import split_part_or_null
from batchyard.operators.numbering import number_rows
from batchyard.operators.rows import union_all
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.storage import require_output_absent
from batchyard.sources.routes import read_routed, last_path_segments, write_routed
from batchyard.sources.text import write_fields
from batchyard.sources.trees import read_tree_lines

ALERT_LEVELS = ["WARN", "ERROR", "FATAL"]


def write_archive(logs: DataFrame, archive: str) -> None:
    """Compact the logs' ``rel_path`` and ``line`` columns into zstd-compressed Parquet files."""
    logs.select("rel_path", "line").write.parquet(archive, compression="zstd")


def run_log_grep(
    spark: SparkSession,
    archive: str,
    output: str,
    pattern: str,
    sort_columns: Sequence[int] = (0,),
    separator: str = " ",
    logs: str | None = None,
) -> DataFrame:
    """Write archived lines matching ``pattern`` as 'line TAB count', sorted by ``sort_columns``.

    If ``logs`` is set, that directory is archived first. Returns ``line``, ``hits`` and
    ``sort_pos``.
    """
    require_output_absent(spark, output)
    if logs is not None:
        write_archive(read_tree_lines(spark, logs), archive)
    sort_exprs = [
        F.split_part("line", F.lit(separator), F.lit(i + 1)) for i in sort_columns
    ]
    matches_df = (
        spark.read.parquet(archive)
        .filter(F.col("line").rlike(pattern))
        .groupBy("line")
        .agg((F.count("*") * F.regexp_count("line", F.lit(pattern))).alias("hits"))
    )
    keyed_df = matches_df.withColumn("sort_key", F.array(*sort_exprs))
    sorted_df = number_rows(
        keyed_df.orderBy("sort_key", "line").drop("sort_key"), "sort_pos"
    )
    write_fields(sorted_df, ["line", "hits"], output)
    return sorted_df


def route_logs(logs: DataFrame, output: str) -> DataFrame:
    """Write ``rel_path, line`` rows to two named outputs and return line and byte counts per route.

    ``copy`` contains every line as text, routed by the last two segments of its path. ``alerts``
    is a table of warnings and errors with their host, routed by log level.
    """
    spark = logs.sparkSession
    require_output_absent(spark, output)
    source_path = last_path_segments("rel_path", 2)
    level = split_part_or_null(F.col("line"), " ", 2)
    copy_df = logs.withColumn("route", source_path)
    alerts_df = logs.withColumns(
        {"host_name": split_part_or_null(source_path, "/", 0), "route": level}
    )
    alerts_df = alerts_df.filter(F.col("route").isin(ALERT_LEVELS))
    run_concurrently(
        spark,
        lambda: write_routed(copy_df, f"{output}/copy", "text", ["line"]),
        lambda: write_routed(
            alerts_df, f"{output}/alerts", "parquet", ["host_name", "line"]
        ),
    )

    routed_df = union_all(
        read_routed(spark, f"{output}/{name}", "line string", file_format).withColumn(
            "output_name", F.lit(name)
        )
        for name, file_format in [("copy", "text"), ("alerts", "parquet")]
    )
    return routed_df.groupBy("output_name", "route").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line")).alias("line_bytes"),
    )


def run_log_router(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Route the lines of a log directory tree by host and file, and its alerts by log level."""
    return route_logs(read_tree_lines(spark, input), output)
