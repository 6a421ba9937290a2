"""Project, sort and partition delimited lines using field and key specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.fields import split_fields, select_fields
from batchyard.functions.keyspec import partition_by_fields, build_sort_keys
from batchyard.functions.text import substring_before
from batchyard.sources.routes import write_routed
from batchyard.sources.text import (
    read_lines_with_ids,
    read_lines,
    write_fields,
    write_lines,
)


def run_field_select(
    spark: SparkSession, input: str, output: str, spec: str, separator: str = "\t"
) -> None:
    """Project each line's fields into 'key TAB value' using a field spec such as '4,0:1-3,5-'."""
    df = read_lines(spark, input).select(
        split_fields(F.col("line"), separator).alias("fields")
    )
    write_fields(df, select_fields(F.col("fields"), spec, separator), output)


def sort_lines(lines: DataFrame, spec: str, separator: str = "\t") -> DataFrame:
    """Return ``line_id`` and ``line`` sorted by a key spec, breaking ties by ``line_id``."""
    # Add the sort keys as columns so they are evaluated once per row, not once per comparison.
    sort_keys = {
        f"key_{i}": key
        for i, key in enumerate(build_sort_keys(F.col("line"), spec, separator))
    }
    return (
        lines.withColumns(sort_keys)
        .orderBy(*sort_keys, "line_id")
        .select("line_id", "line")
    )


def run_key_field_sort(
    spark: SparkSession, input: str, output: str, spec: str, separator: str = "\t"
) -> None:
    """Sort the lines of a directory of delimited files by a key spec such as '-k2,2 -k3,3nr'."""
    write_lines(
        sort_lines(read_lines_with_ids(spark, input), spec, separator), "line", output
    )


def store_partitioned_lines(
    lines: DataFrame, output: str, spec: str, parts: int, separator: str = "\t"
) -> DataFrame:
    """Hash key fields into a ``field_part`` column and write one directory per partition."""
    key = substring_before(F.col("line"), "\t")
    partitioned = lines.withColumn(
        "field_part", partition_by_fields(key, spec, parts, separator)
    )
    write_routed(
        partitioned.withColumnRenamed("field_part", "route"), output, "text", ["line"]
    )
    return partitioned


def run_key_field_partition(
    spark: SparkSession,
    input: str,
    output: str,
    spec: str,
    parts: int,
    separator: str = ".",
) -> None:
    """Hash-partition 'key TAB value' lines by the key fields selected in ``spec``."""
    store_partitioned_lines(
        read_lines_with_ids(spark, input), output, spec, parts, separator
    )
