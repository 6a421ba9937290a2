"""Secondary sort of integer pairs: group by the first value and sort each group by the second."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.functions.columns import compute_once
from batchyard.operators.running import with_row_number
from batchyard.operators.skew import find_hot_keys
from batchyard.runtime import storage
from batchyard.runtime.session import get_shuffle_partitions
from batchyard.runtime.workspace import checkpoint, materialize
from batchyard.sources.text import read_lines_with_ids, write_lines
from batchyard.sources.trees import write_tree

GROUP_SEPARATOR = "-" * 48


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse the first two integers of each non-blank line. The second defaults to 0 if missing."""
    tokens = F.array_remove(
        F.split(F.replace("line", F.lit("\t"), F.lit(" ")), " "), ""
    )
    return (
        lines.withColumn("numbers", compute_once(tokens))
        .filter(F.size("numbers") > 0)
        .select(
            "line_id",
            F.get("numbers", 0).cast("bigint").alias("first_no"),
            F.zeroifnull(F.get("numbers", 1).cast("bigint")).alias("second_no"),
        )
    )


def _format_group_lines() -> Column:
    """Format each pair as a tab-separated line, with a separator line before each group."""
    separator = F.when(F.col("group_pos") == 1, GROUP_SEPARATOR)
    return F.concat_ws("\n", separator, F.concat("first_no", F.lit("\t"), "second_no"))


def _write_partitions(pairs: DataFrame, parts: int, output: str) -> DataFrame:
    """Rank and write the pairs using one task per partition."""
    position = F.row_number().over(
        Window.partitionBy("first_no", "part_no").orderBy("second_no")
    )
    partitioned = pairs.repartitionById(parts, "part_no")
    ranked = partitioned.select(
        "first_no", position.cast("bigint").alias("group_pos"), "second_no"
    )
    ranked = checkpoint(ranked)
    write_lines(ranked, _format_group_lines(), output)
    return ranked


def _append_skewed_partitions(pairs: DataFrame, output: str) -> DataFrame:
    """Rank each skewed partition across multiple tasks and concatenate its output into one file."""
    spark = pairs.sparkSession
    ranked = with_row_number(pairs, "group_pos", ["second_no", "line_id"], ["first_no"])
    ranked = materialize(ranked.drop("line_id"), "hot-parts")
    cols = {
        "rel_path": F.format_string("part-%05d.txt", "part_no"),
        "line": _format_group_lines(),
    }
    with storage.temporary_folder(spark, f"{output}/_hot") as tmp_dir:
        write_tree(
            ranked.withColumns(cols),
            f"{tmp_dir}/parts",
            order=["first_no", "group_pos"],
        )
        for name in storage.list_names(spark, f"{tmp_dir}/parts", "part-*"):
            storage.rename(spark, f"{tmp_dir}/parts/{name}", f"{output}/{name}")
    return ranked.drop("part_no")


def run_secondary_sort(
    spark: SparkSession, input: str, output: str, parts: int | None = None
) -> DataFrame:
    """Group integer pairs from text files by the first value and sort each group by the second.

    Groups are hash-partitioned on the first value, so each is written to a single ``part-N`` file
    regardless of its size. Returns each pair with its 1-based ``group_pos``.
    """
    storage.require_output_absent(spark, output)
    parts = parts or get_shuffle_partitions(spark)
    pairs = materialize(parse_pairs(read_lines_with_ids(spark, input)), "pairs")
    hot_keys = find_hot_keys(pairs, ["first_no"])
    pairs = pairs.withColumn(
        "part_no", F.pmod(F.xxhash64("first_no"), F.lit(parts)).cast("int")
    )
    if hot_keys is None:
        return _write_partitions(pairs, parts, output)
    is_hot = F.col("part_no").isin(
        {key_hash % parts for key_hash, _ in hot_keys.collect()}
    )
    with storage.temporary_folder(spark, f"{output.rstrip('/')}.draft") as tmp_dir:
        ranked = _write_partitions(pairs.filter(~is_hot), parts, f"{tmp_dir}/parts")
        ranked = ranked.unionByName(
            _append_skewed_partitions(pairs.filter(is_hot), f"{tmp_dir}/parts")
        )
        storage.rename(spark, f"{tmp_dir}/parts", output)
    return ranked
