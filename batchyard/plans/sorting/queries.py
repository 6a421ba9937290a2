"""Sorting queries over ``sort_records``, ``sort_dumps`` and other tables in ``sf_dir``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators import sampling
from batchyard.operators.rows import union_all
from batchyard.operators.running import with_row_number
from batchyard.plans.sorting import benchmark, cuts, dumps, secondary, sort, validation
from batchyard.runtime.workspace import new_scratch_path, scratch_scope
from batchyard.sources.sequence import export_pairs
from batchyard.sources.tables import load_table
from batchyard.sources.text import export_lines

SAMPLE_FREQUENCY = 0.1
MAX_SAMPLES = 10_000
MAX_SAMPLED_FILES = 10


def parts_by_supplier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export (supplier, part) pairs as text and sort each supplier's part keys ascending."""
    line_items = load_table(spark, sf_dir, "lineitem").dropna(subset="l_suppkey")
    input_path = export_lines(line_items, F.concat_ws(" ", "l_suppkey", "l_partkey"))
    return secondary.run_secondary_sort(
        spark, input_path, new_scratch_path(spark, "groups")
    )


def benchmark_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate one benchmark record per row in ``purchases``."""
    num_rows = load_table(spark, sf_dir, "purchases").count()
    return benchmark.run_generate(spark, num_rows, new_scratch_path(spark, "records"))


def sorted_benchmark_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the sort benchmark with one record per purchase and return its validated output."""
    num_rows = load_table(spark, sf_dir, "purchases").count()
    sorted_path = benchmark.run_benchmark(
        spark, num_rows, new_scratch_path(spark, "benchmark")
    )
    return benchmark.read_records(spark, sorted_path)


def _run_sort_job(
    spark: SparkSession,
    sf_dir: str,
    job: Callable[..., None],
    position_col: str,
    per_part: bool,
) -> DataFrame:
    """Export the records, sort the files and join the output back to the source records.

    The files do not store record IDs. Because the sort is stable, the n-th output record for a
    key matches the n-th source record for that key in ID order.
    """
    records = load_table(spark, sf_dir, "sort_records")
    output = new_scratch_path(spark, "sorted")
    with scratch_scope(spark):
        job(spark, export_pairs(records.orderBy("record_id")), output)
    sorted_df = sort.read_sorted(spark, output, position_col, per_part).drop(
        "rec_value"
    )
    num_rows = records.count()
    input_df, output_df = (
        with_row_number(df, "copy_no", [order_col], ["rec_key"], num_rows)
        for df, order_col in [(records, "record_id"), (sorted_df, position_col)]
    )
    return input_df.join(output_df, ["rec_key", "copy_no"])


def hash_sorted_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a hash sort and return each record's output partition and position within it."""
    sorted_df = _run_sort_job(
        spark, sf_dir, sort.run_hash_sort, "part_pos", per_part=True
    )
    return sorted_df.select("record_id", "rec_key", "part_no", "part_pos")


def totally_sorted_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a total-order sort and return each record's global position and output partition."""
    sorted_df = _run_sort_job(
        spark, sf_dir, sort.run_total_sort, "sort_pos", per_part=False
    )
    return sorted_df.select("record_id", "rec_key", "sort_pos", "part_no")


def validated_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a hash sort, validate its order, partitioning and content, and return per-file stats."""
    input_path = export_pairs(load_table(spark, sf_dir, "sort_records"))
    output = new_scratch_path(spark, "sorted")
    report = new_scratch_path(spark, "report")
    sort.run_hash_sort(spark, input_path, output)
    return validation.run_sort_validation(
        spark, input_path, output, report, sort.DEFAULT_PARTS
    )


def order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the sort order within each dump file and across file boundaries."""
    output = new_scratch_path(spark, "misorders")
    return dumps.store_order_audit(load_table(spark, sf_dir, "sort_dumps"), output)


def dump_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare input and output record counts, byte counts and checksums for each dumped run."""
    return dumps.fingerprints(load_table(spark, sf_dir, "sort_dumps"))


def dump_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing, duplicated or modified records for each dumped run."""
    output = new_scratch_path(spark, "reconciled")
    return dumps.store_reconciliation(load_table(spark, sf_dir, "sort_dumps"), output)


def merged_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the dump files that are sorted and return each record's position in the result."""
    output = new_scratch_path(spark, "merged")
    merged = dumps.store_merged_runs(load_table(spark, sf_dir, "sort_dumps"), output)
    return merged.select("record_id", "rec_key", "merged_pos")


def range_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute boundaries for 64 range partitions and their sizes under both tie-breaking rules."""
    records = load_table(spark, sf_dir, "sort_records")
    return cuts.store_cut_points(records, new_scratch_path(spark, "cuts"))


def systematic_key_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample keys from the start of files ('first') and at regular intervals ('interval')."""
    keys = load_table(spark, sf_dir, "sort_records").drop("rec_value")
    samples = {
        "first": sampling.sample_file_heads(
            keys, "file_name", ["record_id"], MAX_SAMPLES, MAX_SAMPLED_FILES
        ),
        "interval": sampling.sample_at_intervals(
            keys, SAMPLE_FREQUENCY, ["file_name", "record_id"]
        ),
    }
    return union_all(
        sample.select(F.lit(name).alias("sampler"), "record_id", "rec_key")
        for name, sample in samples.items()
    )


def random_key_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a random 10% sample of the keys, capped at 10,000 rows."""
    keys = load_table(spark, sf_dir, "sort_records").drop("rec_value")
    return sampling.random_sample(keys, ["record_id"], SAMPLE_FREQUENCY, MAX_SAMPLES)
