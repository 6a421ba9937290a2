"""Join and compare key/value text files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import split_key_value
from batchyard.operators.merge_join import (
    JoinOperator,
    JoinSource,
    count_rows_per_key,
    key_profile,
    merge_join,
)
from batchyard.operators.rows import union_all
from batchyard.operators.tagged_join import (
    DEFAULT_CAP,
    CombineRule,
    join_counters,
    join_two_or_more,
    tagged_join,
)
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.session import compute_task_count
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import materialize, write_and_reload_table
from batchyard.sources.bucketed import (
    read_bucket_count,
    is_bucketed,
    read_bucketed,
    write_bucketed,
)
from batchyard.sources.file_order import read_numbered_lines
from batchyard.sources.text import read_lines_with_ids, write_fields


def as_pairs(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``rec_key`` and ``rec_value`` by splitting on the first tab."""
    return lines.select("*", *split_key_value(F.col("line"))).drop("line")


def store_merge_join(
    spark: SparkSession,
    sources: Sequence[DataFrame | str],
    kind: str | JoinOperator,
    output: str,
    buckets: int | None = None,
) -> DataFrame:
    """Merge-join the sources and write the result to ``joined`` under ``output``.

    Each DataFrame is first written to ``source-N``, bucketed and sorted by key with the same
    bucket count. Later joins can use these directories as sources to avoid shuffling them again.
    """
    require_output_absent(spark, output)
    unbucketed = {
        index: source
        for index, source in enumerate(sources)
        if not isinstance(source, str)
    }
    profile_tasks = [partial(key_profile, source) for source in unbucketed.values()]
    profiles = dict(zip(unbucketed, run_concurrently(spark, *profile_tasks)))
    total_rows = sum(row_count for row_count, _ in profiles.values())
    bucket_counts = (
        read_bucket_count(spark, source)
        for source in sources
        if isinstance(source, str)
    )
    buckets = buckets or next(
        bucket_counts,
        compute_task_count(spark, total_rows, least=10_000, most=5_000_000),
    )

    def ensure_bucketed(index: int, source: DataFrame | str) -> JoinSource:
        if isinstance(source, str):
            return read_bucketed(spark, source)
        return write_bucketed(
            source, f"{output}/source-{index}", buckets, profiles[index]
        )

    bucketed = run_concurrently(
        spark, *(partial(ensure_bucketed, *source) for source in enumerate(sources))
    )
    return write_and_reload_table(merge_join(bucketed, kind), f"{output}/joined")


def run_merge_join(
    spark: SparkSession,
    inputs: Sequence[str],
    kind: str,
    output: str,
    buckets: int | None = None,
) -> DataFrame:
    """Run an 'inner', 'outer' or 'override' join over any number of text or bucketed sources."""
    sources = [
        path if is_bucketed(spark, path) else as_pairs(read_lines_with_ids(spark, path))
        for path in inputs
    ]
    return store_merge_join(spark, sources, kind, output, buckets)


def read_tagged_lines(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    """Read lines and tag each with its input index. Line IDs increase across inputs in order."""
    return union_all(
        read_numbered_lines(spark, path).select(
            (F.col("line_id") + (tag << 48)).alias("line_id"),
            F.lit(tag).alias("tag"),
            "line",
        )
        for tag, path in enumerate(inputs)
    )


def store_tagged_join(
    lines: DataFrame,
    output: str,
    cap: int = DEFAULT_CAP,
    combine: CombineRule = join_two_or_more,
) -> DataFrame:
    """Join tagged lines and write 'key TAB joined' lines."""
    require_output_absent(lines.sparkSession, output)
    joined = materialize(tagged_join(lines, combine, cap), "joined")
    write_fields(joined, ["rec_key", "joined"], output)
    return joined


def run_tagged_join(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    cap: int = DEFAULT_CAP,
    combine: CombineRule = join_two_or_more,
) -> DataFrame:
    """Join unsorted text directories using ``combine``, with at most ``cap`` input rows per key."""
    return store_tagged_join(read_tagged_lines(spark, inputs), output, cap, combine)


def run_join_counters(
    spark: SparkSession, inputs: Sequence[str], cap: int = DEFAULT_CAP
) -> DataFrame:
    """Return the counters for a tagged join of text directories without writing its output."""
    return join_counters(read_tagged_lines(spark, inputs), cap)


def key_presence(sources: Sequence[DataFrame]) -> DataFrame:
    """Compare each key's presence and row counts across sources, noting keys unique to one source."""
    counts = F.col("counts")
    presence = F.col("presence")
    flags = F.transform(
        counts, lambda row_count: F.when(row_count > 0, "1").otherwise("0")
    )
    return (
        count_rows_per_key(*sources)
        .withColumn("presence", F.array_join(flags, ""))
        .select(
            "rec_key",
            presence,
            F.when(presence.rlike("^0*10*$"), F.instr(presence, "1") - 1).alias(
                "only_in"
            ),
            F.array_min(counts).alias("common_copies"),
            F.greatest(counts[1] - counts[0], F.lit(0)).alias("surplus_1_over_0"),
        )
    )
