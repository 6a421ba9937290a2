"""Read multiple inputs into one job and write output partitioned by route."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.functions.numbers import ceil_div
from batchyard.functions.text import percent_decode
from batchyard.operators.rows import union_all
from batchyard.operators.running import Frame, total, with_running_aggregates
from batchyard.operators.skew import lookup_join, row_salt, repartition_with_salt
from batchyard.runtime import storage
from batchyard.runtime.session import compute_task_count
from batchyard.runtime.workspace import materialize
from batchyard.sources.sequence import read_sequence, write_sequence
from batchyard.sources.text import escape_leading_bom, read_lines, source_file
from batchyard.sources.trees import FileTree, run_for_each

PAIRS_PER_FILE = 2_000_000
Reader = Callable[[SparkSession, str], DataFrame]
READERS: dict[str, Reader] = {
    "text": read_lines,
    "sequence": read_sequence,
    "parquet": lambda spark, path: spark.read.parquet(path).select(source_file(), "*"),
}


@dataclass(frozen=True)
class Input:
    """An input path with its own mapper and format (a ``READERS`` key or a reader function)."""

    name: str
    path: str
    format: str | Reader
    mapper: Callable[[DataFrame], DataFrame]


def read_inputs(spark: SparkSession, inputs: Sequence[Input]) -> DataFrame:
    """Read and map each input, then union the results with an ``input_name`` column.

    Each mapper receives its reader's output, including the ``file_path`` column.
    """

    def read_and_map(source: Input) -> DataFrame:
        if isinstance(source.format, str) and source.format not in READERS:
            raise ValueError(
                f"unknown format {source.format!r}; choose from {list(READERS)}"
            )
        records = READERS.get(source.format, source.format)(spark, source.path)
        return source.mapper(records).withColumn("input_name", F.lit(source.name))

    return union_all(map(read_and_map, inputs))


def last_path_segments(path: Column | str, num_segments: int) -> Column:
    """Return the last ``num_segments`` path segments, e.g. 'b/c' for the last two of '/a/b/c'."""
    return F.substring_index(path, "/", -num_segments)


def write_routed(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    columns: Sequence[str] | None = None,
    **options: str,
) -> None:
    """Write rows to a new directory, partitioned by the ``route`` column.

    The route is not stored in the data files, empty routes get no subdirectory, and large routes
    are salted across multiple tasks. If ``columns`` is given, the remaining columns (such as a line
    ID) are only used to distribute duplicate rows across those tasks.
    """
    storage.require_output_absent(df.sparkSession, path)
    columns = columns or df.drop("route").columns
    salted_df = repartition_with_salt(df, ["route"], task="_task")
    if format == "text":
        [line_col] = columns
        row_number = F.row_number().over(
            Window.partitionBy("route", "_task").orderBy("route")
        )
        salted_df = salted_df.withColumn(
            line_col, escape_leading_bom(F.col(line_col), row_number == 1)
        )
    salted_df.select(*columns, "route").write.save(
        path, format, partitionBy="route", **options
    )


def read_routed(
    spark: SparkSession, path: str, schema: str, format: str = "parquet"
) -> DataFrame:
    """Read ``write_routed`` output with the given schema and restore the ``route`` column."""
    df = spark.read.load(path, format, schema, recursiveFileLookup=True)
    return df.withColumn("route", extract_route(source_file()))


def extract_route(file_path: Column | str) -> Column:
    """Extract the route from a ``write_routed`` file path, or return null for other paths."""
    encoded_route = F.nullif(
        F.regexp_extract(file_path, r"/route=([^/]*)/[^/]*\z", 1), F.lit("")
    )
    return percent_decode(encoded_route)


def write_routed_sequences(pairs: DataFrame, path: str) -> None:
    """Write SequenceFiles partitioned by ``route``, like ``write_routed``.

    Spark can only write one SequenceFile per partition, so each route is assigned partitions in
    proportion to its row count, and tasks then move the files into the route's directory. Only the
    route and partition counts are collected to the driver.
    """
    spark = pairs.sparkSession
    storage.require_output_absent(spark, path)
    route_sizes = pairs.groupBy("route").agg(
        ceil_div(F.count("*"), PAIRS_PER_FILE).alias("_parts")
    )
    route_sizes = materialize(route_sizes, "route-sizes")
    [(num_routes, num_partitions)] = route_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("_parts"))
    ).collect()
    layout = with_running_aggregates(
        route_sizes, ["route"], rows=num_routes, _first=total("_parts", Frame.BEFORE)
    )
    layout = materialize(layout, "route-layout")
    partition_id = (F.col("_first") + row_salt(pairs, F.col("_parts"))).cast("int")
    assigned_df = lookup_join(pairs, layout, ["route"], "inner").withColumn(
        "_part", partition_id
    )

    with storage.temporary_folder(spark, f"{path}/_unrouted") as staging_dir:
        write_sequence(
            assigned_df.repartitionById(max(1, num_partitions), "_part"),
            f"{staging_dir}/parts",
        )
        staging_tree = FileTree.at(spark, f"{staging_dir}/parts")
        output_tree = FileTree.at(spark, path)

        def move_files(route: str, part_count: int, first_part: int) -> None:
            for name in map(
                "part-r-{:05d}".format, range(first_part, first_part + part_count)
            ):
                staging_tree.move_if_present(
                    name, output_tree, f"route={quote(route, safe='')}/{name}"
                )

        num_tasks = compute_task_count(spark, num_partitions, least=1_000, most=100_000)
        run_for_each(layout.repartition(num_tasks, "route"), move_files)
    storage.mark_complete(spark, path)
