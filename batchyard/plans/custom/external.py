"""Text MapReduce jobs that pipe records through external commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchyard.operators.aggregates import aggregate_requests
from batchyard.operators.commands import command_job, pipe
from batchyard.runtime.storage import require_output_absent
from batchyard.sources.text import read_lines, write_fields, write_lines


def run_command_job(
    spark: SparkSession,
    input: str,
    output: str,
    mapper: str,
    reducer: str | None = None,
    combiner: str | None = None,
    separator: str = "\t",
    key_fields: int = 1,
) -> DataFrame:
    """Run external mapper, combiner and reducer commands on text files and write their output."""
    lines = read_lines(spark, input)
    output_lines = command_job(lines, mapper, reducer, combiner, separator, key_fields)
    write_lines(output_lines, "line", output)
    return read_lines(spark, output).select("line")


def run_command_aggregate(
    spark: SparkSession, input: str, output: str, mapper: str
) -> DataFrame:
    """Aggregate the 'type:id TAB value' records from a mapper command and write 'id TAB result'."""
    require_output_absent(spark, output)
    results = aggregate_requests(pipe(read_lines(spark, input), mapper))
    write_fields(results, ["agg_id", "result_text"], output)
    return results
