"""Test helpers for comparing results and for writing and reading small files."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.storage import unique_name


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}") if abs(value) > 1e-13 else 0.0
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.timestamp()
    return value


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows):
    """Return the rows as an unordered multiset, with floats rounded to nine significant digits."""
    return Counter(
        map(
            _normalize_value,
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
        )
    )


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to the given values and return the results."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_input_rows(spark, action):
    """Run `action` and return the number of input rows read by its Spark tasks."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_group = unique_name("counted")
    spark.sparkContext.setJobGroup(job_group, "counting input rows")
    try:
        action()
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


class ParquetTables:
    """A directory of Parquet tables registered as DuckDB views."""

    def __init__(self, path):
        self.path = path
        self._database = duckdb.connect()
        self._database.execute("SET timezone = 'UTC'")
        for file in Path(path).glob("*.parquet"):
            self._database.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")

    def sql(self, query):
        return self._database.execute(query).fetchall()

    def assert_matches(self, actual_df, query):
        """Assert that the DataFrame has the query's column names and rows, ignoring row order."""
        expected = self._database.execute(query)
        assert actual_df.columns == [column[0] for column in expected.description]
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def write_files(directory, files):
    """Write files from a mapping of relative paths to text or bytes, and return the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(directory)


def read_files(directory):
    """Return the bytes of every file under a directory, keyed by relative path."""
    files = [path for path in Path(directory).rglob("*") if path.is_file()]
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def list_part_files(directory):
    """Recursively list the Spark part files under a directory, sorted by path."""
    return sorted(Path(directory).rglob("part-*"))


def read_part_file_lines(directory):
    """Return the lines of all part files under a directory, in file order."""
    return [
        line
        for path in list_part_files(directory)
        for line in path.read_text().split("\n")[:-1]
    ]


def polynomial_hash(data, start=1):
    """Compute the 32-bit polynomial hash over signed bytes (reference implementation)."""
    for byte in memoryview(data).cast("b") if data else ():
        start = (31 * start + byte) % 2**32
    return start - (start >> 31 << 32)


def read_parquet_in_order(directory):
    """Return the rows of a directory's Parquet part files as dictionaries, in file order."""
    return [
        row
        for file in list_part_files(directory)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
