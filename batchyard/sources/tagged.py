"""Read records delimited by begin and end tags from markup that may be malformed."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import substring_before
from batchyard.operators.running import Frame, total, with_running_aggregates
from batchyard.runtime.storage import require_input_exists
from batchyard.sources.file_order import number_in_file_order
from batchyard.sources.text import read_lines, source_file


def extract_tagged_records(
    df: DataFrame, text_col: str, begin: str, end: str, keep: Sequence[str]
) -> DataFrame:
    """Explode ``text_col`` into one row per record, with 1-based ``record_no`` and ``record_text``.

    A record spans from a begin tag through the next end tag. Tags are matched literally.
    """
    if not begin or not end:
        raise ValueError("both marks must be non-empty")
    # Let an unclosed record match to the end of the text, then filter it out. A failed match
    # would rescan the remaining text for every subsequent begin tag.
    pattern = rf"(?s){re.escape(begin)}.*?(?:{re.escape(end)}|\z)"
    matches = F.posexplode(F.regexp_extract_all(text_col, F.lit(pattern), 0))
    record = F.col("record_text")
    return (
        df.select(*keep, matches.alias("record_no", "record_text"))
        .filter(record.endswith(end) & (F.length(record) >= len(begin) + len(end)))
        .withColumn("record_no", F.col("record_no") + 1)
    )


def read_tagged(spark: SparkSession, path: str, begin: str, end: str) -> DataFrame:
    """Recursively read tag-delimited records from ``path``, along with their ``file_path``.

    Files are split on the begin tag so that large files can be read in parallel. If the tags can
    overlap, parsing depends on all preceding text, so each file is read whole instead.
    """
    if _tags_can_overlap(begin, end):
        require_input_exists(spark, path)
        files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        return extract_tagged_records(
            files.select(source_file(), "value"), "value", begin, end, ["file_path"]
        )

    text = F.col("line")
    fragment_cols = {
        "closes": text.contains(end).cast("int"),
        "line": substring_before(text, end),
    }
    fragments = read_lines(spark, path, line_break=begin).withColumns(fragment_cols)
    # Skip each file's first fragment, which precedes any begin tag. A record ends at the first
    # fragment that contains an end tag.
    cumulative_df = with_running_aggregates(
        number_in_file_order(fragments, "piece_no", per_file=True).filter(
            "piece_no > 1"
        ),
        order=["piece_no"],
        by=["file_path"],
        earlier=total("closes", Frame.BEFORE),
        records=total("closes", Frame.GROUP),
    )
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("piece_no", "line")))["line"], begin
    )
    return (
        cumulative_df.filter("earlier < records")
        .groupBy("file_path", (F.col("earlier") + 1).alias("record_no"))
        .agg(F.concat(F.lit(begin), body, F.lit(end)).alias("record_text"))
    )


def _tags_can_overlap(begin: str, end: str) -> bool:
    """Check whether a begin tag can overlap an end tag or another begin tag."""
    tag_pairs = [(begin, end), (end, begin), (begin, begin)]
    overlaps = (b.startswith(a[i:]) for a, b in tag_pairs for i in range(1, len(a)))
    return begin in end or end in begin or any(overlaps)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: str) -> DataFrame:
    """Read ``row_tag`` elements from XML files of any size using the given schema."""
    require_input_exists(spark, path)
    return spark.read.xml(path, rowTag=row_tag, schema=schema)
