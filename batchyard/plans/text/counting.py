"""Word counts, word frequency statistics and regex match counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.operators.distributions import describe_counts, value_counts
from batchyard.operators.rows import extract_regex_matches, tokenize
from batchyard.runtime.storage import qualified_path, require_output_absent
from batchyard.runtime.workspace import materialize
from batchyard.sources.delimited import read_delimited, write_delimited
from batchyard.sources.text import read_key_values, read_lines, write_fields


def word_counts(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Count the ``occurrences`` of each distinct ``word``, preserving case and punctuation."""
    return value_counts(tokenize(df, text_col), [], "word")


def run_word_count(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Count every word in a directory of text files and write 'word TAB count' lines."""
    write_fields(word_counts(read_lines(spark, input)), ["word", "occurrences"], output)
    return read_key_values(spark, output).select(
        F.col("rec_key").alias("word"),
        F.col("rec_value").cast("bigint").alias("occurrences"),
    )


def run_multi_file_word_count(
    spark: SparkSession,
    input: str,
    output: str,
    name_glob: str = "*",
    file_filter: Column | str | None = None,
) -> DataFrame:
    """Count each word, and the ``files`` containing it, across a directory tree of small files.

    A file is read if its name matches ``name_glob``, no path component below ``input`` starts with
    '_' or '.', and it satisfies ``file_filter``, a predicate on its ``rel_path``.
    """
    require_output_absent(spark, output)
    rel_path = F.substr("file_path", F.lit(len(qualified_path(spark, input)) + 2))
    lines = (
        read_lines(spark, input, name_glob)
        .select(rel_path.alias("rel_path"), "line")
        .filter(~F.col("rel_path").rlike("(^|/)[_.]"))
        .filter(F.lit(True) if file_filter is None else file_filter)
    )
    per_file_counts = value_counts(
        tokenize(lines, "line", keep=["rel_path"]), ["rel_path"], "word"
    )
    counts = per_file_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("files")
    )
    counts = materialize(counts, "word-counts")
    write_fields(counts, ["word", "occurrences"], output)
    return counts


def word_histogram(lines: DataFrame) -> DataFrame:
    """Return a single row of summary statistics for word frequencies.

    Each space or tab is a delimiter, so leading and consecutive delimiters produce empty tokens,
    which count as words. An empty line produces one empty token; trailing delimiters produce none.
    """
    trimmed = F.rtrim(F.replace("line", F.lit("\t"), F.lit(" ")))
    lines_with_tokens = lines.filter(
        (F.col("line") == "") | F.col("line").rlike(r"[^ \t]")
    )
    counts = value_counts(
        lines_with_tokens.select(F.explode(F.split(trimmed, " ")).alias("word")),
        [],
        "word",
    )
    return describe_counts(counts).withColumnRenamed(
        "distinct_values", "distinct_words"
    )


def run_word_histogram(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Write word frequency statistics for a directory of text files as one tab-separated line."""
    report = word_histogram(read_lines(spark, input))
    write_delimited(report, output)
    return read_delimited(spark, output, report.schema)


def run_grep(
    spark: SparkSession, input: str, output: str, pattern: str, group: int = 0
) -> None:
    """Count regex matches and write 'count TAB match' lines in descending order of count."""
    matches = extract_regex_matches(read_lines(spark, input), "line", pattern, group)
    counts = matches.groupBy("match_text").agg(F.count("*").alias("hits"))
    write_fields(
        counts.orderBy(F.desc("hits"), "match_text"), ["hits", "match_text"], output
    )


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``run_grep`` as ``match_text`` and ``hits`` columns."""
    return read_key_values(spark, path).select(
        F.col("rec_value").alias("match_text"),
        F.col("rec_key").cast("bigint").alias("hits"),
    )
