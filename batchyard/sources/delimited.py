r"""Read and write tab-separated tables with an explicit schema.

Fields are never quoted: nulls are written as ``\N``, and backslashes, tabs and line breaks are
escaped with a backslash. Every row is one line, so large files can be read in parallel, and all
strings round-trip losslessly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from batchyard.functions.columns import compute_once
from batchyard.functions.text import split_on
from batchyard.sources.text import read_lines, write_lines

NULL_TEXT = r"\N"
BACKSLASH = "\\"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def _encode_field(field: StructField) -> Column:
    text = F.col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        for char, escaped in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
            text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL_TEXT))


def _decode_field(text: Column) -> Column:
    # Replace escaped backslashes with a placeholder first so they cannot start another escape.
    replacements = [
        (BACKSLASH * 2, r"\/"),
        *((escaped, char) for char, escaped in ESCAPES.items()),
    ]
    unescaped = text
    for escaped, replacement in [*replacements, (r"\/", BACKSLASH)]:
        unescaped = F.replace(unescaped, F.lit(escaped), F.lit(replacement))
    return F.when(~text.contains(BACKSLASH), text).when(text != NULL_TEXT, unescaped)


def write_delimited(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write all columns as tab-separated text to a new directory."""
    write_lines(
        df, F.concat_ws("\t", *map(_encode_field, df.schema)), path, compression
    )


def read_delimited(
    spark: SparkSession, path: str, schema: str | StructType, separator: str = "\t"
) -> DataFrame:
    """Read delimited text. Missing fields and values that fail to cast become null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = compute_once(split_on(F.col("line"), separator))
    rows = read_lines(spark, path).select(fields.alias("fields"))
    typed_columns = [
        _decode_field(F.get("fields", i)).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(spark_schema)
    ]
    return rows.select(*typed_columns)
