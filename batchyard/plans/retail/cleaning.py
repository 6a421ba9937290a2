"""Parse raw point-of-sale (POS) lines into the cleaned dataset and validated, typed line items.

The raw format is ``app,store_code,txn_no`` TAB ``first_name,last_name,date,price,product``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import verify
from batchyard.functions.text import (
    empty_as_null,
    is_full_match,
    split_part_or_null,
    split_on,
)
from batchyard.functions.times import stamp_text, parse_timestamp_ntz, extract_timezone
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import new_scratch_path, write_and_reload_report
from batchyard.sources.delimited import read_delimited, write_delimited
from batchyard.sources.generations import resolve_current_path
from batchyard.sources.text import read_lines_with_ids

HEAD_FIELDS = ["app", "store_code", "txn_text"]
DETAIL_FIELDS = ["first_name", "last_name", "date_text", "price_text", "product"]
CLEANED_SCHEMA = (
    "app string, store_code string, txn_no bigint, first_name string, last_name string, "
    "date_text string, price double, product string"
)
CUSTOMER_KEY = ["store_code", "first_name", "last_name"]
MAX_LINE_BYTES = 999
# Three fields, a tab, then five fields. All must be non-empty; only the product may contain commas.
LINE_PATTERN = r"(?:[^,\t]++,){2}[^,\t]++\t(?:[^,\t]++,){4}[^\t]++"


def extract_state(store_code: Column | str) -> Column:
    """Extract the state from a store code ('storeCode_TX_annex' gives 'TX'), or null if absent."""
    return split_part_or_null(store_code, "_", 1)


def customer_purchases(sales_df: DataFrame) -> DataFrame:
    """Select the customer key and product, dropping rows with a null in any of those columns."""
    return sales_df.select(*CUSTOMER_KEY, "product").dropna()


def clean_transactions(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with its eight string fields, without filtering, trimming or casting.

    Missing or empty fields become null. Extra commas stay in the last field on either side of the
    tab, and missing header fields never shift the detail fields.
    """
    sections = {"_head": HEAD_FIELDS, "_details": DETAIL_FIELDS}
    split_exprs = {
        section: split_on(F.split_part("line", F.lit("\t"), F.lit(i)), ",", len(names))
        for i, (section, names) in enumerate(sections.items(), 1)
    }
    field_exprs = {
        name: empty_as_null(F.get(section, i))
        for section, names in sections.items()
        for i, name in enumerate(names)
    }
    return (
        lines_df.withColumns(split_exprs)
        .withColumns(field_exprs)
        .drop("line", *sections)
    )


def run_cleaner(
    spark: SparkSession, input: str, output: str, numbered: bool = False
) -> DataFrame:
    """Convert a directory of raw files into the cleaned, tab-separated dataset."""
    cleaned_df = clean_transactions(read_lines_with_ids(spark, input, numbered))
    write_delimited(cleaned_df.drop("line_id"), output)
    return cleaned_df


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned dataset with ``CLEANED_SCHEMA``. Values that fail to parse become null."""
    return read_delimited(spark, resolve_current_path(spark, path), CLEANED_SCHEMA)


def export_ledger(purchases_df: DataFrame) -> str:
    """Write the sales ledger to a new scratch path in the cleaned format and return the path."""
    path = new_scratch_path(purchases_df.sparkSession, "ledger")
    ledger_df = purchases_df.select(
        F.lit("Ledger").alias("app"),
        "store_code",
        "txn_no",
        "first_name",
        "last_name",
        stamp_text(F.col("sold_at")).alias("date_text"),
        "price",
        "product",
    )
    write_delimited(ledger_df, path)
    return path


def validate_line_items(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into typed columns.

    Invalid lines report their first failed check in ``fault`` and are preserved in ``faulty_line``.
    """
    raw_line = F.col("raw")
    parsed_df = clean_transactions(
        lines_df.withColumn("raw", F.col("line"))
    ).withColumn("wall_time", parse_timestamp_ntz(F.col("date_text")))
    reject_reason = (
        F.when(F.octet_length(raw_line) > MAX_LINE_BYTES, "too_long")
        .when(~is_full_match(raw_line, LINE_PATTERN), "shape")
        .when(~is_full_match(F.col("txn_text"), "[0-9]{1,18}"), "number")
        .when(F.isnull("wall_time"), "date")
        .when(~is_full_match(F.col("price_text"), r"-?[0-9]{1,9}(\.[0-9]+)?"), "price")
    )
    typed_columns = {
        "store_code": F.col("store_code"),
        "txn_no": F.col("txn_text").try_cast("bigint"),
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "wall_time": F.col("wall_time"),
        "zone_name": extract_timezone(F.col("date_text")),
        "price": F.col("price_text").try_cast("double"),
        "product": F.col("product"),
    }
    return parsed_df.withColumn("fault", reject_reason).select(
        "line_id",
        "fault",
        *(
            F.when(F.isnull("fault"), expr).alias(name)
            for name, expr in typed_columns.items()
        ),
        F.when(F.isnotnull("fault"), raw_line).alias("faulty_line"),
    )


def store_line_items(lines_df: DataFrame, output: str) -> DataFrame:
    """Validate and write lines in one pass, and return all stored rows.

    Valid rows go to ``items/status=good``, invalid rows to ``items/status=quarantined`` and counts
    per reject reason to ``faults``. The job fails if the output and input row counts differ.
    """
    spark = lines_df.sparkSession
    require_output_absent(spark, output)
    status = F.when(F.isnull("fault"), "good").otherwise("quarantined")
    items_df = validate_line_items(lines_df).withColumn("status", status)
    items_df.write.parquet(f"{output}/items", partitionBy="status")
    stored_df = spark.read.schema(items_df.schema).parquet(f"{output}/items")
    fault_counts_df = stored_df.groupBy("status", "fault").count()
    output_count, input_count, _ = run_concurrently(
        spark,
        stored_df.count,
        lines_df.count,
        lambda: write_and_reload_report(fault_counts_df, f"{output}/faults"),
    )
    verify(
        output_count == input_count,
        f"{output_count} good and quarantined lines for {input_count} lines of input",
    )
    return stored_df.drop("status", "faulty_line")


def run_line_items(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Parse and validate a directory of raw files, quarantining invalid lines with a reason."""
    return store_line_items(read_lines_with_ids(spark, input), output)
