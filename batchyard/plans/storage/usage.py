"""Storage usage reports computed from a namespace listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.functions.formatting import byte_size_text, escape_html, format_percent
from batchyard.functions.text import camelize
from batchyard.operators.distributions import size_bucket
from batchyard.runtime.storage import require_output_absent
from batchyard.runtime.workspace import materialize, write_and_reload_report
from batchyard.sources.delimited import write_delimited

SIZE_BUCKET_BYTES = 2 << 20
MAX_SIZE = 1 << 37


def store_size_distribution(
    listing: DataFrame,
    output: str,
    step: int = SIZE_BUCKET_BYTES,
    max_size: int = MAX_SIZE,
) -> DataFrame:
    """Write the file size ``distribution`` and ``totals`` per side, and return the distribution."""

    def when_file(value: Column) -> Column:
        return F.when(~F.col("is_dir"), value)

    require_output_absent(listing.sparkSession, output)
    size = F.col("size_bytes")
    # Assign directories to a null bucket so both reports can be computed in a single pass.
    bucket = when_file(size_bucket(size, step, max_size)).alias("size_bucket")
    buckets = listing.groupBy("side", bucket).agg(
        F.count(when_file(size)).alias("files"),
        F.zeroifnull(F.sum(when_file(F.col("block_count")))).alias("blocks"),
        F.zeroifnull(F.sum(when_file(size * F.col("replicas")))).alias("space_bytes"),
        F.max(when_file(size)).alias("max_bytes"),
        F.count_if("is_dir").alias("folders"),
    )
    buckets = materialize(buckets, "size-buckets")
    sums = [
        F.sum(name).alias(name)
        for name in ("files", "folders", "blocks", "space_bytes")
    ]
    totals = buckets.groupBy("side").agg(*sums, F.max("max_bytes").alias("max_bytes"))
    write_and_reload_report(totals, f"{output}/totals")

    upper_bytes = (F.col("size_bucket").cast("bigint") * step).alias("upper_bytes")
    distribution = buckets.dropna(subset="size_bucket").select(
        "side",
        "size_bucket",
        upper_bytes,
        "files",
        "blocks",
        "space_bytes",
        "max_bytes",
    )
    write_delimited(
        distribution.orderBy("side", "size_bucket"), f"{output}/distribution"
    )
    return distribution


def usage_by_owner(listing: DataFrame) -> DataFrame:
    """Return total bytes per owner, with the size, percentage and name formatted for a web page."""
    owner = F.col("owner_name")
    used_bytes = F.col("total_bytes")
    owner_totals = (
        listing.filter("NOT is_dir")
        .groupBy(F.coalesce(owner, F.lit("unknown")).alias("owner_name"))
        .agg(F.sum("size_bytes").alias("total_bytes"))
    )
    return owner_totals.withColumn(
        "all_bytes", owner_totals.agg(F.sum(used_bytes)).scalar()
    ).select(
        owner,
        used_bytes,
        byte_size_text(used_bytes).alias("size_text"),
        format_percent(used_bytes, F.col("all_bytes")).alias("share_text"),
        camelize(owner).alias("owner_label"),
        escape_html(owner).alias("owner_html"),
    )
