"""Joins for skewed data, where a few hot keys account for most of the rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from batchyard.runtime.session import get_shuffle_partitions
from batchyard.runtime.small_tables import collect_top_n, create_local_df

logger = logging.getLogger(__name__)

# Minimum target row count per salt bucket.
ROWS_PER_PIECE = 20_000
SALT_BUCKETS_PER_TASK = 4
SAMPLE_FRACTION = 0.01
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20


class TableSize(NamedTuple):
    """A table's row count and the total bytes in its variable-width columns."""

    rows: int
    bytes: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> TableSize:
        """Compute the row count and byte size in a single pass."""
        variable_width_types = (
            StringType | BinaryType | ArrayType | MapType | StructType
        )
        col_names = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, variable_width_types)
        ]
        row_bytes = F.octet_length(
            F.concat_ws("", *(F.col(name).cast("string") for name in col_names))
        )
        return cls(*df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.rows <= MAX_BROADCAST_ROWS and self.bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, size: TableSize) -> DataFrame:
    """Add a broadcast hint if ``size``, a known upper bound, is within the broadcast limits."""
    return F.broadcast(df) if size.fits_broadcast else df


def row_salt(df: DataFrame, pieces: Column) -> Column:
    """Hash each row's content to a salt bucket, so the salt is stable across task retries."""
    return F.pmod(F.xxhash64(*df.columns), pieces).cast("int")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, on: Sequence[Column | str]) -> DataFrame | None:
    """Sample ``df`` to find keys with too many rows for one task. Return None if there are none.

    A key is hot if it exceeds one salt bucket's share of all rows, so there cannot be more hot
    keys than buckets. The result has a broadcast hint and two columns: ``_key_hash``, the key's
    ``xxhash64``, and ``_pieces``, the number of salt buckets to split it into.
    """
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    min_bucket_size = ROWS_PER_PIECE * SAMPLE_FRACTION
    sample_df = df.sample(SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*on).alias("key_hash")
    )
    # The rollup's grand total row (null key) gives the sample size.
    frequent_keys_df = (
        sample_df.rollup("key_hash").count().filter(F.col("count") > min_bucket_size)
    )
    counts = dict(collect_top_n(frequent_keys_df, "count", total_buckets + 1))
    bucket_size = max(counts.pop(None, 0) / total_buckets, min_bucket_size)
    hot_keys = [
        (key, math.ceil(count / bucket_size))
        for key, count in counts.items()
        if count > bucket_size
    ]
    if not hot_keys:
        return None
    logger.info(
        "splitting %d hot keys of %s over several tasks", len(hot_keys), list(on)
    )
    return F.broadcast(
        create_local_df(df.sparkSession, hot_keys, "_key_hash bigint, _pieces int")
    )


def salt_hot_keys(
    facts: DataFrame, other: DataFrame, on: Sequence[str], identity: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys and return both tables and the join keys: ``on``, plus ``_salt`` if salted.

    A hot key's fact rows are hashed into salt buckets by their ``identity`` columns (default: all
    columns). Only the matching rows of ``other`` are replicated, once per bucket.
    """
    hot_keys_df = find_hot_keys(facts, on)
    if hot_keys_df is None:
        return facts, other, list(on)
    num_buckets = F.coalesce("_pieces", F.lit(1))
    salted_facts = _add_salt(
        facts, on, hot_keys_df, row_salt(facts.select(*identity or "*"), num_buckets)
    )
    salted_other = _add_salt(
        other, on, hot_keys_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts, salted_other, [*on, "_salt"]


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    identity: Sequence[str] = (),
) -> DataFrame:
    """Run a salted ``join_null_safe`` for skewed ``facts``. ``other`` should have few rows per key.

    Duplicate fact rows go to the same task, so give them a unique ID; see ``salt_hot_keys``. This
    also handles joins that adaptive query execution does not optimize for skew, such as those
    with an aggregate on one side.
    """
    return join_null_safe(*salt_hot_keys(facts, other, on, identity), how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    side_size: TableSize | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table, using a broadcast join if it fits and a skew join if not.

    Pass a known upper bound as ``side_size`` to avoid scanning ``side`` for its size.
    """
    if (side_size or TableSize.of(side)).fits_broadcast:
        return join_null_safe(facts, F.broadcast(side), on, how)
    return skew_join(facts, side, on, how)


def repartition_with_salt(
    df: DataFrame, on: Sequence[str], task: str | None = None
) -> DataFrame:
    """Repartition by key, salting hot keys to spread them across several partitions.

    If ``task`` is given, each row's partition ID is added as a column with that name.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys_df = find_hot_keys(df, on)
    if hot_keys_df is None:
        salted_df = df.withColumn("_salt", F.lit(0))
    else:
        salted_df = _add_salt(
            df, on, hot_keys_df, row_salt(df, F.coalesce("_pieces", F.lit(1)))
        )
    partition_id = F.pmod(
        F.hash(*on).cast("bigint") + F.col("_salt"), F.lit(num_partitions)
    ).cast("int")
    repartitioned_df = salted_df.withColumn("_salt", partition_id).repartitionById(
        num_partitions, "_salt"
    )
    return (
        repartitioned_df.withColumnRenamed("_salt", task)
        if task
        else repartitioned_df.drop("_salt")
    )


def _add_salt(
    df: DataFrame, on: Sequence[str], hot_keys_df: DataFrame, salt: Column
) -> DataFrame:
    joined_df = df.join(hot_keys_df, F.xxhash64(*on) == F.col("_key_hash"), "left")
    return joined_df.select(*df.columns, salt.alias("_salt"))
