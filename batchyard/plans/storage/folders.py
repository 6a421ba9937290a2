"""Compute recursive storage usage and ownership changes from a listing's folder hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchyard.errors import verify
from batchyard.functions.text import split_on
from batchyard.operators.rows import latest
from batchyard.operators.skew import lookup_join

_ROOT_KEY = ["side", "root_dir"]


def parent_path(path: Column) -> Column:
    """Return the parent of a relative path, where '' is the root."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def path_prefixes(path: Column) -> Column:
    """Return a relative path's ancestors and the path itself, root first: '', 'a', 'a/b'."""
    depths = F.sequence(F.lit(0), F.size(split_on(path, "/")))
    prefixes = F.transform(
        depths, lambda n: F.call_function("substring_index", path, F.lit("/"), n)
    )
    return F.array_distinct(prefixes)


def folder_usage(listing: DataFrame) -> DataFrame:
    """Compute recursive folder counts, file counts, bytes and replicated space for each folder.

    Includes ancestor folders that are missing from the listing. Entries are pre-aggregated by
    folder so that only the subtotals are rolled up to ancestors.
    """
    path = F.col("rel_path")
    is_file = ~F.col("is_dir")
    size = F.when(is_file, F.col("size_bytes"))
    metrics = {
        "folders": F.count_if("is_dir"),
        "files": F.count_if(is_file),
        "total_bytes": F.sum(size),
        "space_bytes": F.sum(size * F.col("replicas")),
    }
    return (
        listing.groupBy(
            *_ROOT_KEY,
            F.when(is_file, parent_path(path)).otherwise(path).alias("folder"),
        )
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("folder", F.explode(path_prefixes(F.col("folder"))))
        .groupBy(*_ROOT_KEY, "folder")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )


def build_home_folder_rules(listing: DataFrame) -> DataFrame:
    """Build ownership rules that assign each top-level folder to the user with the same name."""
    home_dirs = listing.filter(
        "is_dir AND rel_path != '' AND NOT contains(rel_path, '/')"
    )
    return home_dirs.select(
        *_ROOT_KEY, "rel_path", F.col("rel_path").alias("owner_name")
    )


def ownership_changes(listing: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the entries whose owner must change when ``rules`` are applied recursively.

    ``rules`` has the listing columns ``side``, ``root_dir``, ``rel_path`` and ``owner_name``. The
    rule with the longest matching path prefix applies, and duplicate rules for a path fail the
    job. No changes are applied: each entry is returned with its ``old_owner``, ``new_owner`` and
    ``rule_path``.
    """
    join_keys = [*_ROOT_KEY, "rule_path"]
    rules = (
        rules.select(*_ROOT_KEY, "rel_path", "owner_name")
        .toDF(*join_keys, "new_owner")
        .dropna()
    )
    duplicate = rules.groupBy(*join_keys).count().filter("count > 1").first()
    verify(duplicate is None, f"the rules repeat a path: {duplicate}")

    entry_prefixes = listing.select(
        *_ROOT_KEY,
        "rel_path",
        F.col("owner_name").alias("old_owner"),
        F.posexplode(path_prefixes(F.col("rel_path"))).alias("depth", "rule_path"),
    )
    matched = lookup_join(entry_prefixes, rules, join_keys).filter(
        F.isnotnull("new_owner")
    )
    return (
        latest(matched, [*_ROOT_KEY, "rel_path"], "depth")
        .filter("old_owner IS DISTINCT FROM new_owner")
        .select(*_ROOT_KEY, "rel_path", "old_owner", "new_owner", "rule_path")
    )
