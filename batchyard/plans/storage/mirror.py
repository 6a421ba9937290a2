"""Sync a directory tree to a mirror in parallel."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import verify
from batchyard.plans.storage.attributes import (
    copy_attributes,
    get_preservable_attributes,
)
from batchyard.runtime.parallel import run_concurrently
from batchyard.runtime.storage import require_input_exists, write_text_atomic
from batchyard.runtime.workspace import (
    materialize,
    new_scratch_path,
    write_and_reload_table,
)
from batchyard.sources.trees import (
    FileTree,
    flat_map_rows,
    list_tree,
    measure,
    repartition_by_file_size,
    writable_tree,
)

logger = logging.getLogger(__name__)
_ENTRY_SCHEMA = "rel_path string, action string, size_bytes bigint, md5_hex string"


def run_mirror(
    spark: SparkSession,
    source: str,
    target: str,
    update: bool = True,
    list_deletions: bool = False,
    preserve: Sequence[str] = (),
    report: str | None = None,
) -> DataFrame:
    """Copy missing entries from ``source`` to ``target`` and report the action for each file.

    With ``update``, files whose size or content differs are overwritten. Each copy is verified
    before it is renamed to its final path, so rerunning an interrupted job skips exactly the
    completed copies.

    With ``list_deletions``, files missing from the source get the action 'delete' instead of
    'keep'. The job never deletes anything it did not create, so acting on those rows is left to
    the mirror's owner.

    ``preserve`` lists the attributes (permission, user, group, replication, block_size) to apply
    from the source to every file and directory under the root, whether or not it was copied.

    If ``report`` is given, the report is written to that directory, with file and byte counts per
    action in ``_totals.json`` and attribute changes in ``_attributes``.
    """
    require_input_exists(spark, source)
    source_tree = FileTree.at(spark, source)
    report = report or new_scratch_path(spark, "report")
    preserve = get_preservable_attributes(
        preserve, source_tree, FileTree.at(spark, target)
    )
    with writable_tree(spark, target) as target_tree:
        source_df, target_df = run_concurrently(
            spark, lambda: list_tree(spark, source), lambda: list_tree(spark, target)
        )
        initial_plan = _plan_by_size(source_df, target_df, update, list_deletions)
        # Materialize the plan before modifying the target so retried copies report the same action.
        plan = materialize(
            _compare_contents(initial_plan, source_tree, target_tree), "plan"
        )
        conflict = plan.filter("action = 'conflict'").first()
        verify(
            conflict is None, f"a file on one side is a folder on the other: {conflict}"
        )
        results = _execute_plan(plan, source_tree, target_tree)
        entries = write_and_reload_table(results, report)
    if preserve:
        copy_attributes(source_df, preserve, source_tree, target_tree).write.parquet(
            f"{report}/_attributes"
        )

    sums = (
        entries.groupBy("action")
        .agg(F.count("*"), F.zeroifnull(F.sum("size_bytes")))
        .collect()
    )
    totals = {
        action: {"files": count, "bytes": size} for action, count, size in sorted(sums)
    }
    write_text_atomic(spark, f"{report}/_totals.json", json.dumps(totals))
    logger.info("mirrored %s: %s", source, totals)
    return entries


def _plan_by_size(
    source_df: DataFrame, target_df: DataFrame, update: bool, list_deletions: bool
) -> DataFrame:
    """Plan actions from the listings alone. With ``update``, mark equal-sized files 'compare'."""
    joined = source_df.join(
        target_df.toDF("rel_path", "was_dir", "old_size"), "rel_path", "full"
    )
    is_target_only = F.isnull("is_dir")
    action = (
        F.when(F.isnull("was_dir"), F.when(F.col("is_dir"), "mkdir").otherwise("copy"))
        .when(F.col("is_dir") != F.col("was_dir"), "conflict")
        .when(F.col("was_dir"), None)
        .when(is_target_only, "delete" if list_deletions else "keep")
        .when(F.lit(not update), "skip")
        .when(F.col("size_bytes") == F.col("old_size"), "compare")
        .otherwise("update")
    )
    size = F.when(action.isin("keep", "skip"), F.col("old_size")).otherwise(
        F.col("size_bytes")
    )
    plan = joined.select("rel_path", action.alias("action"), size.alias("size_bytes"))
    return plan.dropna(subset="action")


def _compare_contents(
    plan: DataFrame, source_tree: FileTree, target_tree: FileTree
) -> DataFrame:
    """Resolve each 'compare' action to 'skip' or 'update' by comparing size and MD5."""

    def resolve_action(rel_path: str, action: str, size: int | None) -> Iterator[tuple]:
        if action != "compare":
            yield rel_path, action, size, None
            return
        expected, actual = (
            measure(tree.blocks(rel_path)) for tree in (source_tree, target_tree)
        )
        yield rel_path, "skip" if expected == actual else "update", *actual

    return flat_map_rows(
        repartition_by_file_size(plan, "rel_path"), resolve_action, _ENTRY_SCHEMA
    )


def _execute_plan(
    plan: DataFrame, source_tree: FileTree, target_tree: FileTree
) -> DataFrame:
    """Create directories, copy files and return the plan's files with each copy's size and MD5."""

    def apply_action(rel_path: str, action: str, *_: object) -> Iterator[tuple]:
        if action == "mkdir":
            target_tree.make_folder(rel_path)
        else:
            yield rel_path, action, *target_tree.write(
                rel_path, source_tree.blocks(rel_path), check=True
            )

    needs_write = F.col("action").isin("mkdir", "copy", "update")
    pending = repartition_by_file_size(plan.filter(needs_write), "rel_path")
    return flat_map_rows(pending, apply_action, _ENTRY_SCHEMA).union(
        plan.filter(~needs_write)
    )
