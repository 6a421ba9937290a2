"""Copy file and directory attributes from a source tree to its mirror.

Mounted file systems support permission, user and group, while object stores have no attributes.
HDFS supports all five, but the client used by tasks cannot set any of them, so requesting them on
HDFS raises an error instead of being silently ignored.
"""

from __future__ import annotations

import os
import stat
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from batchyard.sources.trees import FileTree, flat_map_rows, repartition_by_file_size

ATTRIBUTES = ("permission", "user", "group", "replication", "block_size")
CHANGES_SCHEMA = "rel_path string, is_dir boolean, changed array<string>"
_POSIX_ATTRIBUTES = ("permission", "user", "group")
_UNSUPPORTED_SCHEMES = ("hdfs", "viewfs")


def get_preservable_attributes(
    requested: Sequence[str], source: FileTree, target: FileTree
) -> list[str]:
    """Return the requested attributes that both trees support, raising if they cannot be set."""
    if unknown := set(requested) - set(ATTRIBUTES):
        raise ValueError(
            f"unknown attributes {sorted(unknown)}; choose from {ATTRIBUTES}"
        )
    schemes = {tree.uri.partition(":")[0] for tree in (source, target)}
    if not schemes <= {"file", *_UNSUPPORTED_SCHEMES}:
        return []
    shared = [
        name for name in requested if name in _POSIX_ATTRIBUTES or "file" not in schemes
    ]
    if shared and schemes != {"file"}:
        raise OSError(f"cannot carry {shared} over from {source.uri} to {target.uri}")
    return shared


def read_attributes(tree: FileTree, rel_path: str) -> dict[str, int]:
    """Return the POSIX attributes of a path on a mounted file system."""
    status = os.stat(tree.locate(rel_path)[1])
    return dict(
        zip(
            _POSIX_ATTRIBUTES,
            (stat.S_IMODE(status.st_mode), status.st_uid, status.st_gid),
        )
    )


def copy_attributes(
    listing: DataFrame, names: Sequence[str], source: FileTree, target: FileTree
) -> DataFrame:
    """Copy the named attributes of each listed entry to ``target`` and report which ``changed``."""

    def sync_entry(rel_path: str, is_dir: bool, _: int) -> Iterator[tuple]:
        source_attrs = read_attributes(source, rel_path)
        target_attrs = read_attributes(target, rel_path)
        changes = {
            name: source_attrs[name]
            for name in names
            if source_attrs[name] != target_attrs[name]
        }
        path = target.locate(rel_path)[1]
        if changes.keys() & {"user", "group"}:
            os.chown(path, changes.get("user", -1), changes.get("group", -1))
        # Set permissions last because chown may clear permission bits.
        if changes and "permission" in names:
            os.chmod(path, source_attrs["permission"])
        if not changes.items() <= read_attributes(target, rel_path).items():
            raise OSError(f"could not set {list(changes)} of {rel_path}")
        yield rel_path, is_dir, list(changes)

    entries = listing.selectExpr("rel_path", "is_dir", "0L AS size_bytes")
    return flat_map_rows(
        repartition_by_file_size(entries, "rel_path"), sync_entry, CHANGES_SCHEMA
    )
