"""Versioned outputs that support overwrite and append without deleting existing data.

Each write goes to a new numbered subdirectory (a generation) and becomes visible once its commit
marker exists. Readers use the latest commit. An interrupted write is therefore never visible, the
previous version stays readable throughout, and a rerun uses the next generation number.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from batchyard.errors import verify
from batchyard.runtime import storage
from batchyard.runtime.small_tables import create_local_df

logger = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
_GENERATION_PATTERN = re.compile(r"generation-(\d{10})")


@dataclass
class Generation:
    """A generation directory and its commit metadata (``notes``)."""

    name: str
    path: str
    notes: dict = field(default_factory=dict)


def _next_generation_name(name: str | None) -> str:
    number = int(_GENERATION_PATTERN.fullmatch(name)[1]) + 1 if name else 0
    return f"generation-{number:010d}"


class GenerationStore:
    """Manages the generations under a base directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own_commit: Generation | None = None

    def names(self) -> list[str]:
        """List generation names from oldest to newest, including uncommitted ones."""
        names = storage.list_names(self.spark, self.path, "generation-*")
        return list(filter(_GENERATION_PATTERN.fullmatch, names))

    def latest(self) -> Generation | None:
        """Return the latest committed generation, or None if there is none."""
        if self._own_commit_is_newest():
            return self._own_commit
        for name in reversed(self.names()):
            directory = f"{self.path}/{name}"
            if storage.exists(self.spark, f"{directory}/{COMMIT_MARKER}"):
                metadata = json.loads(
                    storage.read_text_file(self.spark, f"{directory}/{COMMIT_MARKER}")
                )
                return Generation(name, directory, metadata)
        return None

    def begin(self) -> Generation:
        """Return the next generation for the caller to write to."""
        existing_names = (
            [self._own_commit.name] if self._own_commit_is_newest() else self.names()
        )
        name = _next_generation_name(max(existing_names, default=None))
        return Generation(name, f"{self.path}/{name}")

    def commit(self, generation: Generation) -> None:
        """Atomically write the commit marker, making the generation visible to readers."""
        metadata_json = json.dumps(generation.notes)
        storage.write_text_atomic(
            self.spark, f"{generation.path}/{COMMIT_MARKER}", metadata_json
        )
        self._own_commit = Generation(
            generation.name, generation.path, json.loads(metadata_json)
        )
        logger.info("committed %s", generation.path)

    @contextmanager
    def publish(self) -> Iterator[Generation]:
        """Yield a new generation and commit it with its metadata if the block succeeds."""
        generation = self.begin()
        yield generation
        self.commit(generation)

    def reuse_or_write(self, inputs: dict, write_fn: Callable[[str], object]) -> str:
        """Reuse the latest output if it is complete and matches ``inputs``, or write a new one.

        ``inputs`` describes the output's dependencies as plain JSON values. ``write_fn`` is called
        with the destination path. Returns the path of the reused or new output.
        """
        latest = self.latest()
        if (
            latest
            and latest.notes == inputs
            and storage.is_complete(self.spark, latest.path)
        ):
            logger.info("keeping the finished %s", latest.path)
            return latest.path
        with self.publish() as generation:
            logger.info("writing %s", generation.path)
            write_fn(generation.path)
            verify(
                storage.is_complete(self.spark, generation.path),
                f"{generation.path} is incomplete",
            )
            generation.notes = inputs
        return generation.path

    def _own_commit_is_newest(self) -> bool:
        """Check whether this instance's last commit is still the latest generation.

        This lets a long-running writer avoid listing every generation.
        """
        cached = self._own_commit
        return bool(cached) and not storage.exists(
            self.spark, f"{self.path}/{_next_generation_name(cached.name)}"
        )


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed generation's path, or ``path`` if it has no generations."""
    store = GenerationStore(spark, path)
    if not store.names():
        return path
    latest = store.latest()
    if latest is None:
        raise FileNotFoundError(f"no finished generation in {path}")
    return latest.path


class IncrementalTable:
    """A Parquet table with incremental, exactly-once batch writes.

    Each batch is written as a new segment, without rewriting existing data. ``merge_fn`` combines
    rows with the same key, turning appends into upserts. It runs on read and during compaction, so
    it must accept its own output. Without it, the table is append-only.

    Compaction is tiered: sixteen segments in one tier become one segment in the next, so a row is
    rewritten once each time the batch count grows sixteenfold. If ``cluster_by`` is set, every file
    is sorted by that column so that filters on it can skip most Parquet pages.
    """

    MAX_FRESH_PIECES = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: str | None = None,
    ):
        self._spark = spark
        self._generations = GenerationStore(spark, path)
        self._schema = schema
        self._merge = merge_fn
        self._cluster_by = cluster_by

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        state = self._state()
        rows = self._pieces(state["compacted"] + state["fresh"])
        is_merged = not state["fresh"] and len(state["compacted"]) <= 1
        return self._merge(rows) if self._merge and not is_merged else rows

    def stage(self, rows: DataFrame, batch_id: int | None = None) -> Generation | None:
        """Write a batch without committing it, or return None if it was already applied."""
        state = self._state()
        if self._is_replay(state, batch_id):
            return None
        segment = self._generations.begin()
        self._write(rows, segment)
        segment.notes = {
            **state,
            "fresh": [*state["fresh"], segment.name],
            "batch_id": batch_id,
        }
        return segment

    def commit(self, segment: Generation | None) -> None:
        """Commit a segment written by ``stage``, compacting the table if needed."""
        if segment is None:
            return
        self._generations.commit(segment)
        if len(segment.notes["fresh"]) >= self.MAX_FRESH_PIECES:
            self.compact()

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless ``batch_id`` was already applied. Batch IDs must increase."""
        self.commit(self.stage(rows, batch_id))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows`` unless ``batch_id`` was already applied."""
        if self._is_replay(self._state(), batch_id):
            return
        with self._generations.publish() as segment:
            self._write(rows, segment)
            segment.notes = dict(
                compacted=[segment.name], tiers=[1], fresh=[], batch_id=batch_id
            )

    def compact(self) -> None:
        """Compact recent segments into a few large files without changing the table's contents."""
        state = self._state()
        if not state["fresh"]:
            return
        retained = state["compacted"]
        tiers = state["tiers"]
        to_compact = state["fresh"]
        tier = 1
        num_peers = self.MAX_FRESH_PIECES - 1
        while tiers[-num_peers:] == [tier] * num_peers:
            retained, tiers, to_compact = (
                retained[:-num_peers],
                tiers[:-num_peers],
                retained[-num_peers:] + to_compact,
            )
            tier += 1
        rows = self._pieces(to_compact)
        rows = self._merge(rows) if self._merge else rows.hint("rebalance")
        with self._generations.publish() as segment:
            self._write(rows, segment)
            compacted_state = {
                "compacted": [*retained, segment.name],
                "tiers": [*tiers, tier],
            }
            segment.notes = {**state, **compacted_state, "fresh": []}

    def superseded(self) -> list[str]:
        """List directories the table no longer references, for the caller to archive or delete."""
        state = self._state()
        live_names = state["compacted"] + state["fresh"]
        older_names = [
            name
            for name in self._generations.names()
            if name < max(live_names, default="")
        ]
        return [
            f"{self._generations.path}/{name}"
            for name in older_names
            if name not in live_names
        ]

    def _state(self) -> dict:
        latest = self._generations.latest()
        return (
            latest.notes
            if latest
            else dict(compacted=[], tiers=[], fresh=[], batch_id=None)
        )

    @staticmethod
    def _is_replay(state: dict, batch_id: int | None) -> bool:
        return (
            None not in (batch_id, state["batch_id"]) and batch_id <= state["batch_id"]
        )

    def _pieces(self, names: list[str]) -> DataFrame:
        if not names:
            return create_local_df(self._spark, [], self._schema)
        paths = [f"{self._generations.path}/{name}" for name in names]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, rows: DataFrame, segment: Generation) -> None:
        rows = rows.sortWithinPartitions(self._cluster_by) if self._cluster_by else rows
        rows.write.parquet(segment.path, compression="zstd")
