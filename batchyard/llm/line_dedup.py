"""Incremental, reversible deduplication of lines shared by many documents.

A ``LineIndex`` maintains three tables. ``references`` maps line keys to the documents that contain
them. ``counts`` stores, for each key that meets the duplicate threshold, its exact document count
and the document that retains the line. ``filters`` stores those keys in sharded cuckoo filters, so
the many non-duplicate lines are filtered out without a join. Deleting a document decrements the
counts of its keys and removes keys below the threshold from the filters, which restores lines that
were dropped because of that document.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.functions.columns import compute_once
from batchyard.llm.cuckoo import CuckooFilter, ShardedFilter
from batchyard.llm.tasks import row_key, iter_slices, to_utf8_bytes
from batchyard.operators.skew import TableSize, lookup_join, salt_hot_keys, skew_join
from batchyard.runtime.arrow import split_batches_by_key
from batchyard.runtime.session import get_shuffle_partitions
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.storage import unique_name
from batchyard.runtime.workspace import (
    materialize,
    new_scratch_path,
    write_and_reload_table,
)
from batchyard.sources.generations import GenerationStore

logger = logging.getLogger(__name__)

MIN_CHARS = 20
MIN_DOCUMENTS = 3
MAX_PIECES = 16
KEYS_PER_SHARD = 500_000

_WHITESPACE = " \t\n\v\f\r"
# A line key is stored as its 128-bit BLAKE2 digest. One half selects the shard, and the filters
# hash the other.
_KEY_COLUMNS = ["key_high", "key_low"]
_KEY_SCHEMA = "key_high bigint, key_low bigint"
_LINES_SCHEMA = f"row struct<id: bigint, text: bigint>, line_no int, {_KEY_SCHEMA}"
_TABLE_SCHEMAS = {
    "references": f"{_KEY_SCHEMA}, doc_id bigint, since string",
    "removals": "doc_id bigint, until string",
    "counts": f"{_KEY_SCHEMA}, n_documents bigint, keeper_id bigint",
    "filters": "shard bigint, filter binary",
}


class LineIndex:
    """Index of the duplicate lines in a changing set of documents, persisted in a directory.

    Texts are split on LF. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least ``min_chars`` code points is a duplicate if it occurs in at least
    ``min_documents`` documents. Rows that share a ``doc_id`` count as one document, and rows with a
    null ``doc_id`` are not indexed. Each change is committed atomically as a new generation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_chars: int = MIN_CHARS,
        min_documents: int = MIN_DOCUMENTS,
        shards: int | None = None,
    ):
        """Open or create an index. Raise ``ValueError`` if it was built with different settings.

        A new index starts with ``shards`` filters. It is resharded whenever the average number
        of keys per filter exceeds ``KEYS_PER_SHARD``.
        """
        self._spark = spark
        self._generations = GenerationStore(spark, path)
        latest = self._generations.latest()
        stored_settings = latest.notes["settings"] if latest else {}
        self._first_shards = shards or get_shuffle_partitions(spark)
        self._min_chars = min_chars
        self._min_documents = min_documents
        self._settings = dict(min_chars=min_chars, min_documents=min_documents)
        require_positive(**self._settings, shards=self._first_shards)
        if stored_settings and stored_settings != self._settings:
            raise ValueError(f"the index in {path} was built with {stored_settings}")

    def insert(self, docs: DataFrame) -> None:
        """Upsert documents by ``doc_id``. Reruns are idempotent."""
        self._update(docs, docs.select("doc_id"))

    def delete(self, docs: DataFrame) -> None:
        """Delete documents by ``doc_id``, undoing their insertion. Unknown ids are ignored."""
        self._update(
            create_local_df(self._spark, [], "doc_id bigint, text string"), docs
        )

    def counts(self) -> DataFrame:
        """Return each duplicate key with its ``n_documents`` and highest document id."""
        return self._read("counts", self._pieces()[-1:])

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove all lines with duplicate keys, except in each key's highest ``doc_id``.

        Adds ``n_lines``, ``n_dropped``, ``dropped_lines`` (zero-based line numbers) and
        ``kept_text`` (the remaining lines joined by LF). A null or empty text counts as one empty
        line and is left unchanged.
        """
        candidates = materialize(self._candidates(docs), "candidate-lines")
        duplicates = skew_join(candidates, self.counts(), _KEY_COLUMNS)
        dropped = duplicates.filter(~F.col("row.id").eqNullSafe(F.col("keeper_id")))
        dropped_by_row = dropped.groupBy("row").agg(
            F.sort_array(F.collect_set("line_no"))
        )

        row_col, dropped_col, lines_col = map(unique_name, ("row", "numbers", "lines"))
        joined = docs.join(
            dropped_by_row.toDF(row_col, dropped_col),
            row_key() == F.col(row_col),
            "left",
        )
        joined = joined.withColumn(
            lines_col, compute_once(F.split(to_utf8_bytes().cast("string"), "\n"))
        )
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
        )
        kept_text = F.array_join(
            F.transform(kept_indices, lambda i: F.col(lines_col)[i]), "\n"
        )
        output_columns = {
            "n_lines": F.size(lines_col).cast("bigint"),
            "n_dropped": F.zeroifnull(F.array_size(dropped_col)).cast("bigint"),
            "dropped_lines": F.coalesce(dropped_col, F.array()),
            "kept_text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
                kept_text
            ),
        }
        return joined.withColumns(output_columns).drop(row_col, dropped_col, lines_col)

    def _update(self, added: DataFrame, removed: DataFrame) -> None:
        """Publish a generation, recounting only the old and new keys of the changed documents."""
        pieces = self._pieces()
        with self._generations.publish() as generation:

            def write_table(table: str, rows: DataFrame) -> DataFrame:
                return write_and_reload_table(rows, f"{generation.path}/{table}")

            generation_name = F.lit(generation.name)
            lines = self._lines(added.filter(F.col("doc_id").isNotNull()))
            new_refs = lines.select(
                *_KEY_COLUMNS,
                F.col("row.id").alias("doc_id"),
                generation_name.alias("since"),
            )
            new_refs = write_table("references", new_refs)
            if pieces:
                removed_ids = (
                    removed.select(F.col("doc_id").cast("bigint")).dropna().distinct()
                )
                removed_ids = write_table(
                    "removals", removed_ids.withColumn("until", generation_name)
                ).select("doc_id")
                counts = self._recounted(
                    self._references(pieces), removed_ids, new_refs
                )
            else:
                counts = self._counted(new_refs)
            counts = write_table("counts", counts)
            shards = self._shards_for(counts.count())
            write_table("filters", self._updated_filters(counts, shards))
            generation.notes = self._notes([*pieces, generation.name], shards)
        if len(pieces) >= MAX_PIECES:
            self._compact()

    def _compact(self) -> None:
        pieces = self._pieces()
        with self._generations.publish() as generation:
            self._references(pieces).write.parquet(f"{generation.path}/references")
            for table in ("counts", "filters"):
                self._read(table, pieces[-1:]).write.parquet(
                    f"{generation.path}/{table}"
                )
            generation.notes = self._notes([generation.name], self._shards())

    def _notes(self, pieces: list[str], shards: int) -> dict:
        return {"settings": self._settings, "pieces": pieces, "shards": shards}

    def _references(self, pieces: list[str]) -> DataFrame:
        """Return the references that have not been deleted by a later generation."""
        removals = self._read("removals", pieces[1:])
        latest_removals = removals.groupBy("doc_id").agg(F.max("until").alias("until"))
        joined = lookup_join(
            self._read("references", pieces), latest_removals, ["doc_id"]
        )
        return joined.filter("until IS NULL OR since >= until").drop("until")

    def _counted(self, references: DataFrame) -> DataFrame:
        docs_by_key = (
            references.select(*_KEY_COLUMNS, "doc_id").distinct().groupBy(*_KEY_COLUMNS)
        )
        counts = docs_by_key.agg(
            F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper_id")
        )
        return counts.filter(F.col("n_documents") >= self._min_documents)

    def _recounted(
        self, earlier: DataFrame, removed_ids: DataFrame, fresh: DataFrame
    ) -> DataFrame:
        join_on_doc_id = partial(
            lookup_join, on=["doc_id"], side_size=TableSize.of(removed_ids)
        )
        removed_refs = join_on_doc_id(earlier, removed_ids, how="left_semi")
        active_refs = join_on_doc_id(earlier, removed_ids, how="left_anti").unionByName(
            fresh
        )
        affected_keys = materialize(
            removed_refs.unionByName(fresh).select(*_KEY_COLUMNS).distinct(),
            "touched-keys",
        )
        join_on_key = partial(
            lookup_join, on=_KEY_COLUMNS, side_size=TableSize.of(affected_keys)
        )
        updated_counts = self._counted(
            join_on_key(active_refs, affected_keys, how="left_semi")
        )
        return join_on_key(self.counts(), affected_keys, how="left_anti").unionByName(
            updated_counts
        )

    def _updated_filters(self, counts: DataFrame, shards: int) -> DataFrame:
        """Return the filters, updated incrementally or rebuilt if the shard count changed."""
        base_generations = self._pieces()[-1:] if shards == self._shards() else []
        old_keys = self._read("counts", base_generations).select(
            *_KEY_COLUMNS, F.lit(False).alias("is_current")
        )
        keys = old_keys.union(counts.select(*_KEY_COLUMNS, F.lit(True))).withColumn(
            "shard", _shard_id(shards)
        )
        filters = self._read("filters", base_generations).groupBy("shard")
        return (
            keys.groupBy("shard")
            .cogroup(filters)
            .applyInArrow(_update_shard_filter, _TABLE_SCHEMAS["filters"])
        )

    def _candidates(self, docs: DataFrame) -> DataFrame:
        """Return the lines that the cuckoo filters flag as possible duplicates.

        Filters that fit the broadcast limit are sent to every task. Otherwise the line keys are
        shuffled by shard, and a shard with a hot key is salted across several tasks.
        """
        filters = self._read("filters", self._pieces()[-1:])
        shards = self._shards()
        if TableSize.of(filters).fits_broadcast:
            filters_by_shard = dict(filters.collect())
            serialized_filters = [
                bytes(filters_by_shard.get(shard, b"")) for shard in range(shards)
            ]
            return self._lines(docs, ShardedFilter(serialized_filters))
        logger.info(
            "the filters are too large to copy; sending line keys to their shards"
        )
        lines = materialize(self._lines(docs), "line-keys").withColumn(
            "shard", _shard_id(shards)
        )
        lines, filters, partition_cols = salt_hot_keys(lines, filters, ["shard"])
        partitioned = lines.unionByName(filters, allowMissingColumns=True).repartition(
            *partition_cols
        )
        sorted_filter_first = partitioned.sortWithinPartitions(
            "shard", F.col("filter").isNull()
        )
        return sorted_filter_first.mapInArrow(_probe_shards, _LINES_SCHEMA)

    def _lines(
        self, docs: DataFrame, key_filter: ShardedFilter | None = None
    ) -> DataFrame:
        min_chars = self._min_chars
        shards = self._shards()

        def extract_line_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts, rows in iter_slices(batch.columns):
                    lines = _compute_line_keys(texts, rows, min_chars)
                    high, low = (lines[name].to_numpy() for name in _KEY_COLUMNS)
                    yield (
                        lines.filter(key_filter.may_contain(high % shards, low))
                        if key_filter
                        else lines
                    )

        texts = docs.select(to_utf8_bytes().alias("text"), row_key().alias("row"))
        return texts.mapInArrow(extract_line_keys, _LINES_SCHEMA)

    def _shards(self) -> int:
        latest = self._generations.latest()
        return latest.notes["shards"] if latest else self._first_shards

    def _shards_for(self, keys: int) -> int:
        """Return the current shard count if the keys fit, otherwise twice the required count."""
        current = self._shards()
        required = math.ceil(keys / KEYS_PER_SHARD)
        return current if required <= current else 2 * required

    def _pieces(self) -> list[str]:
        latest = self._generations.latest()
        return latest.notes["pieces"] if latest else []

    def _read(self, table: str, pieces: list[str]) -> DataFrame:
        if not pieces:
            return create_local_df(self._spark, [], _TABLE_SCHEMAS[table])
        paths = [
            f"{self._generations.path}/{generation_name}/{table}"
            for generation_name in pieces
        ]
        return self._spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)


def _shard_id(shards: int) -> Column:
    return F.pmod("key_high", F.lit(shards))


def _compute_line_keys(
    texts: pa.Array, rows: pa.Array, min_chars: int
) -> pa.RecordBatch:
    lines = pc.split_pattern(texts.cast(pa.large_binary()), b"\n")
    keys = pc.ascii_lower(
        pc.ascii_trim(lines.flatten().view(pa.large_string()), _WHITESPACE)
    )
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
    eligible_keys = (
        keys.view(pa.large_binary())
        .take(eligible_indices)
        .to_numpy(zero_copy_only=False)
    )
    digests = b"".join([blake2b(key, digest_size=16).digest() for key in eligible_keys])
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    line_no = (eligible_indices - lines.offsets.to_numpy()[row_indices]).astype(
        np.int32
    )
    return pa.record_batch(
        [rows.take(row_indices), line_no, high, low], ["row", "line_no", *_KEY_COLUMNS]
    )


def _update_shard_filter(shard: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply deletes and inserts to a shard's filter. On overflow, rebuild it from the counts."""
    old_keys, new_keys = set(), set()
    for *key, is_current in zip(
        *(keys[name].to_pylist() for name in (*_KEY_COLUMNS, "is_current"))
    ):
        (new_keys if is_current else old_keys).add(tuple(key))
    cuckoo_filter = CuckooFilter(*stored["filter"].to_pylist())
    for _, key_low in sorted(old_keys - new_keys):
        cuckoo_filter.remove(key_low)
    if not all(
        cuckoo_filter.add(key_low) for _, key_low in sorted(new_keys - old_keys)
    ):
        cuckoo_filter = CuckooFilter.holding(
            [key_low for _, key_low in sorted(new_keys)]
        )
    return pa.table({"shard": [shard[0].as_py()], "filter": [cuckoo_filter.to_bytes()]})


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probe each shard's filter with the lines that follow it. A missing filter matches nothing."""
    current_shard, key_filter = None, None
    for shard, batch in split_batches_by_key(batches, ["shard"]):
        if shard != current_shard:
            current_shard = shard
            key_filter = ShardedFilter([batch["filter"][0].as_py() or b""])
        lines = batch.filter(batch["filter"].is_null()).select(
            ["row", "line_no", *_KEY_COLUMNS]
        )
        yield lines.filter(key_filter.may_contain(0, lines["key_low"].to_numpy()))


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Deduplicate lines across a corpus using a temporary index.

    See ``LineIndex`` for the duplicate criteria and ``LineIndex.deduplicate`` for the output.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark, new_scratch_path(spark, "line-index"), min_chars, min_documents
    )
    index.insert(docs)
    return index.deduplicate(docs)
