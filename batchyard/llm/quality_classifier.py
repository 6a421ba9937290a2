"""Document quality classifier based on multiple-instance learning over passages.

Labels apply to whole documents rather than passages, so each document is modelled as a bag of
passages and gated attention learns their weights. Executors encode the passages and score the
corpus; only the features of a bounded sample are collected to the driver for training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.llm.arrays import lengths_to_offsets
from batchyard.llm.attention import GatedAttention, train
from batchyard.llm.passages import NUM_FEATURES, PASSAGE_BYTES, encode_passages
from batchyard.llm.tasks import annotate, row_key, to_utf8_bytes
from batchyard.runtime.small_tables import collect_bounded, create_local_df
from batchyard.runtime.workspace import materialize

SAMPLE_DOCUMENTS = 10_000
SAMPLE_PASSAGES = 100_000
TRAINING_STEPS = 1_000


def _extract_packed_features(texts: pa.Array) -> list[list[bytes]]:
    text_ids, features = map(np.concatenate, zip(*encode_passages(texts.to_pylist())))
    bags = np.split(
        features.astype(np.float16), lengths_to_offsets(np.bincount(text_ids))[1:-1]
    )
    return [[bag.tobytes() for bag in bags]]


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> DataFrame:
    """Sample whole labelled documents in hash order, up to the document and passage limits."""
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    num_passages = F.greatest(
        F.ceil(F.length(to_utf8_bytes()) / PASSAGE_BYTES), F.lit(1)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.select(
        row_key().alias("row"), num_passages.alias("size"), "label", "text"
    )
    texts = materialize(
        texts.filter(F.col("size") <= max_passages).distinct(), "labelled-sample"
    )
    running_total = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("row"), "row")
    )
    selected_keys = texts.select("row", running_total.alias("place")).filter(
        F.col("place") <= max_passages
    )
    return texts.join(F.broadcast(selected_keys), "row")


@dataclass(frozen=True)
class QualityClassifier:
    """Quality classifier backed by a trained network with a few thousand weights."""

    network: GatedAttention

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_passages: int = SAMPLE_PASSAGES,
        steps: int = TRAINING_STEPS,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the binary ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

        Training uses a hash-based sample of all labels: at most ``sample_documents`` whole
        documents and ``sample_passages`` passages in total. Labels that are null, are not 0 or 1,
        or have no matching document are ignored; conflicting labels for a document are averaged.
        If there are no labels, every score is 0.5.
        """
        require_positive(
            sample_documents=sample_documents, sample_passages=sample_passages
        )
        value = F.col(label).cast("double")
        valid_labels = (
            labels.filter(value.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg(value).alias("label"))
        )
        valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sample = _sample_labelled_documents(
            docs, valid_labels, sample_documents, sample_passages
        )
        encoded = annotate(
            sample, [to_utf8_bytes()], "features binary", _extract_packed_features
        )
        rows = sorted(encoded.select("place", "size", "label", "features").collect())
        instances = np.frombuffer(b"".join(row.features for row in rows), np.float16)
        bag_sizes = np.array([row.size for row in rows], np.int64)
        targets = np.array([row.label for row in rows], np.float32)
        return cls(
            train(instances.reshape(-1, NUM_FEATURES), bag_sizes, targets, steps, seed)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> QualityClassifier:
        """Load a classifier from ``to_table`` output, validating the layer names and shapes."""
        expected = GatedAttention.untrained(
            NUM_FEATURES, np.random.default_rng(0)
        )._asdict()
        rows = collect_bounded(
            table.select("layer", "shape", "weights"), len(expected), "layers"
        )
        layers = {
            row.layer: np.array(row.weights, np.float32).reshape(row.shape)
            for row in rows
        }
        for name, weights in expected.items():
            if name not in layers or layers[name].shape != weights.shape:
                raise ValueError(
                    f"the model needs a layer {name!r} of shape {weights.shape}"
                )
        return cls(GatedAttention(**layers))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per ``layer``, with its ``shape`` and ``weights``."""
        layers = self.network._asdict().items()
        rows = [
            (name, list(weights.shape), weights.ravel().tolist())
            for name, weights in layers
        ]
        return create_local_df(
            spark, rows, "layer string, shape array<int>, weights array<float>"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full text, adding the ``score``, ``attention`` and ``predicted`` columns.

        ``score`` is the probability of label 1, and ``predicted`` is 1 when it is at least 0.5.
        ``attention`` holds one weight per passage, where passages are equal-length chunks of at
        most 512 bytes. A null or empty text is scored as one empty passage.
        """
        network = self.network

        def score_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
            encoded = [
                (text_ids, network.encode(features))
                for text_ids, features in encode_passages(texts.to_pylist())
            ]
            text_ids, hidden = map(np.concatenate, zip(*encoded))
            bag_sizes = np.bincount(text_ids)
            hidden = hidden.astype(np.float64)
            weights = network.attend(hidden, bag_sizes)
            probability, _ = network.classify(hidden, weights, bag_sizes)
            attention = pa.ListArray.from_arrays(
                lengths_to_offsets(bag_sizes), weights.astype(np.float32)
            )
            return probability, attention

        scored = annotate(
            docs, [to_utf8_bytes()], "score double, attention array<float>", score_batch
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality"
) -> DataFrame:
    """Fit a classifier on the labelled documents and use it to score every document."""
    return QualityClassifier.fit(docs, labels, label).score(docs)
