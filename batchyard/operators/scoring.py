"""Item-based recommendations: rank each user's unseen items by similarity to their profile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.operators.cooccurrence import MatrixShape
from batchyard.operators.rows import top_k
from batchyard.operators.skew import skew_join
from batchyard.runtime.small_tables import create_local_df
from batchyard.runtime.workspace import materialize

# Up to this many items, the similarity matrix fits in 32 MB and is broadcast.
MAX_MATRIX_ITEMS = 2048
USERS_PER_BLOCK = 512
# Scores equal to six decimals are ranked by item ID, so floating-point error cannot reorder them.
SCORE_RESOLUTION = 1e6
RANKING_SCHEMA = "user_id bigint, rec_rank int, item_id bigint, score double"


def recommend_top_k(
    profiles: DataFrame,
    similarities: DataFrame,
    shape: MatrixShape,
    k: int,
    average: bool,
) -> DataFrame:
    """Return the top ``k`` candidates per user, excluding items already in their profile.

    ``profiles`` has columns ``user_id, item_id, weight``. ``similarities`` has ``item_id,
    candidate_id`` and a positive ``strength``, with each pair in both directions. A candidate's
    score is the sum of strength times weight over the user's items, divided by the sum of
    strengths if ``average`` is set.

    ``shape`` describes the underlying ratings matrix. A small catalogue is scored by multiplying
    with the broadcast similarity matrix, which shuffles the profiles once. A larger one is scored
    with joins. Both strategies give the same result.
    """
    require_positive(k=k)
    if shape.members <= MAX_MATRIX_ITEMS:
        return _recommend_with_matrix(
            profiles, similarities.toArrow(), shape, k, average
        )
    return _recommend_with_joins(
        profiles, materialize(similarities, "links"), k, average
    )


def _recommend_with_joins(
    profiles: DataFrame, similarities: DataFrame, k: int, average: bool
) -> DataFrame:
    weighted_sum = F.sum(F.col("strength") * F.col("weight"))
    candidates_df = (
        skew_join(profiles, similarities, ["item_id"])
        .groupBy("user_id", F.col("candidate_id").alias("item_id"))
        .agg(
            (weighted_sum / F.sum("strength") if average else weighted_sum).alias(
                "score"
            )
        )
        .join(profiles, ["user_id", "item_id"], "left_anti")
    )
    order = [F.floor(F.col("score") * SCORE_RESOLUTION + 0.5).desc(), "item_id"]
    top_k_df = top_k(candidates_df, ["user_id"], order, k, rank="rec_rank")
    return top_k_df.select("user_id", "rec_rank", "item_id", "score")


def _recommend_with_matrix(
    profiles: DataFrame,
    similarities: pa.Table,
    shape: MatrixShape,
    k: int,
    average: bool,
) -> DataFrame:
    spark = profiles.sparkSession
    if not similarities.num_rows:
        return create_local_df(spark, [], RANKING_SCHEMA)
    items, row_idx = np.unique(similarities["item_id"].to_numpy(), return_inverse=True)
    similarity_matrix = np.zeros((len(items), len(items)))
    similarity_matrix[row_idx, items.searchsorted(similarities["candidate_id"])] = (
        similarities["strength"].to_numpy()
    )
    model = spark.sparkContext.broadcast((items, similarity_matrix))

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), USERS_PER_BLOCK):
                yield _rank_block(
                    batch.slice(start, USERS_PER_BLOCK), *model.value, k, average
                )

    return (
        profiles.repartition(shape.tasks(spark), "user_id")
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("item_id", "weight")).alias("owned"))
        .mapInArrow(rank_batches, RANKING_SCHEMA)
    )


def _rank_block(
    users: pa.RecordBatch,
    items: np.ndarray,
    similarity_matrix: np.ndarray,
    k: int,
    average: bool,
) -> pa.RecordBatch:
    all_users = np.arange(len(users))
    user_idx = np.repeat(all_users, users["owned"].value_lengths().to_numpy())
    item_ids, weights = (
        field.to_numpy() for field in users["owned"].flatten().flatten()
    )
    in_model = np.isin(item_ids, items)
    user_idx = user_idx[in_model]
    item_idx = items.searchsorted(item_ids[in_model])
    weights = weights[in_model]
    unique_idx, col_idx = np.unique(item_idx, return_inverse=True)
    weight_matrix, seen_mask = np.zeros((2, len(users), len(unique_idx)))
    weight_matrix[user_idx, col_idx], seen_mask[user_idx, col_idx] = weights, 1

    scores = weight_matrix @ similarity_matrix[unique_idx]
    support = seen_mask @ similarity_matrix[unique_idx]
    support[user_idx, item_idx] = 0
    if average:
        np.divide(scores, support, out=scores, where=support > 0)
    ranking_scores = np.where(
        support > 0, np.floor(scores * SCORE_RESOLUTION + 0.5), -np.inf
    )

    top_k_idx = np.empty((len(users), k), np.intp)
    for rank in range(k):
        best_idx = ranking_scores.argmax(axis=1)
        top_k_idx[:, rank] = np.where(
            ranking_scores[all_users, best_idx] > -np.inf, best_idx, -1
        )
        ranking_scores[all_users, best_idx] = -np.inf
    rec_user_idx, rank = np.nonzero(top_k_idx >= 0)
    return pa.record_batch(
        {
            "user_id": users["user_id"].take(rec_user_idx),
            "rec_rank": (rank + 1).astype(np.int32),
            "item_id": items[top_k_idx[rec_user_idx, rank]],
            "score": scores[rec_user_idx, top_k_idx[rec_user_idx, rank]],
        }
    )
