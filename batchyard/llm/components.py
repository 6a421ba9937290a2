"""Connected components by randomised contraction.

Each iteration replaces every node with the minimum-hash node among itself and its neighbours. For
any graph, this removes a constant fraction of the nodes in expectation (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020), and a component contracted to a single
node drops out. Small components, the common case, are resolved in one or two iterations.
"""

from __future__ import annotations

import logging
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.runtime.workspace import materialize

logger = logging.getLogger(__name__)

EDGES_PER_TASK = 1_000_000


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets joined by each edge in place. ``roots`` maps elements to their set's minimum."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list ``(one, other)``.

    Node ids are 64-bit integers, and a component is identified by one of its nodes. The graph is
    contracted until at most ``edges_per_task`` edges remain, which a single task resolves. All join
    inputs are materialized, so adaptive query execution splits a high-degree node's edges across
    several tasks.
    """
    links = materialize(_deduplicate_edges(links), "links")
    contractions = []
    for iteration in count():
        leaders = materialize(_elect_leaders(links, iteration), "leaders")
        contractions.append(leaders)
        for endpoint in ("one", "other"):
            links = links.join(leaders.toDF(endpoint, "leader"), endpoint).withColumn(
                endpoint, F.col("leader")
            )
            links = links.drop("leader")
        links = materialize(_deduplicate_edges(links), "links")
        num_edges = links.count()
        logger.info("%d links are left after %d contractions", num_edges, iteration + 1)
        if num_edges <= edges_per_task:
            break

    components = links.groupBy().applyInArrow(
        _compute_local_components, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        leader_components = materialize(components, "components").toDF(
            "leader", "component"
        )
        component = F.coalesce("component", "leader").alias("component")
        components = leaders.join(leader_components, "leader", "left").select(
            "node", component
        )
    return components


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    return links.filter(F.col("one") != F.col("other")).select(*endpoints).distinct()


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    src_has_min_hash = F.xxhash64(F.lit(seed), "one") <= F.xxhash64(
        F.lit(seed), "other"
    )
    candidates = links.select(
        F.explode(F.array("one", "other")).alias("node"),
        F.when(src_has_min_hash, F.col("one")).otherwise(F.col("other")).alias("offer"),
    )
    leader = F.min_by("offer", F.xxhash64(F.lit(seed), "offer"))
    return candidates.groupBy("node").agg(leader.alias("leader"))


def _compute_local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["one"].to_numpy(), links["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *node_indices.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})
