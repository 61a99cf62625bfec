"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from candlemill.llm.frames import columns_to_numpy
from candlemill.session import checkpoint


class UnionFind:
    """A task-local union-find that lets a task emit one edge per row instead of one per pair."""

    def __init__(self, ids: np.ndarray) -> None:
        self.roots = ids.copy()

    def unite(self, row_indices: np.ndarray) -> None:
        """Merge the components of the given rows. ``roots`` holds the minimum id in each row's component."""
        roots = self.roots[row_indices]
        if roots.min() != roots.max():
            self.roots[np.isin(self.roots, roots)] = roots.min()


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 250_000
) -> DataFrame:
    """Compute connected components from a two-column edge list.

    Return ``id`` and ``component_id`` for every node except the root (minimum id) of each component.

    Each task contracts about ``edges_per_task`` edges into stars, then large-star and small-star steps (Kiveris et
    al., 2014) merge stars across tasks. This repeats until the graph is a star forest. Each step computes minima with
    partial aggregation and propagates them with an equi-join, so no task collects all neighbours of a high-degree
    node. Every iteration ends with a reliable checkpoint.
    """
    non_loop_edges = input_edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = checkpoint(
        non_loop_edges.selectExpr(
            "bigint(greatest(one, other)) AS high", "bigint(least(one, other)) AS low"
        )
    )
    n_tasks = 1 + edges.count() // edges_per_task
    while True:
        edges = checkpoint(
            edges.repartition(n_tasks)
            .mapInArrow(_contract_edges, "high long, low long")
            .distinct()
        )
        if _is_star_forest(edges):
            return edges.toDF("id", "component_id")
        edges = _small_star(_large_star(edges))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the minimum id in its local component."""
    edges = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *(columns_to_numpy(batch, "high", "low") for batch in batches),
        ]
    )
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"high": ids, "low": ids[roots]}).filter(ids != ids[roots])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = edges.join(
        _min_neighbours(edges).toDF("low", "least"), "low", "left"
    )
    return edges_with_min.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = edges.join(_min_neighbours(edges), "high")
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges_with_min.select(high.alias("high"), col("least").alias("low"))
