"""Near-duplicate detection for embeddings using a random projection forest.

Each tree node splits on its own random hyperplane, and vectors close to the hyperplane spill into both children.
Vectors in the same leaf are compared exactly, and the resulting links are merged into connected components.

The hyperplanes are derived from a seed, so the forest is never stored and any task can traverse it. Spark shuffles on
the upper levels only; each subtree's task traverses the rest. A pair is counted only in the first leaf it shares, so
counts can be summed across leaves without materialising pairs as rows. Skewed subtrees are split into tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from candlemill.llm.arrays import GOLDEN_GAMMA, Groups, mix64
from candlemill.llm.components import UnionFind, connected_components
from candlemill.llm.frames import with_computed_columns, columns_to_numpy, materialise
from candlemill.llm.vectors import (
    rowwise_cosine,
    get_count_and_dimension,
    is_valid_vector,
    to_list_array,
    to_scaled_matrix,
    l2_normalise,
)

LINK_RESULT_SCHEMA = "kind long, first_id long, n_links long, root long"

# Unit vectors are quantised at this scale. With integer normals, projections are then identical across tasks.
QUANTISATION_SCALE = 1 << 16
# Standard deviation of a normal vector's components, which are the odd integers from -255 to 255.
NORMAL_SD = math.sqrt((256**2 - 1) / 3)
# Number of bottom tree levels traversed within a single task.
LEVELS_IN_TASK = 4
MATMUL_BATCH_SIZE = 256
# Similarities this close to the threshold are recomputed pairwise instead of by matrix multiplication.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ForestSettings:
    """Forest parameters. Depth and tree count are derived from these and the number of vectors."""

    leaf_rows: int = 256
    spill: float = 0.1
    """Half-width of the overlap around a hyperplane, in standard deviations of a projection."""
    miss_rate: float = 1e-4
    """Probability that a pair exactly at the threshold shares no leaf. It is much lower for more similar pairs."""
    tile_rows: int = 16384
    """Subtrees with more vectors than this are split into chunks. Does not affect the result."""
    seed: int = 0


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Link vectors found to have cosine similarity >= ``threshold``, and keep one per connected component.

    For each input row (``vec_id``, ``embedding``), returns ``vec_id``, ``n_links`` (number of directly linked rows),
    ``component_id`` (the smallest id in the component) and ``kept``. Other columns are ignored.

    Vectors that are null or zero, or contain null or non-finite values, have no links. Rows with a null id have no
    links or component and are kept. Identical vectors always link, including duplicate rows, and rows with the same
    id share a component. Shorter vectors are zero-padded. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be in (0, 1], not {threshold}")
    valid_embedding = when(is_valid_vector(), col("embedding"))
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), valid_embedding.alias("embedding")
    )
    grouped_df = (
        vectors_df.dropna()
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("n_copies"))
    )
    distinct_df = materialise(
        grouped_df.withColumn("kind", monotonically_increasing_id())
    )
    trees = ProjectionTrees.grown(
        *get_count_and_dimension(distinct_df), threshold, settings
    )

    tiles = _assign_tiles(distinct_df, trees, settings.tile_rows).groupBy(
        "subtree", "low", "high"
    )
    links_df = materialise(
        tiles.applyInArrow(lambda tile: trees.compare(tile), LINK_RESULT_SCHEMA)
    )
    link_counts_df = links_df.groupBy("kind").agg(F.sum("n_links").alias("n_links"))
    total_links = coalesce("n_links", lit(0)) + coalesce("n_copies", lit(1)) - 1
    joined_df = vectors_df.join(
        distinct_df.join(link_counts_df, "kind", "left"), "embedding", "left"
    )
    row_links_df = materialise(
        joined_df.select("vec_id", "first_id", total_links.alias("n_links"))
    )

    components_df = connected_components(
        links_df.select("first_id", "root").union(
            row_links_df.select("vec_id", "first_id")
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return row_links_df.join(
        components_df.withColumnRenamed("id", "vec_id"), "vec_id", "left"
    ).select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class ProjectionTrees:
    """A projection forest. Roots are nodes ``n_trees`` to ``2 * n_trees - 1``; node n has children 2n and 2n + 1."""

    n_trees: int
    depth: int
    width: int
    threshold: float
    spill: float
    seed: int

    @classmethod
    def grown(
        cls, n_vectors: int, dimension: int, threshold: float, settings: ForestSettings
    ) -> ProjectionTrees:
        """Build a forest with enough depth for the target leaf size and enough trees for the target miss rate."""
        depth = math.ceil(math.log2(max(n_vectors / settings.leaf_rows, 1)))
        # A hyperplane separates a pair if the gap between its two projections spans the whole overlap.
        normal = NormalDist()
        distance = max(math.sqrt(2 - 2 * threshold), ROUNDING_TOLERANCE)
        overlap = 2 * settings.spill / distance
        expected_excess = distance * (
            normal.pdf(overlap) - overlap * normal.cdf(-overlap)
        )
        tree_miss_rate = (
            1
            - (1 - 2 * normal.pdf(0) * expected_excess / math.sqrt((1 + threshold) / 2))
            ** depth
        )
        n_trees = (
            math.ceil(math.log(settings.miss_rate, tree_miss_rate))
            if tree_miss_rate > 0
            else 1
        )
        return cls(n_trees, depth, dimension, threshold, settings.spill, settings.seed)

    def descend(
        self, unit_vectors: np.ndarray, nodes: np.ndarray, levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each vector down from each start node and return the rows and nodes reached, sorted by row."""
        quantised = np.rint(unit_vectors * QUANTISATION_SCALE)
        margin = self.spill * QUANTISATION_SCALE * NORMAL_SD
        rows = np.repeat(np.arange(len(unit_vectors)), len(nodes))
        nodes = np.tile(nodes, len(unit_vectors))
        lane_seeds = mix64(np.arange(-(-self.width // 8)) + (self.seed << 32))
        for _ in range(levels):
            unique_nodes, inverse = np.unique(nodes, return_inverse=True)
            normals = (
                2.0
                * mix64(
                    unique_nodes.view(np.uint64)[:, None] * GOLDEN_GAMMA + lane_seeds
                ).view(np.int8)[:, : self.width]
                + 1
            )
            projections = np.einsum("ij,ij->i", quantised[rows], normals[inverse])
            parents, sides = np.nonzero(
                np.column_stack([projections <= margin, projections >= -margin])
            )
            rows = rows[parents]
            nodes = 2 * nodes[parents] + sides
        return rows, nodes

    def subtrees(self, column: pa.Array) -> list[pa.Array]:
        """Return the subtree roots each vector reaches after traversing the upper levels."""
        unit_vectors = l2_normalise(to_scaled_matrix(column, self.width))
        levels = max(self.depth - LEVELS_IN_TASK, 0)
        rows, nodes = np.hstack(
            [
                self.descend(unit_vectors, root, levels)
                for root in self._roots()[:, None]
            ]
        )
        return [
            to_list_array(nodes[np.argsort(rows, kind="stable")], np.bincount(rows))
        ]

    def compare(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's vectors within each leaf and return each linked vector's new link count and local root."""
        ids, weights, chunks = columns_to_numpy(tile, "first_id", "n_copies", "chunk")
        subtree, low, high = (
            tile[name][0].as_py() for name in ("subtree", "low", "high")
        )
        vectors = to_scaled_matrix(tile["embedding"], self.width)
        n_links = np.zeros(len(ids), np.int64)
        union_find = UnionFind(ids)
        rows, nodes = self.descend(
            l2_normalise(vectors), np.array([subtree]), min(self.depth, LEVELS_IN_TASK)
        )
        leaves = Groups(nodes)
        for leaf, indices in zip(leaves.keys, leaves.members()):
            members = rows[indices]
            all_left = members[chunks[members] == low]
            right = members[chunks[members] == high]
            for left in np.split(
                all_left, range(MATMUL_BATCH_SIZE, len(all_left), MATMUL_BATCH_SIZE)
            ):
                links = self._close(vectors[left], vectors[right]) & (
                    (left[:, None] < right) | (low != high)
                )
                if links.any():
                    left_matches = left[links.any(axis=1)]
                    right_matches = right[links.any(axis=0)]
                    links = links[links.any(axis=1)][:, links.any(axis=0)]
                    links &= ~self._met_before(
                        vectors[left_matches], vectors[right_matches], leaf
                    )
                    n_links[left_matches] += links @ weights[right_matches]
                    n_links[right_matches] += weights[left_matches] @ links
                    for i in np.flatnonzero(links.any(axis=1)):
                        union_find.unite(
                            np.append(right_matches[links[i]], left_matches[i])
                        )
        result = pa.table(
            {
                "kind": tile["kind"],
                "first_id": ids,
                "n_links": n_links,
                "root": union_find.roots,
            }
        )
        return result.filter(n_links > 0)

    def _roots(self) -> np.ndarray:
        return np.arange(self.n_trees, 2 * self.n_trees)

    def _close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        similarities = l2_normalise(left) @ l2_normalise(right).T
        for row in np.flatnonzero(
            (np.abs(similarities - self.threshold) < ROUNDING_TOLERANCE).any(axis=1)
        ):
            similarities[row] = rowwise_cosine(left[[row]], right)
        return similarities >= self.threshold

    def _met_before(self, left: np.ndarray, right: np.ndarray, leaf: int) -> np.ndarray:
        """Return a mask of pairs that share a lower-numbered leaf, in this tree or an earlier one."""
        roots = self._roots()[self._roots() <= leaf >> self.depth]
        rows, nodes = self.descend(
            l2_normalise(np.vstack([left, right])), roots, self.depth
        )
        earlier_leaves = np.unique(nodes[(nodes < leaf) & (rows < len(left))])
        is_earlier = np.isin(nodes, earlier_leaves)
        membership = np.zeros((len(left) + len(right), len(earlier_leaves)), np.float32)
        membership[
            rows[is_earlier], np.searchsorted(earlier_leaves, nodes[is_earlier])
        ] = 1
        return membership[: len(left)] @ membership[len(left) :].T > 0


def _assign_tiles(
    distinct_df: DataFrame, trees: ProjectionTrees, tile_rows: int
) -> DataFrame:
    """Replicate each vector per subtree it reaches and, within that subtree, per chunk pair containing its chunk."""
    assigned_df = with_computed_columns(
        distinct_df, "embedding", trees.subtrees, "subtree array<long>"
    )
    assigned_df = assigned_df.withColumn("subtree", explode("subtree"))
    chunk_counts_df = assigned_df.groupBy("subtree").agg(
        ceil(count("*") / tile_rows).alias("n_chunks")
    )
    joined_df = assigned_df.join(
        materialise(chunk_counts_df.filter("n_chunks > 1")), "subtree", "left"
    ).fillna(1, "n_chunks")
    chunk_pairs_df = joined_df.withColumn(
        "chunk", pmod(xxhash64("kind"), col("n_chunks"))
    ).withColumn("other", explode(sequence(lit(0), col("n_chunks") - 1)))
    return chunk_pairs_df.withColumns(
        {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
    )
