"""Approximate nearest neighbour search using cross-polytope LSH (Andoni et al., 2015).

Three rounds of random sign flips and fast Hadamard transforms apply a pseudo-random rotation to a vector, and its
hash is the nearest signed axis. Several hashes are concatenated into a bucket id, giving each vector one bucket per
table. A query probes the buckets with the nearest axes, and the candidates are ranked by exact cosine similarity.

The bucket count scales with the number of vectors. The probe count is tuned on every call: a bounded sample of the
queries is searched by brute force, and the search uses as many probes as that sample needs to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from candlemill.llm.arrays import Groups, concat_ranges, find_run_offsets
from candlemill.llm.frames import (
    with_computed_columns,
    columns_to_numpy,
    get_configured_session,
    materialise,
)
from candlemill.llm.vectors import (
    rowwise_cosine,
    get_count_and_dimension,
    is_valid_vector,
    to_list_array,
    to_scaled_matrix,
    l2_normalise,
)

MATCH_SCHEMA = "query_id long, vec_id long, score double"
QUERY_BATCH_SIZE = 128
# Candidates whose dot product is within this tolerance of the k-th best are still reranked.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """Index size and target recall for the search."""

    n_tables: int = 10
    bucket_rows: int = 128
    recall: float = 0.97
    tuning_queries: int = 256
    """Maximum number of queries collected to the driver and searched by brute force for tuning."""
    task_rows: int = 16384
    """Vectors or probes per task. Larger buckets are split into tiles. Does not affect the result."""
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must have ``vec_id`` and ``embedding``; other columns are ignored. The score is the cosine similarity
    in double precision, and ties go to the smaller id. A query never matches its own id, and gets fewer than ``k``
    rows only if there are fewer than ``k`` other vectors.

    Rows with a null id are dropped, as are vectors that are null, zero or contain null or non-finite components.
    Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. If either input is
    empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    (n_vectors, vector_dim), (n_queries, query_dim) = get_count_and_dimension(
        vectors
    ), get_count_and_dimension(queries)
    bits = round(math.log2(max(n_vectors / settings.bucket_rows, 1)))
    lsh = CrossPolytopeLSH(
        max(vector_dim, query_dim), settings.n_tables, bits, settings.seed
    )
    n_probes = _tune_probe_count(lsh, vectors, queries, k, settings)
    results = []
    while True:
        n_shards = (
            1
            + (n_vectors + n_queries * n_probes)
            * settings.n_tables
            // settings.task_rows
        )
        matches = materialise(
            _rank_matches(
                _probe_buckets(
                    lsh, vectors, queries, n_probes, n_shards, k, settings.task_rows
                ),
                k,
            )
        )
        completed_ids = matches.filter(col("rank") == k).select("query_id")
        queries = materialise(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if n_probes == 1 << bits or not (n_queries := queries.count()):
            return reduce(DataFrame.union, results, matches)
        # The remaining queries are in sparse regions and need more probes to find k candidates.
        results.append(matches.join(completed_ids, "query_id", "left_semi"))
        n_probes = min(8 * n_probes, 1 << bits)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH tables with ``2 ** bits`` buckets each. Rotations are derived from the seed rather than stored."""

    width: int
    n_tables: int
    bits: int
    seed: int

    def buckets(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the nearest bucket ids, indexed by vector, table and rank. Rank 0 is the vector's own bucket."""
        padded = np.zeros((len(vectors), 1 << (self.width - 1).bit_length()))
        padded[:, : self.width] = l2_normalise(vectors)
        return np.stack(
            [
                self._nearest_in(table_id, padded, n_probes)
                for table_id in range(self.n_tables)
            ],
            axis=1,
        )

    def _nearest_in(
        self, table_id: int, unit_vectors: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Return the nearest buckets in one table.

        Concatenates polytope hashes until all bits are filled, keeping the lowest-cost combinations. The last
        polytope may use fewer axes.
        """
        (n_vectors, dim), rng = unit_vectors.shape, np.random.default_rng(
            [self.seed, table_id]
        )
        buckets = np.full((n_vectors, 1), table_id)
        costs = np.zeros((n_vectors, 1))
        bits_left = self.bits
        while bits_left:
            rotated = unit_vectors
            bits = min(bits_left, dim.bit_length())
            for signs in rng.choice([-1.0, 1.0], (3, dim)):
                rotated = hadamard_transform(rotated * signs)
            projections = np.hstack(
                [rotated[:, : 1 << bits - 1], -rotated[:, : 1 << bits - 1]]
            )
            axes = _argmin_k(-projections, n_probes)
            costs = (
                costs[:, :, None] - np.take_along_axis(projections, axes, 1)[:, None, :]
            ).reshape(n_vectors, -1)
            buckets = (buckets[:, :, None] << bits | axes[:, None, :]).reshape(
                n_vectors, -1
            )
            best = _argmin_k(costs, n_probes)
            buckets = np.take_along_axis(buckets, best, 1)
            costs = np.take_along_axis(costs, best, 1)
            bits_left -= bits
        return buckets


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row. The row length must be a power of two."""
    columns, stride = rows.T.copy(), 1
    while stride < len(columns):
        pairs = columns.reshape(-1, 2, stride * len(rows))
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return columns.T / math.sqrt(len(columns))


def _argmin_k(values: np.ndarray, k: int) -> np.ndarray:
    return (
        values.argmin(axis=1)[:, None]
        if k == 1
        else np.argsort(values, axis=1, kind="stable")[:, :k]
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    get_configured_session(df)
    by_id = df.filter(is_valid_vector()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return materialise(by_id.agg(F.max("embedding").alias("embedding")))


def _tune_probe_count(
    lsh: CrossPolytopeLSH,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the fewest probes per table that reach the target recall for a query sample against all vectors."""
    sample = (
        queries.orderBy(xxhash64("vec_id", lit(settings.seed)))
        .limit(settings.tuning_queries)
        .toArrow()
    )
    query_batch = _VectorBatch.of(sample.sort_by("vec_id"), lsh.width)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _merge_top_k(
                list(
                    _score_candidates(query_batch, _VectorBatch.of(batch, lsh.width), k)
                ),
                k,
            ).to_batches()

    # Safe to broadcast and collect: at most k rows per sampled query.
    ground_truth = vectors.join(
        broadcast(
            _rank_matches(vectors.mapInArrow(search_brute_force, MATCH_SCHEMA), k)
        ),
        "vec_id",
    ).toArrow()
    if not len(ground_truth):
        return 1
    neighbour_buckets = lsh.buckets(
        to_scaled_matrix(ground_truth["embedding"], lsh.width), 1
    )
    query_indices = np.searchsorted(query_batch.ids, ground_truth["query_id"])
    n_probes = 1
    while True:
        hits = (
            lsh.buckets(query_batch.vectors, n_probes)[query_indices]
            == neighbour_buckets
        ).any(axis=1)
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= min(settings.recall, 1):
            return 1 + int(np.argmax(recalls >= min(settings.recall, 1)))
        n_probes *= 2


def _probe_buckets(
    lsh: CrossPolytopeLSH,
    vectors: DataFrame,
    queries: DataFrame,
    n_probes: int,
    n_shards: int,
    k: int,
    task_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches from every shard of buckets it probes, as ``MATCH_SCHEMA`` rows."""

    def assign_buckets(df: DataFrame, buckets_per_table: int) -> DataFrame:
        def compute_buckets(embeddings):
            buckets = lsh.buckets(
                to_scaled_matrix(embeddings, lsh.width), buckets_per_table
            )
            return [
                to_list_array(
                    buckets.ravel(), np.full(len(embeddings), buckets[0].size)
                )
            ]

        return with_computed_columns(
            df, "embedding", compute_buckets, "bucket array<long>"
        ).withColumn("bucket", explode("bucket"))

    def find_skewed_buckets(df: DataFrame) -> DataFrame:
        return materialise(
            df.groupBy("bucket")
            .agg(ceil(count("*") / task_rows).alias("n"))
            .filter("n > 1")
        )

    bucketed_dfs = assign_buckets(vectors, 1), assign_buckets(queries, n_probes)
    salt_counts = [find_skewed_buckets(df) for df in bucketed_dfs]

    def assign_shards(side: int) -> DataFrame:
        df = bucketed_dfs[side].join(
            salt_counts[side].toDF("bucket", "n_own"), "bucket", "left"
        )
        df = df.join(
            salt_counts[1 - side].toDF("bucket", "n_other"), "bucket", "left"
        ).fillna(1, ["n_own", "n_other"])
        df = df.withColumn("other", explode(sequence(lit(0), col("n_other") - 1)))
        salts = [pmod(xxhash64("vec_id"), col("n_own")), col("other")]
        shard = pmod(xxhash64("bucket", salts[side], salts[1 - side]), lit(n_shards))
        return df.select(shard.alias("shard"), "bucket", "vec_id", "embedding")

    def search_shard(indexed: pa.Table, probes: pa.Table) -> pa.Table:
        candidates = _VectorBatch.of(indexed, lsh.width)
        query_batch = _VectorBatch.of(probes, lsh.width)
        matches = []
        candidate_groups = Groups(*columns_to_numpy(indexed, "bucket"))
        query_groups = Groups(*columns_to_numpy(probes, "bucket"))
        candidates_by_bucket = dict(
            zip(candidate_groups.keys, candidate_groups.members())
        )
        for bucket, query_indices in zip(query_groups.keys, query_groups.members()):
            if bucket in candidates_by_bucket:
                matches += _score_candidates(
                    query_batch[query_indices],
                    candidates[candidates_by_bucket[bucket]],
                    k,
                )
        return _merge_top_k(matches, k)

    return (
        assign_shards(0)
        .groupBy("shard")
        .cogroup(assign_shards(1).groupBy("shard"))
        .applyInArrow(search_shard, MATCH_SCHEMA)
    )


@dataclass(frozen=True)
class _VectorBatch:
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dim: int) -> _VectorBatch:
        return cls(
            *columns_to_numpy(table, "vec_id"),
            to_scaled_matrix(table["embedding"], dim),
        )

    def __getitem__(self, chosen: np.ndarray | slice) -> _VectorBatch:
        return _VectorBatch(self.ids[chosen], self.vectors[chosen])


def _score_candidates(
    queries: _VectorBatch, candidates: _VectorBatch, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query ids, candidate ids and exact cosines for each query's top ``k``, shortlisted by matrix product."""
    unit_vectors = l2_normalise(candidates.vectors)
    for start in range(0, len(queries.ids), QUERY_BATCH_SIZE):
        query_batch = queries[start : start + QUERY_BATCH_SIZE]
        non_self_mask = query_batch.ids[:, None] != candidates.ids
        dot_products = np.where(
            non_self_mask, l2_normalise(query_batch.vectors) @ unit_vectors.T, -np.inf
        )
        kth_best = np.sort(dot_products, axis=1)[:, -k:][:, :1]
        rows, columns = np.nonzero(
            non_self_mask & (dot_products >= kth_best - ROUNDING_TOLERANCE)
        )
        chunks = np.array_split(
            np.arange(len(rows)), 1 + len(rows) // (k * QUERY_BATCH_SIZE + 1)
        )
        scores = [
            rowwise_cosine(
                query_batch.vectors[rows[chunk]], candidates.vectors[columns[chunk]]
            )
            for chunk in chunks
        ]
        yield _select_top_k(
            query_batch.ids[rows], candidates.ids[columns], np.concatenate(scores), k
        )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[find_run_offsets(query_ids[order], vec_ids[order])[:-1]]
    offsets = find_run_offsets(query_ids[order])
    top_k = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return query_ids[top_k], vec_ids[top_k], scores[top_k]


def _merge_top_k(matches: list[tuple[np.ndarray, ...]], k: int) -> pa.Table:
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return pa.table(
        list(_select_top_k(*map(np.concatenate, zip(empty, *matches)), k)),
        names=["query_id", "vec_id", "score"],
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query. A dense rank lets Spark prune each partition before the shuffle."""
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", dense_rank().over(score_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k).distinct()
