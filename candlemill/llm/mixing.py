"""Mix sources according to target weights, meeting each source's word budget by solving a subset-sum problem.

Each source is repeated in full as many times as its target allows. To fill the remaining budget, its documents are
counted by exact length, a bounded knapsack sets a quota for each length, and a seeded hash (``draw``) selects the
documents. Only the counts are gathered into one task, and a source of n words has fewer than sqrt(2n) distinct lengths.

The selection for each source and length reduces to a cutoff (``cut``): the largest selected hash. Documents are
compared with their cutoff map-side, so they are not shuffled unless there are too many cutoffs to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    struct,
    when,
    xxhash64,
)

from candlemill.llm.frames import (
    columns_to_numpy,
    get_configured_session,
    alias_passthrough_columns,
    materialise,
)
from candlemill.llm.texts import WORD_PATTERN
from candlemill.operators.ordered import with_row_number, with_running_aggregates
from candlemill.session import get_tuning_setting

Weights = Mapping[str | None, float] | Sequence[float]

RESULT_COLUMNS = ("size", "source_size", "target", "taken", "copies")
LENGTH_GROUP_KEYS = ("source", "size")

# Minimum number of words of the budget reserved for the knapsack solver.
MIN_SLACK = 4096


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document in ``docs`` (``doc_id``, ``text``, ``source``) the mix includes.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence that is cycled over the
    sources in code-point order, nulls last. The total budget is ``share`` times the corpus word count, split among
    the sources by weight. Each target is capped at ``max_copies`` times the size of its source, and the excess is
    redistributed to the other sources by weight.

    Returns every row with ``size`` (its word count), ``source_size``, its source's ``target``, ``taken`` (the words
    it contributes) and its number of ``copies``. These replace input columns of the same names. The result is
    deterministic for a given seed, regardless of partitioning.

    A null source is treated as a separate source. A null or empty text has size 0 and is never selected. Duplicate
    rows and rows with a null id are treated as ordinary documents. Empty input returns an empty DataFrame.
    """
    spark = get_configured_session(docs)
    input_df = docs.drop(*RESULT_COLUMNS)
    aliased = alias_passthrough_columns(input_df, ("doc_id", "text", "source"))
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    hashed = aliased.withColumns(
        {"size": word_count, "draw": xxhash64(lit(seed), "doc_id", "text")}
    )
    hash_counts = materialise(hashed.groupBy(*LENGTH_GROUP_KEYS, "draw").count())
    lengths = materialise(
        hash_counts.groupBy(*LENGTH_GROUP_KEYS).agg(F.sum("count").alias("count"))
    )
    # Count a long source name as several rows when estimating the broadcast size.
    row_cost = 1 + coalesce(expr("octet_length(source) div 64"), lit(0))
    max_group_size, broadcast_cost = lengths.agg(
        F.max("count"), F.sum(row_cost)
    ).first()
    bucket = _sampling_bucket(max_group_size or 1)

    quotas = _compute_quotas(
        lengths, compute_source_targets(lengths, weights, share, max_copies), seed
    )
    bucket_counts = hash_counts.groupBy(*LENGTH_GROUP_KEYS, bucket.alias("lot")).agg(
        F.sum("count").alias("count")
    )
    cutoff_buckets = _find_quota_cutoffs(
        _null_safe_join(bucket_counts, quotas, *LENGTH_GROUP_KEYS), "lot"
    ).drop("count")
    cutoffs = _find_quota_cutoffs(
        _null_safe_join(
            hash_counts.withColumn("lot", bucket),
            cutoff_buckets,
            *LENGTH_GROUP_KEYS,
            "lot",
        ),
        "draw",
    )
    cutoffs = materialise(cutoffs.withColumnRenamed("draw", "cut").drop("lot"))
    if (broadcast_cost or 0) <= get_tuning_setting(spark, "broadcastRows"):
        joined = _null_safe_join(hashed, broadcast(cutoffs), *LENGTH_GROUP_KEYS)
    else:
        joined = _null_safe_join(
            hashed.withColumn("lot", bucket),
            _null_safe_join(bucket_counts.drop("count"), cutoffs, *LENGTH_GROUP_KEYS),
            *LENGTH_GROUP_KEYS,
            "lot",
        )

    copies = when(col("size") > 0, col("passes") + col("chosen").cast("int")).otherwise(
        0
    )
    planned = _with_chosen_flag(joined, cutoffs).withColumn("copies", copies)
    result = planned.select(
        *aliased.columns,
        "size",
        "source_size",
        "target",
        expr("copies * size"),
        "copies",
    )
    return result.toDF(*input_df.columns, *RESULT_COLUMNS)


def mixed(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, with each row of ``docs`` repeated unchanged as often as ``plan_mix`` specifies."""
    aliased = alias_passthrough_columns(docs, ("doc_id", "text", "source"))
    plan = plan_mix(aliased, weights, share, max_copies, seed)
    repeated = plan.withColumn("copy", explode(array_repeat(lit(0), col("copies"))))
    return repeated.select(aliased.columns).toDF(*docs.columns)


def compute_source_targets(
    lengths: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute ``source``, ``source_size`` and ``target`` from the ``count`` per ``source`` and ``size``.

    Uses water-filling: every source gets the same number of words per unit of weight, up to its ceiling. With the
    sources sorted in the order they reach their ceilings, that rate is the maximum obtained by capping the first k
    sources and splitting the remaining budget among the rest.
    """
    sizes = lengths.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = materialise(
        _with_weights(sizes, weights).withColumn(
            "ceiling", col("source_size") * max_copies
        )
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    running_totals = with_running_aggregates(
        sources.filter("weight > 0").withColumn(
            "reach", col("ceiling") / col("weight")
        ),
        keys=[],
        order=["reach", "source"],
        sums={"ceilings": "ceiling", "weights": "weight"},
        totals={"all_weights": "weight"},
    )
    remaining_budget = budget - expr("ceilings - ceiling")
    remaining_weight = expr("all_weights - weights + weight")
    words_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least("ceiling", words_per_weight * col("weight")).alias("target"),
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each positive length to select so that the word total is closest to the budget.

    Most of the budget is allocated proportionally, which preserves the source's length distribution and keeps the
    knapsack table small.
    """
    slack = max(MIN_SLACK, 2 * int(lengths.max(initial=0)))
    fraction = max(budget - slack, 0) / max(int(lengths @ counts), 1)
    quotas = np.zeros_like(counts)
    residual = 0.0
    for i in np.argsort(-lengths):
        residual += fraction * counts[i] * lengths[i]
        quotas[i] = min(max(round(residual / lengths[i]), 0), counts[i])
        residual -= quotas[i] * lengths[i]
    return quotas + _solve_knapsack(
        lengths, counts - quotas, budget - int(lengths @ quotas), seed
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum by splitting each count into 0/1 knapsack items of 1, 2, 4, ... documents."""
    unreached = np.iinfo(np.int32).max
    items = []
    reached_by = np.full(2 * budget + 1, unreached, np.int32)
    reached_by[0] = -1
    for i in np.random.default_rng(seed).permutation(len(lengths)):
        remaining = min(counts[i], 2 * budget // lengths[i])
        n_docs = 1
        while remaining and reached_by[budget] == unreached:
            n_docs = min(n_docs, remaining)
            n_words = n_docs * lengths[i]
            reached_by[n_words:][
                (reached_by[:-n_words] != unreached)
                & (reached_by[n_words:] == unreached)
            ] = len(items)
            items.append((i, n_docs))
            remaining, n_docs = remaining - n_docs, 2 * n_docs
    sums = np.flatnonzero(reached_by != unreached)
    selected_counts = np.zeros_like(counts)
    n_words = sums[np.abs(sums - budget).argmin()]
    while n_words:
        i, n_docs = items[reached_by[n_words]]
        selected_counts[i] += n_docs
        n_words -= n_docs * lengths[i]
    return selected_counts


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), weight)
            for name, weight in zip(weights, values)
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_index = ((col("position") - 1) % len(values)).cast("int")
    return with_row_number(sources, "position", [asc_nulls_last("source")]).withColumn(
        "weight", get(lit(values), weight_index)
    )


def _compute_quotas(lengths: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the source's full ``passes`` and the ``quota`` of documents with an extra copy, per source and length."""

    def fit_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes, counts, source_sizes, target_sizes = columns_to_numpy(
            group, "size", "count", "source_size", "target"
        )
        passes, budget = divmod(round(target_sizes[0]), max(int(source_sizes[0]), 1))
        quotas = np.zeros_like(counts)
        quotas[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], budget, seed
        )
        result = group.append_column("passes", [np.full(len(sizes), passes, np.int32)])
        return result.append_column("quota", [quotas]).drop_columns("count")

    schema = "source string, size long, source_size long, target double, passes int, quota long"
    return (
        _null_safe_join(lengths, targets, "source")
        .groupBy("source")
        .applyInArrow(fit_source, schema)
    )


def _sampling_bucket(max_group_size: int) -> Column:
    """Bucket rows by the high bits of ``draw``, giving about sqrt(``max_group_size``) buckets."""
    return shiftright("draw", 64 - (max_group_size.bit_length() + 1) // 2)


def _find_quota_cutoffs(counts: DataFrame, order_col: str) -> DataFrame:
    """Find the row per source and length whose running ``count`` reaches the quota, with its remaining ``quota``."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*LENGTH_GROUP_KEYS).orderBy(order_col)
    ) - col("count")
    cutoffs = counts.withColumn("before", preceding_count).filter(
        "greatest(quota, 1) - before BETWEEN 1 AND count"
    )
    return cutoffs.withColumn("quota", col("quota") - col("before")).drop("before")


def _with_chosen_flag(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add a ``chosen`` flag marking the documents that get an extra copy.

    Duplicate rows have the same hash. When a cutoff falls among them, they are numbered across partitions and
    selected up to the quota.
    """
    needs_tiebreak = expr("quota > 0 AND quota < count")
    flagged = docs.withColumn("chosen", expr("quota > 0 AND draw <= cut"))
    if cutoffs.filter(needs_tiebreak).isEmpty():
        return flagged
    is_tied = needs_tiebreak & (col("draw") == col("cut"))
    tied = materialise(
        docs.filter(is_tied).withColumn("serial", monotonically_increasing_id())
    )
    ranked = with_row_number(
        tied, "rank", ["doc_id", "serial"], LENGTH_GROUP_KEYS
    ).withColumn("chosen", expr("rank <= quota"))
    return flagged.filter(~is_tied).unionByName(ranked.drop("serial", "rank"))


def _null_safe_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Equi-join on ``keys``, wrapping them in a struct so that null keys match."""
    join_key: Column = struct(*keys)
    return (
        left.withColumn("key", join_key)
        .join(right.withColumn("key", join_key).drop(*keys), "key")
        .drop("key")
    )
