"""Deduplicate by key. Partial aggregation removes duplicates before the shuffle, so hot keys stay cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.functions.expressions import aggregate_named


def _deduplicate_by_key(
    frame: DataFrame, keys: Sequence[str], by: str, agg_func: str
) -> DataFrame:
    # Aggregate each column separately rather than as a struct to keep the aggregation buffer flat.
    agg_exprs = {
        name: f"{agg_func}(`{name}`, `{by}`)"
        for name in frame.columns
        if name not in keys
    }
    return aggregate_named(frame.groupBy(*keys), **agg_exprs)


def keep_last(frame: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Keep the row with the largest ``by`` per key, preserving null values. ``by`` must be unique within a key."""
    return _deduplicate_by_key(frame, keys, by, "max_by")


def keep_first(frame: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Keep the row with the smallest ``by`` per key, preserving null values. ``by`` must be unique within a key."""
    return _deduplicate_by_key(frame, keys, by, "min_by")


def require_unique(frame: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``ValueError`` with a few examples if any key is duplicated."""
    duplicates = frame.groupBy(*keys).count().filter(col("count") > 1).take(3)
    if duplicates:
        raise ValueError(
            f"{description} must have one row per {', '.join(keys)}; found {duplicates}"
        )
