"""Exact quantiles and ranks for groups of any size.

Spark's ``percentile`` holds a group's distinct values in the memory of one task. This module instead counts them,
distributes them over range blocks and locates quantiles by cumulative count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from candlemill.operators.ordered import with_running_aggregates


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with its frequency (``n_equal``),
    its cumulative count (``n_at_most``) and the group's non-null count (``n_values``).
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n_equal"))
    )
    return with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        sums={"n_at_most": "n_equal"},
        totals={"n_values": "n_equal"},
    )


def quantile_from_ranks(value_col: str, q: float) -> Column:
    """Aggregate ``value_ranks`` to the quantile interpolated at position ``(n - 1) * q``.

    The position uses integer arithmetic, so a quantile that falls on a value returns exactly that value.
    """
    numerator, denominator = Fraction(q).limit_denominator(10_000).as_integer_ratio()
    position = f"((n_values - 1) * {numerator} div {denominator})"
    lower = f"min(IF(n_at_most > {position}, `{value_col}`, NULL))"
    upper = (
        f"min(IF(n_at_most > least({position} + 1, n_values - 1), `{value_col}`, NULL))"
    )
    weight = f"((max(n_values) - 1) * {numerator} % {denominator}) / {denominator}"
    return expr(f"{lower} + ({upper} - {lower}) * ({weight})")


def describe(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute count, distinct count, mean, min, max and the named exact quantiles per group with non-null values."""
    return (
        value_ranks(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum("n_equal").alias("n_values"),
            count("*").alias("n_unique"),
            (F.sum(col(value_col) * col("n_equal")) / F.sum("n_equal")).alias(
                "mean_value"
            ),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            *(
                quantile_from_ranks(value_col, q).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )
