"""Aggregate expressions used by the trade and score reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_samp,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from candlemill.functions.numeric import ColumnOrName, column, to_flag, null_to_zero

# Perpetual futures trade on every day of the year.
ANNUALISATION_FACTOR = math.sqrt(365)
NORMAL_QUANTILE_975 = 1.959963984540054


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows matching the condition, treating null as false."""
    return avg(to_flag(condition))


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Sum the values in rows matching the condition, or return 0 if none match."""
    return null_to_zero(F.sum(when(condition, column(value))))


def sum_positive(value: ColumnOrName) -> Column:
    """Sum the positive values."""
    return sum_where(value, column(value) > 0)


def profit_factor(pnl: ColumnOrName) -> Column:
    """Return gross profit divided by absolute gross loss, or null if there are no losses."""
    return try_divide(sum_positive(pnl), F.abs(sum_where(pnl, column(pnl) < 0)))


def safe_stddev(value: ColumnOrName, population: bool = False) -> Column:
    """Return the standard deviation, or null for constant input, where floating-point error could make it positive."""
    stddev = stddev_pop(value) if population else stddev_samp(value)
    return when(F.max(value) > F.min(value), stddev)


def sharpe_ratio(returns: ColumnOrName, population: bool = False) -> Column:
    """Return the per-period Sharpe ratio (mean / standard deviation), or null for constant returns."""
    return try_divide(avg(returns), safe_stddev(returns, population))


def safe_corr(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Pearson correlation of non-null pairs. Return null instead of failing if either side is constant."""
    x = when(column(right).isNotNull(), column(left))
    y = when(column(left).isNotNull(), column(right))
    return try_divide(covar_samp(x, y), safe_stddev(x) * safe_stddev(y))


def wilson_interval(
    rate: Column, n: Column, z: float = NORMAL_QUANTILE_975
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds for a rate observed over ``n`` trials."""
    centre = n * rate + z * z / 2
    margin = z * sqrt(n * rate * (1 - rate) + z * z / 4)
    return (centre - margin) / (n + z * z), (centre + margin) / (n + z * z)
