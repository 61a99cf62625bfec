"""Numeric helpers that represent missing values as null instead of producing NaN, infinity or errors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    reflect,
    try_divide,
    when,
)

ColumnOrName = Column | str

PROBABILITY_FLOOR = 1e-12
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null (Spark sorts NaN above infinity)."""
    return when(F.abs(value) < math.inf, column(value))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Cast all floating-point columns to double and replace non-finite values with null."""
    return df.selectExpr(
        *(
            (
                f"IF(abs(`{name}`) < double('inf'), double(`{name}`), NULL) AS `{name}`"
                if dtype in ("float", "double")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def parse_decimal(text: Column, dtype: str = "double") -> Column:
    """Parse a trimmed string as a finite decimal number. A plain cast would also accept ``1d`` or ``NaN``."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast(dtype)))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def null_to_false(condition: Column) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return null_to_false(condition).cast("int")


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip values to ``[low, high]``, preserving nulls."""
    return when(column(value).isNotNull(), least(greatest(value, lit(low)), lit(high)))


def clip_probability(value: ColumnOrName) -> Column:
    """Clip a probability away from 0 and 1 so that logarithms stay finite."""
    return clip(value, PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)


def logit(probability: ColumnOrName) -> Column:
    """Convert a probability strictly between 0 and 1 to log-odds."""
    return log(try_divide(probability, 1 - column(probability)))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal CDF at ``z`` using the Commons Math ``erfc`` bundled with Spark."""
    erfc = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), -z / math.sqrt(2)
    )
    return when(z.isNotNull(), erfc.cast("double") / 2)
