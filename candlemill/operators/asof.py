"""As-of lookups: find the latest row of a series at or before a timestamp, with no lookback limit.

Distinct lookup timestamps and series rows are partitioned by key and week rather than by key alone, so a
hot symbol or a single market-wide series is spread over many tasks. Lookups before a week's first series
row fall back to the last row from earlier weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, last, max_by, struct, when

from candlemill.functions.times import WEEK, bucket


def lookup_asof(
    lookups: DataFrame, series: DataFrame, keys: Sequence[str], on: str = "ts"
) -> DataFrame:
    """Return the series values as of each distinct key and non-null timestamp in ``lookups``.

    The series must have at most one row per key and timestamp. All values come from the matched row, including nulls.
    """
    value_cols = [name for name in series.columns if name not in (*keys, on)]
    timeline = (
        lookups.select(*keys, on)
        .distinct()
        .unionByName(
            series.select(*keys, on, struct(*value_cols).alias("_row")),
            allowMissingColumns=True,
        )
        .filter(col(on).isNotNull())
        .withColumn("_week", bucket(on, WEEK))
        .repartition(*keys, "_week")
    )
    is_lookup = col("_row").isNull()
    prior_weeks_window = (
        Window.partitionBy(*keys)
        .orderBy("_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.groupBy(*keys, "_week")
        .agg(max_by("_row", when(~is_lookup, col(on))).alias("_row"))
        .select(
            *keys,
            "_week",
            last("_row", True).over(prior_weeks_window).alias("_inherited"),
        )
    )
    week_window = (
        Window.partitionBy(*keys, "_week")
        .orderBy(on, is_lookup)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("_latest", last("_row", True).over(week_window))
        .filter(is_lookup)
        .join(carried_forward, [*keys, "_week"])
        .withColumn("_latest", coalesce("_latest", "_inherited"))
        .select(*keys, on, "_latest.*")
    )


def join_asof(
    df: DataFrame, series: DataFrame, keys: Sequence[str], on: str = "ts"
) -> DataFrame:
    """Left-join the series values as of each row's timestamp. Rows before the start of the series get nulls."""
    return df.join(lookup_asof(df, series, keys, on), [*keys, on], "left")
