"""Row numbers, running sums and running maxima for series that are too large for one task.

Rows are range-partitioned by series key and sort order, which splits a skewed series across multiple blocks. Window
functions run within each block, and their results are combined with the aggregates of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from candlemill.functions.numeric import ColumnOrName, null_to_zero
from candlemill.session import checkpoint, task_count

NamedColumns = Mapping[str, ColumnOrName]


@dataclass(frozen=True)
class _RunningAggregate:
    """A sum or maximum of ``value``, from the start of a series through the row at offset ``through``."""

    name: str
    value: ColumnOrName
    through: int = Window.currentRow
    is_peak: bool = False

    def of(self, value: ColumnOrName) -> Column:
        return F.max(value) if self.is_peak else F.sum(value)

    def within(self, block_window: WindowSpec, prefix: Column) -> Column:
        local = self.of(self.value).over(
            block_window.rowsBetween(Window.unboundedPreceding, self.through)
        )
        if self.is_peak:
            return greatest(prefix, local)
        return (
            null_to_zero(prefix) + null_to_zero(local)
            if self.through == Window.currentRow
            else coalesce(prefix, local)
        )

    def carried(self, series_window: WindowSpec) -> Column:
        frame_end = -1 if self.through == Window.currentRow else self.through
        return self.of(self.name).over(
            series_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def _join_block_prefixes(
    blocks: DataFrame, keys: Sequence[str], aggregates: Sequence[_RunningAggregate]
) -> DataFrame:
    """Add ``_carried``, holding each aggregate over the series' preceding blocks, or over all its blocks for totals.

    Only a block's first and last series can span other blocks, so at most two rows per block are broadcast.
    """
    series_window = Window.partitionBy(*keys).orderBy("_block")
    n_blocks = count("*").over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prefixes = (
        blocks.groupBy("_block", *keys)
        .agg(*(agg.of(agg.value).alias(agg.name) for agg in aggregates))
        .select(
            struct("_block", *keys).alias("_owner"),
            struct(
                *(agg.carried(series_window).alias(agg.name) for agg in aggregates)
            ).alias("_carried"),
            (n_blocks > 1).alias("_is_split"),
        )
        .filter("_is_split")
    )
    join_condition = struct("_block", *keys) == col("_owner")
    return blocks.join(broadcast(prefixes), join_condition, "left").drop(
        "_owner", "_is_split"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: NamedColumns | None = None,
    totals: NamedColumns | None = None,
    peaks: NamedColumns | None = None,
) -> DataFrame:
    """Add running aggregates per series, grouped by ``keys``. ``order`` must have no ties. Null is a valid key.

    ``sums`` and ``peaks`` (running maxima) include the current row, and ``totals`` cover the entire series.
    ``peaks`` may reference columns produced by ``sums``.
    """
    blocks = df.repartitionByRange(*keys, *order).withColumn(
        "_block", spark_partition_id()
    )
    if not keys:
        blocks = blocks.withColumn("_everything", lit(0))
        keys = ["_everything"]
    # Range boundaries are sampled, so checkpoint to fix the partitioning before it is read twice.
    blocks = checkpoint(blocks)
    n_blocks = blocks.rdd.getNumPartitions()

    sum_aggs = [_RunningAggregate(name, value) for name, value in (sums or {}).items()]
    sum_aggs += [
        _RunningAggregate(name, value, Window.unboundedFollowing)
        for name, value in (totals or {}).items()
    ]
    max_aggs = [
        _RunningAggregate(name, value, is_peak=True)
        for name, value in (peaks or {}).items()
    ]
    for aggregates in filter(None, (sum_aggs, max_aggs)):
        if n_blocks > 1:
            blocks = _join_block_prefixes(blocks, keys, aggregates).repartitionById(
                n_blocks, "_block"
            )
            block_window = Window.partitionBy("_block", *keys).orderBy(*order)
            agg_cols = {
                agg.name: agg.within(block_window, col("_carried")[agg.name])
                for agg in aggregates
            }
        else:
            block_window = Window.partitionBy(*keys).orderBy(*order)
            agg_cols = {
                agg.name: agg.within(block_window, lit(None)) for agg in aggregates
            }
        blocks = blocks.withColumns(agg_cols).drop("_carried")
    return blocks.drop("_block", "_everything")


def range_partition_id(df: DataFrame, order: str, n_ranges: int) -> Column:
    """Assign rows to ``n_ranges`` approximate quantile ranges of the numeric ``order`` column. Nulls go to range 0."""
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = df.approxQuantile(order, quantiles, 0.05 / n_ranges) if quantiles else []

    def bisect_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"IF(`{order}` > {bounds[middle]!r}D, {bisect_sql(middle + 1, high)}, {bisect_sql(low, middle)})"

    return expr(f"int({bisect_sql(0, len(bounds))})")


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    name: str,
    value: str,
    before: DataFrame,
) -> DataFrame:
    """Add column ``name`` with each series' maximum ``value`` over ``before`` and all preceding rows.

    ``order`` must be numeric, and ``df`` should be cheap to re-read. Rows are shuffled once and returned
    range-partitioned by ``order``.
    """
    n_blocks = task_count(df)
    blocks = df.withColumn("_block", range_partition_id(df, order, n_blocks))
    maxima = blocks.groupBy(*keys, "_block").agg(F.max(value).alias(value))
    maxima = maxima.unionByName(before.select(*keys, lit(-1).alias("_block"), value))
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # In each block, prepend a seed row per series that holds its maximum over the preceding blocks.
    seeds = maxima.withColumns(
        {value: F.max(value).over(preceding), "_leads": lit(True)}
    ).filter("_block >= 0")
    seeded = blocks.unionByName(seeds, allowMissingColumns=True).repartitionById(
        n_blocks, "_block"
    )
    block_window = Window.partitionBy("_block", *keys).orderBy(desc("_leads"), order)
    result = seeded.withColumn(
        name, F.max(value).over(block_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return result.filter("_leads IS NULL").drop("_block", "_leads")


def with_row_number(
    df: DataFrame, name: str, order: Sequence[ColumnOrName], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each series."""
    return with_running_aggregates(df, keys, order, sums={name: lit(1)})


def ntile_index(position: Column, n_rows: Column, n_tiles: int) -> Column:
    """Map a 0-based position to a 0-based tile index. Tiles are nearly equal in size, with larger ones first."""
    base_size = floor(n_rows / n_tiles)
    n_large = n_rows % n_tiles
    in_large = position < n_large * (base_size + 1)
    return floor(
        when(in_large, position / (base_size + 1)).otherwise(
            (position - n_large) / base_size
        )
    ).cast("int")


def with_ntile(
    df: DataFrame, name: str, order: Sequence[ColumnOrName], n_tiles: int
) -> DataFrame:
    """Add a 0-based ``ntile`` column without moving all rows to a single partition."""
    numbered = with_running_aggregates(
        df, [], order, sums={"_position": lit(1)}, totals={"_n_rows": lit(1)}
    )
    tile = ntile_index(col("_position") - 1, col("_n_rows"), n_tiles)
    return numbered.withColumn(name, tile).drop("_position", "_n_rows")
