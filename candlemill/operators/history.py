"""Compute rolling statistics over long series in overlapping chunks of bounded size.

A window partitioned by symbol puts the symbol's entire history in one task. Instead, this module uses slab row
counts to assign each slab to a chunk of about ``chunkRows`` rows, and replicates it to later chunks that need it for
lookback. Chunks can then be processed independently, even if the history is sparse or has gaps, and only slab
metadata is gathered in a single partition per series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_type

from candlemill.functions.expressions import derive, aggregate_named
from candlemill.functions.numeric import null_to_zero
from candlemill.functions.times import DAY, floor_time
from candlemill.operators import rolling
from candlemill.operators.rolling import Source, Stat
from candlemill.operators.series import Series, collect_sorted_arrays, slab_index
from candlemill.session import CHUNKS_PER_TASK, get_tuning_setting

# Average number of series per hash bucket. A bucket's chunks for the same time range share a task.
SERIES_PER_BUCKET = 32


@dataclass(frozen=True)
class Indicators:
    """A set of indicators to compute over a series. Sets combined with ``|`` share one pass over the data.

    ``stats`` maps names to rolling statistics or input columns. ``outputs`` defines the result columns as SQL over
    those names and ``row_no``, the 1-based position in the series. Input columns listed in ``filled`` are
    forward-filled with no lookback limit.
    """

    stats: Mapping[str, Source]
    outputs: Mapping[str, str]
    filled: frozenset[str] = frozenset()

    @classmethod
    def plain(cls, **stats: Source) -> Indicators:
        """Create a set that outputs the given statistics and input columns unchanged."""
        return cls(stats, {name: name for name in stats})

    @classmethod
    def derived(cls, **outputs: str) -> Indicators:
        """Create a set of extra outputs that use the statistics of the set it is combined with."""
        return cls({}, outputs)

    def delayed(self, n_rows: int) -> Indicators:
        """Return a copy with every statistic lagged by ``n_rows``."""
        return replace(
            self,
            stats={
                name: rolling.lag(stat, n_rows) for name, stat in self.stats.items()
            },
        )

    def __or__(self, other: Indicators) -> Indicators:
        return Indicators(
            {**self.stats, **other.stats},
            {**self.outputs, **other.outputs},
            self.filled | other.filled,
        )


def compute_indicators(
    series: Series,
    indicators: Indicators,
    at: DataFrame | None = None,
    only: Stat | None = None,
    within: int = 0,
) -> DataFrame:
    """Compute indicators over each series, returning the keys, order column and indicator outputs.

    All rows are used as history, and all are returned unless one or both of these are given:

    - ``at`` holds the series' key and order columns. Each distinct pair gets the latest row at or before it, or nulls.
    - ``only`` is a statistic that is positive on the rows to return.

    Set ``within`` only if no output looks back more than that many slabs, which rules out ``row_no``. All series are
    then split at the same time boundaries and evaluated together, so an aggregation across series benefits from
    partial aggregation before its shuffle.
    """
    task = _ChunkTask(
        indicators, series.keys, series.order, only, has_lookups=at is not None
    )
    if within:
        if at is not None or indicators.filled:
            raise ValueError(
                "lookups and filled columns look back without bound, so they cannot go with within"
            )
        return task.run(
            _partition_by_time(series, task, within), together=["chunk", "lane"]
        )
    placements = _assign_slabs_to_chunks(series, task, at)
    slabs = series.slabs.select(*series.slab_key, *task.inputs)
    if at is None and series.max_slabs <= get_tuning_setting(
        slabs.sparkSession, "broadcastRows"
    ):
        # Placements are small without lookups, so broadcast them to avoid shuffling the slabs.
        joined = slabs.join(broadcast(placements), series.slab_key)
    else:
        joined = _join_slabs_to_placements(placements, slabs, series)
    return task.run(
        joined.withColumn("chunk", explode(sequence("home", "last_reader")))
    )


def with_daily_history(
    daily_bars: DataFrame, indicators: Indicators, at: DataFrame | None = None
) -> DataFrame:
    """Like ``compute_indicators``, but for plain daily bars. A century of days fits in one chunk, so none are split.

    Results depend only on the day, so the distinct days in ``at`` are looked up and joined back to its timestamps.
    """
    task = _ChunkTask(indicators, ("symbol",), "ts", None, has_lookups=at is not None)
    history = collect_sorted_arrays(
        daily_bars.select("symbol", *task.inputs).dropna(subset="ts"), ["symbol"], "ts"
    )
    chunk_exprs = "*", "0 AS slab", "0 AS home", "0 AS chunk", "0L AS rows_before"
    if at is None:
        return task.run(history.selectExpr(*chunk_exprs))
    lookup_keys = at.select("symbol", "ts", floor_time("ts", DAY).alias("_day"))
    lookups = aggregate_named(
        lookup_keys.groupBy("symbol"), lookups="collect_set(_day)"
    )
    by_day = task.run(
        history.join(lookups, "symbol", "full").selectExpr(*chunk_exprs)
    ).withColumnRenamed("ts", "_day")
    return lookup_keys.distinct().join(by_day, ["symbol", "_day"]).drop("_day")


def _join_slabs_to_placements(
    placements: DataFrame, slabs: DataFrame, series: Series
) -> DataFrame:
    """Left-join slabs to placements, holding only placements in memory and without sorting or broadcasting slabs."""
    aliases = {name: f"_{name}" for name in series.slab_key}
    # Spark partitions a join by all its equi-join keys, so compare the local keys with a range predicate instead.
    conditions = [
        (
            col(name).between(col(alias), col(alias))
            if name in series.local_keys
            else col(name) == col(alias)
        )
        for name, alias in aliases.items()
    ]
    return (
        placements.hint("shuffle_hash")
        .join(slabs.withColumnsRenamed(aliases), conditions, "left")
        .drop(*aliases.values())
    )


def _partition_by_time(series: Series, task: _ChunkTask, within: int) -> DataFrame:
    """Assign slabs to chunks of equal duration and hash series into buckets of about ``SERIES_PER_BUCKET``."""
    slabs = series.slabs.select(*series.slab_key, *task.inputs).dropna(
        subset=series.slab_key
    )
    bucket_rows = get_tuning_setting(slabs.sparkSession, "chunkRows") * CHUNKS_PER_TASK
    span = within * max(bucket_rows // (SERIES_PER_BUCKET * max(task.lookback, 1)), 2)
    chunked = derive(slabs, home=f"floor(slab / {span})", rows_before="0L")
    max_chunk_slabs = (
        chunked.groupBy("home").count().agg(null_to_zero(F.max("count"))).first()[0]
    )
    bucket = pmod(
        xxhash64(struct(*series.keys)),
        lit(max_chunk_slabs // (span * SERIES_PER_BUCKET) + 1),
    )
    return derive(
        chunked.withColumn("lane", bucket),
        chunk=f"explode(sequence(home, floor((slab + {within}) / {span})))",
    )


def _assign_slabs_to_chunks(
    series: Series, task: _ChunkTask, at: DataFrame | None
) -> DataFrame:
    """Compute each slab's row offset, ``home`` chunk, last chunk that reads it and initial forward-fill values."""
    fill_exprs = {
        f"carried_{name}": f"try_element_at(array_compact({name}), -1)"
        for name in task.indicators.filled
    }
    metadata = {"n_rows": f"size({series.order})", **fill_exprs}
    slabs = series.slabs.selectExpr(
        *series.slab_key, *(f"{expr} AS {name}" for name, expr in metadata.items())
    )
    if at is not None:
        lookups = at.select(
            *series.keys,
            slab_index(series.order, series.width).alias("slab"),
            series.order,
        )
        grouped = slabs.unionByName(
            lookups.dropna(subset="slab"), allowMissingColumns=True
        ).groupBy(*series.slab_key)
        slabs = aggregate_named(
            grouped,
            lookups=f"collect_set({series.order})",
            **{name: f"max({name})" for name in metadata},
        )

    chunk_rows = get_tuning_setting(slabs.sparkSession, "chunkRows")
    preceding = (
        Window.partitionBy(*series.keys)
        .orderBy("slab")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values = {
        name: last(name, ignorenulls=True).over(preceding) for name in fill_exprs
    }
    return slabs.withColumns(
        {"rows_before": null_to_zero(F.sum("n_rows").over(preceding)), **fill_values}
    ).selectExpr(
        "*",
        f"rows_before div {chunk_rows} AS home",
        f"(rows_before + coalesce(n_rows, 0) + {task.lookback}) div {chunk_rows} AS last_reader",
    )


@dataclass(frozen=True)
class _ChunkTask:
    """Evaluates indicators over the slabs of each chunk."""

    indicators: Indicators
    keys: tuple[str, ...]
    order: str
    only: Stat | None
    has_lookups: bool

    @property
    def sources(self) -> list[Source]:
        return [
            source
            for source in (*self.indicators.stats.values(), self.only)
            if source is not None
        ]

    @property
    def lookback(self) -> int:
        return max(map(rolling.lookback_of, self.sources))

    @property
    def inputs(self) -> list[str]:
        return sorted({self.order}.union(*map(rolling.columns_of, self.sources)))

    def run(self, slabs: DataFrame, together: Sequence[str] = ()) -> DataFrame:
        """Evaluate each chunk separately. Chunks with equal values in the ``together`` columns share a task."""

        def get_dtype(source: Source) -> DataType:
            return (
                slabs.schema[source].dataType.elementType
                if isinstance(source, str)
                else DoubleType()
            )

        types = {name: slabs.schema[name].dataType for name in self.keys}
        types |= {self.order: get_dtype(self.order), "row_no": LongType()}
        types |= {
            name: get_dtype(source) for name, source in self.indicators.stats.items()
        }
        schema = StructType([StructField(name, dtype) for name, dtype in types.items()])
        outputs = [
            f"{expression} AS {name}"
            for name, expression in self.indicators.outputs.items()
        ]
        # Delta-encode the order column before the shuffle, because the deltas repeat and compress well.
        to_long = "unix_micros" if types[self.order] == TimestampType() else "bigint"
        delta_expr = f"{to_long}(cell) - IF(i = 0, 0, {to_long}({self.order}[i - 1]))"
        encoded = derive(
            slabs, **{self.order: f"transform({self.order}, (cell, i) -> {delta_expr})"}
        )
        partitioned = encoded.repartition(*together) if together else encoded
        chunks = partitioned.groupBy(*dict.fromkeys([*together, *self.keys, "chunk"]))
        order_type = to_arrow_type(types[self.order])
        evaluated = chunks.applyInArrow(
            lambda chunk: self.evaluate(chunk, order_type), schema
        )
        return evaluated.selectExpr(*self.keys, self.order, *outputs)

    def evaluate(self, chunk: pa.Table, order_type: pa.DataType) -> pa.Table:
        chunk = chunk.sort_by("slab")
        columns = {
            name: pc.list_flatten(chunk[name]).combine_chunks()
            for name in self.inputs
            if name != self.order
        }
        columns[self.order] = pa.array(_decode_deltas(chunk[self.order])).cast(
            order_type
        )
        for name in self.indicators.filled:
            columns[name] = pc.fill_null_forward(columns[name]).fill_null(
                chunk[f"carried_{name}"][0]
            )
        evaluator = rolling.make_evaluator(
            lambda name: _to_numeric_array(columns[name])
        )

        is_primary = pc.equal(chunk["home"], chunk["chunk"])
        indices = np.flatnonzero(
            np.repeat(
                is_primary.to_numpy(),
                pc.list_value_length(chunk[self.order]).fill_null(0),
            )
        )
        if self.only is not None:
            indices = indices[evaluator(self.only)[indices] > 0]
        elif self.has_lookups:
            indices = indices[:0]
        order_values = columns[self.order].take(indices)
        if self.has_lookups:
            lookups = pc.list_flatten(
                chunk["lookups"].filter(is_primary).combine_chunks()
            )
            asof_indices = (
                np.searchsorted(
                    _to_numeric_array(columns[self.order]),
                    _to_numeric_array(lookups),
                    side="right",
                )
                - 1
            )
            indices, order_values = np.append(indices, asof_indices), pa.concat_arrays(
                [order_values, lookups]
            )

        positions = pa.array(indices, mask=indices < 0)
        result = {name: pa.repeat(chunk[name][0], len(indices)) for name in self.keys}
        result |= {
            self.order: order_values,
            "row_no": pc.add(positions, chunk["rows_before"][0].as_py() + 1),
        }
        for name, source in self.indicators.stats.items():
            if isinstance(source, str):
                result[name] = columns[source].take(positions)
            elif positions.null_count < len(positions):
                result[name] = pa.array(
                    np.where(indices < 0, np.nan, evaluator(source)[indices]),
                    from_pandas=True,
                )
            else:
                result[name] = pa.nulls(len(positions), pa.float64())
        return pa.table(result)


def _decode_deltas(deltas: pa.ChunkedArray) -> np.ndarray:
    """Return the cumulative sums of each list, concatenated into one array."""
    lengths = pc.list_value_length(deltas).fill_null(0).to_numpy()
    sums = np.cumsum(pc.list_flatten(deltas).to_numpy())
    return sums - np.repeat(np.append(0, sums)[np.cumsum(lengths) - lengths], lengths)


def _to_numeric_array(column: pa.Array) -> np.ndarray:
    """Convert to NumPy, with timestamps as epoch microseconds and nulls as NaN."""
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_numpy(zero_copy_only=False)
