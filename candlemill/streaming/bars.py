"""Tables maintained incrementally from a bar stream.

These jobs accept arbitrarily late data, so a Spark watermark cannot bound their state. State is stored in
time-partitioned tables instead: each micro-batch reads only the affected days and writes only the changed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, unix_seconds, window

from candlemill.functions.expressions import derive, aggregate_named
from candlemill.functions.numeric import finite_or_null
from candlemill.functions.times import DAY, HOUR, floor_time, seconds_between
from candlemill.operators.dedupe import keep_first
from candlemill.operators.ordered import with_preceding_max
from candlemill.operators.resample import roll_up
from candlemill.session import checkpoint, run_concurrently, task_count
from candlemill.sources.bars import (
    BAR_KEY,
    BAR_SCHEMA,
    BAR_TYPES,
    OHLCV,
    drop_incomplete_bars,
)
from candlemill.sources.columns import to_ddl
from candlemill.streaming.feeds import Feed
from candlemill.streaming.tables import TableSpec, TableStore, process_feed


def _first_write_wins_table(name: str, *value_cols: str) -> TableSpec:
    schema = to_ddl(
        {column: BAR_TYPES[column] for column in (*BAR_KEY, "bar_id", *value_cols)}
    )
    return TableSpec(name, schema, "ts", BAR_KEY, version="bar_id", first_wins=True)


BARS = TableSpec("bars", BAR_SCHEMA, "ts", BAR_KEY, version="bar_id")
LATE_BARS = TableSpec("late_bars", BAR_SCHEMA, "ts")
FIRST_BARS = _first_write_wins_table("first_bars", *OHLCV)
FIRST_VOLUMES = _first_write_wins_table("first_volumes", "volume")
AUDIT = TableSpec(
    "audit",
    "symbol string, n_appended long, n_repeated long, n_late long, max_late_seconds double, last_ts timestamp",
)
HOURS = TableSpec(
    "hours",
    f"symbol string, ts timestamp, {to_ddl(dict.fromkeys(OHLCV, 'double'))}, n_bars long, batch_id long",
    "ts",
    BAR_KEY,
)
VOLUME_PERIODS = TableSpec(
    "volume_periods",
    "symbol string, period_start timestamp, n_bars long, mean_volume double, max_volume double, "
    "median_volume double, q95_volume double, batch_id long",
    "period_start",
    ("symbol", "period_start"),
)


def upsert_batch(batch: DataFrame, tables: TableStore) -> None:
    """Upsert a micro-batch into ``BARS``, keeping the highest ``bar_id`` per key regardless of arrival order."""
    tables.merge(BARS, batch)


def upsert_bars(spark: SparkSession, feed: Feed, out: str) -> DataFrame:
    """Maintain a table with the latest version of each bar."""
    bars = process_feed(spark, feed, BAR_SCHEMA, out, upsert_batch).read(BARS)
    return bars.select(
        *BAR_KEY, *(name for name in bars.columns if name not in BAR_KEY)
    )


def with_high_watermarks(batch: DataFrame, prev_watermarks: DataFrame) -> DataFrame:
    """Add the symbol's high watermark as ``mark``, and flag rows newer than it as ``is_new``.

    The high watermark is the maximum ``ts`` across ``prev_watermarks`` and earlier rows in ``bar_id`` order.
    """
    watermarked = with_preceding_max(
        batch, ["symbol"], "bar_id", "mark", "ts", before=prev_watermarks
    )
    return derive(
        watermarked, is_new="bar_id IS NOT NULL AND coalesce(ts > mark, ts IS NOT NULL)"
    )


def audit_batch(batch: DataFrame, tables: TableStore) -> None:
    """Append bars past their symbol's high watermark, route late bars to ``LATE_BARS``, and update ``AUDIT``."""
    prev_audit = tables.read(AUDIT)
    watermarked = checkpoint(
        with_high_watermarks(batch, prev_audit.selectExpr("symbol", "last_ts AS ts"))
    )
    # Bars past the high watermark cannot be duplicates, so only deduplicate the rest against the batch and tables.
    tables.append_in_place(BARS, watermarked.filter("is_new"))
    late_candidates = watermarked.filter("bar_id IS NOT NULL AND ts <= mark")
    days = BARS.days_of(late_candidates)
    seen_keys = (
        tables.rows(BARS, days)
        .union(tables.rows(LATE_BARS, days))
        .selectExpr("symbol AS _symbol", "ts AS _ts")
    )
    join_condition = expr("symbol <=> _symbol AND ts = _ts")
    late_bars = checkpoint(
        keep_first(late_candidates, BAR_KEY, "bar_id").join(
            seen_keys, join_condition, "left_anti"
        )
    )
    # Count every row that is not new as a duplicate, then subtract the late bars seen for the first time.
    batch_stats = aggregate_named(
        watermarked.groupBy("symbol"),
        n_appended="count_if(is_new)",
        n_repeated="count_if(NOT is_new)",
        n_late="0L",
        last_ts="max(ts)",
    )
    late_stats = aggregate_named(
        late_bars.withColumn("late_seconds", seconds_between("ts", "mark")).groupBy(
            "symbol"
        ),
        n_repeated="-count(*)",
        n_late="count(*)",
        max_late_seconds="max(late_seconds)",
    )
    stats = prev_audit.unionByName(batch_stats, allowMissingColumns=True).unionByName(
        late_stats, allowMissingColumns=True
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("n_appended", "n_repeated", "n_late")
    }
    max_exprs = {name: f"max({name})" for name in ("max_late_seconds", "last_ts")}
    writes = [
        lambda: tables.append(LATE_BARS, late_bars),
        lambda: tables.replace(
            AUDIT, aggregate_named(stats.groupBy("symbol"), **sum_exprs, **max_exprs)
        ),
    ]
    run_concurrently(batch.sparkSession, writes)


def audit_late_bars(spark: SparkSession, feed: Feed, out: str) -> DataFrame:
    """Append only bars past their symbol's high watermark, and return per-symbol ingestion metrics."""
    return process_feed(spark, feed, BAR_SCHEMA, out, audit_batch).read(AUDIT)


def hourly_batch(batch: DataFrame, tables: TableStore) -> None:
    """Recompute ``HOURS`` for closed hours affected by the batch, and for the previously open hour if it has closed."""
    max_ts_by_day = dict(
        batch.groupBy(expr(HOURS.day)).agg(F.max(unix_seconds("ts"))).collect()
    )
    if not max_ts_by_day:
        return
    tables.merge(FIRST_BARS, batch)
    prev_open_hour = tables.note.get(
        "forming_hour", max(max_ts_by_day.values()) // HOUR
    )
    tables.note["forming_hour"] = open_hour = max(
        prev_open_hour, max(max_ts_by_day.values()) // HOUR
    )

    hour = floor(unix_seconds("ts") / HOUR)
    batch_hours = (
        batch.select("symbol", hour.alias("hour"))
        .distinct()
        .withColumn("is_touched", lit(True))
    )
    closed_hour_bars = tables.rows(
        FIRST_BARS, {*max_ts_by_day, prev_open_hour * HOUR // DAY}
    ).filter(hour < open_hour)
    # Repartition by symbol and hour once so the join, deduplication and roll-up share one shuffle.
    keys = ["symbol", "hour"]
    partitioned = closed_hour_bars.withColumn("hour", hour).repartition(
        task_count(closed_hour_bars), *keys
    )
    affected = partitioned.join(batch_hours.hint("shuffle_hash"), keys, "left").filter(
        f"is_touched OR hour = {prev_open_hour}"
    )
    deduplicated = drop_incomplete_bars(
        FIRST_BARS.resolved(affected.drop("is_touched"), within=["hour"])
    )
    tables.append(HOURS, roll_up(deduplicated, floor_time("ts", HOUR), keys))


def hourly_bars(spark: SparkSession, feed: Feed, out: str) -> DataFrame:
    """Maintain a table of closed hourly bars, built from each bar's first version and updated as late bars arrive."""
    return process_feed(spark, feed, BAR_SCHEMA, out, hourly_batch).read(HOURS)


def _period_start() -> Column:
    return window("ts", "24 hours", "6 hours")["start"].alias("period_start")


def _aggregate_volume_periods(bars: DataFrame) -> DataFrame:
    """Compute volume statistics per symbol and sliding window.

    Volumes are first collected into 6-hour buckets, so only those small arrays fan out to the four overlapping windows.
    """
    buckets = bars.filter(finite_or_null("volume").isNotNull()).groupBy(
        "symbol", floor_time("ts", 6 * HOUR).alias("ts")
    )
    windows = aggregate_named(buckets, volumes="collect_list(volume)").groupBy(
        "symbol", _period_start()
    )
    return aggregate_named(
        windows, volumes="sort_array(flatten(collect_list(volumes)))"
    ).selectExpr(
        "symbol",
        "period_start",
        "bigint(size(volumes)) AS n_bars",
        "aggregate(volumes, 0D, (total, volume) -> total + volume) / size(volumes) AS mean_volume",
        "array_max(volumes) AS max_volume",
        "volumes[int(rint(0.5D * (size(volumes) - 1)))] AS median_volume",
        "volumes[int(rint(0.95D * (size(volumes) - 1)))] AS q95_volume",
    )


def sliding_volume_batch(batch: DataFrame, tables: TableStore) -> None:
    """Recompute the ``VOLUME_PERIODS`` windows affected by the batch, which can extend into adjacent days."""
    days = {
        day + offset for day in FIRST_VOLUMES.days_of(batch) for offset in (-1, 0, 1)
    }
    tables.merge(FIRST_VOLUMES, batch)
    buckets = batch.select("symbol", floor_time("ts", 6 * HOUR).alias("ts")).distinct()
    volumes = FIRST_VOLUMES.resolved(tables.rows(FIRST_VOLUMES, days))
    affected_windows = buckets.select("symbol", _period_start())
    tables.append(
        VOLUME_PERIODS,
        _aggregate_volume_periods(volumes).join(
            affected_windows, list(VOLUME_PERIODS.key), "left_semi"
        ),
    )


def sliding_volume(spark: SparkSession, feed: Feed, out: str) -> DataFrame:
    """Maintain per-symbol volume statistics over 24-hour windows that slide every 6 hours."""
    return process_feed(spark, feed, BAR_SCHEMA, out, sliding_volume_batch).read(
        VOLUME_PERIODS
    )
