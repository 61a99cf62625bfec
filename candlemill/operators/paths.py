"""Event price paths: the bars of an event's symbol from ``start`` to ``end``, inclusive.

The range join is implemented as an equi-join on symbol and day. Bars stay packed, so an event is exploded to one row
per day of its path, and only the first and last days are filtered bar by bar. Events must be distinct, and those
with no bars in range are dropped. Times and conditions are SQL expressions over an event's columns.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from candlemill.functions.expressions import (
    derive,
    aggregate_named,
    inline_struct_fields,
)
from candlemill.operators.series import Series

DAY_KEY = ["symbol", "_day"]
IS_ON_PATH = "bar.ts >= _start AND bar.ts <= _end"
# Fields returned for the bar at which a scan stops; ``atr`` is included only if the bars have it.
BAR_FIELDS = ("ts", "high", "low", "close", "atr")


def typical_price(bar: str) -> str:
    """Return a SQL expression for the mean of a bar's high, low and close."""
    return f"({bar}.high + {bar}.low + {bar}.close) / 3"


class PathAggregate(NamedTuple):
    """SQL for a path aggregate: the per-``bar`` term, null-safe merge template, aggregate function and empty value."""

    term: str
    plus: str
    aggregate: str
    empty: str = "double(NULL)"


def _sum_aggregate(term: str) -> PathAggregate:
    return PathAggregate(term, "coalesce({}, 0) + {}", "sum", "0D")


PATH_AGGREGATES = {
    "high": PathAggregate("bar.high", "greatest({}, {})", "max"),
    "low": PathAggregate("bar.low", "least({}, {})", "min"),
    "volume": _sum_aggregate("bar.volume"),
    "value": _sum_aggregate(f"{typical_price('bar')} * bar.volume"),
}


def _available_bar_fields(bars: Series) -> list[str]:
    return [name for name in BAR_FIELDS if name in bars.columns]


def _struct_expr(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _indexed_bar_expr(expression: str) -> str:
    """Rewrite the ``bar`` field references in an expression to read index ``_i`` of a day's arrays."""
    return inline_struct_fields(
        expression, "bar", {name: f"_{name}[_i]" for name in (*BAR_FIELDS, "volume")}
    )


def _daily_bar_arrays(bars: Series) -> DataFrame:
    arrays = [f"{name} AS _{name}" for name in (*_available_bar_fields(bars), "volume")]
    # Do not cast slab: a cast would stop the join from reusing the existing partitioning.
    return bars.slabs.selectExpr("symbol", "slab AS _day", *arrays)


def _explode_bars(days: DataFrame, timestamps_expr: str = "_ts") -> DataFrame:
    """Explode to one row per index ``_i``. This uses codegen, whereas a higher-order function would be interpreted."""
    return days.selectExpr("*", f"posexplode({timestamps_expr}) AS (_i, _time)")


def _explode_event_days(events: DataFrame, start: str, end: str) -> DataFrame:
    day_expr = "explode(sequence(bigint(unix_date(date(_start))), bigint(unix_date(date(_end)))))"
    return derive(derive(events, _start=start, _end=end), _day=day_expr)


def _join_days(event_days: DataFrame, days: DataFrame) -> DataFrame:
    return event_days.join(days.hint("merge"), DAY_KEY)


def _daily_path_aggregates(
    events: DataFrame, bars: Series, start: str, end: str, **extra_aggs: str
) -> DataFrame:
    """Aggregate each path to one row per event and day; ``_first`` is the index of the day's first bar on the path.

    ``extra_aggs`` are additional aggregates, computed over every ``bar`` of the day.
    """
    full_day_aggs = {
        f"whole_{name}": f"{agg.aggregate}({agg.term})"
        for name, agg in PATH_AGGREGATES.items()
    } | extra_aggs
    full_days = aggregate_named(
        _explode_bars(_daily_bar_arrays(bars)).groupBy(*DAY_KEY),
        **{name: _indexed_bar_expr(expr) for name, expr in full_day_aggs.items()},
    )

    joined = _join_days(
        _explode_event_days(events, start, end), _daily_bar_arrays(bars)
    )
    flagged = derive(
        joined, _is_whole="get(_ts, 0) >= _start AND try_element_at(_ts, -1) <= _end"
    )
    # Always keep the first bar as a placeholder for days that are fully covered or have no bar on the path.
    rows = _explode_bars(flagged, "IF(_is_whole, slice(_ts, 1, 1), _ts)").filter(
        _indexed_bar_expr(f"_i = 0 OR {IS_ON_PATH}")
    )
    partial_day_aggs = {"_first": f"min(IF({IS_ON_PATH}, _i, NULL))"}
    for name, agg in PATH_AGGREGATES.items():
        partial_day_aggs[f"cut_{name}"] = (
            f"{agg.aggregate}(IF({IS_ON_PATH}, {agg.term}, {agg.empty}))"
        )
    event_day_keys = [*events.columns, "_start", "_end", "_day"]
    partial_days = aggregate_named(
        rows.groupBy(*event_day_keys, "_is_whole"),
        **{name: _indexed_bar_expr(expr) for name, expr in partial_day_aggs.items()},
    )
    path_exprs = [
        f"IF(_is_whole, whole_{name}, cut_{name}) AS path_{name}"
        for name in PATH_AGGREGATES
    ]
    return partial_days.join(full_days.hint("shuffle_hash"), DAY_KEY).selectExpr(
        *event_day_keys, "_first", *extra_aggs, *path_exprs
    )


def with_path_aggregates(
    events: DataFrame, bars: Series, start: str, end: str
) -> DataFrame:
    """Add the ``PATH_AGGREGATES`` of each event's path as ``path_high``, ``path_low``, etc."""
    path_aggs = {
        f"path_{name}": f"{agg.aggregate}(path_{name})"
        for name, agg in PATH_AGGREGATES.items()
    }
    return aggregate_named(
        _daily_path_aggregates(events, bars, start, end).groupBy(*events.columns),
        **path_aggs,
    )


def filter_by_any_bar(
    events: DataFrame, bars: Series, start: str, end: str, condition: str
) -> DataFrame:
    """Return the events whose path has at least one ``bar`` matching ``condition``."""
    rows = _explode_bars(
        _join_days(_explode_event_days(events, start, end), _daily_bar_arrays(bars))
    )
    return (
        rows.filter(_indexed_bar_expr(f"{IS_ON_PATH} AND ({condition})"))
        .select(*events.columns)
        .distinct()
    )


def _candidate_stop_days(
    events: DataFrame, bars: Series, start: str, end: str, stops: str, is_quiet: str
) -> DataFrame:
    """Return the days on which a path may stop, pruning non-final quiet days and days after a close meets ``stops``."""
    fields = _available_bar_fields(bars)
    extra_aggs = {
        "lowest": _struct_expr(
            {name: f"min(bar.{name})" for name in (*fields, "volume")}
        ),
        "highest": _struct_expr(
            {name: f"max(bar.{name})" for name in (*fields, "volume")}
        ),
        "bar": _struct_expr({name: f"max_by(bar.{name}, _i)" for name in fields}),
    }
    event_keys = ", ".join(events.columns)
    preceding_window, cumulative_window = (
        f"OVER (PARTITION BY {event_keys} ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        for frame_end in ("1 PRECEDING", "CURRENT ROW")
    )
    running_aggs = {
        alias: _struct_expr(
            {
                name: f"{agg.aggregate}(path_{name}) {window}"
                for name, agg in PATH_AGGREGATES.items()
            }
        )
        for alias, window in (
            ("morning", preceding_window),
            ("evening", cumulative_window),
        )
    }
    stops_at_close = inline_struct_fields(
        stops, "path", {name: f"evening.{name}" for name in PATH_AGGREGATES}
    )
    return (
        _daily_path_aggregates(events, bars, start, end, **extra_aggs)
        .filter("_first IS NOT NULL")
        .transform(derive, **running_aggs)
        .transform(
            derive,
            _is_quiet=f"({is_quiet}) IS TRUE",
            _has_stopped=f"bool_or({stops_at_close}) {preceding_window}",
        )
        .filter("_has_stopped IS NOT TRUE AND (NOT _is_quiet OR bar.ts >= _end)")
        .select(
            *events.columns, "_end", "_day", "_first", "_is_quiet", "morning", "evening"
        )
    )


def scan_until_stop(
    events: DataFrame,
    bars: Series,
    start: str,
    end: str,
    stops: str,
    is_quiet: str = "false",
) -> DataFrame:
    """Scan each path until ``stops`` holds or the bar at ``end`` is reached, and add the ``bar`` and ``path`` structs.

    ``stops`` is a predicate on those structs: the current bar and the running ``PATH_AGGREGATES`` including it. Each
    day starts from the aggregates of the preceding days, so the days of a path are scanned independently.

    Days matching ``is_quiet`` skip the per-bar scan, so it must only hold when no bar of the day satisfies ``stops``.
    It is a predicate on the running aggregates at the start (``morning``) and end (``evening``) of the day, and on
    the daily minimum (``lowest``) and maximum (``highest``) of each bar field.
    """
    empty_aggs = _struct_expr(
        {name: agg.empty for name, agg in PATH_AGGREGATES.items()}
    )
    updated_aggs = _struct_expr(
        {
            name: agg.plus.format(f"state.today.{name}", agg.term)
            for name, agg in PATH_AGGREGATES.items()
        }
    )
    # Merge the day's aggregates last, so the path at the close equals ``evening`` with no floating-point drift.
    path_exprs = {
        name: f"({agg.plus.format(f'morning.{name}', f'today.{name}')})"
        for name, agg in PATH_AGGREGATES.items()
    }
    next_state = _struct_expr(
        {
            "i": "_i",
            "today": "today",
            "stopped": f"bar.ts = _end OR ({inline_struct_fields(stops, 'path', path_exprs)})",
        }
    )
    bar = _struct_expr({name: f"bar.{name}" for name in _available_bar_fields(bars)})
    path_at_stop = inline_struct_fields(
        _struct_expr(path_exprs),
        "today",
        {name: f"state.today.{name}" for name in PATH_AGGREGATES},
    )
    # A transform over a single-element array emulates a let binding in SQL.
    scan_expr = f"""aggregate(
        sequence(_first, size(_ts) - 1),
        struct(0 AS i, {empty_aggs} AS today, false AS stopped),
        (state, _i) -> IF(state.stopped, state, transform(array({updated_aggs}), today -> {next_state})[0]),
        state -> IF(state.stopped, transform(array(state.i), _i -> struct({bar} AS bar, {path_at_stop} AS path)), NULL)
    )"""
    end_index_array = "array_remove(array(int(array_position(_ts, _end)) - 1), -1)"
    daily_stop_expr = _indexed_bar_expr(
        f"IF(_is_quiet, transform({end_index_array}, _i -> struct({bar} AS bar, evening AS path)), {scan_expr})"
    )
    candidate_days = _join_days(
        _candidate_stop_days(events, bars, start, end, stops, is_quiet),
        _daily_bar_arrays(bars),
    )
    stops_by_day = candidate_days.selectExpr(
        *events.columns, f"explode({daily_stop_expr}) AS _stop"
    )
    first_stops = aggregate_named(
        stops_by_day.groupBy(*events.columns), _stop="min(_stop)"
    )
    return first_stops.select(*events.columns, "_stop.bar", "_stop.path")
