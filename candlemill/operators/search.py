"""Find the first bar after an event that meets a condition, without joining the event to every bar.

Packed bars are indexed with min/max statistics per day and month. A search narrows from a symbol's months to a
month's days to a day's bars through three equi-joins, and descends into at most two spans per level. Each event
therefore scans a few hundred values, whether its match is minutes or years away.

Times and conditions are SQL expressions over an event's columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candlemill.functions.expressions import (
    derive,
    aggregate_named,
    inline_struct_fields,
)
from candlemill.operators.series import Series
from candlemill.session import checkpoint

DAYS_PER_MONTH = 32

# Maps each span field to its source bar column and aggregate function. A single bar is the smallest span.
SPAN_FIELDS = {
    "first_ts": ("ts", "min"),
    "last_ts": ("ts", "max"),
    "high": ("high", "max"),
    "low": ("low", "min"),
    "max_close": ("close", "max"),
    "min_close": ("close", "min"),
}
BAR_FIELDS = ("ts", "high", "low", "close")


def just_after(ts: str) -> str:
    """Return a SQL expression for the earliest timestamp strictly after ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) + 1)"


def _bar_as_span(position: str) -> dict[str, str]:
    """Return the span field expressions for the bar at ``position`` in a day's arrays."""
    return {name: f"_{column}[{position}]" for name, (column, _) in SPAN_FIELDS.items()}


def _roll_up_spans(spans: DataFrame, parent_expr: str) -> DataFrame:
    """Aggregate spans to their parent level, collecting the child spans into ``_parts`` in time order."""
    parts_expr = f"sort_array(collect_list(struct(number, {', '.join(SPAN_FIELDS)})))"
    min_max_aggs = {
        name: f"{agg_func}({name})" for name, (_, agg_func) in SPAN_FIELDS.items()
    }
    parent_spans = aggregate_named(
        spans.groupBy("symbol", expr(parent_expr).alias("parent")),
        _parts=parts_expr,
        **min_max_aggs,
    )
    return parent_spans.withColumnRenamed("parent", "number")


@dataclass(frozen=True)
class BarIndex:
    """A three-level index of packed bars: days hold the arrays; months and symbols list child spans in ``_parts``."""

    bars: Series
    days: DataFrame
    months: DataFrame
    symbols: DataFrame

    @classmethod
    def of(cls, bars: Series) -> BarIndex:
        """Build the index from bars packed by day."""
        min_max_exprs = [
            f"array_{agg_func}({column}) AS {name}"
            for name, (column, agg_func) in SPAN_FIELDS.items()
        ]
        day_spans = bars.slabs.selectExpr("symbol", "slab AS number", *min_max_exprs)
        days = bars.slabs.selectExpr(
            "symbol", "slab AS number", *(f"{name} AS _{name}" for name in BAR_FIELDS)
        )
        months = checkpoint(
            _roll_up_spans(day_spans, f"floor(number / {DAYS_PER_MONTH})")
        )
        return cls(bars, days, months, _roll_up_spans(months, "symbol"))

    def next_bar(self, events: DataFrame, output_col: str, start: str) -> DataFrame:
        """Add the first bar at or after ``start``, using ``first_bar`` without a condition."""
        return self.first_bar(events, output_col, start, until=start)

    def first_bar(
        self,
        events: DataFrame,
        output_col: str,
        start: str,
        until: str,
        condition: str = "",
    ) -> DataFrame:
        """Add the symbol's first matching bar, as the struct ``output_col``, and its ``last_ts`` to distinct events.

        A bar at or after ``start`` matches if it meets ``condition``, is at or after ``until`` (null for no limit) or
        is the symbol's last. ``condition`` must hold for a ``span`` if and only if it holds for one of its bars, e.g.
        ``span.low <= stop``. Events with no bar at or after ``start`` are dropped.
        """
        columns = list(dict.fromkeys([*events.columns, "last_ts"]))
        is_match = f"span.last_ts >= _start AND (span.last_ts >= _until OR {condition or 'false'})"
        # The span containing the start may match only because of earlier bars, so search the next match as well.
        n_candidates = "IF(get(_hits, 0).first_ts >= _start OR get(_hits, 0).last_ts >= _until, 1, 2)"
        candidate_exprs = [
            *columns,
            "_start",
            "_until",
            f"explode(slice(_hits.number, 1, {n_candidates})) AS number",
        ]

        candidates = events.drop("last_ts").join(
            self.symbols.select("symbol", "last_ts", "_parts"), "symbol"
        )
        candidates = derive(candidates, _start=start, _until=f"least({until}, last_ts)")
        for level in (
            self.months.select("symbol", "number", "_parts"),
            self.days.hint("merge"),
        ):
            pruned = derive(
                candidates, _hits=f"filter(_parts, span -> {is_match})"
            ).selectExpr(*candidate_exprs)
            candidates = pruned.join(level, ["symbol", "number"])
        current_matches, previous_matches = (
            inline_struct_fields(is_match, "span", _bar_as_span(position))
            for position in ("_i", "_i - 1")
        )
        # Codegen fuses the generator and its filter into one loop; a higher-order function would be interpreted.
        matches = (
            candidates.selectExpr("*", "posexplode(_ts) AS (_i, _time)")
            .filter(
                f"IF({current_matches}, IF(_i = 0, true, ({previous_matches}) IS NOT TRUE), false)"
            )
            .selectExpr(
                *columns, *(f"_{field}[_i] AS _{field}" for field in BAR_FIELDS)
            )
        )

        if not condition:
            fields = (f"_{field} AS {field}" for field in BAR_FIELDS)
            return matches.selectExpr(
                *columns, f"struct({', '.join(fields)}) AS {output_col}"
            )
        fields = (f"min_by(_{field}, _ts) AS {field}" for field in BAR_FIELDS)
        return aggregate_named(
            matches.groupBy(*columns), **{output_col: f"struct({', '.join(fields)})"}
        )
