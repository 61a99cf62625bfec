"""Steps shared by all exit strategies: fill the entry, set stop and target, find the exit bar and compute PnL.

A trade's R-multiple depends only on its signal and later bars, never on other trades, so all signals are labelled
at once. An order is an entry with one exit rule's parameters as columns, so a parameter grid is evaluated as
extra rows rather than in a loop. Bars are represented as struct columns, and formulas as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from candlemill.functions.expressions import derive
from candlemill.functions.grids import explode_parameters
from candlemill.operators.search import BarIndex, just_after
from candlemill.sources.tables import DIRECTION_EXPR

TRAIL_MODES = ("close", "extreme", "off")
VWAP_MODES = ("static", "dynamic")
# VWAP anchor points, mapped to the signal columns that each requires.
VWAP_ANCHORS = {
    "breakout": ("break_level",),
    "signal": ("break_level", "break_ts"),
    "entry": (),
}
# Hourly ATR sources that dynamic levels can use instead of the entry ATR, mapped to their lag in hours.
HOURLY_ATR_LAGS = {"hour": 0, "closed_hour": 1}
# Stop and target multipliers by benchmark MACD state: (histogram negative, line and histogram both positive).
MARKET_SCALES = {"sl_mult": (1.15, 0.9), "tp_mult": (0.85, 1.15)}
MARKET_STATE_COLUMNS = ("bench_macd_hist_4h", "bench_macd_line_4h")
# A stop closer to the entry than this fraction of the price is too tight to be meaningful.
MIN_DISTANCE_RATIO = 0.0001
HAS_USABLE_ATR = f"coalesce(atr > 0 AND try_divide(atr, entry_price) >= {MIN_DISTANCE_RATIO}D, false)"


@dataclass(frozen=True)
class Costs:
    """Transaction costs as fractions of price: slippage added to every entry, the fee per fill and bid-ask spread."""

    slippage: float = 0.002
    fee_rate: float = 0.00055
    spread: float = 0.0


@dataclass(frozen=True)
class ExitRule:
    """Stop-loss and take-profit distances from the entry in ATR multiples, and a time limit in hours (0 for none).

    ``market_scaled`` adjusts both distances by ``MARKET_SCALES``. With a ``trail_mode``, ``first_share`` of the
    position is closed at a first target and the rest uses a trailing stop; see ``trailing``. With a ``vwap_mode``,
    a long's levels are set around the VWAP anchored at ``vwap_anchor``. In dynamic mode, ``vwap_range`` selects the
    ATR that determines their distances; see ``vwap``.
    """

    sl_mult: float = 2.0
    tp_mult: float = 8.0
    limit_hours: int = 72
    market_scaled: bool = False
    trail_mode: str = ""
    first_target_mult: float = 5.0
    first_share: float = 0.5
    trail_mult: float = 1.0
    vwap_mode: str = ""
    vwap_anchor: str = "breakout"
    vwap_range: str = "entry"

    def __post_init__(self) -> None:
        if self.trail_mode not in ("", *TRAIL_MODES) or self.vwap_mode not in (
            "",
            *VWAP_MODES,
        ):
            raise ValueError(
                f"trail_mode must be one of {TRAIL_MODES} and vwap_mode one of {VWAP_MODES}, or empty"
            )
        if self.vwap_anchor not in VWAP_ANCHORS:
            raise ValueError(f"vwap_anchor must be one of {tuple(VWAP_ANCHORS)}")
        if self.vwap_range != "entry" and (
            self.vwap_range not in HOURLY_ATR_LAGS or self.vwap_mode != "dynamic"
        ):
            raise ValueError(
                f"vwap_range must be 'entry', or with vwap_mode 'dynamic' one of {tuple(HOURLY_ATR_LAGS)}"
            )

    @property
    def tag(self) -> str:
        """A human-readable identifier that is unique to this rule's exit behaviour."""
        trail = f"take{self.first_share:g}at{self.first_target_mult:g}_trail{self.trail_mult:g}{self.trail_mode}"
        options = {
            "scaled": self.market_scaled,
            trail: self.trail_mode,
            f"vwap-{self.vwap_mode}": self.vwap_mode,
        }
        options[f"from-{self.vwap_anchor}"] = self.vwap_anchor != "breakout"
        options[f"range-{self.vwap_range}"] = self.vwap_range != "entry"
        levels = f"sl{self.sl_mult:g}_tp{self.tp_mult:g}_hours{self.limit_hours}"
        return "_".join(
            [levels, *(name for name, is_enabled in options.items() if is_enabled)]
        )

    @property
    def signal_columns(self) -> tuple[str, ...]:
        """The signal columns this rule requires in addition to side and prices."""
        anchor_columns = VWAP_ANCHORS[self.vwap_anchor] if self.vwap_mode else ()
        return (*(MARKET_STATE_COLUMNS if self.market_scaled else ()), *anchor_columns)


def enter(signals: DataFrame, index: BarIndex, costs: Costs = Costs()) -> DataFrame:
    """Fill each signal at its symbol's first bar at or after ``ts``, dropping signals with no such bar.

    Adds ``entry_bar``, ``entry_ts``, ``entry_price`` and ``direction``. A signal filled on a later bar uses that
    bar's close. Exit costs are carried in ``fee_rate`` and ``quote``, the multiplier that converts bar prices to
    executable bid or ask prices.
    """
    entries = derive(
        index.next_bar(signals, "entry_bar", "ts"),
        entry_ts="entry_bar.ts",
        entry_price=f"IF(entry_bar.ts = ts, entry, entry_bar.close) * {1 + costs.slippage}D",
        direction=DIRECTION_EXPR,
        quote=f"1 - {DIRECTION_EXPR} * {costs.spread / 2}D",
        fee_rate=f"{costs.fee_rate}D",
    )
    return entries.drop("side", "entry")


def place(
    entries: DataFrame, rules: Sequence[ExitRule], extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Create one order per entry and exit rule (``exit_tag``), with ``stop``, ``target`` and ``deadline``.

    Entries without a usable ``atr`` are dropped. ``risk`` is the distance from the entry to the stop.
    ``extra_fields`` lists additional rule fields to add as columns, as ``"name type"`` DDL strings.
    """
    base_fields = [
        "exit_tag string",
        "sl_mult double",
        "tp_mult double",
        "limit_hours int",
        "market_scaled boolean",
    ]
    params_by_tag = {rule.tag: asdict(rule) | {"exit_tag": rule.tag} for rule in rules}
    orders = entries.filter(HAS_USABLE_ATR).select(
        "*",
        explode_parameters(
            params_by_tag.values(), ", ".join([*base_fields, *extra_fields])
        ),
    )
    if any(rule.market_scaled for rule in rules):
        orders = _apply_market_scaling(orders).drop(*MARKET_STATE_COLUMNS)
    orders_with_levels = derive(
        orders,
        risk="sl_mult * atr",
        stop="entry_price - direction * sl_mult * atr",
        target="entry_price + direction * tp_mult * atr",
        deadline="timestampadd(HOUR, nullif(limit_hours, 0), entry_ts)",
    )
    return orders_with_levels.drop("limit_hours", "market_scaled")


def _apply_market_scaling(orders: DataFrame) -> DataFrame:
    is_bearish = "market_scaled AND bench_macd_hist_4h < 0"
    is_bullish = "market_scaled AND bench_macd_hist_4h > 0 AND bench_macd_line_4h > 0"
    factors = {
        name: f"IF({is_bearish}, {bear_mult}D, IF({is_bullish}, {bull_mult}D, 1))"
        for name, (bear_mult, bull_mult) in MARKET_SCALES.items()
    }
    return derive(
        orders, **{name: f"{name} * {factor}" for name, factor in factors.items()}
    )


def best_quote(high: str, low: str) -> str:
    """Build a SQL expression for the position's best executable price between ``low`` and ``high``."""
    return f"IF(direction > 0, {high}, {low}) * quote"


def reaches_adverse_level(bar: str, level: str) -> str:
    """Build a SQL predicate for whether ``bar`` reaches ``level`` moving against the position."""
    return f"direction * ({best_quote(f'{bar}.low', f'{bar}.high')} - ({level})) <= 0"


def reaches_favourable_level(bar: str, level: str) -> str:
    """Build a SQL predicate for whether ``bar`` reaches ``level`` moving in the position's favour."""
    return f"direction * ({best_quote(f'{bar}.high', f'{bar}.low')} - ({level})) >= 0"


STOPPED_AT_ENTRY = reaches_adverse_level("entry_bar", "stop")
# The exit search starts after the entry bar, unless that bar already hits the stop.
EARLIEST_EXIT_TS = f"IF({STOPPED_AT_ENTRY}, entry_ts, {just_after('entry_ts')})"


def with_exit_bar(
    orders: DataFrame,
    index: BarIndex,
    start: str = EARLIEST_EXIT_TS,
    stop: str = "stop",
    target: str = "target",
) -> DataFrame:
    """Add ``exit_bar``, the first bar at or after ``start`` that hits ``stop`` or ``target`` or reaches the deadline.

    A null level is never hit.
    """
    bounds = {
        "_floor": f"IF(direction > 0, {stop}, {target})",
        "_ceiling": f"IF(direction > 0, {target}, {stop})",
    }
    hits_bound = "span.low * quote <= _floor OR span.high * quote >= _ceiling"
    search_df = derive(orders, _from=start, **bounds).drop("entry_bar", "exit_bar")
    return index.first_bar(search_df, "exit_bar", "_from", "deadline", hits_bound).drop(
        "_from", *bounds
    )


def with_outcome(orders: DataFrame, avg_exit_price: str = "exit_price") -> DataFrame:
    """Derive ``exit_ts``, ``exit_reason``, ``exit_price`` and PnL net of fees from ``exit_bar``.

    PnL is reported as ``pnl_per_unit`` and as ``pnl_r``, a multiple of the initial risk. ``avg_exit_price`` is a SQL
    expression for the position's average exit fill price.
    """
    trailing_stop = "trail" if "trail" in orders.columns else "double(NULL)"
    reason = f"""
        CASE WHEN exit_bar.ts = entry_ts THEN 'immediate_sl'
             WHEN {reaches_adverse_level("exit_bar", "stop")} THEN 'sl'
             WHEN {reaches_favourable_level("exit_bar", "target")} THEN 'tp_final'
             WHEN {reaches_adverse_level("exit_bar", trailing_stop)} THEN 'trail'
             ELSE 'time' END"""
    price = f"decode(exit_reason, 'tp_final', target, 'trail', {trailing_stop}, 'time', exit_bar.close * quote, stop)"
    fees = f"fee_rate * (entry_price + IF(exit_ts = entry_ts, entry_price, {avg_exit_price}))"
    return (
        orders.transform(derive, exit_ts="exit_bar.ts", exit_reason=reason)
        .transform(derive, exit_price=price)
        .transform(
            derive,
            pnl_per_unit=f"direction * ({avg_exit_price} - entry_price) - {fees}",
        )
        .transform(derive, pnl_r="pnl_per_unit / risk")
        .drop("exit_bar")
    )
