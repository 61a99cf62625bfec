"""Convert signals into a book of sized trades with an equity curve."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when, xxhash64

from candlemill.market.timeframes import hourly_atr, join_hourly
from candlemill.operators.ordered import with_running_aggregates
from candlemill.operators.search import BarIndex
from candlemill.operators.series import Series
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.columns import require_columns
from candlemill.trading import labels, locks, orders
from candlemill.trading.gates import MarketGates
from candlemill.trading.locks import Locks
from candlemill.trading.orders import Costs, ExitRule

INITIAL_EQUITY = 2000.0
SIGNAL_COLUMNS = ("signal_id", "symbol", "ts", "side", "entry")
LABEL_COLUMNS = (
    "signal_id",
    "symbol",
    "ts",
    "exit_tag",
    "direction",
    "entry_ts",
    "entry_price",
    "atr",
    "sl_mult",
    "risk",
    "stop",
    "target",
    "exit_ts",
    "exit_price",
    "exit_reason",
    "pnl_r",
)
EQUITY_COLUMNS = ("trade_no", "exit_ts", "equity")


@dataclass(frozen=True)
class PositionSizing:
    """Fixed-risk position sizing with a notional cap. Sizes never depend on earlier results.

    The risk per trade is ``risk_share`` of the starting ``equity`` if set, otherwise ``risk_cash``.
    """

    equity: float = INITIAL_EQUITY
    risk_cash: float = 100.0
    risk_share: float | None = None
    margin_share: float = 0.25
    max_leverage: float = 10.0

    def quantity(
        self, price: Column, stop_distance: Column, size_mult: Column | float = 1.0
    ) -> Column:
        """Return the position size in units, or null unless both price and stop distance are positive."""
        risk = (
            self.risk_cash if self.risk_share is None else self.risk_share * self.equity
        )
        max_notional = self.equity * self.margin_share * self.max_leverage
        return when(
            (price > 0) & (stop_distance > 0),
            least(risk * size_mult / stop_distance, max_notional / price),
        )


@dataclass(frozen=True)
class TradingRules:
    """Backtest settings other than exit rules. Without ``locks`` every signal is traded, e.g. for training data."""

    min_rs_pct: float = 70.0
    unknown_strength_passes: bool = True
    market_gates: MarketGates | None = None
    costs: Costs = Costs()
    sizing: PositionSizing = PositionSizing()
    locks: Locks | None = Locks()

    def strong(self, signals: DataFrame) -> DataFrame:
        """Filter signals by minimum relative strength. Input without an ``rs_pct`` column is returned unchanged."""
        is_strong = coalesce(
            col("rs_pct") >= self.min_rs_pct, lit(self.unknown_strength_passes)
        )
        return signals.filter(is_strong) if "rs_pct" in signals.columns else signals


def required_signal_columns(exit_rules: Sequence[ExitRule]) -> list[str]:
    """Return the signal columns required to trade with the given exit rules."""
    return list(
        dict.fromkeys(
            [
                *SIGNAL_COLUMNS,
                *(name for rule in exit_rules for name in rule.signal_columns),
            ]
        )
    )


@dataclass(frozen=True)
class MarketData:
    """The bar index and hourly ATR, computed once and shared by all configurations in a parameter sweep."""

    index: BarIndex
    hourly_atr: DataFrame

    @classmethod
    def of(cls, bars: Series) -> MarketData:
        """Build the bar index and hourly ATR from packed bars."""
        jobs = [lambda: BarIndex.of(bars), lambda: checkpoint(hourly_atr(bars))]
        return cls(*run_concurrently(bars.slabs.sparkSession, jobs))

    def enter(
        self,
        signals: DataFrame,
        exit_rules: Sequence[ExitRule],
        costs: Costs,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Simulate entry fills and add ``atr``, the ATR of the hour containing each entry bar."""
        columns = [*required_signal_columns(exit_rules), *extra_columns]
        entries = orders.enter(
            require_columns(signals, columns, "signals to trade").select(*columns),
            self.index,
            costs,
        )
        return join_hourly(entries, self.hourly_atr, "entry_ts").withColumnRenamed(
            "atr_1h", "atr"
        )

    def label(
        self,
        entries: DataFrame,
        exit_rules: Sequence[ExitRule],
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return one labelled row per entry and exit rule, with ``LABEL_COLUMNS`` and ``extra_columns``."""
        return labels.label(entries, self.index, exit_rules).select(
            *LABEL_COLUMNS, *extra_columns
        )


def simulate_trades(
    labelled_df: DataFrame,
    book_keys: Sequence[str] = (),
    rules: TradingRules = TradingRules(),
) -> DataFrame:
    """Return each book's trades with ``qty``, ``pnl``, ``trade_no`` in signal order and running ``equity``.

    Each ``book_keys`` group is simulated independently. An optional ``size_mult`` column scales the risk.
    """
    trades = (
        locks.taken(labelled_df, book_keys, rules.locks) if rules.locks else labelled_df
    )
    stop_distance = col("risk")
    size_mult = col("size_mult") if "size_mult" in trades.columns else 1.0
    quantity = rules.sizing.quantity(col("entry_price"), stop_distance, size_mult)
    sized_df = checkpoint(
        trades.withColumns(
            {"qty": quantity, "pnl": col("pnl_r") * stop_distance * quantity}
        )
    )
    cumulative_df = with_running_aggregates(
        sized_df,
        book_keys,
        ["ts", "symbol", "signal_id"],
        sums={"trade_no": lit(1), "equity": "pnl"},
    )
    return cumulative_df.withColumn("equity", rules.sizing.equity + col("equity"))


def to_trade_store_schema(trades: DataFrame) -> DataFrame:
    """Rename columns to match the trade store schema and add a ``trade_id`` that is unique across variants."""
    trade_id = (
        xxhash64("variant", "trade_no")
        if "variant" in trades.columns
        else col("trade_no")
    )
    renamed_df = trades.withColumnsRenamed(
        {"atr": "atr_at_entry", "stop": "sl", "target": "tp"}
    )
    return renamed_df.select(trade_id.alias("trade_id"), "*")
