"""Scan the lake for entry signals and prepare stored signals for backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from candlemill.functions.grids import create_parameter_df
from candlemill.functions.times import ALL_TIME, Period
from candlemill.market.benchmarks import Benchmarks
from candlemill.market.panel import with_features
from candlemill.market.strength import relative_strength
from candlemill.operators.fingerprint import version_of
from candlemill.operators.ordered import with_row_number
from candlemill.operators.resample import days_of
from candlemill.operators.series import Series
from candlemill.plans.market_tables import read_filtered_lake, write_strength
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.bars import FEATURE_INPUTS, packed_bars, read_lake
from candlemill.sources.outputs import (
    Run,
    read_finished_keys,
    read_from_all_runs,
    build_checkpoint_key,
)
from candlemill.sources.signals import compact, read_signals, write_signals
from candlemill.sources.symbols import with_bars_flag
from candlemill.sources.tables import read_predictions, read_table
from candlemill.trading import long_entries, short_entries
from candlemill.trading.filters import ScanFilters
from candlemill.trading.gates import with_predictions
from candlemill.trading.long_entries import LongEntry
from candlemill.trading.short_entries import FAMILIES, ShortEntry

Entry = ShortEntry | LongEntry
# Maximum number of symbols listed in an error message. The message points to a table with the full list.
MAX_SYMBOLS_IN_ERROR = 100


class MissingBarsError(ValueError):
    """Raised when signals reference symbols that have no bars in the lake."""


@dataclass(frozen=True)
class Scan:
    """An entry signal scan over a lake, filtered by watch list and period."""

    spark: SparkSession
    lake: str
    symbols: str
    period: Period = ALL_TIME
    filters: ScanFilters = ScanFilters()

    @cached_property
    def bars(self) -> Series:
        """The cleaned bars, packed on first access."""
        return packed_bars(
            read_filtered_lake(self.spark, self.lake, self.symbols, self.period),
            FEATURE_INPUTS,
        )

    @cached_property
    def version(self) -> str:
        """A fingerprint of the raw bars in scope, reflecting new bars, corrections, the watch list and the period."""
        return version_of(
            read_filtered_lake(self.spark, self.lake, self.symbols, self.period)
        )

    def detect(self, entries: Sequence[Entry], strength_df: DataFrame) -> DataFrame:
        """Return the signals for every entry configuration, identified by ``entry_tag``."""
        shorts = [entry for entry in entries if isinstance(entry, ShortEntry)]
        longs = [entry for entry in entries if isinstance(entry, LongEntry)]
        signal_dfs = [
            long_entries.signals(self.bars, strength_df, entry, self.filters)
            for entry in longs
        ]
        if shorts:
            signal_dfs.append(
                short_entries.signals(self.bars, strength_df, shorts, self.filters)
            )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), signal_dfs
        )

    def write_store(
        self, run: Run, entry: Entry, benchmarks: Benchmarks, sentiment: str = ""
    ) -> DataFrame:
        """Write a run's ``strength`` and ``signals`` tables, including all features used by the signal filter.

        Returns the signals read back from storage. ``vol_spike`` is true for longs, which require a volume spike,
        and null for shorts, where it is not evaluated.
        """
        daily_df = days_of(self.bars)
        steps = [
            lambda: checkpoint(
                self.detect([entry], relative_strength(daily_df)).drop(
                    "entry_tag", "signal_id"
                )
            ),
            partial(write_strength, run, daily_df),
        ]
        signals_df, _ = run_concurrently(self.spark, steps)
        signals_df = signals_df.withColumn(
            "vol_spike",
            lit(True if isinstance(entry, LongEntry) else None).cast("boolean"),
        )
        sentiment_df = read_table(self.spark, sentiment) if sentiment else None
        enriched_df = compact(
            with_features(signals_df, self.bars, benchmarks, sentiment_df),
            exact=signals_df.columns,
        )
        written_df = write_signals(
            run, with_row_number(enriched_df, "signal_id", ["ts", "symbol"])
        )
        run.note["n_signals"] = signals_df.count()
        if written_df.count() != run.note["n_signals"]:
            raise RuntimeError("adding features changed the number of signals")
        return written_df

    def stored_signals(self, entries: Sequence[Entry], cache_dir: str) -> DataFrame:
        """Run ``detect``, reusing results in ``cache_dir`` for the same entry configuration, bars and filters."""
        cache_keys = {
            entry: build_checkpoint_key(entry.tag, entry, self.version, self.filters)
            for entry in entries
        }
        finished_keys = read_finished_keys(self.spark, cache_dir)
        if pending := {
            entry: key for entry, key in cache_keys.items() if key not in finished_keys
        }:
            signals_df = self.detect(
                list(pending), relative_strength(days_of(self.bars))
            )
            key_lookup = create_parameter_df(
                self.spark,
                [
                    {"entry_tag": entry.tag, "key": cache_keys[entry]}
                    for entry in pending
                ],
            )
            with Run(self.spark, cache_dir) as run:
                keyed_df = checkpoint(
                    signals_df.join(broadcast(key_lookup), "entry_tag")
                )
                run.parquet("signals", keyed_df, by=["key"], order=["symbol", "ts"])
                run.note["keys"] = list(pending.values())
        stored_df = read_from_all_runs(self.spark, cache_dir, "signals")
        return stored_df.filter(col("key").isin(*cache_keys.values())).drop("key")


def scan_short(
    spark: SparkSession,
    lake: str,
    symbols: str,
    out: str,
    period: Period = ALL_TIME,
    entry: ShortEntry = ShortEntry(),
    filters: ScanFilters = ScanFilters(),
    benchmarks: Benchmarks = Benchmarks(),
    sentiment: str = "",
) -> DataFrame:
    """Find short entries after a sharp rally stalls, and store them with their features.

    Market sentiment is computed from the scanned bars unless ``sentiment`` points to a precomputed panel.
    """
    with Run(spark, out) as run:
        return Scan(spark, lake, symbols, period, filters).write_store(
            run, entry, benchmarks, sentiment
        )


def scan_long(
    spark: SparkSession,
    lake: str,
    symbols: str,
    out: str,
    period: Period = ALL_TIME,
    entry: LongEntry = LongEntry(),
    filters: ScanFilters = ScanFilters(),
    benchmarks: Benchmarks = Benchmarks(),
    sentiment: str = "",
) -> DataFrame:
    """Find long entries on a retested daily breakout, and store them with their features.

    Market sentiment is computed from the scanned bars unless ``sentiment`` points to a precomputed panel.
    """
    with Run(spark, out) as run:
        return Scan(spark, lake, symbols, period, filters).write_store(
            run, entry, benchmarks, sentiment
        )


def scan_families(
    spark: SparkSession,
    lake: str,
    symbols: str,
    out: str,
    period: Period = ALL_TIME,
    families: Sequence[str] = tuple(FAMILIES),
) -> DataFrame:
    """Detect signals for all configurations of the given strategy families in one batch, reusing cached results."""
    family_entries = [
        (family, entry) for family in families for entry in FAMILIES[family]
    ]
    signals = Scan(spark, lake, symbols, period).stored_signals(
        [entry for _, entry in family_entries], out
    )
    param_rows = [
        {"entry_tag": entry.tag, "family": family, **asdict(entry)}
        for family, entry in family_entries
    ]
    return (
        broadcast(create_parameter_df(spark, param_rows))
        .join(signals.drop("entry_rule"), "entry_tag")
        .drop("entry_tag")
    )


def _raise_missing_bars(run: Run, unmatched_df: DataFrame) -> None:
    missing_symbols = run.table(
        "symbols_without_bars", unmatched_df.groupBy("symbol").count()
    )
    total = missing_symbols.count()
    names = [
        str(row.symbol)
        for row in missing_symbols.orderBy("symbol").take(MAX_SYMBOLS_IN_ERROR)
    ]
    suffix = f" and {total - len(names)} more" if total > len(names) else ""
    raise MissingBarsError(
        f"no bars for {total} symbols: {', '.join(names)}{suffix}; all are listed in {run.path('symbols_without_bars')}"
    )


def preflight(
    spark: SparkSession,
    signals: str,
    lake: str,
    out: str,
    period: Period = Period("2023-01-01"),
    strict: bool = False,
) -> DataFrame:
    """Filter signals to a period, flag those whose symbol has no bars, and number the rest chronologically.

    With ``strict``, symbols without bars are written to the run's ``symbols_without_bars`` table and
    ``MissingBarsError`` is raised.
    """
    period_signals = read_signals(spark, signals).filter(period.contains("ts"))
    flagged_df = checkpoint(with_bars_flag(period_signals, read_lake(spark, lake)))
    unmatched_df = flagged_df.filter("NOT kept")
    if strict and not unmatched_df.isEmpty():
        _raise_missing_bars(Run(spark, out), unmatched_df)
    stats_df = flagged_df.selectExpr(
        "string(max(ts)) AS latest_signal",
        "count_if(kept) AS n_kept",
        "count_if(NOT kept) AS n_dropped",
        "count(DISTINCT IF(kept, symbol, NULL)) AS n_symbols",
    )

    def write_valid_signals() -> DataFrame:
        valid_df = with_row_number(
            flagged_df.filter("kept"), "seq_no", ["ts", "symbol", "signal_id"]
        )
        return run.table("signals", valid_df, order=["seq_no"])

    with Run(spark, out) as run:
        written_df, stats = run_concurrently(
            spark, [write_valid_signals, stats_df.first]
        )
        run.json("scope.json", {"period": asdict(period), **stats.asDict()})
    return written_df.unionByName(unmatched_df, allowMissingColumns=True)


def attach_predictions(
    spark: SparkSession,
    signals: str,
    predictions: str,
    out: str,
    max_age_minutes: int = 10,
) -> DataFrame:
    """As-of join each signal to the latest prediction within ``max_age_minutes``, and report the match count."""
    joined_df = with_predictions(
        read_signals(spark, signals),
        read_predictions(spark, predictions),
        max_age_minutes,
    )
    with Run(spark, out) as run:
        written_df = run.table("signals", joined_df)
        coverage = written_df.selectExpr(
            "count(*) AS n_signals", "count(meta_p) AS n_matched"
        ).first()
        run.json("coverage.json", coverage.asDict())
    return written_df
