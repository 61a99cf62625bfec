"""Queries for auditing and enriching stored trades and screening their features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.plans import backfills, trade_research
from candlemill.queries.dataset import Dataset
from candlemill.research import (
    enrichment,
    exits,
    quality,
    regime_codes,
    screens,
    sequence,
)
from candlemill.research.targets import TARGETS, target_counts, with_targets
from candlemill.session import checkpoint, run_concurrently
from candlemill.sources.tables import (
    ENTRY_QUALITY_FEATURES,
    TRADE_FEATURES,
    distinct_trades,
)


def _trades_with_entry_ts(enriched: DataFrame, columns: Sequence[str]) -> DataFrame:
    return distinct_trades(
        enriched.dropna(subset="entry_ts").select("trade_id", *columns)
    )


def day_cap_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open positions at each trade's entry and flag whether the trade is within the daily cap."""
    return sequence.exposure(Dataset(spark, data_dir).trades())


def recent_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling win rates for each trade from earlier trades of the same variant."""
    rates = sequence.win_rates(Dataset(spark, data_dir).trades(), ["variant"])
    return rates.select(
        "trade_id", "variant", "win_rate_20", "win_rate_50", "win_rate_ewm"
    )


def trades_funding_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's funding features, backfilling missing values from settlements."""
    paths = Dataset(spark, data_dir).job_paths("trades", "funding_settlements")
    return _trades_with_entry_ts(
        backfills.enrich_funding(spark, *paths), enrichment.FUNDING_COLUMNS
    )


def trades_context_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's benchmark and leverage features, backfilling missing values from the lake."""
    paths = Dataset(spark, data_dir).job_paths("trades", "bars")
    return _trades_with_entry_ts(
        backfills.backfill_context(spark, *paths), enrichment.CONTEXT_COLUMNS
    )


def trades_entry_quality_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's entry-quality features, backfilling missing values from the lake."""
    paths = Dataset(spark, data_dir).job_paths("trades", "bars")
    return _trades_with_entry_ts(
        backfills.fill_entry_quality(spark, *paths), ENTRY_QUALITY_FEATURES
    )


def trade_qa_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows matching each data quality check."""
    return trade_research.audit_trades(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )


def trade_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value rates per column: overall, by symbol, by month and by both."""
    return quality.missingness(Dataset(spark, data_dir).stored_trades())


def worst_covered_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 symbols with the highest rates of missing trade features, to prioritise backfills."""
    return quality.rank_by_missing_rate(
        quality.missingness(Dataset(spark, data_dir).stored_trades()), "symbol"
    )


def trade_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target variables for each trade."""
    targets = trade_research.make_targets(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )
    return targets.select("trade_id", *TARGETS)


def target_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the class balance and completeness of each target variable."""
    return target_counts(with_targets(Dataset(spark, data_dir).trades()))


def trade_regime_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each trade's market conditions as regime codes and regime sets."""
    regimes = trade_research.make_regimes(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )
    return regimes.select("trade_id", *regime_codes.CODES)


def regime_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades in each state of every regime."""
    return regime_codes.state_counts(
        regime_codes.with_regime_codes(Dataset(spark, data_dir).trades())
    )


def feature_cutpoints_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate decile and tercile cutpoints for each trade feature."""
    trades = (
        Dataset(spark, data_dir)
        .trades()
        .withColumn("funding_rate_abs", F.abs("funding_rate"))
    )
    return screens.sketched_cutpoints(trades, [*TRADE_FEATURES, "funding_rate_abs"])


def feature_value_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 1,000 values per trade feature."""
    return screens.value_sample(Dataset(spark, data_dir).trades())


def decile_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade feature's exact decile thresholds, or the reason it has none."""
    return screens.decile_thresholds(Dataset(spark, data_dir).trades())


def decile_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes per feature decile, overall and by regime state."""
    trades = Dataset(spark, data_dir).trades()
    steps = [
        lambda: with_targets(regime_codes.with_regime_codes(trades)),
        lambda: checkpoint(screens.decile_thresholds(trades)),
    ]
    return screens.bin_summary(*run_concurrently(spark, steps))


def univariate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome spread between each feature's top and bottom deciles, overall and by regime."""
    return trade_research.screen_features(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )


def strongest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten features with the largest top-to-bottom decile spread in any regime as candidate model inputs."""
    return screens.strongest_features(
        screens.rankings(decile_bin_summary(spark, data_dir))
    )


def decile_monthly_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feature's edge is stable from month to month."""
    return trade_research.check_stability(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )


def exit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of PnL, holding time and excursions per exit type."""
    trades_path, scores_path, output_dir = Dataset(spark, data_dir).job_paths(
        "trades", "oof_scores"
    )
    return trade_research.diagnose_exits(spark, trades_path, output_dir, scores_path)


def excursion_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how close stopped-out trades came to their take-profit, and winners to their stop-loss."""
    return exits.summarise_near_misses(
        exits.with_exit_measures(Dataset(spark, data_dir).trades())
    )


def time_exit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise profitable and unprofitable time exits to assess whether the time limit is too short."""
    return exits.summarise_time_exits(
        exits.with_exit_measures(Dataset(spark, data_dir).trades())
    )


def score_bin_exit_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes and the distribution of exit types across equal-frequency model score bins."""
    data = Dataset(spark, data_dir)
    return exits.exit_mix_by_score(
        exits.with_exit_measures(data.trades()), data.scores()
    )
