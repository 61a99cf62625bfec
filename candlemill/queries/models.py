"""Queries for model training, evaluation, calibration and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.modelling import decisions, metrics, profile, replay, splits
from candlemill.modelling.training_set import (
    DERIVED_FEATURES,
    LABELS,
    build_training_set,
)
from candlemill.operators.blocks import with_block_columns
from candlemill.plans import deployment, studies, training
from candlemill.queries.dataset import Dataset
from candlemill.research.regime_codes import REGIME_SETS, with_regime_codes
from candlemill.sources.tables import score_columns


def feature_autodetect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which trade columns can be used as numeric or categorical features."""
    trades = Dataset(spark, data_dir).trades()
    return profile.detect_features(trades, profile.candidate_columns(trades))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each trade feature's coverage, dispersion, label correlation and most frequent categories."""
    return training.profile_features(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )


def purged_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each trade as test, train or purged in each time-based fold."""
    folds = splits.TimeFolds()
    valid_trades = (
        Dataset(spark, data_dir).trades().dropna(subset=["entry_ts", "pnl_r"])
    )
    return folds.roles(folds.assign(valid_trades.select(*splits.TIME_ORDER)))


def cv_models_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's out-of-fold positive-class probabilities from a logistic and a boosted model."""
    scores = training.cross_validate(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )
    return scores.select("trade_id", "fold", "target", "p_logistic", "p_boosted")


def meta_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build entry-time features, three label types and a recency weight for each trade with a matching signal."""
    data = Dataset(spark, data_dir)
    training_set = build_training_set(data.trades(), data.signals())
    return training_set.select(
        "trade_id", "signal_id", "entry_ts", *DERIVED_FEATURES, *LABELS, "sample_weight"
    )


def combinatorial_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build combinatorial purged cross-validation splits of the training set."""
    data = Dataset(spark, data_dir)
    training_set = training.training_rows(
        spark, data.path("trades"), data.path("signals")
    ).select(*splits.TIME_ORDER, "label")
    return with_block_columns(
        splits.block_split_table(splits.assign_blocks(training_set))
    )


def meta_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the signal filter and return its out-of-sample score per split and test trade."""
    return training.train_filter(
        spark, *Dataset(spark, data_dir).job_paths("trades", "signals")
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filter's out-of-sample permutation importance for each stored signal feature."""
    return training.measure_importance(
        spark, *Dataset(spark, data_dir).job_paths("trades", "signals")
    )


def attribution_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the filter's features by attribution and by permutation importance, and flag those to drop."""
    return training.prune_features(
        spark, *Dataset(spark, data_dir).job_paths("trades", "signals")
    )


def saved_filter(data: Dataset) -> str:
    """Fit the signal filter on a dataset and return the saved model's path."""
    trades_path, signals_path, output_dir = data.job_paths("trades", "signals")
    training.fit_filter(data.spark, trades_path, signals_path, output_dir)
    return f"{output_dir}/latest/model"


def score_signals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and calibrated scores for each signal using a saved and reloaded model."""
    data = Dataset(spark, data_dir)
    signals_path, output_dir = data.job_paths("signals")
    return deployment.score_signals(spark, signals_path, saved_filter(data), output_dir)


def replay_nearest_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each signal to its nearest stored training row and return four of that row's features."""
    data = Dataset(spark, data_dir)
    features = ("rsi_1h", "adx_1h", "vol_mult", "oi_z_7d")
    signals, trades = data.signals(), data.trades()
    replayed = replay.with_replayed_features(
        signals, replay.match_nearest_trades(signals, trades), trades, features
    )
    return replayed.select("signal_id", "n_candidates", "trade_id", *features)


def online_feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble point-in-time model inputs for each signal, with stored training values taking precedence."""
    return deployment.assemble_features(
        spark, *Dataset(spark, data_dir).job_paths("signals", "bars", "trades")
    )


def manifest_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the presence and coverage of each trade-model feature in the stored and the assembled signals."""
    signals_path, lake_path, trades_path, output_dir = Dataset(
        spark, data_dir
    ).job_paths("signals", "bars", "trades")
    deployment.write_manifest(spark, trades_path, f"{output_dir}/manifest")
    deployment.assemble_features(
        spark, signals_path, lake_path, trades_path, f"{output_dir}/assembled"
    )
    input_paths = {
        "stored": signals_path,
        "assembled": f"{output_dir}/assembled/latest/features",
    }
    return deployment.check_manifest(
        spark,
        f"{output_dir}/manifest/latest/features.json",
        input_paths,
        output_dir,
        strict=False,
    )


def scan_to_score_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the lake and return each signal's trade and its scores from a filter trained on same-side trades."""
    return studies.scan_to_scores(
        spark, *Dataset(spark, data_dir).job_paths("bars", "symbol_list")
    )


def screen_to_deployment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trade using the top ten features and flag whether it meets the deployed threshold."""
    return studies.screen_to_deployment(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )


def golden_feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 800 trades that oversamples period boundaries."""
    golden_rows = deployment.export_golden_rows(
        spark, *Dataset(spark, data_dir).job_paths("trades")
    )
    return golden_rows.select(
        "trade_id", "symbol", "entry_ts", "is_boundary", "picked_as"
    )


def calibration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model and calibration method on the latest scores and flag whether it is selected."""
    return deployment.calibrate_scores(
        spark, *Dataset(spark, data_dir).job_paths("oof_scores")
    )


def deployment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top thresholds of the best calibrated model, flagging the deployed one."""
    scores_path, output_dir = Dataset(spark, data_dir).job_paths("oof_scores")
    deployment.calibrate_scores(spark, scores_path, f"{output_dir}/calibration")
    return deployment.export_deployment(
        spark, f"{output_dir}/calibration", f"{output_dir}/deployment"
    )


def score_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and probability metrics for each model, overall and in favourable markets."""
    scored = metrics.by_scope(metrics.by_model(Dataset(spark, data_dir).scores()))
    return metrics.score_quality(scored, ["model_name", "scope_name"])


def score_quality_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking and probability metrics per state of the six regime sets to show where it fails."""
    data = Dataset(spark, data_dir)
    scored = metrics.by_regime(
        metrics.by_model(data.scores()),
        with_regime_codes(data.trades()),
        list(REGIME_SETS),
    )
    return metrics.ranking_quality(
        scored, ["model_name", "regime_name", "regime_state"]
    )


def threshold_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision at thresholds from 0.1 to 0.9."""
    return metrics.precision_grid(
        metrics.by_model(Dataset(spark, data_dir).scores()), ["model_name"]
    )


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed rates in 20 bins and compute the expected calibration error."""
    scores = Dataset(spark, data_dir).scores()
    return decisions.reliability(metrics.by_model(scores), score_columns(scores))


def score_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the performance of trades scoring at or above each of 51 probability thresholds."""
    return decisions.threshold_table(
        metrics.by_model(Dataset(spark, data_dir).scores())
    )


def sizing_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a position-size multiplier per model and score bin."""
    return decisions.sizing_curve(metrics.by_model(Dataset(spark, data_dir).scores()))
