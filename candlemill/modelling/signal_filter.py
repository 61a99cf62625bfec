"""Training and scoring for the model that predicts a signal's probability of success."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.modelling.calibration import Calibration, fit_calibration, pooled_scores
from candlemill.modelling.classifiers import BoostedTrees, Classifier
from candlemill.modelling.experiment import Fit, fit_splits, held_out_scores
from candlemill.modelling.splits import WHOLE_HISTORY, Split, TimeFolds
from candlemill.modelling.training_set import (
    FILTER_FEATURES,
    SIGNAL_INPUTS,
    interaction_columns,
    with_entry_features,
)
from candlemill.sources import files
from candlemill.sources.columns import require_columns, add_missing_columns
from candlemill.sources.outputs import resolve_latest_path
from candlemill.sources.signals import SIGNAL_TYPES, normalize_signals

CALIBRATION_FOLDS = TimeFolds(n_folds=3)


def fit_filters(
    train_df: DataFrame,
    splits: Sequence[Split],
    trees: BoostedTrees,
    interacting: Sequence[str] = (),
) -> list[Fit]:
    """Fit one boosted model, named ``score``, per split of a training set with a ``label`` column.

    Pairwise products of the ``interacting`` features are added as interaction features.
    """
    interactions = interaction_columns(interacting)
    features = replace(
        FILTER_FEATURES, numeric=(*FILTER_FEATURES.numeric, *interactions)
    )
    return fit_splits(
        train_df.withColumns(interactions), splits, features, {"score": trees}
    )


@dataclass(frozen=True)
class SignalFilter:
    """A classifier with its calibration, required signal columns and the features used in interaction terms."""

    classifier: Classifier
    calibration: Calibration = Calibration()
    inputs: Sequence[str] = SIGNAL_INPUTS
    interacting: Sequence[str] = ()

    @classmethod
    def fit(
        cls, train_df: DataFrame, trees: BoostedTrees, interacting: Sequence[str] = ()
    ) -> SignalFilter:
        """Fit on the full training set and calibrate on out-of-fold scores from purged time folds."""
        train_df = CALIBRATION_FOLDS.assign(train_df)
        fits = fit_filters(
            train_df,
            [*CALIBRATION_FOLDS.splits(train_df), WHOLE_HISTORY],
            trees,
            interacting,
        )
        calibration = fit_monotonic_calibration(
            held_out_scores(fits).withColumnRenamed("label", "target")
        )
        return cls(fits[-1].models["score"], calibration, interacting=interacting)

    def score(self, signals: DataFrame, strict: bool = True) -> DataFrame:
        """Score batch or streaming signals, returning ``signal_id``, ``symbol``, ``ts``, ``p_raw`` and ``p_cal``.

        Column aliases are resolved first. If ``strict``, missing inputs raise an error that names them; otherwise
        they are treated as null.
        """
        signals = normalize_signals(signals)
        if strict:
            require_columns(signals, self.inputs, "signals to score")
        inputs_df = add_missing_columns(
            signals, {name: SIGNAL_TYPES[name] for name in self.inputs}
        )
        features_df = with_entry_features(inputs_df).withColumns(
            interaction_columns(self.interacting)
        )
        calibrated = self.calibration.apply(col("p_raw")).alias("p_cal")
        return self.classifier.score(features_df, "p_raw").select(
            "signal_id", "symbol", "ts", "p_raw", calibrated
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model, feature manifest and calibration to a new folder."""
        self.classifier.save(spark, folder)
        files.write_json(
            spark,
            f"{folder}/inputs.json",
            {"inputs": self.inputs, "interacting": self.interacting},
        )
        files.write_json(spark, f"{folder}/calibration.json", asdict(self.calibration))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SignalFilter:
        """Load a signal filter written by ``save``."""
        folder = resolve_latest_path(spark, folder)
        calibration = load_calibration(spark, f"{folder}/calibration.json")
        return cls(
            Classifier.load(spark, folder),
            calibration,
            **files.read_json(spark, f"{folder}/inputs.json"),
        )


def load_calibration(spark: SparkSession, path: str) -> Calibration:
    """Load a calibration saved with a model or by a deployment export."""
    return Calibration(**files.read_json(spark, resolve_latest_path(spark, path)))


def fit_monotonic_calibration(held_out: DataFrame) -> Calibration:
    """Fit a sigmoid calibration, falling back to isotonic regression if it would reverse the score order."""
    pooled = pooled_scores(held_out)
    sigmoid = fit_calibration(pooled, "sigmoid")
    if sigmoid is None:
        return Calibration("raw")
    return sigmoid if sigmoid.slope >= 0 else fit_calibration(pooled, "isotonic")
