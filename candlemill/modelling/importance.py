"""Feature importance for boosted trees, measured on each split's holdout rows.

A split's test rows are randomly assigned to shards of bounded size (the ``hand`` column), and a task explains one
shard. Permuting a feature within every shard is then a random permutation across all test rows. Shard assignment
depends only on the rows and the seed, never on a tuning setting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    desc,
    least,
    lit,
    pmod,
    posexplode,
    rank,
    row_number,
    xxhash64,
)

from candlemill.functions.expressions import aggregate_named
from candlemill.functions.numeric import null_to_zero
from candlemill.modelling.classifiers import Classifier
from candlemill.modelling.experiment import Fit
from candlemill.modelling.trees import (
    Leaf,
    count_within_bounds,
    extract_leaves,
    predict_log_odds,
    shapley_values,
)

UNSHUFFLED = -1
SHARD_ROWS = 65_536
# Add one score bin per unit of log-odds for every this many shards in a split. Bins are aggregated independently.
SHARDS_PER_BIN = 4
TRIAL_KEYS = ("split_no", "feature_no", "shuffle")


class SerialisableTreeModel(NamedTuple):
    """One split's model, serialisable for executors and restricted to the vector slots it uses (``reads``)."""

    leaves: list[Leaf]
    slot_features: list[str]
    reads: list[int]

    @classmethod
    def of(cls, classifier: Classifier) -> SerialisableTreeModel:
        """Export a boosted classifier."""
        leaves = extract_leaves(classifier.model)
        features = classifier.encoding.slot_features
        used_slots = sorted({slot for leaf in leaves for slot in leaf.bounds})
        reindexed = [
            Leaf(
                value,
                {used_slots.index(slot): interval for slot, interval in bounds.items()},
            )
            for value, bounds in leaves
        ]
        return cls(reindexed, [features[slot] for slot in used_slots], used_slots)

    def slots_of(self, feature: str) -> list[int]:
        """Return the vector indices that encode a feature."""
        return [slot for slot, name in enumerate(self.slot_features) if name == feature]


@dataclass(frozen=True)
class HoldoutSplits:
    """Every split's test rows (``split_no``, ``hand``, ``trade_id``, ``label``, ``slots``) and its model."""

    rows: DataFrame
    models: Mapping[int, SerialisableTreeModel]
    seed: int
    n_hands: int

    @classmethod
    def of(
        cls,
        fits: Sequence[Fit],
        model_name: str,
        seed: int,
        shard_rows: int = SHARD_ROWS,
    ) -> HoldoutSplits:
        """Shard the test rows of one or more fits and export the named model from each."""
        models = {
            fit.split.number: SerialisableTreeModel.of(fit.models[model_name])
            for fit in fits
        }
        n_shards = fits[0].test_rows().count() // shard_rows + 1
        shard_id = pmod(xxhash64("trade_id", "split_no", lit(seed)), lit(n_shards))

        def project_test_rows(fit: Fit) -> DataFrame:
            slots = ", ".join(
                f"dense[{slot}]" for slot in models[fit.split.number].reads
            )
            sharded = fit.test_rows().withColumns(
                {"hand": shard_id, "dense": vector_to_array("features")}
            )
            return sharded.selectExpr(
                "split_no",
                "hand",
                "trade_id",
                "label",
                f"array({slots})::array<double> AS slots",
            )

        rows = reduce(DataFrame.union, map(project_test_rows, fits))
        # Shards are small but expensive to process, so adaptive query execution must not coalesce their partitions.
        return cls(
            rows.repartition(len(fits) * n_shards, "split_no", "hand"),
            models,
            seed,
            n_shards,
        )

    def per_hand(
        self,
        explain: Callable[
            [pd.DataFrame, np.ndarray, SerialisableTreeModel], Iterator[pd.DataFrame]
        ],
        schema: str,
    ) -> DataFrame:
        """Apply ``explain`` to each shard's rows, feature matrix and model, adding ``split_no`` to its output.

        Output is streamed back to Spark, so a worker holds only one shard and one output batch at a time.
        """
        models = self.models

        def process_shard(
            key: tuple[int, int], batches: Iterator[pd.DataFrame]
        ) -> Iterator[pd.DataFrame]:
            shard = pd.concat(batches, ignore_index=True).sort_values("trade_id")
            examples = (
                np.concatenate(shard.pop("slots").to_numpy())
                .reshape(len(shard), -1)
                .T.copy()
            )
            for output_batch in explain(shard, examples, models[key[0]]):
                yield output_batch.assign(split_no=key[0])

        return self.rows.groupBy("split_no", "hand").applyInPandas(
            process_shard, f"split_no int, {schema}"
        )


def _score_permutations(
    examples: np.ndarray,
    model: SerialisableTreeModel,
    features: Sequence[str],
    permutations: Sequence[np.ndarray],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (feature index, permutation index, scores) for the baseline, then with each used feature permuted."""
    yield UNSHUFFLED, 0, predict_log_odds(model.leaves, examples)
    for feature_no, slots in enumerate(map(model.slots_of, features)):
        affected = [leaf for leaf in model.leaves if leaf.bounds.keys() & slots]
        if not affected:
            continue
        unaffected_scores = predict_log_odds(
            [leaf for leaf in model.leaves if leaf not in affected], examples
        )
        permuted = examples.copy()
        for permutation_no, order in enumerate(permutations):
            permuted[slots] = examples[slots][:, order]
            yield feature_no, permutation_no, unaffected_scores + predict_log_odds(
                affected, permuted
            )


def _compute_score_counts(
    holdout: HoldoutSplits, features: Sequence[str], n_shuffles: int
) -> DataFrame:
    """Count rows and positives per shard, trial and score bin (``band``), as totals and arrays by distinct score."""
    seed = holdout.seed
    bins_per_unit = holdout.n_hands // SHARDS_PER_BIN

    def count_scores(
        shard: pd.DataFrame, examples: np.ndarray, model: SerialisableTreeModel
    ) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([seed, *shard[["split_no", "hand"]].iloc[0]])
        permutations = [rng.permutation(len(shard)) for _ in range(n_shuffles)]
        for feature_no, permutation_no, scores in _score_permutations(
            examples, model, features, permutations
        ):
            distinct, inverse, n = np.unique(
                scores, return_inverse=True, return_counts=True
            )
            pos = np.bincount(inverse, shard["label"])
            bins, starts = np.unique(
                np.floor(distinct * bins_per_unit).astype(np.int64), return_index=True
            )
            totals = {
                "band": bins,
                "n_rows": np.add.reduceat(n, starts),
                "n_pos": np.add.reduceat(pos, starts),
            }
            per_score = {
                "score": distinct,
                "n": n.astype(np.int32),
                "pos": pos.astype(np.float32),
            }
            arrays = {
                name: np.split(values, starts[1:]) for name, values in per_score.items()
            }
            yield pd.DataFrame(
                {
                    "feature_no": feature_no,
                    "shuffle": permutation_no,
                    **totals,
                    **arrays,
                }
            )

    array_schema = "score array<double>, n array<int>, pos array<float>"
    return holdout.per_hand(
        count_scores,
        f"feature_no int, shuffle int, band long, n_rows long, n_pos double, {array_schema}",
    )


def _merge_bin_counts(tallies: pa.Table) -> pa.Table:
    """Merge a bin across shards into row count ``n``, positive count ``pos`` and ``precisions`` summed over positives."""
    scores, n, pos = (
        pc.list_flatten(tallies[name]).fill_null(0).to_numpy()
        for name in ("score", "n", "pos")
    )
    descending_rank = np.unique(-scores, return_inverse=True)[1]
    n = np.bincount(descending_rank, n)
    pos = np.bincount(descending_rank, pos)
    precision = (tallies["pos_above"][0].as_py() + pos.cumsum()) / (
        tallies["n_above"][0].as_py() + n.cumsum()
    )
    sums = {
        "n": [int(n.sum())],
        "pos": [pos.sum()],
        "precisions": [(pos * precision).sum()],
    }
    return pa.table({name: tallies[name][:1] for name in TRIAL_KEYS} | sums)


def _average_precision_by_trial(tallies: DataFrame) -> DataFrame:
    """Compute row count ``n`` and average precision ``quality`` per trial. A bin needs only totals from higher bins."""
    higher_bins = (
        Window.partitionBy(*TRIAL_KEYS)
        .orderBy(desc("band"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        "n_above": null_to_zero(F.sum("n_rows").over(higher_bins)),
        "pos_above": null_to_zero(F.sum("n_pos").over(higher_bins)),
    }
    schema = "split_no int, feature_no int, shuffle int, n long, pos double, precisions double"
    bins = (
        tallies.withColumns(totals)
        .groupBy(*TRIAL_KEYS, "band")
        .applyInArrow(_merge_bin_counts, schema)
    )
    return aggregate_named(
        bins.groupBy(*TRIAL_KEYS),
        n="sum(n)",
        quality="try_divide(sum(precisions), sum(pos))",
    )


def permutation_importance(
    holdout: HoldoutSplits, features: Sequence[str], n_shuffles: int = 8
) -> DataFrame:
    """Compute the loss in average precision from permuting each feature in a split's test rows, without refitting.

    The mean is weighted by split size. Features whose median loss is not positive are flagged with ``drop_feature``.
    """
    per_trial = _average_precision_by_trial(
        _compute_score_counts(holdout, features, n_shuffles)
    )
    per_feature = aggregate_named(
        per_trial.groupBy("split_no", "n", "feature_no"), quality="avg(quality)"
    )
    quality_map = "map_from_entries(collect_list(struct(feature_no, quality)))"
    losses = (
        aggregate_named(per_feature.groupBy("split_no", "n"), quality=quality_map)
        .select("*", posexplode(lit(list(features))).alias("feature_no", "feature"))
        .selectExpr(
            "feature",
            "n",
            f"coalesce(round(quality[{UNSHUFFLED}] - quality[feature_no], 12), 0) AS loss",
        )
    )
    return aggregate_named(
        losses.groupBy("feature"),
        n_splits="int(count(*))",
        importance_mean="sum(loss * n) / sum(n)",
        importance_median="median(loss)",
        drop_feature="median(loss) <= 0",
    )


def _compute_background_fractions(holdout: HoldoutSplits) -> dict[int, list[float]]:
    """Compute the fraction of each split's test rows that fall within each leaf bound of its model."""

    def count_in_bounds(
        shard: pd.DataFrame, examples: np.ndarray, model: SerialisableTreeModel
    ) -> Iterator[pd.DataFrame]:
        n_inside = count_within_bounds(model.leaves, examples)
        yield pd.DataFrame(
            {"bound": np.arange(len(n_inside)), "inside": n_inside, "n": len(shard)}
        )

    counts = holdout.per_hand(
        count_in_bounds, "bound long, inside long, n long"
    ).groupBy("split_no", "bound")
    backgrounds = defaultdict(list)
    for split_no, _, fraction in sorted(
        aggregate_named(counts, share="sum(inside) / sum(n)").collect()
    ):
        backgrounds[split_no].append(fraction)
    return backgrounds


def compute_shap_attributions(
    holdout: HoldoutSplits, features: Sequence[str]
) -> DataFrame:
    """Compute log-odds SHAP values per split and test row, using all of the split's test rows as the background."""
    backgrounds = _compute_background_fractions(holdout)

    def explain_shard(
        shard: pd.DataFrame, examples: np.ndarray, model: SerialisableTreeModel
    ) -> Iterator[pd.DataFrame]:
        attributions = shapley_values(
            model.leaves, examples, backgrounds[shard["split_no"].iloc[0]]
        )
        yield shard[["trade_id"]].assign(
            **{
                name: attributions[model.slots_of(name)].sum(axis=0)
                for name in features
            }
        )

    return holdout.per_hand(
        explain_shard,
        ", ".join(["trade_id long", *(f"`{name}` double" for name in features)]),
    )


def rank_features_for_pruning(
    attributions: DataFrame, importance: DataFrame, features: Sequence[str], n_drop: int
) -> DataFrame:
    """Rank features in ascending order of mean absolute attribution and of permutation importance.

    The ``n_drop`` lowest on either ranking are flagged with ``drop_feature``. The windows hold one row per feature.
    """
    means = attributions.agg(*(avg(F.abs(name)).alias(name) for name in features))
    feature_window = Window.partitionBy("n_splits")
    rankings = {
        "attribution_rank": "mean_abs_attribution",
        "permutation_rank": "importance_mean",
    }
    pruning_window = feature_window.orderBy(
        "lowest_rank", "permutation_rank", "attribution_rank", "feature"
    )
    return (
        means.unpivot([], list(features), "feature", "mean_abs_attribution")
        .join(importance.select("feature", "n_splits", "importance_mean"), "feature")
        .withColumns(
            {
                name: rank().over(feature_window.orderBy(metric))
                for name, metric in rankings.items()
            }
        )
        .withColumn("lowest_rank", least(*rankings))
        .withColumn("drop_feature", row_number().over(pruning_window) <= n_drop)
    )
