"""Tests for permutation importance using a manually constructed model."""

from __future__ import annotations

import weakref

import numpy as np
import pandas as pd
import pytest

from candlemill.modelling.importance import (
    HoldoutSplits,
    SerialisableTreeModel,
    permutation_importance,
)
from candlemill.modelling.trees import Leaf
from tests.frames import collect_to_pandas
from tests.shuffles import find_shuffles

N_ROWS, N_LEVELS, N_HANDS, SEED = 2000, 50, 40, 7


@pytest.fixture(scope="module")
def held_out(spark):
    """Build one holdout split whose model scores each row by the level of its only feature."""
    leaves = [
        Leaf(level / 20 - 1, {0: (level - 1, level)}) for level in range(N_LEVELS)
    ]
    level = f"pmod(hash(id), {N_LEVELS})"
    df = spark.range(N_ROWS).selectExpr(
        "0 AS split_no",
        f"id % {N_HANDS} AS hand",
        "id AS trade_id",
        f"int(id % 67 < {level}) AS label",
        f"array(double({level})) AS slots",
    )
    return HoldoutSplits(
        df, {0: SerialisableTreeModel(leaves, ["x"], [0])}, SEED, N_HANDS
    )


def test_worker_streams_output_batches_without_buffering(held_out):
    def explain(bucket, examples, model):
        batch_refs = []
        for _ in range(10):
            batch = pd.DataFrame(
                {"n_held": np.full(3, sum(ref() is not None for ref in batch_refs))}
            )
            batch_refs.append(weakref.ref(batch))
            yield batch

    result = collect_to_pandas(held_out.per_hand(explain, "n_held long"))
    assert len(result) == N_HANDS * 10 * 3 and result.n_held.max() <= 1


def test_scores_are_shuffled_as_arrays_and_aggregate_to_exact_loss_across_buckets_and_bands(
    held_out,
):
    df = collect_to_pandas(
        held_out.rows.selectExpr("hand", "label", "slots[0] AS x").orderBy("trade_id")
    )

    def average_precision(scores):
        return np.mean(
            [df.label[scores >= score].mean() for score in scores[df.label == 1]]
        )

    def permute(x):
        return x.to_numpy()[
            np.random.default_rng([SEED, 0, x.name]).permutation(len(x))
        ]

    loss = average_precision(df.x) - average_precision(
        df.groupby("hand").x.transform(permute)
    )
    result = permutation_importance(held_out, ["x", "unused"], n_shuffles=1)
    assert not find_shuffles(result, "score:double")
    assert dict(result.select("feature", "importance_mean").collect()) == pytest.approx(
        {"x": loss, "unused": 0}, 1e-9
    )
