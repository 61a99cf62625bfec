from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlemill.llm.mixing import fit_budget, mixed, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import collect_multiset, generate_prose


def make_source_rows():
    """Return rows with a duplicate-heavy hot source, sources too small for their weight, a null source and edge cases."""
    rng = random.Random(2)
    n_docs = {"Z": 2, "a": 150, "b": 80, "é": 12, "語": 60, None: 70}
    rows = [
        (generate_prose(rng, rng.randint(1, 60)), source)
        for source, count in n_docs.items()
        for _ in range(count)
    ]
    rows += [(generate_prose(rng, 9), "a")] * 200 + [
        (generate_prose(rng, 5000), "b"),
        (None, "b"),
        ("", "c"),
        (" \n", None),
    ]
    return [
        *((doc_id, *row) for doc_id, row in enumerate(rows)),
        (0, *rows[0]),
        (None, "no id here", "a"),
    ]


ROWS = make_source_rows()


def make_source_df(spark, rows):
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs_df.withColumns(
        {name: lit("extra") for name in ("size", "lot", "copies", "quota")}
    )


def test_each_source_meets_capped_target_with_whole_documents(small_blocks):
    plan_rows = plan_mix(make_source_df(small_blocks, ROWS), (5, 2, 1)).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in plan_rows) == Counter(
        ROWS
    )
    sizes, sampled_words = Counter(), Counter()
    for row in plan_rows:
        assert row.size == len(brute_force.split_words(row.text))
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3 * bool(
            row.size
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = brute_force.source_targets(sizes)
    assert targets["Z"] == 3 * sizes["Z"]
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in plan_rows
    )
    for source, target in targets.items():
        reachable = {round(target) - round(target) % max(sizes[source], 1)}
        for size in (row.size for row in plan_rows if row.source == source):
            reachable |= {total + size for total in reachable}
        assert abs(sampled_words[source] - round(target)) == min(
            abs(total - round(target)) for total in reachable
        )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_source_df(spark, ROWS)
    weights = {"a": 1, None: 3}
    mix = collect_multiset(mixed(docs_df, weights, share=0.3))
    assert (
        mix
        == collect_multiset(mixed(docs_df.repartition(7), weights, share=0.3))
        != collect_multiset(mixed(docs_df, weights, share=0.3, seed=1))
    )
    assert {row[2:] for row in mix} == {(source, *["extra"] * 4) for source in weights}
    copy_counts = {count for row, count in mix.items() if row[2] is None}
    assert max(copy_counts) == min(copy_counts) + 1


def test_small_cutoff_table_is_broadcast_without_shuffle_and_matches_fallback(
    spark, small_blocks
):
    plan_df = plan_mix(make_source_df(spark, ROWS), (5, 2, 1))
    physical_plan = plan_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in physical_plan
        and "Exchange hashpartitioning" not in physical_plan
    )
    assert collect_multiset(plan_df) == collect_multiset(
        plan_mix(make_source_df(small_blocks, ROWS), (5, 2, 1))
    )


def test_cutoff_within_duplicate_rows_samples_exact_quota(small_blocks):
    rows = [(7, "the same row", "a")] * 300 + [(None, "no id", None)] * 150
    mixed_df = mixed(make_source_df(small_blocks, rows), {"a": 1, None: 1})
    assert collect_multiset(mixed_df, "doc_id") == {(7,): 200, (None,): 300}
    plan_df = plan_mix(
        make_source_df(small_blocks, rows), {"a": 2, None: 1}, share=1.125
    )
    assert collect_multiset(plan_df, "doc_id", "copies") == {
        (7, 1): 300,
        (None, 1): 75,
        (None, 2): 75,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_from_empty_corpus(spark, rows):
    assert collect_multiset(
        plan_mix(make_source_df(spark, rows), (5, 2, 1)), "target", "taken"
    ) == Counter([(0, 0)] * len(rows))


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_source_df(spark, ROWS[:1]), (1, -1))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_fit_budget_matches_brute_force_optimum(histogram, fraction):
    lengths, counts = np.array(list(histogram.items())).T
    budget = int(fraction * (lengths @ counts))
    quotas = fit_budget(lengths, counts, budget)
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert ((0 <= quotas) & (quotas <= counts)).all() and abs(
        lengths @ quotas - budget
    ) == min_error


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(5, 2005)
    counts = np.full(2000, 10**6)
    quotas = fit_budget(lengths, counts, 777_777_777_777)
    assert lengths @ quotas == 777_777_777_777 and quotas.max() < 1.01 * quotas.min()
