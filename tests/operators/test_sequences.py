"""Tests for running totals, quantiles, as-of joins and event throttling on series that span many partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from candlemill.operators.asof import join_asof
from candlemill.operators.dedupe import keep_first, keep_last, require_unique
from candlemill.operators.ordered import (
    with_row_number,
    with_ntile,
    with_running_aggregates,
)
from candlemill.operators.quantiles import describe
from candlemill.operators.spacing import throttle_events
from tests.frames import assert_same_rows, collect_to_pandas, rows_of


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed towards one key, with some null keys and duplicate or null values."""
    rng = np.random.default_rng(4)
    values = pd.Series(rng.integers(-9, 10, 600), dtype=float)
    keys = rng.choice(np.array(["hot"] * 7 + ["a", "z", None], object), 600)
    return pd.DataFrame(
        {"key": keys, "place": np.arange(600), "value": values.where(values != 3)}
    )


@pytest.fixture(scope="module", params=["one block", "many blocks"])
def frame(request, spark, cut_finely, rows):
    session = spark if request.param == "one block" else cut_finely(16)
    return session.createDataFrame(
        pa.Table.from_pandas(rows.sample(frac=1, random_state=1), preserve_index=False)
    )


def test_running_aggregates_match_pandas(frame, rows):
    actual = with_running_aggregates(
        frame,
        ["key"],
        ["place"],
        sums={"so_far": "value"},
        totals={"total": "value"},
        peaks={"peak": "so_far"},
    )
    keys = rows.key.fillna("none")
    running_sum = rows.value.fillna(0).groupby(keys).cumsum()
    total = rows.value.groupby(keys).transform("sum")
    assert_same_rows(
        collect_to_pandas(actual),
        rows.assign(
            so_far=running_sum, total=total, peak=running_sum.groupby(keys).cummax()
        ),
    )


def test_row_number_splits_skewed_key_across_partitions(cut_finely, rows):
    numbered_df = with_row_number(
        cut_finely(16).createDataFrame(pa.Table.from_pandas(rows)),
        "n",
        ["place"],
        ["key"],
    )
    partition_ids = collect_to_pandas(
        numbered_df.withColumn("task", spark_partition_id())
    ).task
    assert partition_ids.value_counts().max() < 0.35 * len(rows)


@pytest.mark.parametrize("n_rows", [4, 600])
def test_ntile_buckets_are_balanced_with_larger_buckets_first(frame, n_rows):
    tiles = rows_of(
        with_ntile(frame.where(col("place") < n_rows), "tile", ["place"], 7),
        "place",
        "tile",
    )
    assert tiles == [
        (position, tile)
        for tile, bucket in enumerate(np.array_split(range(n_rows), 7))
        for position in bucket
    ]


def test_quantiles_are_exact(frame, rows):
    quantiles = {"least": 0.0, "q33": 0.33, "median": 0.5, "most": 1.0}
    values = rows.groupby("key", dropna=False).value
    expected = pd.DataFrame(
        {name: values.quantile(q) for name, q in quantiles.items()}
    ).assign(n_unique=values.nunique())
    actual = describe(frame, ["key"], "value", quantiles).select("key", *expected)
    assert_same_rows(collect_to_pandas(actual), expected.reset_index())


def test_throttle_events_matches_sequential_scan_per_key(frame, rows):
    """An event's cooldown lasts up to 81 positions, so it spans several chunks when the chunk size is small."""
    blocked_until, expected = {}, []
    for key, position, value in rows.dropna().itertuples(index=False):
        if position >= blocked_until.get(key, 0):
            blocked_until[key] = position + value**2
            expected.append((key, position))
    throttled_df = throttle_events(
        frame.dropna(), ["key"], col("place"), expr("bigint(place + value * value)")
    )
    assert rows_of(throttled_df, "key", "place") == sorted(expected)


def test_asof_join_returns_entire_latest_row_regardless_of_age(spark, rows):
    timestamped = rows.dropna(subset="key").assign(
        ts=pd.Timestamp("2024-01-01") + pd.to_timedelta(rows.place, "D")
    )
    series = timestamped[5::37][["key", "ts", "value"]]
    events = timestamped[["key", "ts", "place"]]
    series.iloc[3, 2] = np.nan
    left_df, right_df = (
        spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
        for pdf in (events, series)
    )
    assert_same_rows(
        collect_to_pandas(join_asof(left_df, right_df, ["key"])),
        pd.merge_asof(events, series, on="ts", by="key"),
    )


def test_deduplication_preserves_nulls(spark):
    duplicates_df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, 5.0), ("a", 3, None)], "key string, id int, x double"
    )
    assert rows_of(keep_last(duplicates_df, ["key"], "id")) == [("a", 3, None)]
    assert rows_of(keep_first(duplicates_df, ["key"], "id")) == [("a", 1, None)]
    with pytest.raises(ValueError, match="one row per key"):
        require_unique(duplicates_df, ["key"], "deliveries")
