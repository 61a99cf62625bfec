"""Tests for deduplicating bars by keeping the latest record for each key."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from candlemill.sources.bars import deduplicate_bars
from tests.frames import collect_to_pandas


@pytest.mark.parametrize("n_bars", [2_000, 10_000])
def test_partition_size_stays_bounded_as_input_grows(cut_finely, n_bars):
    # Vary the symbol: Spark would optimise a constant out of the grouping key, which it cannot do for a stored column.
    key_exprs = "string(id % 2) AS symbol", f"timestamp(id % {n_bars} * 43200) AS ts"
    columns = "id AS bar_id", *key_exprs, "double(id) AS close"
    latest_df = deduplicate_bars(
        cut_finely(100).range(2 * n_bars).selectExpr(*columns), ["close"]
    )
    actual = collect_to_pandas(latest_df.withColumn("task", spark_partition_id()))
    assert sorted(actual.close) == list(range(n_bars, 2 * n_bars))
    assert actual.task.value_counts().max() < 500
