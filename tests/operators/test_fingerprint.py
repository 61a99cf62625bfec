from __future__ import annotations

import pytest

from candlemill.operators.fingerprint import fingerprint

SCHEMA = "a string, b string, n int, xs array<int>"
ROWS = [("x", "yz", 1, [1, None]), ("", None, 0, [])]


def digest(df):
    return fingerprint(df).first().fingerprint


def test_fingerprint_ignores_row_order_column_order_and_partitioning(spark):
    reordered_df = (
        spark.createDataFrame(ROWS[::-1], SCHEMA)
        .select("xs", "n", "b", "a")
        .repartition(3)
    )
    assert digest(reordered_df) == digest(spark.createDataFrame(ROWS, SCHEMA))


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([ROWS[0], (None, "", 0, [])], id="null and empty text swapped"),
        pytest.param([ROWS[0], ("", None, None, [])], id="null for zero"),
        pytest.param(
            [("xy", "z", 1, [1, None]), ROWS[1]], id="text moved between columns"
        ),
        pytest.param(
            [("x", "yz", 1, [None, 1]), ROWS[1]], id="null moved within an array"
        ),
        pytest.param(ROWS * 3, id="every row three times"),
        pytest.param([], id="no rows"),
    ],
)
def test_fingerprint_changes_when_rows_change(spark, rows):
    assert digest(spark.createDataFrame(rows, SCHEMA)) != digest(
        spark.createDataFrame(ROWS, SCHEMA)
    )


def test_fingerprint_changes_when_column_is_renamed(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert digest(df.withColumnRenamed("n", "m")) != digest(df)
