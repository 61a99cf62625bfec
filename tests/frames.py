"""Helpers for loading small tables with pandas and DuckDB and comparing DataFrames."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.queries.dataset import TABLES
from candlemill.queries.statements import render_statement


def to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, normalising dates and timestamps to naive UTC nanoseconds so all sources are comparable."""
    df = table.to_pandas(date_as_object=False)
    for name in df.select_dtypes(["datetime", "datetimetz"]):
        df[name] = (
            pd.to_datetime(df[name], utc=True)
            .dt.tz_localize(None)
            .astype("datetime64[ns]")
        )
    return df


def collect_to_pandas(df) -> pd.DataFrame:
    return to_pandas(df.toArrow())


def rows_of(df, *columns) -> list[tuple]:
    """Collect a Spark DataFrame as sorted tuples, optionally selecting columns or SQL expressions."""
    selected_df = df.selectExpr(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


class LocalTables:
    """Read the Parquet tables in a data folder without Spark."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.database = duckdb.connect()
        self.database.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            self.database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def __getitem__(self, name: str) -> pd.DataFrame:
        df = to_pandas(pq.read_table(f"{self.folder}/{name}.parquet"))
        float_df = df.select_dtypes("floating").astype(float)
        return df.assign(**float_df.where(np.isfinite(float_df)))

    def sql(self, name: str) -> pd.DataFrame:
        return to_pandas(self.database.sql(render_statement(name)).to_arrow_table())


def _coerce_for_comparison(column: pd.Series, reference: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(reference):
        return pd.to_datetime(column).astype("datetime64[ns]")
    if pd.api.types.infer_dtype(reference) == "string":
        return column.astype("string")
    return column.astype("Float64").astype(float)


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-7
) -> None:
    """Assert that rows match in any order, with a relative tolerance for numbers. Key columns must come first."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if expected.empty:
        return
    assert sorted(actual.columns) == sorted(expected.columns)
    columns = list(actual.columns)
    fractional_columns = [
        name
        for name in columns
        if actual[name].dtype.kind == "f" and (actual[name].dropna() % 1).any()
    ]
    sort_columns = [
        name for name in columns if name not in fractional_columns
    ] + fractional_columns
    left, right = (
        pd.DataFrame(
            {name: _coerce_for_comparison(df[name], actual[name]) for name in columns}
        )
        for df in (actual, expected)
    )
    left, right = (
        df.sort_values(sort_columns, ignore_index=True) for df in (left, right)
    )
    for name in sort_columns:
        if left[name].dtype == float:
            atol = (
                1e-3 * tolerance * min(right[name].abs().max(), 1.0)
                if right[name].any()
                else 1e-12
            )
            matches = np.isclose(
                left[name], right[name], rtol=tolerance, atol=atol, equal_nan=True
            )
        else:
            matches = (left[name] == right[name]).fillna(False) | (
                left[name].isna() & right[name].isna()
            )
        mismatches = (
            left[~matches].iloc[:3, :3].assign(actual=left[name], expected=right[name])
        )
        assert (
            matches.all()
        ), f"{name} differs in {(~matches).sum()} of {len(matches)} rows:\n{mismatches.to_string()}"
