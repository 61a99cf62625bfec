"""Helpers for finding the shuffles in a Spark physical plan, each identified by the schema of the shuffled rows."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


def _collect_shuffle_schemas(node) -> list[str]:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _collect_shuffle_schemas(node.initialPlan())
    node_schemas = (
        [node.schema().catalogString()] if node.nodeName() == "Exchange" else []
    )
    children = node.children()
    return node_schemas + [
        schema
        for index in range(children.size())
        for schema in _collect_shuffle_schemas(children.apply(index))
    ]


def find_shuffles(df, holding: str = "") -> list[str]:
    """Return the shuffle schemas in the DataFrame's physical plan that contain the substring ``holding``."""
    return [
        schema
        for schema in _collect_shuffle_schemas(df._jdf.queryExecution().executedPlan())
        if holding in schema
    ]


@contextmanager
def recorded_shuffles(spark, holding: str = ""):
    """Record the ``find_shuffles`` results for every DataFrame that is checkpointed or written as Parquet."""
    shuffle_schemas = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        shuffle_schemas.extend(find_shuffles(df, holding))
        return original_checkpoint(df)

    def parquet_spy(writer, *args, **kwargs):
        shuffle_schemas.extend(find_shuffles(writer._df, holding))
        return original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
        monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield shuffle_schemas
