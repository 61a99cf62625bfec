"""Discover the standard queries and run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import (
    lake,
    market,
    models,
    outcomes,
    performance,
    signals,
    streams,
    trades,
)
from candlemill.sources.outputs import Run

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all functions in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: member
        for module in (
            lake,
            market,
            signals,
            outcomes,
            trades,
            performance,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }


def run_query(spark: SparkSession, name: str, data_dir: str, out: str) -> DataFrame:
    """Run a standard query on the tables in ``data_dir``, and write its output to the ``result`` table."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"name must be one of {', '.join(queries)}; not {name!r}")
    with Run(spark, out) as run:
        return run.table("result", queries[name](spark, data_dir))
