"""Map each query to the check that validates its result."""

from __future__ import annotations

from pathlib import Path

from candlemill.queries import statements
from tests.expected import (
    entries,
    market,
    outcomes,
    performance,
    properties,
    scores,
    streams,
    trades,
)
from tests.frames import assert_same_rows

REFERENCE_MODULES = (market, entries, outcomes, performance, trades, scores, streams)
# Expected column names and types for queries that guarantee an output schema.
SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("schemas.txt").read_text().splitlines()
)


def check_query_result(name, result, tables):
    """Validate a query result against its SQL statement, property checks, or reference implementation."""
    if name in statements.names():
        assert_same_rows(result, tables.sql(name))
    elif hasattr(properties, name):
        getattr(properties, name)(result, tables)
    else:
        (reference_fn,) = [
            getattr(module, name)
            for module in REFERENCE_MODULES
            if hasattr(module, name)
        ]
        assert_same_rows(result, reference_fn(tables))
