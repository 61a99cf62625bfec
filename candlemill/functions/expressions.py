"""Helpers for defining columns as SQL expressions, which are more readable than chained operators for long formulas."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr


def derive(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return frame.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def aggregate_named(
    grouped: GroupedData | DataFrame, /, **aggregates: str
) -> DataFrame:
    """Apply SQL aggregate expressions, aliasing each result to its keyword name."""
    return grouped.agg(
        *(expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items())
    )


def inline_struct_fields(
    expression: str, struct_name: str, fields: Mapping[str, str]
) -> str:
    """Replace struct field references with the expressions in ``fields`` to avoid building the struct."""
    return re.sub(
        rf"(?<![\w.]){struct_name}\.(\w+)", lambda match: fields[match[1]], expression
    )
