"""Parameter grids embedded as query plan literals, so a sweep uses an extra grouping column instead of a loop."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}


def explode_parameters(param_sets: Iterable[Mapping], schema: str) -> Column:
    """Return a generator column that explodes each row into one row per parameter set, adding the schema's columns."""
    return inline(
        from_json(lit(json.dumps(list(param_sets))), f"array<struct<{schema}>>")
    )


def create_parameter_df(
    spark: SparkSession, param_sets: Sequence[Mapping], schema: str = ""
) -> DataFrame:
    """Create a DataFrame of parameter sets, inferring the schema from the first set by default.

    Its size is controlled by the caller and never depends on data volume.
    """
    schema = schema or ", ".join(
        f"{name} {SQL_TYPES[type(value)]}" for name, value in param_sets[0].items()
    )
    return spark.range(1, numPartitions=1).select(
        explode_parameters(param_sets, schema)
    )
