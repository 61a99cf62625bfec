"""DataFrame content hashes that are independent of row order, column order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_string,
    lit,
    sha2,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

NESTED_TYPES = (ArrayType, MapType, StructType)
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def _hash_input_columns(field: StructField) -> list[Column]:
    """Return a null flag and the value (as JSON for nested types), because hash functions skip nulls."""
    column = col(f"`{field.name}`")
    return [
        column.isNull(),
        (
            to_json(column, JSON_OPTIONS)
            if isinstance(field.dataType, NESTED_TYPES)
            else column
        ),
    ]


def fingerprint(
    frame: DataFrame, keys: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``n_rows``, a hexadecimal ``fingerprint`` and any ``extra_aggs`` per group in a single pass.

    The fingerprint covers all column names and values, and distinguishes null from an empty string or zero. Two
    64-bit hashes per row are summed exactly, so duplicate rows do not cancel and partial sums merge in any order.
    """
    names = sorted(frame.columns)
    hash_inputs = [
        column for name in names for column in _hash_input_columns(frame.schema[name])
    ]
    sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)")).cast("string")
        for seed in (1, 2)
    ]
    digest = sha2(concat_ws(":", lit(repr(names)), count("*"), *sums), 256)
    return frame.groupBy(*keys).agg(
        count("*").alias("n_rows"), digest.alias("fingerprint"), *extra_aggs
    )


def version_of(frame: DataFrame) -> str:
    """Return a DataFrame's fingerprint, for use in cache keys that must change when the input does."""
    return fingerprint(frame).first()["fingerprint"]


def format_floats(frame: DataFrame, digits: int) -> DataFrame:
    """Format floats to ``digits`` significant digits so that summation order cannot change a fingerprint."""
    float_cols = [name for name, dtype in frame.dtypes if dtype in ("float", "double")]
    # Adding zero normalises -0.0 to 0.0.
    formatted = {
        name: format_string(f"%.{digits - 1}e", col(name) + 0.0) for name in float_cols
    }
    return frame.withColumns(
        {name: when(col(name).isNotNull(), text) for name, text in formatted.items()}
    )
