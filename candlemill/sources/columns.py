"""Column alias resolution, type casting and required-column validation."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from candlemill.functions.text import parse_boolean
from candlemill.functions.times import as_timestamp

# Column aliases used by feeds and legacy stores, in priority order.
TIME_ALIASES = (
    "timestamp",
    "time",
    "datetime",
    "date",
    "open_time",
    "open_time_ms",
    "close_time",
    "t",
)
SYMBOL_ALIASES = ("sym", "ticker", "pair")
FEATURE_ALIASES = {
    "break_level": ("don_break_level",),
    "break_len": ("don_break_len",),
    "break_dist_atr": ("don_dist_atr",),
    "vol_mult": ("volume_multiple",),
    "rs_pct": ("rs_percentile",),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source_name: str, names: Sequence[str]) -> None:
        super().__init__(f"{source_name}: missing required columns {', '.join(names)}")
        self.names = list(names)


def _normalise_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "", name.lower())


def standardise_column_names(
    df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rename columns to their canonical names (the keys of ``aliases``), using the first match on the name or an alias.

    Case and punctuation are ignored, so ``openTime`` matches ``open_time``.
    """
    column_lookup = {
        _normalise_name(name): name
        for name in reversed(df.columns)
        if name not in aliases
    }
    renames = {}
    for canonical, alias_names in aliases.items():
        matches = [
            column_lookup[key]
            for key in map(_normalise_name, (canonical, *alias_names))
            if key in column_lookup
        ]
        if matches and canonical not in df.columns:
            renames[matches[0]] = canonical
    return df.toDF(*(renames.get(name, name) for name in df.columns)) if renames else df


def find_non_snake_case_names(names: Iterable[str]) -> list[str]:
    """Return the names that are not snake_case."""
    return [name for name in names if not re.fullmatch(r"[a-z][a-z0-9_]*", name)]


def require_columns(df: DataFrame, names: Iterable[str], source_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(source_name, missing)
    return df


def add_missing_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as nulls of the given type."""
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast existing columns to the given types. Values that cannot be cast become null."""
    casts = {}
    for field in df.schema:
        target_type = types.get(field.name)
        source_type = field.dataType.simpleString()
        if target_type in (None, source_type):
            continue
        value = col(field.name)
        if target_type == "timestamp":
            casts[field.name] = as_timestamp(value, field.dataType)
        elif target_type == "boolean":
            casts[field.name] = parse_boolean(value)
        elif target_type.endswith("int") and source_type == "string":
            # DataFrame exports write integers as floats (e.g. 1.0) in any column that contains a null.
            casts[field.name] = value.try_cast("decimal(38,9)").try_cast(target_type)
        else:
            casts[field.name] = value.try_cast(target_type)
    return df.withColumns(casts) if casts else df


def conform_to_schema(
    df: DataFrame, types: Mapping[str, str], aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rename and cast known columns to their canonical names and types. Other columns pass through unchanged."""
    return cast_columns(
        standardise_column_names(df, {name: aliases.get(name, ()) for name in types}),
        types,
    )


def to_ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
