"""String normalisation for symbols, flags and state labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, regexp_replace, trim, upper

from candlemill.functions.numeric import ColumnOrName, column

UNKNOWN_STATE = "<NA>"


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including the tabs and carriage returns that ``trim`` leaves."""
    return btrim(text, lit(" \t\r\n\f\v"))


def normalise_symbol(symbol: ColumnOrName) -> Column:
    """Trim spaces from a symbol and convert it to uppercase."""
    return upper(trim(symbol))


def strip_lot_multiplier(symbol: ColumnOrName) -> Column:
    """Normalise a symbol and remove the lot multiplier prefix used by some listings, e.g. ``1000ABCUSD``."""
    return regexp_replace(normalise_symbol(symbol), r"^\d+", "")


def parse_boolean(value: ColumnOrName) -> Column:
    """Parse true/false, t/f, yes/no, y/n (case-insensitive) or a number as a boolean. Other values become null."""
    text = trim(column(value).cast("string"))
    return coalesce(text.try_cast("boolean"), text.try_cast("decimal(20,6)") != 0)


def state_label(code: ColumnOrName) -> Column:
    """Cast a state code to string, replacing null with a placeholder so that unknown states form their own group."""
    return coalesce(column(code).cast("string"), lit(UNKNOWN_STATE))
