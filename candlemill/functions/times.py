"""UTC timestamp arithmetic and parsing. Durations are in whole seconds."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_format,
    floor,
    lit,
    regexp_replace,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    trim,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType

from candlemill.functions.numeric import ColumnOrName, column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
BAR = 5 * MINUTE
BARS_PER_HOUR = HOUR // BAR
BARS_PER_DAY = DAY // BAR
BARS_PER_WEEK = WEEK // BAR
MICROS = 1_000_000

TIMEFRAMES = {
    "5m": BAR,
    "15m": 15 * MINUTE,
    "30m": 30 * MINUTE,
    "1h": HOUR,
    "2h": 2 * HOUR,
    "4h": 4 * HOUR,
    "1d": DAY,
}

# Features derived from the ``ts`` column. Monday is 0. Cyclical encoding of the hour keeps 23:00 adjacent to 00:00.
CLOCK_FEATURES = {
    "entry_hour": "hour(ts)",
    "entry_dow": "weekday(ts)",
    "hour_sin": "round(sin(hour(ts) * 2 * pi() / 24), 9)",
    "hour_cos": "round(cos(hour(ts) * 2 * pi() / 24), 9)",
}
CALENDAR_FEATURES = {
    "minute_of_hour": "minute(ts)",
    "day_of_month": "day(ts)",
    "month_of_year": "month(ts)",
    "is_weekend": "int(weekday(ts) >= 5)",
}

EPOCH_MILLIS_PATTERN = r"^\d{1,13}$"
DAY_FIRST_PATTERN = r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)$"
ISO_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?$"


def bucket(ts: ColumnOrName, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing ``ts``, counted from the Unix epoch."""
    return floor(unix_seconds(ts) / width)


def floor_time(ts: ColumnOrName, width: int | Column) -> Column:
    """Round ``ts`` down to a multiple of ``width`` seconds. Timestamps on a boundary are unchanged."""
    return timestamp_seconds(bucket(ts, width) * width)


def ceil_time(ts: ColumnOrName, width: int | Column) -> Column:
    """Round ``ts`` up to a multiple of ``width`` seconds. Timestamps on a boundary are unchanged."""
    previous_microsecond = timestamp_micros(unix_micros(ts) - 1)
    return add_seconds(floor_time(previous_microsecond, width), width)


def add_seconds(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("long") * MICROS)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def on_grid(ts: ColumnOrName) -> Column:
    """Check whether a timestamp is aligned exactly to a 5-minute boundary."""
    return unix_micros(ts) % (BAR * MICROS) == 0


def month_key(ts: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return date_format(ts, "yyyy-MM")


def from_epoch(value: ColumnOrName) -> Column:
    """Convert an epoch value to a timestamp, inferring the unit (seconds to nanoseconds) from its magnitude."""
    epoch = column(value).try_cast("long")
    return timestamp_micros(
        when(epoch < 10**11, try_multiply(epoch, lit(MICROS)))
        .when(epoch > 10**16, call_function("div", epoch, lit(1000)))
        .when(epoch > 10**13, epoch)
        .otherwise(epoch * 1000)
    )


def parse_bar_time(text: Column) -> Column:
    """Parse epoch milliseconds, ``dd/MM/yyyy HH:mm`` or an ISO timestamp. Other values become null."""
    iso = regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1 $4:00")
    return when(
        text.rlike(EPOCH_MILLIS_PATTERN), timestamp_millis(text.try_cast("long"))
    ).when(iso.rlike(ISO_PATTERN), iso.try_cast("timestamp"))


def as_timestamp(value: Column, dtype: DataType) -> Column:
    """Convert a datetime, numeric epoch or string column to a UTC timestamp. Unparseable values become null."""
    if isinstance(dtype, NumericType):
        return from_epoch(value)
    if isinstance(dtype, StringType):
        text = trim(value)
        return coalesce(
            from_epoch(text), text.try_cast("timestamp"), parse_bar_time(text)
        )
    return value.cast("timestamp")


def parse_instant(text: str) -> datetime:
    """Parse an ISO date or timestamp job parameter, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


@dataclass(frozen=True)
class Period:
    """An inclusive time range between two ISO timestamps. Omitting a bound leaves that side unbounded."""

    start: str | None = None
    end: str | None = None

    def contains(self, ts: ColumnOrName) -> Column:
        """Build a range predicate on the untransformed column so it can be pushed down to the Parquet scan."""
        predicate = column(ts).isNotNull()
        if self.start:
            predicate &= column(ts) >= lit(parse_instant(self.start))
        if self.end:
            predicate &= column(ts) <= lit(parse_instant(self.end))
        return predicate


ALL_TIME = Period()
