"""Parse raw JSON responses from an exchange API. Pages overlap and are refetched, so keep the first entry per timestamp."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    json_object_keys,
    posexplode,
    struct,
    timestamp_millis,
    when,
)

from candlemill.functions.numeric import null_to_false, parse_decimal
from candlemill.functions.text import strip
from candlemill.functions.times import EPOCH_MILLIS_PATTERN
from candlemill.operators.asof import join_asof
from candlemill.operators.dedupe import keep_first
from candlemill.session import checkpoint


@dataclass(frozen=True)
class Endpoint:
    """The schema of an endpoint's ``result.list`` entries, with the index or field name of the timestamp and each value."""

    name: str
    entry_type: str
    time: int | str
    values: Mapping[str, int | str]


KLINE = Endpoint(
    "kline",
    "array<string>",
    0,
    {"open": 1, "high": 2, "low": 3, "close": 4, "volume": 5, "turnover": 6},
)
OPEN_INTEREST = Endpoint(
    "open_interest",
    "struct<openInterest: string, timestamp: string>",
    "timestamp",
    {"open_interest": "openInterest"},
)


def _is_complete_json_object() -> Column:
    """Check that ``body`` is a complete JSON object, since ``from_json`` returns partial results for truncated input."""
    return null_to_false(
        json_object_keys("body").isNotNull() & strip("body").endswith("}")
    )


def unusable_pages(pages: DataFrame) -> DataFrame:
    """Return invalid pages with their ``problem``: ``unreadable`` for malformed JSON or ``refused`` for an API error."""
    problem = when(~_is_complete_json_object(), "unreadable").when(
        ~null_to_false(col("reply.retCode") == "0"), "refused"
    )
    return (
        pages.withColumn("reply", from_json("body", "retCode string, retMsg string"))
        .select(
            "page_id",
            "symbol",
            "endpoint",
            problem.alias("problem"),
            col("reply.retMsg").alias("message"),
        )
        .filter(col("problem").isNotNull())
    )


def parse_entries(pages: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Parse entries into one row per symbol and valid timestamp, keeping the first by page and position."""
    response = from_json(
        "body", f"retCode string, result struct<list: array<{endpoint.entry_type}>>"
    )
    is_valid = (col("reply.retCode") == "0") & _is_complete_json_object()
    millis = strip(
        get("entry", endpoint.time)
        if isinstance(endpoint.time, int)
        else col("entry")[endpoint.time]
    )
    first_entry = col("winner.entry")
    fields = {
        name: get(first_entry, key) if isinstance(key, int) else first_entry[key]
        for name, key in endpoint.values.items()
    }
    return (
        pages.filter(col("endpoint") == endpoint.name)
        .withColumn("reply", response)
        .select(
            "symbol",
            "page_id",
            posexplode(when(is_valid, col("reply.result.list"))).alias("at", "entry"),
        )
        .filter(millis.rlike(EPOCH_MILLIS_PATTERN))
        .groupBy("symbol", timestamp_millis(millis.cast("long")).alias("ts"))
        .agg(F.min(struct("page_id", "at", "entry")).alias("winner"))
        .select(
            "symbol",
            "ts",
            "winner.page_id",
            *(strip(field).alias(name) for name, field in fields.items()),
        )
        .withColumns({name: parse_decimal(col(name)) for name in fields})
    )


def build_bars_from_pages(pages: DataFrame, settlements: DataFrame) -> DataFrame:
    """Build bars from API pages, joining open interest on timestamp and the latest settled funding rate as of each bar."""
    bars = checkpoint(parse_entries(pages, KLINE).drop("page_id"))
    rates = keep_first(
        settlements.withColumnRenamed("funding_ts", "ts"),
        ["symbol", "ts"],
        "settlement_id",
    )
    return (
        join_asof(bars, rates.drop("settlement_id"), ["symbol"])
        .join(parse_entries(pages, OPEN_INTEREST), ["symbol", "ts"], "left")
        .select("symbol", "ts", *KLINE.values, "open_interest", "funding_rate")
    )
