"""Filters that candidates must pass to become signals, shared by the long and short scanners."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlemill.functions.times import MINUTE, add_seconds
from candlemill.operators.spacing import throttle_events_by_time


@dataclass(frozen=True)
class ScanFilters:
    """Minimum liquidity, relative strength and time between a symbol's signals.

    ``min_rs_pct=0`` disables the strength filter. ``strength_lag_days=1`` uses the previous day's ranking to avoid
    look-ahead bias from the same day's close.
    """

    min_usd_volume: float = 100_000.0
    min_rs_pct: float = 70.0
    busy_minutes: int = 120
    strength_lag_days: int = 0

    def thin(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Throttle candidates per key: keep the first, then those at least ``busy_minutes`` after the last one kept."""
        return throttle_events_by_time(
            candidates, keys, "ts", add_seconds("ts", self.busy_minutes * MINUTE)
        )
