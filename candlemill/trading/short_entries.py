"""Detect short entries: a sharp rally (boom), a tight consolidation (stall), then a breakdown or bearish EMA cross."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import product, starmap

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, inline, lit

from candlemill.functions.grids import create_parameter_df
from candlemill.functions.numeric import null_to_false
from candlemill.functions.times import BARS_PER_DAY
from candlemill.market.indicators import atr, ema
from candlemill.market.positioning import FORWARD_FILLED_FUNDING
from candlemill.market.strength import join_strength
from candlemill.operators import rolling
from candlemill.operators.history import Indicators, compute_indicators
from candlemill.operators.resample import days_of
from candlemill.operators.rolling import Stat
from candlemill.operators.series import Series
from candlemill.operators.spacing import throttle_events
from candlemill.trading.filters import ScanFilters

ENTRY_RULES = ("stall_break", "ema_cross")
FAST_EMA, SLOW_EMA = 9, 21


@dataclass(frozen=True)
class ShortEntry:
    """Configuration for the short entry detector.

    The close must rise by ``boom_permille`` thousandths over ``boom_bars``, and the range of the next ``stall_bars``
    must not exceed ``stall_max`` ATRs. A positive ``funding_min_tenths`` also requires a funding z-score above
    ``funding_min_tenths / 10`` for symbols that have funding data.
    """

    boom_bars: int = 48
    stall_bars: int = 12
    boom_permille: int = 15
    stall_max: int = 3
    entry_rule: str = "stall_break"
    funding_min_tenths: int = 0

    def __post_init__(self) -> None:
        if self.entry_rule not in ENTRY_RULES:
            raise ValueError(
                f"entry_rule must be one of {ENTRY_RULES}, not {self.entry_rule!r}"
            )

    @property
    def tag(self) -> str:
        """A unique, human-readable identifier for this configuration."""
        funding = (
            f"_funding{self.funding_min_tenths}" if self.funding_min_tenths else ""
        )
        pattern = f"boom{self.boom_bars}x{self.boom_permille}_stall{self.stall_bars}x{self.stall_max}"
        return f"{pattern}_{self.entry_rule}{funding}"


def entry_grid(*param_values: Sequence) -> tuple[ShortEntry, ...]:
    """Build a configuration for every combination of ``param_values``, given in ``ShortEntry`` field order."""
    return tuple(starmap(ShortEntry, product(*param_values)))


FAMILIES = {
    "breakdown": entry_grid((48, 72), (12, 24), (15, 20), (2, 3), ENTRY_RULES),
    "lower_high": entry_grid((144, 288), (24, 48), (20, 30), (3, 4), ["stall_break"]),
    "funding_fade": entry_grid((48, 96), [12], [15], [3], ["stall_break"], (15, 20)),
}


def _build_indicators(configs: Sequence[ShortEntry]) -> Indicators:
    """Define the indicators for ``configs``, with one ``shapes`` element per distinct ``(boom_bars, stall_bars)``."""
    atr_stat = atr()
    ema_spread = rolling.combine(
        np.subtract, ema("close", FAST_EMA), ema("close", SLOW_EMA)
    )
    stats = {
        "close": "close",
        "atr": atr_stat,
        "ema_lead": ema_spread,
        "ema_lead_before": rolling.lag(ema_spread),
        "funding_score": rolling.z_score(
            "funding_rate", BARS_PER_DAY, BARS_PER_DAY // 4, epsilon=1e-9
        ),
    }
    pattern_exprs = []
    for boom_bars, stall_bars in sorted(
        {(config.boom_bars, config.stall_bars) for config in configs}
    ):
        stats |= {
            f"rise_{boom_bars}_{stall_bars}": rolling.lag(
                rolling.simple_return("close", boom_bars), stall_bars
            ),
            f"top_{stall_bars}": rolling.lag(rolling.highest("high", stall_bars)),
            f"bottom_{stall_bars}": rolling.lag(rolling.lowest("low", stall_bars)),
            f"atr_{stall_bars}": rolling.lag(atr_stat, stall_bars),
        }
        pattern_exprs.append(
            f"struct({boom_bars} AS boom_bars, {stall_bars} AS stall_bars, rise_{boom_bars}_{stall_bars} AS rise, "
            f"try_divide(top_{stall_bars} - bottom_{stall_bars}, atr_{stall_bars}) AS stall_width, bottom_{stall_bars} AS break_level)"
        )
    outputs = {
        "bar_no": "row_no",
        "entry": "close",
        "atr": "atr",
        "funding_z": "coalesce(funding_score, 0)",
        "crossed_down": "ema_lead < 0 AND ema_lead_before >= 0",
        "shapes": f"array({', '.join(pattern_exprs)})",
    }
    return Indicators(stats, outputs, FORWARD_FILLED_FUNDING.filled)


def _boom_prefilter(indicators: Indicators, configs: Sequence[ShortEntry]) -> Stat:
    """Flag the few bars whose preceding rally meets the lowest threshold, so the rest are dropped within their task."""
    min_return = min(config.boom_permille for config in configs) / 1000
    return_stats = [
        stat for name, stat in indicators.stats.items() if name.startswith("rise_")
    ]
    return rolling.combine(
        lambda *returns: np.fmax.reduce(returns) >= min_return, *return_stats
    )


def candidates(bars: Series, configs: Sequence[ShortEntry]) -> DataFrame:
    """Return one row per bar and matching configuration (``entry_tag``), using a single pass over the bars."""
    param_rows = [
        asdict(config) | {"entry_tag": config.tag} for config in dict.fromkeys(configs)
    ]
    indicators = _build_indicators(configs)
    matched_df = (
        compute_indicators(bars, indicators, only=_boom_prefilter(indicators, configs))
        .select("*", inline("shapes"))
        .join(
            broadcast(create_parameter_df(bars.slabs.sparkSession, param_rows)),
            ["boom_bars", "stall_bars"],
        )
        .filter("rise >= boom_permille / 1000 AND stall_width <= stall_max")
        .filter("IF(entry_rule = 'ema_cross', crossed_down, entry < break_level)")
    )
    if any(config.funding_min_tenths for config in configs):
        has_funding = expr(
            "bool_or(array_max(funding_rate) IS NOT NULL) AS has_funding"
        )
        matched_df = matched_df.join(
            bars.slabs.groupBy("symbol").agg(has_funding), "symbol"
        ).filter(
            "funding_min_tenths = 0 OR NOT has_funding OR funding_z > funding_min_tenths / 10"
        )
    return matched_df.select(
        "entry_tag",
        "stall_bars",
        "bar_no",
        "symbol",
        "ts",
        "entry_rule",
        "entry",
        "atr",
        "break_level",
        "funding_z",
    )


def signals(
    bars: Series,
    strength: DataFrame,
    configs: Sequence[ShortEntry],
    filters: ScanFilters = ScanFilters(),
) -> DataFrame:
    """Generate short signals: filter by liquidity and strength, then throttle by ``stall_bars`` and ``busy_minutes``.

    Candidates with no matching strength row are kept. ``signal_id`` is unique per configuration and symbol.
    """
    ranked_df = join_strength(
        candidates(bars, configs), strength, days_of(bars), filters.strength_lag_days
    )
    is_liquid = col("peak_usd_volume") >= filters.min_usd_volume
    eligible_df = ranked_df.filter(
        is_liquid & ~null_to_false(col("rs_pct") < filters.min_rs_pct)
    )
    keys = ["entry_tag", "symbol"]
    throttled_df = throttle_events(
        eligible_df, keys, col("bar_no"), col("bar_no") + col("stall_bars")
    )
    return filters.thin(throttled_df, keys).select(
        "entry_tag",
        col("bar_no").alias("signal_id"),
        "symbol",
        "ts",
        lit("short").alias("side"),
        lit("boom_stall").alias("pullback_type"),
        "entry_rule",
        "entry",
        "atr",
        "break_level",
        "rs_pct",
        "funding_z",
    )
