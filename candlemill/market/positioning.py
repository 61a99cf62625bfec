"""Trader positioning indicators from open interest and funding. Window sizes are in bars per symbol."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from candlemill.functions.times import BARS_PER_DAY, BARS_PER_HOUR, BARS_PER_WEEK
from candlemill.operators import rolling
from candlemill.operators.history import Indicators

FUNDING_SUM_SPAN = 3 * BARS_PER_DAY
CHANGE_SPANS = {"1h": BARS_PER_HOUR, "4h": 4 * BARS_PER_HOUR, "1d": BARS_PER_DAY}

OPEN_INTEREST_Z = rolling.z_score("open_interest", BARS_PER_WEEK, BARS_PER_DAY)
FUNDING_Z = rolling.z_score("funding_rate", BARS_PER_WEEK, BARS_PER_DAY)
# Forward-fill the funding rate, since some symbols report it only on settlement bars.
FORWARD_FILLED_FUNDING = replace(
    Indicators.plain(funding_rate="funding_rate"), filled=frozenset({"funding_rate"})
)


def leverage() -> Indicators:
    """Define notional open interest and, as a proxy for leverage, its ratio to its one-day mean."""
    notional = rolling.combine(np.multiply, "open_interest", "close")
    baseline = {"usual_notional": rolling.mean(notional, BARS_PER_DAY, BARS_PER_HOUR)}
    ratio = {"est_leverage": "try_divide(oi_notional, usual_notional + 1e-9)"}
    return Indicators.plain(oi_notional=notional) | Indicators(baseline, ratio)


def open_interest() -> Indicators:
    """Define ``leverage`` plus open interest changes, z-score, volume-normalised change and price divergence."""
    changes = {
        f"oi_pct_{name}": rolling.simple_return("open_interest", n_bars)
        for name, n_bars in CHANGE_SPANS.items()
    }
    last_hour = {
        "oi_change_1h": rolling.change("open_interest", BARS_PER_HOUR),
        "volume_1h": rolling.total("volume", BARS_PER_HOUR),
        "ret_1h": rolling.simple_return("close", BARS_PER_HOUR),
    }
    flows = {
        "oi_chg_norm_vol_1h": "try_divide(oi_change_1h, volume_1h + 1e-9)",
        "oi_price_div_1h": "oi_pct_1h * signum(ret_1h)",
    }
    return (
        leverage()
        | Indicators.plain(**changes, oi_z_7d=OPEN_INTEREST_Z)
        | Indicators(last_hour, flows)
    )


def funding_and_crowding(crowded_z: float = 1.0) -> Indicators:
    """Define forward-filled funding rate statistics and flags for the crowded side when open interest is high."""
    stats = {
        "oi_z_7d": OPEN_INTEREST_Z,
        "funding_z_7d": FUNDING_Z,
        "funding_rollsum_3d": rolling.total(
            "funding_rate", FUNDING_SUM_SPAN, BARS_PER_DAY
        ),
    }
    crowded_long = f"IF(oi_z_7d >= {crowded_z}D AND funding_z_7d >= {crowded_z}D, 1, 0)"
    crowded_short = (
        f"IF(oi_z_7d >= {crowded_z}D AND funding_z_7d <= {-crowded_z}D, 1, 0)"
    )
    outputs = {
        "funding_abs": "abs(funding_rate)",
        "funding_z_7d": "funding_z_7d",
        "funding_rollsum_3d": "funding_rollsum_3d",
        "funding_oi_div": "funding_z_7d * oi_z_7d",
        "crowd_side": f"{crowded_long} - {crowded_short}",
        "crowded_long": crowded_long,
        "crowded_short": crowded_short,
    }
    return FORWARD_FILLED_FUNDING | Indicators(stats, outputs)
