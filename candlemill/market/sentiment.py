"""A market-wide sentiment panel from the returns, open interest and funding of all symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from candlemill.functions.times import (
    BAR,
    BARS_PER_DAY,
    BARS_PER_HOUR,
    BARS_PER_WEEK,
    MICROS,
    WEEK,
)
from candlemill.operators import rolling
from candlemill.operators.history import Indicators, compute_indicators
from candlemill.operators.series import Series
from candlemill.session import checkpoint

SENTIMENT_INPUTS = ("close", "volume", "open_interest", "funding_rate")
HORIZONS = {"1h": BARS_PER_HOUR, "1d": BARS_PER_DAY}
FLOWS = ("rets_1h", "rets_1d", "oi_chg_1h", "oi_chg_1d")
RISK_ON_WEIGHTS = {
    "sent_rets_1d_z": 0.5,
    "sent_rets_1h_z": 0.25,
    "sent_oi_chg_1d_z": 0.15,
    "sent_funding_z_1d": 0.1,
}


def _symbol_flows(horizon: str, steps: int) -> Indicators:
    """Define the return and open interest flow over exactly ``steps`` grid steps; null if a required bar is missing."""
    stats = {
        "close": "close",
        "open_interest": "open_interest",
        f"close_{horizon}_ago": rolling.lag_in_time("close", steps, BAR * MICROS),
        f"interest_{horizon}_ago": rolling.lag_in_time(
            "open_interest", steps, BAR * MICROS
        ),
        f"volume_{horizon}": rolling.total("volume", steps),
        f"time_covered_{horizon}": rolling.change("ts", steps - 1),
    }
    volume = f"IF(time_covered_{horizon} = {(steps - 1) * BAR * MICROS}, volume_{horizon}, NULL)"
    outputs = {
        f"rets_{horizon}": f"try_divide(close, close_{horizon}_ago) - 1",
        f"oi_chg_{horizon}": f"try_divide(open_interest - interest_{horizon}_ago, {volume} + 1e-9)",
    }
    return Indicators(stats, outputs)


def market_averages(bars: Series) -> DataFrame:
    """Average ``FLOWS`` and ``funding_rate`` across symbols at each grid timestamp with bars, ignoring nulls."""
    spec_1h, spec_1d = (
        _symbol_flows(horizon, steps) for horizon, steps in HORIZONS.items()
    )
    flows = compute_indicators(
        bars.on_grid(BAR),
        spec_1h | spec_1d | Indicators.plain(funding_rate="funding_rate"),
        within=1,
    )
    return flows.groupBy("ts").agg(
        *(avg(name).alias(name) for name in (*FLOWS, "funding_rate"))
    )


def _fill_grid_gaps(averages: DataFrame) -> DataFrame:
    """Add null rows for missing 5-minute timestamps so that every day in the date range is complete."""
    days = averages.agg(expr("sequence(min(to_date(ts)), max(to_date(ts))) AS days"))
    day_starts = days.selectExpr("explode(CAST(days AS array<timestamp>)) AS midnight")
    grid_expr = "sequence(midnight, midnight + INTERVAL '23:55' HOUR TO MINUTE, INTERVAL 5 MINUTES)"
    return day_starts.selectExpr(f"explode({grid_expr}) AS ts").join(
        averages, "ts", "left"
    )


def sentiment_index(bars: Series, at: DataFrame | None = None) -> DataFrame:
    """Compute sentiment for every 5-minute step of each day in the bars' date range, or as of each ``ts`` in ``at``.

    Market averages are converted to rolling one-week z-scores, whose weighted sum gives a risk-on score in [-1, 1].
    """
    funding_mean = rolling.mean("funding_rate", BARS_PER_DAY, BARS_PER_DAY // 2)
    scores = Indicators.plain(
        **{
            f"sent_{name}_z": rolling.z_score(name, BARS_PER_WEEK, BARS_PER_DAY)
            for name in FLOWS
        },
        sent_funding_mean_1d=funding_mean,
        sent_funding_z_1d=rolling.z_score(funding_mean, BARS_PER_WEEK, BARS_PER_DAY),
    )
    weighted_sum = " + ".join(
        f"{weight}D * coalesce({name}, 0)" for name, weight in RISK_ON_WEIGHTS.items()
    )
    spec = scores | Indicators.derived(sent_beta_risk_on=f"tanh({weighted_sum})")
    market = Series.pack(_fill_grid_gaps(checkpoint(market_averages(bars))), [], WEEK)
    return compute_indicators(market, spec, at)
