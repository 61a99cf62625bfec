"""Rolling statistics over a single ordered series, for use with ``history.compute_indicators``.

Spark re-aggregates a sliding frame for every row, which costs ``rows * width``, and does not support recursive
smoothing. These kernels do both in linear time on one chunk of a series. Each declares its lookback in rows,
which lets Spark split a series into independent chunks.

A source is a column name or another statistic. ``span`` is the window size in rows, including the current row.
Nulls are skipped; ``need`` is the minimum number of non-null values and defaults to ``span``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd


@dataclass(frozen=True, eq=False)
class Stat:
    """A statistic computed from the current and ``reach`` preceding values of its sources; NaN represents null."""

    compute: Callable[..., np.ndarray]
    sources: tuple[Stat | str, ...]
    reach: int = 0


Source = Stat | str


def lookback_of(source: Source) -> int:
    """Return the number of preceding rows that can affect a value, including nested sources."""
    return (
        0
        if isinstance(source, str)
        else source.reach + max(map(lookback_of, source.sources))
    )


def columns_of(source: Source) -> set[str]:
    """Return the input columns that a source reads."""
    return (
        {source}
        if isinstance(source, str)
        else set().union(*map(columns_of, source.sources))
    )


def make_evaluator(
    column: Callable[[str], np.ndarray],
) -> Callable[[Source], np.ndarray]:
    """Return a function that evaluates any source over one chunk, caching shared subexpressions.

    It must not reference itself: a reference cycle would retain every chunk's arrays until the next full GC.
    """
    return partial(_evaluate_cached, column, {})


def _evaluate_cached(
    column: Callable[[str], np.ndarray], known: dict[Source, np.ndarray], source: Source
) -> np.ndarray:
    if source not in known:
        evaluate = partial(_evaluate_cached, column, known)
        with np.errstate(all="ignore"):
            result = (
                column(source)
                if isinstance(source, str)
                else source.compute(*map(evaluate, source.sources))
            )
        known[source] = np.where(np.isfinite(result), result, np.nan)
    return known[source]


def combine(compute: Callable[..., np.ndarray], *sources: Source) -> Stat:
    """Combine sources element-wise, for arithmetic that must run between two statistics."""
    return Stat(compute, sources)


def lag(source: Source, periods: int = 1) -> Stat:
    """Return the value ``periods`` rows earlier."""
    return Stat(
        lambda x: np.concatenate([np.full(periods, np.nan), x])[: len(x)],
        (source,),
        periods,
    )


def lag_in_time(source: Source, steps: int, step_micros: int) -> Stat:
    """Return the value exactly ``steps`` intervals earlier, or null if that row is missing. ``ts`` must be on a grid."""

    def compute(values: np.ndarray, ts: np.ndarray) -> np.ndarray:
        target_ts = ts - steps * step_micros
        indices = np.searchsorted(ts, target_ts)
        return np.where(ts[indices] == target_ts, values[indices], np.nan)

    return Stat(compute, (source, "ts"), steps)


def change(source: Source, periods: int = 1) -> Stat:
    """Compute the difference from the value ``periods`` rows earlier."""
    return combine(np.subtract, source, lag(source, periods))


def simple_return(source: Source, periods: int = 1) -> Stat:
    """Compute the simple return over ``periods`` rows."""
    return combine(
        lambda current, previous: current / previous - 1, source, lag(source, periods)
    )


def log_return(source: Source) -> Stat:
    """Compute the log return since the previous row."""
    return combine(
        lambda current, previous: np.log(current / previous), source, lag(source)
    )


def ewma_values(values: np.ndarray, alpha: float, need: int = 1) -> np.ndarray:
    """Compute the EWMA ``y += alpha * (x - y)``, seeded with the first non-null value; nulls leave ``y`` unchanged."""
    return (
        pd.Series(values)
        .ewm(alpha=alpha, adjust=False, ignore_na=True, min_periods=need)
        .mean()
        .to_numpy()
    )


def ewma(source: Source, alpha: float, need: int = 1) -> Stat:
    """Compute the EWMA over the full history of a source that is null only during warm-up.

    The lookback extends until a row's weight falls below the smallest normal double, so dropping
    older rows is not an approximation: they cannot change the result.
    """
    horizon = (
        math.ceil(math.log(sys.float_info.min) / math.log1p(-alpha)) if alpha < 1 else 0
    )
    return Stat(lambda x: ewma_values(x, alpha, need), (source,), max(horizon, need))


def _rolling_stat(
    method: str, source: Source, span: int, need: int | None, *args: float
) -> Stat:
    def compute(values: np.ndarray) -> np.ndarray:
        window = pd.Series(values).rolling(
            span, min_periods=span if need is None else need
        )
        return getattr(window, method)(*args).to_numpy()

    return Stat(compute, (source,), span - 1)


def highest(source: Source, span: int, need: int | None = None) -> Stat:
    """Compute the rolling maximum."""
    return _rolling_stat("max", source, span, need)


def lowest(source: Source, span: int, need: int | None = None) -> Stat:
    """Compute the rolling minimum."""
    return _rolling_stat("min", source, span, need)


def median(source: Source, span: int, need: int | None = None) -> Stat:
    """Compute the exact rolling median."""
    return _rolling_stat("median", source, span, need)


def quantile(source: Source, q: float, span: int, need: int | None = None) -> Stat:
    """Compute the exact rolling quantile with linear interpolation."""
    return _rolling_stat("quantile", source, span, need, q)


def _running_moments(blocks: np.ndarray) -> np.ndarray:
    """Return the cumulative count, sum and sum of squares within each block as a stacked array."""
    is_valid = ~np.isnan(blocks)
    offsets = np.where(is_valid, blocks, 0)
    return np.cumsum([is_valid, offsets, offsets**2], axis=-1)


def _centred_sums(values: np.ndarray, span: int) -> list[np.ndarray]:
    """Return, per row, a nearby pivot value and the count, sum and sum of squares of the window's offsets from it.

    Each window is a suffix of one block of ``span`` rows plus a prefix of the next, so nothing is ever
    subtracted from a running sum. An outlier therefore leaves no rounding error once it exits the window,
    and constant values give exactly zero.
    """
    blocks = np.pad(
        values, (span, -len(values) % span), constant_values=np.nan
    ).reshape(-1, span)
    pivot = pd.Series(values).bfill().ffill().to_numpy()[::span, None]
    sums = _running_moments(blocks[1:] - pivot)
    sums[..., :-1] += _running_moments(blocks[:-1, :0:-1] - pivot)[..., ::-1]
    return [
        per_row.ravel()[: len(values)] for per_row in (np.repeat(pivot, span), *sums)
    ]


def _stat_from_moments(
    formula: Callable[..., np.ndarray], source: Source, span: int, need: int | None
) -> Stat:
    def compute(values: np.ndarray) -> np.ndarray:
        pivot, n, offset_sum, offset_sq_sum = _centred_sums(values, span)
        result = formula(
            values,
            n,
            pivot + offset_sum / n,
            np.maximum(offset_sq_sum - offset_sum**2 / n, 0),
        )
        return np.where(n >= (span if need is None else need), result, np.nan)

    return Stat(compute, (source,), span - 1)


def mean(source: Source, span: int, need: int | None = None) -> Stat:
    """Compute the rolling mean."""
    return _stat_from_moments(
        lambda x, n, average, sum_sq_dev: average, source, span, need
    )


def total(source: Source, span: int, need: int | None = None) -> Stat:
    """Compute the rolling sum."""
    return _stat_from_moments(
        lambda x, n, average, sum_sq_dev: average * n, source, span, need
    )


def deviation(source: Source, span: int, need: int | None = None) -> Stat:
    """Compute the rolling sample standard deviation."""
    return _stat_from_moments(
        lambda x, n, average, sum_sq_dev: np.sqrt(sum_sq_dev / (n - 1)),
        source,
        span,
        need,
    )


def z_score(
    source: Source,
    span: int,
    need: int,
    epsilon: float = 1e-12,
    population: bool = False,
) -> Stat:
    """Compute the rolling z-score of the current value; 0 if all values in the window are equal."""
    ddof = 0 if population else 1
    return _stat_from_moments(
        lambda x, n, average, sum_sq_dev: (x - average)
        / (np.sqrt(sum_sq_dev / (n - ddof)) + epsilon),
        source,
        span,
        need,
    )


def approx_median(
    source: Source, span: int, need: int, tolerance: float = 0.015
) -> Stat:
    """Approximate the rolling median to within ``tolerance`` of a value whose rank error is at most one percent.

    Values are quantised into logarithmic bins and counted per stride of rows. The median is read from
    the histogram once per stride and forward-filled until the next, which avoids look-ahead bias.
    """
    stride = max(size for size in range(1, max(need // 52, 1) + 1) if span % size == 0)
    bin_width = 2 * math.log1p(tolerance)

    def compute(values: np.ndarray) -> np.ndarray:
        row_indices = np.arange(len(values))
        quantised = np.sign(values) * np.exp(
            np.rint(np.log(np.abs(values)) / bin_width) * bin_width
        )
        bins, bin_indices = np.unique(quantised, return_inverse=True)
        shape = (len(values) // stride + 2, len(bins))
        flat_indices = (row_indices + stride - 1) // stride * len(bins) + bin_indices
        cum_counts = (
            np.bincount(flat_indices, minlength=math.prod(shape))
            .reshape(shape)
            .cumsum(1, np.int32)
            .cumsum(0, np.int32)
        )
        cum_counts[span // stride :] -= cum_counts[: -(span // stride)].copy()
        median_indices = (2 * cum_counts >= cum_counts[:, -1:]).argmax(axis=1)
        return np.where(
            row_indices + 1 >= need, bins[median_indices[row_indices // stride]], np.nan
        )

    return Stat(compute, (source,), span + stride)
