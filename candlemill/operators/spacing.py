"""Greedy event throttling: keep a series' first event, then the first event after each kept event's cooldown.

Whether an event is kept depends on all earlier events, but the only state a block of events needs is one number:
the end of the current cooldown. Each block is therefore reduced to a few possible state transitions, these are
applied in order along the series, and each block is then filtered independently.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    floor,
    get,
    lit,
    pandas_udf,
    sort_array,
    struct,
    unix_micros,
)

from candlemill.functions.times import BAR, MICROS
from candlemill.session import checkpoint, get_tuning_setting

NEVER_BLOCKED = -(2**63)


def _successors(at: np.ndarray, release: np.ndarray) -> list[int]:
    """Return, for each event, the position of the next event to keep if it is kept; ``len(at)`` if the block has none."""
    return np.maximum(np.searchsorted(at, release), np.arange(1, len(at) + 1)).tolist()


def _block_transitions(at: np.ndarray, release: np.ndarray) -> list[list[int]]:
    """Return a block's ``[max_in, out]`` transitions: an incoming cooldown end of at most ``max_in`` becomes ``out``."""
    successors = _successors(at, release)
    final_release = release.tolist()
    transitions = []
    for position in reversed(range(len(at))):
        if successors[position] < len(at):
            final_release[position] = final_release[successors[position]]
        if not transitions or transitions[-1][1] != final_release[position]:
            transitions.append([at[position], final_release[position]])
    return transitions[::-1]


def _select_positions(
    at: np.ndarray, release: np.ndarray, blocked_until: int
) -> list[int]:
    successors = _successors(at, release)
    selected = []
    position = np.searchsorted(at, blocked_until)
    while position < len(at):
        selected.append(position)
        position = successors[position]
    return selected


def _block_transitions_batch(at: pd.Series, release: pd.Series) -> pd.Series:
    return pd.Series(list(map(_block_transitions, at, release)), dtype=object)


def _select_positions_batch(
    at: pd.Series, release: pd.Series, blocked_until: pd.Series
) -> pd.Series:
    return pd.Series(
        list(map(_select_positions, at, release, blocked_until)), dtype=object
    )


def _apply_transitions(blocked_until: Column, outcomes: Column) -> Column:
    applicable = F.filter(outcomes, lambda step: step[0] >= blocked_until)
    return coalesce(get(applicable, 0)[1], blocked_until)


def throttle_events(
    events: DataFrame, keys: Sequence[str], at: Column, release: Column, step: int = 1
) -> DataFrame:
    """Throttle events per series: each kept event suppresses later events whose ``at`` is before its ``release``.

    ``at`` and ``release`` are integers, and ``at`` must be unique within a series. ``step`` is the approximate
    interval between consecutive ``at`` values, which limits a block to ``chunkRows`` events.
    """
    block_width = step * get_tuning_setting(events.sparkSession, "chunkRows")
    event_struct = struct(
        at.alias("_at"),
        release.alias("_release"),
        *(name for name in events.columns if name not in keys),
    )
    event_blocks = checkpoint(
        events.groupBy(*keys, floor(at / block_width).alias("_stretch")).agg(
            sort_array(collect_list(event_struct)).alias("_events")
        )
    )
    transitions = pandas_udf(_block_transitions_batch, "array<array<long>>")(
        "_events._at", "_events._release"
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = (
        event_blocks.select(*keys, "_stretch", transitions.alias("_outcomes"))
        .withColumn("_earlier", collect_list("_outcomes").over(preceding_window))
        .select(
            *keys,
            "_stretch",
            aggregate("_earlier", lit(NEVER_BLOCKED), _apply_transitions).alias(
                "_until"
            ),
        )
    )
    selected_positions = pandas_udf(_select_positions_batch, "array<int>")(
        "_events._at", "_events._release", "_until"
    )
    return (
        event_blocks.join(initial_states, [*keys, "_stretch"])
        .withColumn("_kept", selected_positions)
        .selectExpr(*keys, "inline(transform(_kept, position -> _events[position]))")
        .select(*events.columns)
    )


def throttle_events_by_time(
    events: DataFrame, keys: Sequence[str], ts_col: str, release: Column
) -> DataFrame:
    """Apply ``throttle_events`` to bar-aligned events, at most one per bar, where ``release`` is a timestamp."""
    return throttle_events(
        events, keys, unix_micros(ts_col), unix_micros(release), BAR * MICROS
    )
