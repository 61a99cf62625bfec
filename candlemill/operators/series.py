"""Long series packed into slabs: each row holds one time bucket of a series, such as a day, with an array per column.

The cost of a shuffle, a sort or serialisation to Python is mostly per-row overhead. A job therefore packs its bars
once and then moves one row per day. Each slab covers a bounded time range, so a hot symbol produces more slabs
rather than larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    floor,
    inline,
    sort_array,
    struct,
)

from candlemill.functions.expressions import derive
from candlemill.functions.times import MICROS
from candlemill.session import checkpoint, checkpoint_with_partitioning


def slab_index(order_col: str, width: int) -> Column:
    """Return each row's slab index; ``width`` is in seconds if ``order_col`` is a timestamp."""
    return floor(col(order_col).cast("long") / width)


def collect_sorted_arrays(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Group by ``keys``, collecting each other column into an array sorted by ``order_col``. Groups must be bounded."""
    columns = [
        order_col,
        *(name for name in df.columns if name not in (*keys, order_col)),
    ]
    return (
        df.groupBy(*keys)
        .agg(sort_array(collect_list(struct(*columns))).alias("_rows"))
        .select(*keys, *(f"_rows.{name}" for name in columns))
    )


@dataclass(frozen=True)
class Series:
    """A packed series: ``slabs`` holds the ``keys``, the ``slab`` index and equal-length arrays sorted by ``order``.

    ``max_slabs`` is an upper bound on its row count. Slabs that differ only in ``local_keys`` share a partition.
    """

    slabs: DataFrame
    keys: tuple[str, ...]
    width: int
    max_slabs: int
    order: str = "ts"
    local_keys: tuple[str, ...] = ()

    @classmethod
    def pack(
        cls, df: DataFrame, keys: Sequence[str], width: int, order_col: str = "ts"
    ) -> Series:
        """Pack rows into slabs and checkpoint them. ``order_col`` must be unique within each series."""
        # Map-side aggregation would not reduce the data, so shuffle the raw rows instead of partial lists.
        partitioned_df = df.withColumn(
            "slab", slab_index(order_col, width)
        ).repartition(*keys, "slab")
        slabs = checkpoint(
            collect_sorted_arrays(partitioned_df, [*keys, "slab"], order_col)
        )
        return cls(slabs, tuple(keys), width, slabs.count(), order_col)

    @classmethod
    def pack_in_place(
        cls,
        partitioned_df: DataFrame,
        keys: Sequence[str],
        width: int,
        order_col: str = "ts",
    ) -> Series:
        """Pack rows already partitioned by ``keys`` and ``slab``. Joins on those columns shuffle only the other side."""
        slabs = checkpoint_with_partitioning(
            collect_sorted_arrays(
                partitioned_df, [*keys, "slab"], order_col
            ).sortWithinPartitions(*keys, "slab")
        )
        return cls(slabs, tuple(keys), width, slabs.count(), order_col)

    @property
    def slab_key(self) -> list[str]:
        """The columns that identify a slab."""
        return [*self.keys, "slab"]

    @property
    def columns(self) -> list[str]:
        """The names of the array columns."""
        return [name for name in self.slabs.columns if name not in self.slab_key]

    def unpack(self) -> DataFrame:
        """Explode the slabs back into individual rows."""
        return self.slabs.select(*self.keys, inline(arrays_zip(*self.columns)))

    def with_slabs(self, slabs: DataFrame) -> Series:
        """Return a copy with new ``slabs``, which must be derived from the current ones without adding rows."""
        return replace(self, slabs=slabs)

    def on_grid(self, step: int) -> Series:
        """Keep the rows whose timestamp aligns exactly to a grid of ``step`` seconds. This may leave empty slabs."""
        with_mask = derive(
            self.slabs,
            _kept=f"transform({self.order}, time -> unix_micros(time) % {step * MICROS} = 0)",
        )
        filtered_arrays = {
            name: f"IF(array_min(_kept), {name}, filter({name}, (cell, i) -> _kept[i]))"
            for name in self.columns
        }
        return self.with_slabs(derive(with_mask, **filtered_arrays).drop("_kept"))
