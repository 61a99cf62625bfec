"""Purged combinatorial splits of consecutive blocks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, islice
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.grids import create_parameter_df


@dataclass(frozen=True)
class BlockSplits:
    """All combinations of ``n_test`` test blocks out of ``n_blocks``, in order, optionally capped at ``max_splits``.

    Non-test blocks within ``embargo`` of a test block are excluded from the split.
    """

    n_blocks: int = 12
    n_test: int = 3
    embargo: int = 1
    max_splits: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.n_test < self.n_blocks:
            raise ValueError("n_test must be at least 1 and less than n_blocks")

    def tested(self) -> list[tuple[int, ...]]:
        """Return the test blocks of each split."""
        return list(
            islice(combinations(range(self.n_blocks), self.n_test), self.max_splits)
        )

    def trained(self, test_ids: tuple[int, ...]) -> tuple[int, ...]:
        """Return the training blocks for the given test blocks."""
        return tuple(
            block
            for block in range(self.n_blocks)
            if all(abs(block - t) > self.embargo for t in test_ids)
        )

    def roles(self, spark: SparkSession) -> DataFrame:
        """Return the ``role`` (``train`` or ``test``) of each ``block`` per split, identified by its test ``blocks``."""
        rows = [
            {"blocks": test_ids, "block": block, "role": role}
            for test_ids in self.tested()
            for role, block_ids in (
                ("train", self.trained(test_ids)),
                ("test", test_ids),
            )
            for block in block_ids
        ]
        return create_parameter_df(
            spark, rows, "blocks array<int>, block int, role string"
        )


def with_block_columns(df: DataFrame, n_test: int = BlockSplits.n_test) -> DataFrame:
    """Expand the ``blocks`` array into ``block_a``, ``block_b`` and so on, at the same column position."""
    block_exprs = [
        f"blocks[{index}] AS block_{letter}"
        for index, letter in enumerate(ascii_lowercase[:n_test])
    ]
    position = df.columns.index("blocks")
    return df.selectExpr(
        *df.columns[:position], *block_exprs, *df.columns[position + 1 :]
    )
