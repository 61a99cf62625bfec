"""Partition documents into blocks of a few megabytes that exchange data through Spark group-by operations.

Deduplication processes every word of a corpus, and one Spark row per word would be several times the corpus size.
Instead, documents are shuffled once into blocks, and each block pre-aggregates its output into one row of arrays per
key bucket. Even a hot key shared by a third of all documents costs only one entry per block, so it does not skew any
block or bucket. All passes over the blocks within a query plan reuse the same shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill.llm.arrays import INT64_MAX, Groups, find_indices, find_run_offsets
from candlemill.llm.frames import get_block_bytes, alias_passthrough_columns
from candlemill.llm.texts import Texts

# The global position of a byte, word or row is its block number followed by this many bits of offset within the block.
OFFSET_BITS = 32
OFFSET_MASK = (1 << OFFSET_BITS) - 1


class Block:
    """One block of documents, sorted by id (nulls last) and text for a consistent order across passes and retries."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["block"][0].as_py()
        self.rows = rows.drop_columns("block").sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.ids = self.rows["doc_id"].cast(pa.int64()).fill_null(INT64_MAX).to_numpy()
        self.texts = Texts.of(self.rows["text"])

    def places(self, offsets: np.ndarray) -> np.ndarray:
        """Convert block-local offsets to global positions in the corpus."""
        return offsets + (self.number << OFFSET_BITS)


class BlockedCorpus:
    """A corpus hash-partitioned into blocks so that duplicates and sources are evenly distributed."""

    def __init__(self, docs: DataFrame) -> None:
        block_bytes = get_block_bytes(docs)
        rows = alias_passthrough_columns(docs)
        n_bytes = (
            rows.agg(
                F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + 64)
            ).first()[0]
            or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.columns = docs.columns
        self.count = max(-(-n_bytes // block_bytes), parallelism)
        self.key_bits = min(n_bytes.bit_length() + 8, 62)
        # Salt the hash with the input partition id so that even exact duplicate rows are spread across blocks.
        block_id = pmod(
            xxhash64("doc_id", "text", spark_partition_id()), lit(self.count)
        )
        self.rows = rows.withColumn("block", block_id).repartition("block")

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self.rows.groupBy("block").applyInArrow(
            lambda rows: func(Block(rows)), schema
        )

    def meet(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the corpus with ``messages_df`` on ``block`` and apply ``func`` to each block and its messages."""
        cogrouped = self.rows.groupBy("block").cogroup(messages_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(Block(rows), messages), schema
        )

    def annotate(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], list[pa.Array]],
        new_fields: StructType,
    ) -> DataFrame:
        """Append the columns that ``func`` computes from each block and its messages to the documents."""
        names = new_fields.names

        def append_columns(block, messages):
            return pa.table(
                [*block.rows.columns, *func(block, messages)],
                names=block.rows.column_names + names,
            )

        schema = StructType([*self.rows.drop("block").schema, *new_fields])
        return self.meet(messages_df, append_columns, schema).toDF(
            *self.columns, *names
        )


def pack_by_key(columns: dict[str, np.ndarray], by: str, **constants: int) -> pa.Table:
    """Group on the ``by`` column, returning one row per key with the constants and the other columns as arrays."""
    order = np.argsort(columns[by], kind="stable")
    keys = columns[by][order]
    run_offsets = find_run_offsets(keys)
    offsets = pa.array(run_offsets, pa.int32())
    scalars = {by: keys[run_offsets[:-1]]}
    scalars |= {
        name: np.full(len(run_offsets) - 1, value, np.int64)
        for name, value in constants.items()
    }
    arrays = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in columns.items()
        if name != by
    }
    return pa.table(scalars | arrays)


def explode_arrays(rows: pa.Table, scalar: str, *arrays: str) -> list[np.ndarray]:
    """Explode parallel array columns, returning the scalar column repeated per element, then the flattened arrays."""
    lengths = pc.list_value_length(rows[arrays[0]]).to_numpy()
    return [
        np.repeat(rows[scalar].to_numpy(), lengths),
        *(pc.list_flatten(rows[name]).to_numpy() for name in arrays),
    ]


@dataclass(frozen=True)
class HashCounter:
    """A corpus-wide hash counter that identifies which of each block's hashes occur more than once.

    Hashes are truncated to ``key_bits`` bits before the shuffle, so collisions can overcount but never undercount.
    Equal hashes always get the same result. If ``labelled`` is set, each occurrence has a label and the result
    includes the minimum label per key.
    """

    key_bits: int
    labelled: bool = False

    def take(
        self,
        blocks: BlockedCorpus,
        extract_hashes: Callable[[Block], Sequence[np.ndarray]],
    ) -> DataFrame:
        """Compute global counts for duplicate keys, returning one row per ``block`` and ``bucket``.

        Each row has ``offsets``, ``counts`` and, if ``labelled``, ``labels``. ``extract_hashes`` returns a block's
        hashes and, if ``labelled``, their labels. A bucket is a key range identified by its first key, so each key
        equals ``bucket`` plus an offset.
        """
        bucket_width = min(-(-(1 << self.key_bits) // blocks.count), 1 << 31)
        names = self._arrays()

        def count_block_hashes(block):
            hashes, *labels = extract_hashes(block)
            keys, counts = np.unique(self._keys(hashes), return_counts=True)
            min_labels = [
                Groups(self._keys(hashes)).reduce(np.minimum, label) for label in labels
            ]
            offsets = (keys % bucket_width).astype(np.int32)
            columns = dict(
                zip(names, (offsets, counts.astype(np.int32), *min_labels)),
                bucket=keys - offsets,
            )
            return pack_by_key(columns, "bucket", block=block.number)

        def merge_counts(partial_counts):
            block_ids, offsets, counts, *labels = explode_arrays(
                partial_counts, "block", *names
            )
            groups = Groups(offsets)
            totals = groups.spread(groups.reduce(np.add, counts.astype(np.int64)))
            min_labels = [
                groups.spread(groups.reduce(np.minimum, label)) for label in labels
            ]
            columns = dict(zip(names, (offsets, totals, *min_labels)), block=block_ids)
            duplicates = {name: column[totals > 1] for name, column in columns.items()}
            return pack_by_key(
                duplicates, "block", bucket=partial_counts["bucket"][0].as_py()
            )

        labels_ddl = ", labels array<long>" if self.labelled else ""
        partial_counts_df = blocks.map(
            count_block_hashes,
            f"bucket long, block long, offsets array<int>, counts array<int>{labels_ddl}",
        )
        schema = f"block long, bucket long, offsets array<int>, counts array<long>{labels_ddl}"
        return partial_counts_df.groupBy("bucket").applyInArrow(merge_counts, schema)

    def read(self, duplicates: pa.Table, hashes: np.ndarray) -> list[np.ndarray]:
        """Look up the global count of each hash in a block and, if ``labelled``, each duplicate's minimum label."""
        buckets, offsets, *columns = explode_arrays(
            duplicates, "bucket", *self._arrays()
        )
        indices = find_indices(self._keys(hashes), buckets + offsets)
        return [np.append(column, 1)[indices] for column in columns]

    def repeats(self, duplicates: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of a block's hashes that occur more than once. Does not require ``counts`` or ``labels``."""
        buckets, offsets = explode_arrays(duplicates, "bucket", "offsets")
        return find_indices(self._keys(hashes), buckets + offsets) >= 0

    def _arrays(self) -> list[str]:
        return (
            ["offsets", "counts", "labels"] if self.labelled else ["offsets", "counts"]
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.key_bits)).view(np.int64)
