"""DataFrame helpers for corpus operators: batching input, appending columns and materialising intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.llm.arrays import find_run_offsets
from candlemill.session import configure_session, scratch_folder

# Applied only if the session does not already set a value.
DEFAULT_SETTINGS = {
    # Bytes of text that a task processes at a time. Its working arrays use about twenty times as much memory.
    "spark.candlemill.blockBytes": str(4 << 20),
    # Document rows are large, so limit the batches sent to Python by size as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def get_configured_session(df: DataFrame) -> SparkSession:
    """Configure the DataFrame's SparkSession for corpus processing and return it."""
    spark = configure_session(df.sparkSession)
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_block_bytes(df: DataFrame) -> int:
    """The session's value of ``spark.candlemill.blockBytes``."""
    return int(get_configured_session(df).conf.get("spark.candlemill.blockBytes"))


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared Parquet storage and read it back, avoiding recomputation and allowing column pruning."""
    path = scratch_folder(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def alias_passthrough_columns(
    docs: DataFrame, used_columns: Iterable[str] = ("doc_id", "text")
) -> DataFrame:
    """Alias all columns except ``used_columns`` by position, to avoid name collisions with intermediate columns."""
    return docs.toDF(
        *(
            name if name in used_columns else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_size`` bytes or list items in ``column``."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        offsets = find_run_offsets(
            np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // slice_size
        )
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    result_ddl: str,
    slices_per_block: int = 1,
) -> DataFrame:
    """Append the columns that ``compute`` derives from one column, without a shuffle.

    ``result_ddl`` is the schema of the new columns. They replace input columns of the same names; all others pass
    through. Each call to ``compute`` receives about ``1 / slices_per_block`` of a block of values.
    """
    result_schema = StructType.fromDDL(result_ddl)
    slice_size = max(get_block_bytes(df) // slices_per_block, 1)
    base_df = df.drop(*result_schema.names)
    result_names = result_schema.names
    aliased_df = alias_passthrough_columns(base_df, [column])

    def append_columns(batches):
        for batch in slice_batches(batches, column, slice_size):
            yield pa.record_batch(
                [*batch.columns, *compute(batch[column])],
                names=batch.schema.names + result_names,
            )

    return aliased_df.mapInArrow(
        append_columns, StructType([*aliased_df.schema, *result_schema])
    ).toDF(*base_df.columns, *result_names)


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]
