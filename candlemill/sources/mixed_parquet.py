"""Read Parquet directories whose files have conflicting column types, which Spark's schema merging rejects."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from candlemill.session import configure_session

# A Parquet file ends with the footer, its 4-byte little-endian length, and a 4-byte magic number.
FOOTER_LENGTH_BYTES = ", ".join(
    f"substring(content, {offset}, 1)" for offset in (-5, -6, -7, -8)
)
FOOTER_EXPR = (
    f"substring(content, -8 - int(conv(hex(concat({FOOTER_LENGTH_BYTES})), 16, 10)))"
)


def _parse_footer_schemas(footers: pd.Series) -> pd.Series:
    schemas = (pq.read_schema(pa.BufferReader(footer)) for footer in footers)
    return pd.Series(
        [
            repr([(field.name, str(field.type)) for field in schema])
            for schema in schemas
        ],
        dtype=object,
    )


def read_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema under ``path``, reading partition columns as strings.

    Files are loaded with Spark's ``binaryFile`` source, which supports any configured storage and credentials but
    limits files to 2 GB. Only the paths, grouped by schema, are collected; the driver holds those for any read.
    """
    partitions_df = (
        configure_session(spark).read.schema("_no_columns int").parquet(path)
    )
    raw_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schemas_df = raw_df.select(
        "path",
        pandas_udf(_parse_footer_schemas, "string")(expr(FOOTER_EXPR)).alias("layout"),
    )
    paths_by_schema = dict(
        schemas_df.groupBy("layout").agg(collect_list("path")).collect()
    )

    partition_fields = [
        StructField(name, StringType()) for name in partitions_df.columns[1:]
    ]
    dfs = []
    for paths in sorted(map(sorted, paths_by_schema.values())):
        data_fields = [
            field
            for field in spark.read.parquet(paths[0]).schema
            if field.name not in partitions_df.columns
        ]
        dfs.append(
            spark.read.schema(StructType(data_fields + partition_fields))
            .option("basePath", path)
            .parquet(*paths)
        )
    return dfs
