"""Check that scoring data contains every feature a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from candlemill.functions.numeric import nullify_non_finite
from candlemill.modelling.encoding import Features

COVERAGE_ROW_SCHEMA = "struct<feature: string, feature_kind: string, present: boolean, n_rows: long, n_missing: long, passes: boolean>"


def feature_coverage(df: DataFrame, manifest: Features) -> DataFrame:
    """Report whether each feature is a column of ``df`` (exact name match) and count its missing values.

    ``passes`` is true if every feature is present; missing values and extra columns do not fail the check.
    """
    present = [name for name in manifest.names if name in df.columns]
    counts = nullify_non_finite(df).agg(
        count("*").alias("n_rows"), *(count(name).alias(name) for name in present)
    )
    report_rows = [
        struct(
            lit(name),
            lit("numeric" if name in manifest.numeric else "categorical"),
            lit(name in present),
            "n_rows",
            col("n_rows") - (col(name) if name in present else 0),
            lit(present == manifest.names),
        ).cast(COVERAGE_ROW_SCHEMA)
        for name in manifest.names
    ]
    return counts.select(
        inline(array(*report_rows).cast(f"array<{COVERAGE_ROW_SCHEMA}>"))
    )
