"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from candlemill.llm.frames import get_configured_session, materialise


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return a seeded sample of at most ``max_examples`` labelled documents: ``doc_id``, ``label``, ``text``.

    ``labels`` must have ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, as are those without a
    matching document, and conflicting labels resolve to 1. Examples are deduplicated by id and by text, so
    duplicates carry no extra weight. Null text is treated as an empty string.
    """
    get_configured_session(docs)
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id", lit(seed)), "doc_id"
    ).limit(max_examples)
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    deduplicated = examples.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    return materialise(deduplicated.select("doc_id", "label", "text"))
