"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from candlemill.llm import tokenizing
from candlemill.llm.debruijn_dedup import remove_repeated_passages
from candlemill.llm.frames import alias_passthrough_columns, materialise
from candlemill.llm.jaccard_join import drop_near_duplicates
from candlemill.llm.mixing import mixed
from candlemill.llm.queries import (
    SCORE_THRESHOLD,
    SOURCE_WEIGHTS,
    TOXICITY,
    read_table,
    load_standard_tokenizer,
)
from candlemill.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and empty texts count as non-toxic; duplicate rows get the same result."""
    aliased_df = alias_passthrough_columns(docs)
    scored_df = fit_toxicity(aliased_df, TOXICITY.training_labels(spark, sf_dir)).score(
        aliased_df
    )
    return (
        scored_df.filter(col("score") < SCORE_THRESHOLD)
        .select(aliased_df.columns)
        .toDF(*docs.columns)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate group.

    Exact duplicate rows are reduced to one. Rows with no ID or no words are retained.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also appear in a document with a smaller ID.

    No rows are dropped. Texts with nothing to remove, including nulls, are unchanged. Otherwise, the remaining words
    are joined with single spaces and ``n_chars`` is recomputed.
    """
    aliased_df = alias_passthrough_columns(docs, ("doc_id", "text", "n_chars"))
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    columns = (
        (
            when(col("n_removed") > 0, updates[name]).otherwise(col(name))
            if name in updates
            else col(name)
        )
        for name in aliased_df.columns
    )
    return (
        remove_repeated_passages(aliased_df, width=13)
        .select(*columns)
        .toDF(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight. Texts with no words are dropped."""
    return mixed(docs, SOURCE_WEIGHTS, share=1.0, max_copies=3)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode to the original text).

    Input columns with these names are overwritten. Null text is treated as empty and produces no token IDs.
    """
    model = load_standard_tokenizer()
    input_df = docs.drop("ids", "n_tokens", "round_trips")
    aliased_df = alias_passthrough_columns(input_df)
    decoded_df = tokenizing.round_trip(aliased_df, model)
    metrics = size("ids").cast("long"), col("decoded") == coalesce("text", lit(""))
    result = decoded_df.select(*aliased_df.columns, "ids", *metrics).toDF(
        *input_df.columns, "ids", "n_tokens", "round_trips"
    )
    return result.drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
