"""Queries that run the corpus operators with standard settings on a directory of ``<table>.parquet`` inputs."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from candlemill.llm import tokenizing
from candlemill.llm.cross_polytope import find_nearest_neighbours
from candlemill.llm.debruijn_dedup import remove_repeated_passages
from candlemill.llm.jaccard_join import jaccard_components
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.mixing import plan_mix
from candlemill.llm.piece_model import PieceModel
from candlemill.llm.projection_forest import embedding_components
from candlemill.llm.quality import fit_quality
from candlemill.llm.suffix_dedup import remove_repeated_bytes
from candlemill.llm.toxicity import fit_toxicity
from candlemill.session import configure_session

SOURCE_WEIGHTS = (5, 2, 1)
SCORE_THRESHOLD = 0.3


@dataclass(frozen=True)
class LabelSpec:
    """A target column in ``labels`` and the fold of documents held out from training."""

    column: str
    n_folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Return whether a document is in the held-out fold; false for a null id."""
        return (crc32(col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the training folds."""
        labels = read_table(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", col(self.column).alias("label"))

    def report(self, scored_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each document's score, held-out flag and predicted label."""
        predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
        return scored_df.select(
            "doc_id",
            self.held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
            *extra_cols,
        )


QUALITY = LabelSpec("quality", n_folds=5, held_out_fold=0)
TOXICITY = LabelSpec("toxic", n_folds=4, held_out_fold=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_tokenizer(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece tokenizer model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return tokenizing.load_model(
        f"{model_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.9."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, cycling source weights 5, 2, 1 with at most three copies of a source."""
    return plan_mix(
        _read_texts(spark, data_dir, "source"), SOURCE_WEIGHTS, share=1.0, max_copies=3
    ).drop("text", "source")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of their 3-word shingles, with a threshold of 0.9."""
    return jaccard_components(_read_texts(spark, data_dir), width=3, threshold=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one fifth of the labels."""
    docs = _read_texts(spark, data_dir)
    return QUALITY.report(
        fit_quality(docs, QUALITY.training_labels(spark, data_dir)).score(docs)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in an earlier document; return counts and a hash of the remaining text."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir), width=13)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return tokenizing.round_trip(
        _read_texts(spark, data_dir), load_standard_tokenizer()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest examples, holding out a quarter of the labels."""
    docs = _read_texts(spark, data_dir)
    return TOXICITY.report(
        fit_toxicity(docs, TOXICITY.training_labels(spark, data_dir)).score(docs),
        "evidence",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five approximate nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier; return counts and a hash of the remaining bytes."""
    deduped_df = remove_repeated_bytes(_read_texts(spark, data_dir), length=100)
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and notices that match all or part of each document."""
    return scan_licenses(_read_texts(spark, data_dir))
