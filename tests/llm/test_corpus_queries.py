"""Tests for the standard queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from candlemill.llm import queries
from candlemill.llm.frames import materialise
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    apply_random_edits,
    generate_prose,
)


def read_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def digest(value):
    return sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return read_rows(corpus_dir, "documents", "doc_id", "text")


def test_ngram_jaccard_join(spark, corpus_dir, texts):
    assert collect_multiset(queries.ngram_jaccard_join(spark, corpus_dir)) == Counter(
        brute_force.jaccard_components(texts, 3, 0.9)
    )


def test_substring_dedup(spark, corpus_dir, texts):
    expected = [
        (*counts, digest(deduped))
        for *counts, deduped in brute_force.without_repeated_passages(texts, 13)
    ]
    assert collect_multiset(queries.substring_dedup(spark, corpus_dir)) == Counter(
        expected
    )


def test_suffix_array_dedup(spark, corpus_dir, texts):
    reference_rows = brute_force.without_repeated_bytes(texts, 100)
    expected = [
        (*counts, len(spans), digest(deduped))
        for *counts, spans, deduped in reference_rows
    ]
    assert collect_multiset(queries.suffix_array_dedup(spark, corpus_dir)) == Counter(
        expected
    )


def test_sentencepiece_round_trip(spark, corpus_dir, texts, model_path):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    expected = Counter()
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "")
        expected[
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        ] += 1
    assert (
        collect_multiset(queries.sentencepiece_round_trip(spark, corpus_dir))
        == expected
    )


def test_embedding_near_dedup_and_approximate_neighbours(spark, corpus_dir):
    rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    assert collect_multiset(queries.embedding_near_dedup(spark, corpus_dir)) == Counter(
        brute_force.embedding_components(rows, 0.9)
    )
    brute_force.assert_knn_recall(
        queries.approximate_neighbours(spark, corpus_dir).collect(), rows, every=50
    )


def test_source_mix(spark, corpus_dir):
    sources = dict(read_rows(corpus_dir, "documents", "doc_id", "source"))
    sizes = Counter()
    sampled_words = Counter()
    for row in queries.source_mix(spark, corpus_dir).collect():
        sizes[sources[row.doc_id]] += row.size
        sampled_words[sources[row.doc_id]] += row.taken
    assert dict(sampled_words) == pytest.approx(
        brute_force.source_targets(sizes), rel=0.001
    )


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_scores_are_accurate_on_held_out_fold_without_label_leakage(
    spark, corpus_dir, tmp_path, query, label, n_folds, fold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    scored = {row.doc_id: row for row in query(spark, corpus_dir).collect()}
    assert all(
        row.held_out == is_held_out(key) and row.predicted == (row.score >= 0.3)
        for key, row in scored.items()
    )
    labels = read_rows(corpus_dir, "labels", "doc_id", label)
    assert (
        np.mean(
            [
                scored[doc_id].predicted == y_true
                for doc_id, y_true in labels
                if is_held_out(doc_id)
            ]
        )
        >= 0.93
    )

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_labels = [
        (doc_id, 1 - y_true if is_held_out(doc_id) else y_true)
        for doc_id, y_true in labels
    ]
    spark.createDataFrame(flipped_labels, ["doc_id", label]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {row.doc_id: row for row in query(spark, str(tmp_path)).collect()} == scored


def test_license_scan(spark, corpus_dir, texts):
    detected = {
        row.doc_id: row.licenses
        for row in queries.license_scan(spark, corpus_dir).collect()
    }
    for doc_id, text in texts:
        assert ("MIT" in detected[doc_id]) == (
            "Released under the MIT License." in (text or "").split("\n")
        )


def make_corpus_rows():
    """Return rows with clean prose, a placeholder insult, duplicates, a shared passage and edge cases."""
    rng = random.Random(9)
    texts = [
        generate_prose(rng, 150) + " grobble" * (doc_id % 5 == 0)
        for doc_id in range(100)
    ]
    passage = generate_prose(rng, 60)
    texts += [
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        f"{generate_prose(rng, 80)} {passage}",
        f"{passage} only this stays",
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (200, None),
        (201, ""),
        (None, generate_prose(rng, 20)),
    ]


@pytest.mark.parametrize("rows", [make_corpus_rows(), []])
def test_each_pipeline_stage_produces_expected_output(
    spark, tmp_path, model_path, rows
):
    extra_columns = {
        "source": when(col("doc_id") % 2 == 0, "even"),
        "n_chars": length("text"),
    }
    docs_df = make_documents_df(spark, rows, "score", "n_removed", "size").withColumns(
        extra_columns
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(80).selectExpr(
        "id AS doc_id", "int(id % 5 = 0) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")

    stage_outputs, stage_df = [], docs_df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialise(stage(spark, stage_df, str(tmp_path)))
        assert stage_df.dtypes == docs_df.dtypes
        stage_outputs.append(collect_multiset(stage_df, "doc_id", "text"))
    non_toxic, doc_deduped, passage_deduped, mix = stage_outputs
    assert non_toxic == Counter(row for row in rows if "grobble" not in (row[1] or ""))
    assert doc_deduped == Counter(row for row in non_toxic if row[0] not in (100, 101))
    assert passage_deduped == Counter(
        (doc_id, "only this stays" if doc_id == 103 else text)
        for doc_id, text in doc_deduped
    )
    assert (
        set(mix) <= set(passage_deduped)
        and stage_df.filter("n_chars != length(text)").isEmpty()
    )
    assert not rows or (max(mix.values()) > 1 and len(mix) < len(passage_deduped) - 2)

    tokenizer = SentencePieceProcessor(model_file=model_path)
    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) and row.score == "extra"
        for row in tokenized_rows
    )
    assert (
        Counter((row.doc_id, tokenizer.decode(row.ids)) for row in tokenized_rows)
        == mix
    )
