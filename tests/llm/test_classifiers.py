"""Tests for the quality and toxicity classifiers. All texts and placeholder insults are synthetic."""

from __future__ import annotations

import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.arrays import lengths_to_offsets
from candlemill.llm.block_max import BlockMaxIndex, SparseRows
from candlemill.llm.examples import sample_labelled_docs
from candlemill.llm.quality import (
    AttentionForwardPass,
    QualitySettings,
    fit_quality,
    init_weights,
    build_passage_bags,
)
from candlemill.llm.texts import Texts
from candlemill.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.corpora import collect_multiset, make_documents_df, generate_prose

INSULTS = ("grobble", "snarf", "zwicköl", "blatherkin")
EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \n"),
    (None, "kalo"),
    (9003, "kalo"),
    (9003, "kalo"),
]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def make_corpus(make_snippet, n_docs=600):
    """Return (id, text) rows of prose, with a snippet inserted into every third document."""
    rng = random.Random(7)
    snippets = (
        make_snippet(rng) if doc_id % 3 == 0 else "" for doc_id in range(n_docs)
    )
    return list(
        enumerate(
            f"{generate_prose(rng, rng.randint(5, 150))} {snippet} {generate_prose(rng, 90)}"
            for snippet in snippets
        )
    )


def assert_edge_cases_are_scored(scored):
    scores = {row.doc_id: row.score for row in scored}
    assert all(0 <= row.score <= 1 for row in scored)
    assert scores[9000] == scores[9001] and scores[None] == scores[9003]


def test_quality_model_learns_from_document_labels_and_attends_to_low_quality_passage(
    small_blocks,
):
    rows = make_corpus(
        lambda rng: " ".join([generate_prose(rng, 1).upper() + "!!"] * 60)
    )
    long_doc = (8000, f"{generate_prose(random.Random(1), 4800)} {'BUY!! ' * 96}")
    docs_df = make_documents_df(
        small_blocks, [*rows, long_doc, *EDGE_CASE_ROWS], "score", "label"
    )
    labels_df = labelled(
        small_blocks, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(400)]
    )
    scored = fit_quality(docs_df, labels_df).score(docs_df).collect()
    assert len(scored) == len(rows) + 1 + len(EDGE_CASE_ROWS)
    assert (
        np.mean([(row.score > 0.5) == (row.doc_id % 3 > 0) for row in scored[400:600]])
        >= 0.97
    )
    attention = scored[600].attention
    assert scored[600].score < 0.5 and min(attention[-2:]) > 10 * max(attention[:-3])
    assert_edge_cases_are_scored(scored)


def test_attention_gradients_match_finite_differences():
    rng = random.Random(0)
    labels = np.array([1, 0, 0, 1])
    bags = build_passage_bags(
        Texts.of(
            pa.array(
                [generate_prose(rng, 30), "", "A A A ! " * 9, generate_prose(rng, 3)]
            )
        ),
        passage_words=8,
    )
    np_rng = np.random.default_rng(0)
    weights = {
        name: np_rng.normal(0, 0.3, value.shape)
        for name, value in init_weights(QualitySettings()).items()
    }

    def compute_loss(overrides):
        scores = AttentionForwardPass(weights | overrides, bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in AttentionForwardPass(weights, bags).gradients(labels).items():
        step = np_rng.normal(0, 1e-6, gradient.shape)
        finite_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(finite_diff, rel=1e-4)


def test_toxicity_model_flags_held_out_and_long_documents_with_evidence(small_blocks):
    rows = make_corpus(lambda rng: rng.choice(INSULTS))
    long_doc = (8000, f"{generate_prose(random.Random(1), 20000)} “ZWICKÖL”!")
    docs_df = make_documents_df(
        small_blocks, [*rows, long_doc, *EDGE_CASE_ROWS], "score", "evidence", "label"
    )
    labels_df = labelled(
        small_blocks, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(400)]
    )
    scored = fit_toxicity(docs_df, labels_df).score(docs_df).collect()
    assert len(scored) == len(rows) + 1 + len(EDGE_CASE_ROWS)
    assert (
        np.mean(
            [(row.score >= 0.3) == (row.doc_id % 3 == 0) for row in scored[400:600]]
        )
        >= 0.97
    )
    assert abs(np.mean([row.score for row in scored[400:600]]) - 1 / 3) < 0.05
    assert scored[600].score > 0.9 and len(scored[600].evidence) == 9
    assert scored[-1].score < 0.05 and not scored[-1].evidence
    assert_edge_cases_are_scored(scored)


def test_toxicity_model_distinguishes_unseen_insult_variants_from_benign_words_with_shared_prefix(
    spark,
):
    rng = random.Random(5)
    stems = ("vex", "snarf", "blatherk")

    def make_text(doc_id):
        prefixes = [f"{stem[:-1]}o" for stem in stems] + [rng.choice(stems)] * (
            doc_id % 3 == 0
        )
        return " ".join(
            prefix + "".join(rng.choices(ascii_lowercase, k=5)) for prefix in prefixes
        )

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    )
    labels_df = labelled(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(150)]
    )
    flagged_df = (
        fit_toxicity(docs_df, labels_df)
        .score(docs_df)
        .filter("doc_id >= 150 AND score >= 0.3")
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(150, 300, 3)
    )


def test_toxic_near_duplicate_cluster_does_not_displace_insults_from_vocabulary(spark):
    rng, rows = random.Random(11), make_corpus(lambda rng: rng.choice(INSULTS))
    # Synthetic toxic text of random letters. Each of its words appears in more toxic examples than any insult.
    toxic_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(800)
    )
    cluster = [(1000 + i, f"{toxic_text} {i}") for i in range(60)]
    docs_df = make_documents_df(spark, rows + cluster)
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(400)] + [
        (doc_id, 1) for doc_id, _ in cluster
    ]
    scored_df = fit_toxicity(docs_df, labelled(spark, labels)).score(docs_df)
    flagged_df = scored_df.filter(
        "doc_id BETWEEN 400 AND 599 AND score >= 0.3 AND size(evidence) > 0"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(402, 600, 3)
    )


def test_term_selection_is_independent_of_page_size(spark):
    rows = [
        (doc_id, f"kalo {doc_id} {INSULTS[doc_id % 2] if doc_id < 15 else ''}")
        for doc_id in range(90)
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = labelled(spark, [(doc_id, int(doc_id < 15)) for doc_id, _ in rows])
    unpaged_terms = fit_toxicity(docs_df, labels_df).vocabulary.terms
    paged_terms = fit_toxicity(
        docs_df, labels_df, ToxicitySettings(page_entries=45)
    ).vocabulary.terms
    assert len(unpaged_terms) > 3 and paged_terms.tolist() == unpaged_terms.tolist()


@pytest.mark.parametrize("block_rows", [1, 8, 1000])
def test_block_max_search_matches_exhaustive_search(block_rows):
    rng = np.random.default_rng(3)
    dense = rng.integers(1, 4, (300, 12)) * (rng.random((300, 12)) < 0.15) / 7
    rows, terms = np.nonzero(dense)
    vectors = SparseRows(
        terms, dense[rows, terms], lengths_to_offsets(np.count_nonzero(dense, axis=1))
    )
    index = BlockMaxIndex(vectors, 12, block_rows)
    for row in vectors.filled():
        dot_products = (dense @ dense[row]).round(12)
        expected = np.argsort(-dot_products, kind="stable")[
            : min(7, np.count_nonzero(dot_products))
        ]
        neighbours, similarities = index.nearest(*vectors[row], 7)
        assert neighbours.tolist() == expected.tolist() and np.allclose(
            similarities, dot_products[expected]
        )


def test_labelled_sample_is_bounded_and_drops_invalid_labels_and_duplicates(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (5, "c"), (None, "d")],
    )
    labels_df = labelled(
        spark, [(1, 0), (2, 0), (3, 0), (3, 1), (4, None), (5, 7), (6, 1), (None, 1)]
    )
    assert sorted(
        collect_multiset(sample_labelled_docs(docs_df, labels_df, 10, 0)).elements()
    ) == [(1, 0, "a"), (3, 1, "")]
    assert sample_labelled_docs(docs_df, labels_df, 1, 0).count() == 1


@pytest.mark.parametrize(("fit", "untaught"), [(fit_quality, 0.5), (fit_toxicity, 0.0)])
def test_classifiers_handle_empty_or_single_class_training_data_and_empty_input(
    spark, fit, untaught
):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    empty_df = make_documents_df(spark, [])
    model = fit(empty_df, labelled(spark, []))
    assert (
        set(collect_multiset(model.score(docs_df), "score")) == {(untaught,)}
        and model.score(empty_df).isEmpty()
    )
    assert min(
        collect_multiset(
            fit(docs_df, labelled(spark, [(9000, 1), (9003, 1)])).score(docs_df),
            "score",
        )
    ) > (0.9,)
