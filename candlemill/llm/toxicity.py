"""Toxicity scoring with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

A single slur makes a long text toxic but would be diluted in a full bag-of-words vector, so the vocabulary is limited
to terms selected from the labels; there is no built-in word list. Terms are lower-cased words and their stems, with
document frequencies computed over the whole corpus. A block-max index finds each document's exact nearest neighbours.
Their votes are weighted by inverse distance and calibrated against leave-one-out votes on the training examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    flatten,
    log,
    sort_array,
)

from candlemill.llm.arrays import (
    GOLDEN_GAMMA,
    Groups,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from candlemill.llm.block_max import BlockMaxIndex, SparseRows
from candlemill.llm.examples import sample_labelled_docs
from candlemill.llm.frames import (
    with_computed_columns,
    get_block_bytes,
    columns_to_numpy,
    slice_batches,
    materialise,
)
from candlemill.llm.texts import LOW_BYTE_MASKS, Texts, sliding_uint64_view

EVIDENCE_SCHEMA = "evidence array<struct<doc_id: long, label: int, similarity: double>>"

# Prefix lengths, in bytes, used as stems. Supervised term selection picks the length that identifies a word family.
STEM_BYTES = range(3, 9)
# Added to each neighbour's distance, so an identical example has about ten times the weight of an unrelated one.
DISTANCE_SMOOTHING = 0.1
# Number of leading hash bits in the prefilter that rejects most terms before the vocabulary lookup.
FILTER_BITS = 18


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits and term selection settings for the model, which is sent to every executor."""

    max_examples: int = 30_000
    """Maximum number of labelled documents used for training."""
    k: int = 9
    min_precision: float = 0.5
    """Minimum fraction of the examples containing a term that must be toxic for the term to be used."""
    min_evidence: float = 4.0
    """Minimum log-likelihood ratio that a term must add to the terms already selected."""
    seed: int = 0
    page_entries: int = 1 << 23
    """Number of (term, toxic example) pairs collected per page. Does not affect the fitted model."""


@dataclass(frozen=True)
class Vocabulary:
    """Sorted term hashes and, once computed, their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray | None = None

    def counts(self, column: pa.Array) -> SparseRows:
        """Return the term frequencies of each text."""
        prefilter = np.zeros(1 << FILTER_BITS, bool)
        pair_keys = []
        prefilter[self.terms >> 64 - FILTER_BITS] = True
        for doc_idx, terms in _extract_terms(column):
            hits = np.flatnonzero(prefilter[terms >> 64 - FILTER_BITS])
            vocab_idx = np.searchsorted(self.terms[:-1], terms[hits])
            pair_keys.append(
                (doc_idx[hits] * len(self.terms) + vocab_idx)[
                    self.terms[vocab_idx] == terms[hits]
                ]
            )
        pair_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        rows, terms = np.divmod(pair_keys, len(self.terms))
        return SparseRows(
            terms, counts, np.searchsorted(rows, np.arange(len(column) + 1))
        )

    def weighted(self, counts: SparseRows) -> SparseRows:
        """Convert term counts to L2-normalised vectors of ``(1 + log tf) * idf``."""
        weights = (1 + np.log(counts.weights)) * self.idf[counts.terms]
        rows = offsets_to_segment_ids(counts.bounds)
        return replace(
            counts, weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and the calibration curve that maps votes to probabilities."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    k: int
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame) -> DataFrame:
        """Append ``score``, the probability that ``text`` is toxic, and its nearest neighbours as ``evidence``.

        Existing columns with these names are replaced. Scores depend only on the text, and ties between neighbours
        are broken by id. A text with no vocabulary terms, including null or empty text, has no evidence and gets the
        toxicity rate of the examples with no such terms. Empty input returns an empty DataFrame.
        """

        def score_batch(column):
            vectors = self.vocabulary.weighted(self.vocabulary.counts(column))
            votes = np.zeros(len(column))
            n_neighbours = np.zeros(len(column), np.int64)
            matches = [(np.zeros(0, np.int64), np.zeros(0))]
            for row in vectors.filled():
                neighbours, similarities = self.index.nearest(*vectors[row], self.k)
                votes[row], n_neighbours[row] = _distance_weighted_vote(
                    self.labels[neighbours], similarities
                ), len(neighbours)
                matches.append((neighbours, similarities))
            neighbours, similarities = map(np.concatenate, zip(*matches))
            fields = {
                "doc_id": self.ids[neighbours],
                "label": self.labels[neighbours],
                "similarity": similarities,
            }
            evidence = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            evidence_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(n_neighbours).astype(np.int32), evidence
            )
            return [pa.array(np.interp(votes, *self.curve)), evidence_lists]

        return with_computed_columns(
            docs, "text", score_batch, f"score double, {EVIDENCE_SCHEMA}"
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the examples drawn by ``sample_labelled_docs``, where label 1 means toxic.

    If the examples contain only one class, every score equals that label. With no examples, every score is 0.
    """
    examples = sample_labelled_docs(docs, labels, settings.max_examples, settings.seed)
    ids, train_labels = columns_to_numpy(
        examples.select("doc_id", "label").toArrow().sort_by("doc_id"),
        "doc_id",
        "label",
    )
    candidates = _find_candidate_terms(
        examples, (train_labels.sum() + 1) / (len(train_labels) + 2), settings
    )
    toxic_ids = ids[train_labels == 1]
    terms = _select_terms_greedily(
        materialise(_with_toxic_postings(candidates, examples, toxic_ids)),
        len(toxic_ids),
        settings,
    )

    vocabulary = _with_idf(Vocabulary(terms), docs)
    vectors = vocabulary.weighted(_count_example_terms(examples, vocabulary, ids))
    index = BlockMaxIndex(vectors, len(vocabulary.terms))
    votes = np.zeros(len(ids))
    for row in vectors.filled():
        neighbours, similarities = index.nearest(*vectors[row], settings.k + 1)
        non_self_idx = np.flatnonzero(neighbours != row)[: settings.k]
        votes[row] = _distance_weighted_vote(
            train_labels[neighbours[non_self_idx]], similarities[non_self_idx]
        )
    return ToxicityModel(
        vocabulary,
        index,
        ids,
        train_labels,
        settings.k,
        _fit_isotonic(votes, train_labels),
    )


def _extract_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (document indices, term hashes) for words, then for each stem length. Words are alphanumeric runs."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    # Exclude Latin-1 symbols and general punctuation and symbols, identified by UTF-8 lead byte and sequence length.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        symbol_starts = np.flatnonzero(data == lead_byte)
        word_mask[concat_ranges(symbol_starts, np.full(len(symbol_starts), length))] = (
            False
        )
    words = texts.words(word_mask)
    doc_idx = words.owners()
    prefixes = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))[
        words.starts
    ]
    yield doc_idx, words.hashes().view(np.int64)
    for stem_length in STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths >= stem_length)
        yield doc_idx[word_idx], (
            (prefixes[word_idx] & LOW_BYTE_MASKS[stem_length]) * GOLDEN_GAMMA
        ).view(np.int64)


def _distinct_pairs(
    terms: np.ndarray, doc_idx: np.ndarray, n_docs: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deduplicate (term, document) pairs, returning (distinct terms, term indices, document indices).

    Pairs are sorted by term index, then by document index.
    """
    encoded_terms = pa.array(terms).dictionary_encode()
    pair_keys = np.sort(
        encoded_terms.indices.to_numpy().astype(np.int64) * n_docs + doc_idx
    )
    return encoded_terms.dictionary, *np.divmod(
        pair_keys[find_run_offsets(pair_keys)[:-1]], n_docs
    )


def _find_candidate_terms(
    examples: DataFrame, prior: float, settings: ToxicitySettings
) -> DataFrame:
    """Return the terms associated with toxic examples.

    ``gain`` is the log-likelihood gain per toxic example, and ``cost`` is the total loss on non-toxic examples.
    Evidence only decreases during selection, so terms that start below ``min_evidence`` can be pruned here.
    """
    block_bytes = get_block_bytes(examples)

    def count_docs_per_term(batches):
        for batch in slice_batches(batches, "text", block_bytes):
            for doc_idx, terms in _extract_terms(batch["text"]):
                distinct_terms, term_idx, rows = _distinct_pairs(
                    terms, doc_idx, len(batch)
                )
                n_toxic = np.bincount(term_idx, batch["label"].to_numpy()[rows]).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "term": distinct_terms,
                        "n": np.bincount(term_idx),
                        "n_toxic": n_toxic,
                    }
                )

    partial_counts = examples.mapInArrow(
        count_docs_per_term, "term long, n long, n_toxic long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    precision = (col("n_toxic") + prior) / (col("n") + 1)
    cost = (col("n") - col("n_toxic")) * log((1 - prior) / (1 - precision))
    scored_terms = totals.filter(
        precision > max(settings.min_precision, prior)
    ).withColumns({"gain": log(precision / prior), "cost": cost})
    return scored_terms.filter(
        expr("gain * n_toxic - cost") >= settings.min_evidence
    ).select("term", "gain", "cost")


def _with_toxic_postings(
    candidates: DataFrame, examples: DataFrame, toxic_ids: np.ndarray
) -> DataFrame:
    """Append ``holders``, each term's posting list of toxic examples, as indices into ``toxic_ids``."""
    block_bytes = get_block_bytes(examples)

    def build_postings(batches):
        for batch in slice_batches(batches, "text", block_bytes):
            toxic_idx = np.searchsorted(toxic_ids, batch["doc_id"].to_numpy()).astype(
                np.int32
            )
            for doc_idx, terms in _extract_terms(batch["text"]):
                distinct_terms, term_idx, rows = _distinct_pairs(
                    terms, doc_idx, len(batch)
                )
                postings = pa.ListArray.from_arrays(
                    find_run_offsets(term_idx).astype(np.int32), toxic_idx[rows]
                )
                yield pa.record_batch({"term": distinct_terms, "holders": postings})

    partial_postings = examples.filter("label = 1").mapInArrow(
        build_postings, "term long, holders array<int>"
    )
    merged_postings = sort_array(flatten(collect_list("holders"))).alias("holders")
    return (
        partial_postings.join(candidates, "term")
        .groupBy(*candidates.columns)
        .agg(merged_postings)
    )


def _count_example_terms(
    examples: DataFrame, vocabulary: Vocabulary, ids: np.ndarray
) -> SparseRows:
    """Collect the term counts of the examples, ordered by document id."""
    block_bytes = get_block_bytes(examples)

    def count_terms(batches):
        for batch in slice_batches(batches, "text", block_bytes):
            counts = vocabulary.counts(batch["text"])
            doc_ids = batch["doc_id"].take(offsets_to_segment_ids(counts.bounds))
            yield pa.record_batch(
                {"doc_id": doc_ids, "term": counts.terms, "count": counts.weights}
            )

    entries = examples.mapInArrow(
        count_terms, "doc_id long, term long, count long"
    ).toArrow()
    doc_ids, terms, counts = columns_to_numpy(entries, "doc_id", "term", "count")
    order = np.lexsort((terms, doc_ids))
    return SparseRows(
        terms[order],
        counts[order],
        np.append(np.searchsorted(doc_ids[order], ids), len(order)),
    )


def _select_terms_greedily(
    candidates: DataFrame, n_toxic: int, settings: ToxicitySettings
) -> np.ndarray:
    """Select terms greedily by evidence, halving a toxic example's weight for each selected term it contains.

    This discounts benign words that merely co-occur with the terms that explain a few toxic examples.
    Ties are broken by the smaller hash. The top candidates are collected one page at a time, and all are rescored
    as soon as one outside the page could rank first, so the result is the same as without pagination.
    """
    weights = np.ones(n_toxic)
    selected_terms = []
    page_size = max(settings.page_entries // max(n_toxic, 1), 1)
    while True:
        eligible = _filter_candidates(
            candidates,
            weights,
            np.array(selected_terms, np.int64),
            settings.min_evidence,
        )
        page = eligible.orderBy(desc("evidence"), "term").limit(page_size + 1).toArrow()
        # The first candidate past the page is an upper bound on all uncollected ones, even after further selections.
        cutoff = [
            (-row["evidence"], row["term"]) for row in page.slice(page_size).to_pylist()
        ]
        page = page.slice(0, page_size).sort_by("term")
        terms = page["term"].to_numpy()
        is_selected = np.zeros(len(page), bool)
        while not is_selected.all():
            evidence = np.where(
                is_selected, -np.inf, _log_likelihood_ratios(page, weights)
            )
            best = evidence.argmax()
            if evidence[best] < settings.min_evidence or (
                cutoff and cutoff[0] < (-evidence[best], terms[best])
            ):
                break
            is_selected[best] = True
            weights[page["holders"][best].values.to_numpy()] /= 2
        selected_terms.extend(terms[is_selected])
        if not cutoff:
            return np.sort(np.array(selected_terms, np.int64))


def _filter_candidates(
    candidates: DataFrame,
    weights: np.ndarray,
    selected_terms: np.ndarray,
    min_evidence: float,
) -> DataFrame:
    """Compute ``evidence`` from the toxic example weights and keep unselected candidates that meet the minimum."""

    def score_and_filter(batches):
        for batch in batches:
            evidence = _log_likelihood_ratios(batch, weights)
            is_eligible = (evidence >= min_evidence) & ~np.isin(
                batch["term"].to_numpy(), selected_terms
            )
            yield batch.append_column("evidence", pa.array(evidence)).filter(
                is_eligible
            )

    return candidates.mapInArrow(
        score_and_filter,
        "term long, gain double, cost double, holders array<int>, evidence double",
    )


def _log_likelihood_ratios(
    candidates: pa.Table | pa.RecordBatch, weights: np.ndarray
) -> np.ndarray:
    """Compute each candidate's log-likelihood ratio using the given toxic example weights."""
    gains, costs = columns_to_numpy(candidates, "gain", "cost")
    postings = candidates["holders"]
    term_idx = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(postings).to_numpy())
    )
    return (
        gains
        * np.bincount(
            term_idx, weights[pc.list_flatten(postings).to_numpy()], len(candidates)
        )
        - costs
    )


def _with_idf(vocabulary: Vocabulary, docs: DataFrame) -> Vocabulary:
    """Return the vocabulary with IDF computed over the whole corpus. Each partition emits one batch of counts."""
    block_bytes = get_block_bytes(docs)
    n_terms = len(vocabulary.terms)

    def count_docs_per_term(batches):
        # The last slot holds the total document count.
        doc_freqs = np.zeros(n_terms + 1, np.int64)
        for batch in slice_batches(batches, "text", block_bytes):
            doc_freqs += np.append(
                np.bincount(vocabulary.counts(batch["text"]).terms, minlength=n_terms),
                len(batch),
            )
        yield pa.record_batch({"slot": np.arange(n_terms + 1), "n": doc_freqs})

    totals = (
        docs.select("text")
        .mapInArrow(count_docs_per_term, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
    )
    doc_freqs = np.bincount(
        *columns_to_numpy(totals.toArrow(), "slot", "n"), n_terms + 1
    )
    return replace(
        vocabulary, idf=1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
    )


def _distance_weighted_vote(labels: np.ndarray, similarities: np.ndarray) -> float:
    """Return the fraction of toxic neighbours, weighted by inverse distance.

    A non-toxic pseudo-count of one shrinks the result towards zero when neighbours are few or distant.
    """
    weights = 1 / (1 - similarities + DISTANCE_SMOOTHING)
    return weights @ labels / (weights.sum() + 1)


def _fit_isotonic(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators. Return the distinct votes and their probabilities."""
    if not len(votes):
        return np.zeros(1), np.zeros(1)
    vote_groups, pools = Groups(votes), []
    for n_toxic, n in zip(
        vote_groups.reduce(np.add, labels).tolist(),
        np.diff(vote_groups.bounds).tolist(),
    ):
        pool = np.array([n_toxic, n, 1])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    n_toxic, n, n_groups = np.array(pools).T
    return vote_groups.keys, np.repeat(n_toxic / n, n_groups)
