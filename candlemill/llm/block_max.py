"""Exact top-k cosine search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Round similarities to this many decimal places so that identical vectors tie regardless of summation order.
DECIMALS = 12


@dataclass(frozen=True)
class SparseRows:
    """Vectors in compressed sparse row (CSR) format: term ids, positive weights and row offsets."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        return self.terms[row_slice], self.weights[row_slice]

    def filled(self) -> np.ndarray:
        """Return the indices of non-empty rows."""
        return np.flatnonzero(np.diff(self.bounds))


class BlockMaxIndex:
    """An inverted index whose posting lists share block boundaries, storing each term's maximum weight per block."""

    def __init__(
        self, vectors: SparseRows, n_terms: int, block_rows: int = 128
    ) -> None:
        # Cluster rows by their highest-weighted term to keep that term's maximum low in other blocks.
        non_empty_rows = vectors.filled()
        top_terms = [
            terms[weights.argmax()]
            for terms, weights in map(vectors.__getitem__, non_empty_rows)
        ]
        self.rows = non_empty_rows[np.argsort(top_terms, kind="stable")]
        self.block_rows = block_rows
        slots = np.zeros(len(vectors.bounds) - 1, np.int64)
        slots[self.rows] = np.arange(len(self.rows))
        slots = slots[offsets_to_segment_ids(vectors.bounds)]

        self.n_blocks = -(-len(self.rows) // block_rows)
        term_block_ids = vectors.terms * self.n_blocks + slots // block_rows
        order = np.argsort(term_block_ids, kind="stable")
        self.slots = slots[order] % block_rows
        self.weights = vectors.weights[order]
        self.starts = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self.n_blocks)
        )
        self.maxima = np.zeros((n_terms, self.n_blocks))
        np.maximum.at(self.maxima.ravel(), term_block_ids, vectors.weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows by positive dot product, breaking ties by lowest index.

        Blocks are scored in descending order of upper bound, stopping once the bound falls below the k-th best score.
        """
        upper_bounds = weights @ self.maxima[terms]
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]:
            if len(rows) == k and upper_bounds[block] + 10.0**-DECIMALS < scores[-1]:
                break
            term_block_ids = terms * self.n_blocks + block
            lengths = self.starts[term_block_ids + 1] - self.starts[term_block_ids]
            postings = concat_ranges(self.starts[term_block_ids], lengths)
            block_scores = np.bincount(
                self.slots[postings],
                self.weights[postings] * np.repeat(weights, lengths),
            )
            matched_slots = np.flatnonzero(block_scores)
            rows = np.append(rows, self.rows[block * self.block_rows + matched_slots])
            scores = np.append(scores, block_scores[matched_slots].round(DECIMALS))
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores
