"""Brute-force reference implementations of the operators, over (id, text) or (id, vector) rows."""

from __future__ import annotations

import math
import re
from fractions import Fraction
from itertools import combinations

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def doc_id_sort_key(doc_id):
    return math.inf if doc_id is None else doc_id


def smallest_reachable(ids, edges):
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in ids}


def jaccard_components(rows, width, threshold):
    min_jaccard = Fraction(str(threshold))
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {" ".join(words[start : start + width]) for start in starts})
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if (overlap := len(a & b)) * min_jaccard.denominator
        >= min_jaccard.numerator * (len(a) + len(b) - overlap)
    ]
    roots = smallest_reachable([doc_id for doc_id, _ in rows], edges)
    return [(doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingle_sets]


def without_repeated_passages(rows, width):
    def build_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_seen, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        words, removed = split_words(text), set()
        for start, ngram in enumerate(build_ngrams(words)):
            if first_seen.setdefault(ngram, doc_id_sort_key(doc_id)) < doc_id_sort_key(
                doc_id
            ):
                removed.update(range(start, start + width))
        deduped = " ".join(word for i, word in enumerate(words) if i not in removed)
        result.append((doc_id, len(words), len(removed), deduped))
    return result


def without_repeated_bytes(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen, result = {}, []
    for doc_id, data in encoded:
        for start in range(len(data) - length + 1):
            substring = data[start : start + length]
            position = (doc_id_sort_key(doc_id), start)
            first_seen[substring] = min(first_seen.get(substring, position), position)
    for doc_id, data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < (
                doc_id_sort_key(doc_id),
                start,
            ):
                removed_mask[start : start + length] = b"\x01" * length
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removed_mask))
        deduped = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result.append((doc_id, len(data), sum(removed_mask), spans, deduped))
    return result


def _cosine_similarity_matrix(rows):
    """Return the indices, ids and pairwise cosine similarities of the valid rows, with -2 on the diagonal."""

    def is_valid(vec_id, vector):
        return (
            vec_id is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        )

    valid_idx = [i for i, row in enumerate(rows) if is_valid(*row)]
    vectors = np.array([rows[i][1] for i in valid_idx], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        valid_idx,
        np.array([rows[i][0] for i in valid_idx]),
        vectors @ vectors.T - 3 * np.eye(len(valid_idx)),
    )


def embedding_components(rows, threshold):
    valid_idx, ids, cosines = _cosine_similarity_matrix(rows)
    degrees = dict(zip(valid_idx, (cosines >= threshold).sum(axis=1).tolist()))
    roots = smallest_reachable(
        [vec_id for vec_id, _ in rows], ids[np.argwhere(cosines >= threshold)].tolist()
    )
    return [
        (vec_id, degrees.get(i, 0), roots[vec_id], roots[vec_id] == vec_id)
        for i, (vec_id, _) in enumerate(rows)
    ]


def assert_knn_recall(results, rows, every, k=5):
    """Assert that each query has k ranked neighbours with exact cosine scores and overall recall@k is at least 0.9."""
    _, ids, cosines = _cosine_similarity_matrix(rows)
    id_to_idx = dict(zip(ids.tolist(), range(len(ids))))
    kth_score = np.sort(cosines)[:, -k]
    results = sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    query_ids = [vec_id for vec_id in sorted(id_to_idx) if vec_id % every == 0]
    assert [row[:2] for row in results] == [
        (vec_id, rank + 1) for vec_id in query_ids for rank in range(k)
    ]
    assert all(
        abs(score - cosines[id_to_idx[query], id_to_idx[neighbour]]) < 1e-12
        for query, _, neighbour, score in results
    )
    assert (
        np.mean(
            [
                score >= kth_score[id_to_idx[query]] - 1e-12
                for query, _, _, score in results
            ]
        )
        >= 0.9
    )


def source_targets(sizes, max_copies=3):
    """Compute per-source targets with cycling weights 5, 2, 1, redistributing excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    pending_weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while pending_weights:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(pending_weights.values())
        )
        capped = [
            name
            for name, weight in pending_weights.items()
            if scale * weight > max_copies * sizes[name]
        ]
        for name in capped or list(pending_weights):
            targets[name] = min(
                scale * pending_weights.pop(name), max_copies * sizes[name]
            )
    return {name: float(target) for name, target in targets.items()}
