"""Deduplicate passages across documents by compacting a word-level de Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1, and each
document is a walk through the graph. The steps are:

1. Count the edges and keep those that occur more than once.
2. Identify each repeated edge by its source, its position in the document with the smallest id. Its colour is a
   hash of the offsets from that source to its occurrences in later documents.
3. Join edges on their nodes. If the incoming and outgoing edges have the same colour, no walk branches there and
   the node is dropped, leaving only the endpoints of nonbranching paths. Sources are consecutive along a path, so a
   single join compacts paths of any length.
4. Hash the words of each path once, at its source. A later occurrence is removed only if its own digest matches.

Each block emits only its first occurrence of an edge and resolves its other occurrences locally.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, lit, shiftright
from pyspark.sql.types import StructType

from candlemill.llm.arrays import (
    INT64_MAX,
    Groups,
    lengths_to_offsets,
    ranges_to_mask,
    mix64,
    find_indices,
    concat_ranges,
    find_true_runs,
)
from candlemill.llm.blocks import (
    OFFSET_BITS,
    OFFSET_MASK,
    Block,
    BlockedCorpus,
    HashCounter,
    pack_by_key,
    explode_arrays,
)
from candlemill.llm.frames import columns_to_numpy
from candlemill.llm.texts import Words, hash_windows

RESULT_SCHEMA = "n_words long, n_removed long, kept_text string"
# ``block`` is the edges' hash bucket; ``starts`` are word offsets from ``origin``, the emitting block's first position.
WALK_SCHEMA = (
    "block long, origin long, edges array<long>, docs array<long>, starts array<int>"
)
CANDIDATE_SPAN_SCHEMA = "block long, place long, n_edges long, digest long"


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that also occurs in a document with a smaller id.

    Returns every row of ``docs`` (``doc_id``, ``text``) with ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by single spaces. These replace input columns of the same names. Words are compared
    without normalisation, and windows are matched against the original text, not the deduplicated output.

    A null or empty text has no words. A null id sorts last. Rows with the same id are never deduplicated against
    each other, so duplicate rows get the same result. Empty input gives an empty result.
    """
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    corpus = BlockedCorpus(docs.drop(*result_schema.names))
    walks = _find_repeated_edge_walks(corpus, width).groupBy("block")
    paths = compact_nonbranching_paths(
        walks.applyInArrow(_colour_edges, "source long, colour long")
    )
    candidate_spans = walks.cogroup(
        _with_path_digests(corpus, paths, width).groupBy("block")
    ).applyInArrow(_find_candidate_spans, CANDIDATE_SPAN_SCHEMA)
    return corpus.annotate(
        candidate_spans,
        lambda block, spans: _remove_duplicate_spans(block, spans, width),
        result_schema,
    )


def compact_nonbranching_paths(edges: DataFrame) -> DataFrame:
    """Compact edges (``source``, ``colour``) into maximal paths (``source`` of the first edge, ``n_edges``)."""
    outgoing = edges.select(
        col("source").alias("node"), "colour", lit(True).alias("leaves")
    )
    incoming = edges.select(
        (col("source") + 1).alias("node"), "colour", lit(True).alias("arrives")
    )
    endpoints = outgoing.join(incoming, ["node", "colour"], "full").filter(
        ~col("leaves").eqNullSafe(col("arrives"))
    )
    path_window = Window.partitionBy(shiftright("node", OFFSET_BITS), "colour").orderBy(
        "node"
    )
    with_lengths = endpoints.withColumn(
        "n_edges", lead("node").over(path_window) - col("node")
    )
    return with_lengths.filter("leaves").select(col("node").alias("source"), "n_edges")


def _find_repeated_edge_walks(corpus: BlockedCorpus, width: int) -> DataFrame:
    """Return each block's first occurrence of each repeated edge as ``WALK_SCHEMA`` rows, bucketed by edge hash."""
    counter = HashCounter(corpus.key_bits)
    n_buckets = corpus.count

    def extract_edges(block):
        words = block.texts.words()
        starts = words.window_starts(width)
        return words, starts, hash_windows(words.hashes(), width)[starts]

    def find_first_occurrences(block, block_repeats):
        words, starts, hashes = extract_edges(block)
        is_repeated = counter.repeats(block_repeats, hashes)
        first_indices = np.flatnonzero(is_repeated)[
            np.sort(Groups(hashes[is_repeated]).firsts())
        ]
        edges = hashes[first_indices]
        starts = starts[first_indices]
        columns = {
            "block": (edges % n_buckets).view(np.int64),
            "edges": edges.view(np.int64),
            "docs": block.ids[words.owners()[starts]],
            "starts": starts.astype(np.int32),
        }
        return pack_by_key(columns, "block", origin=block.number << OFFSET_BITS)

    repeats = counter.take(corpus, lambda block: extract_edges(block)[2:]).drop(
        "counts"
    )
    return corpus.meet(repeats, find_first_occurrences, WALK_SCHEMA)


def _find_later_walks(walks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the source and position of every edge occurrence in a later document than its source."""
    origins, edges, doc_ids, starts = explode_arrays(
        walks, "origin", "edges", "docs", "starts"
    )
    by_edge = Groups(edges)
    positions = origins + starts
    is_later = doc_ids > by_edge.spread(by_edge.reduce(np.minimum, doc_ids))
    sources = by_edge.spread(
        by_edge.reduce(np.minimum, np.where(is_later, INT64_MAX, positions))
    )
    return sources[is_later], positions[is_later]


def _colour_edges(walks: pa.Table) -> pa.Table:
    sources, positions = _find_later_walks(walks)
    by_source = Groups(sources)
    return pa.table(
        {
            "source": by_source.keys,
            "colour": by_source.reduce(np.add, mix64(positions - sources)).view(
                np.int64
            ),
        }
    )


def _with_path_digests(
    corpus: BlockedCorpus, paths: DataFrame, width: int
) -> DataFrame:
    """Add a ``digest`` of each path's words and assign the path to the hash bucket of its first edge.

    Paths are edge-disjoint, so the number sent to a block is bounded by its word count.
    """
    n_buckets = corpus.count

    def compute_digests(block, block_paths):
        sources, n_edges = columns_to_numpy(block_paths, "source", "n_edges")
        words = block.texts.words()
        starts = sources & OFFSET_MASK
        buckets = hash_windows(words.hashes(), width)[starts] % n_buckets
        digests = _hash_spans(words, starts, n_edges + width - 1)
        return pa.table(
            {
                "block": buckets.view(np.int64),
                "source": sources,
                "n_edges": n_edges,
                "digest": digests,
            }
        )

    keyed_paths = paths.withColumn("block", shiftright("source", OFFSET_BITS))
    return corpus.meet(
        keyed_paths,
        compute_digests,
        "block long, source long, n_edges long, digest long",
    )


def _find_candidate_spans(walks: pa.Table, paths: pa.Table) -> pa.Table:
    """Return the later occurrences of each path as ``CANDIDATE_SPAN_SCHEMA`` rows, keyed by their block.

    Matching on the first edge is enough, because a walk that contains it traverses the whole path.
    """
    sources, positions = _find_later_walks(walks)
    path_indices = find_indices(sources, *columns_to_numpy(paths, "source"))
    positions = positions[path_indices >= 0]
    matched_paths = paths.take(path_indices[path_indices >= 0])
    columns = {name: matched_paths[name] for name in ("n_edges", "digest")}
    return pa.table({"block": positions >> OFFSET_BITS, "place": positions, **columns})


def _hash_spans(words: Words, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a digest of each word span, independent of the hashes that identify edges."""
    spans = words.joined(
        concat_ranges(starts, lengths), lengths_to_offsets(lengths)
    ).to_pylist()
    return np.frombuffer(
        b"".join(blake2b(span, digest_size=8).digest() for span in spans), np.int64
    )


def _remove_duplicate_spans(
    block: Block, candidate_spans: pa.Table, width: int
) -> list[pa.Array]:
    """Verify a block's candidate spans, remove the duplicate passages and return the result columns."""
    words = block.texts.words()
    positions, n_edges, digests = columns_to_numpy(
        candidate_spans, "place", "n_edges", "digest"
    )
    starts = positions & OFFSET_MASK
    is_verified = _hash_spans(words, starts, n_edges + width - 1) == digests
    is_duplicate = ranges_to_mask(
        len(words), starts[is_verified], (starts + n_edges)[is_verified]
    )

    repeat_starts, first_starts = _find_local_duplicates(words, width)
    doc_ids = block.ids[words.owners()]
    is_duplicate[repeat_starts] |= is_duplicate[first_starts] | (
        doc_ids[first_starts] < doc_ids[repeat_starts]
    )

    starts, ends = find_true_runs(is_duplicate)
    kept_indices = np.flatnonzero(~ranges_to_mask(len(words), starts, ends + width - 1))
    doc_offsets = np.searchsorted(kept_indices, words.bounds)
    kept_text = (
        words.joined(kept_indices, doc_offsets).cast(pa.binary()).view(pa.string())
    )
    return [
        pa.array(words.counts()),
        pa.array(words.counts() - np.diff(doc_offsets)),
        kept_text,
    ]


def _find_local_duplicates(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of exact duplicate windows within a block, and of the first occurrence of each."""
    hashes = words.hashes()
    starts = words.window_starts(width)
    by_edge = Groups(hash_windows(hashes, width)[starts])
    first_starts = starts[by_edge.spread(by_edge.firsts())]
    repeat_starts, first_starts = (
        starts[first_starts < starts],
        first_starts[first_starts < starts],
    )
    is_match = np.logical_and.reduce(
        [hashes[repeat_starts + i] == hashes[first_starts + i] for i in range(width)]
    )
    return repeat_starts[is_match], first_starts[is_match]
