"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and prefix trees.

1. Count all shingles in the corpus to give them a global order, rarest first. Two similar sets must share a shingle
   in their prefixes, so a set whose prefix shingles occur nowhere else is pruned.
2. Assign each prefix shingle an owner: the first set that has it in its prefix. The sets that share a shingle with
   the same owner form a neighbourhood, and every similar pair appears together in at least one neighbourhood.
3. Index each neighbourhood's sets in a prefix tree. All probes traverse it together, so the overlap with a shared
   path is computed once, and a probe skips a subtree as soon as the remaining lengths cannot reach the threshold.

Large neighbourhoods are split into tiles of bounded size. In a first pass, one chunk probes all the others, which
connects a cluster of near duplicates in linear time. In a second pass, only the sets still outside the
neighbourhood's largest component probe the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from candlemill.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from candlemill.llm.blocks import Block, BlockedCorpus, HashCounter
from candlemill.llm.components import UnionFind, connected_components
from candlemill.llm.frames import columns_to_numpy, materialise
from candlemill.llm.texts import Texts, hash_windows
from candlemill.session import checkpoint

# ``leading`` (the prefix) and ``tokens`` are null for a set that cannot match or is a duplicate within its block.
SHINGLE_SET_SCHEMA = "doc_id long, place long, n_shingles long, copy_of long, leading array<long>, tokens binary"
TILE_KEYS = ("owner", "row", "column")

# A token packs the log2 of a shingle's count, followed by this many bits of its hash.
HASH_BITS = 57

# When sizing chunks, a set's weight is its shingle count divided by this value, with a minimum of 1.
TYPICAL_SHINGLE_COUNT = 512


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, chunk_sets: int = 1024
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    For every row of ``docs`` (``doc_id``, ``text``), returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id in its connected component. Other columns are ignored. ASCII letters are lower-cased. A text with
    fewer than ``width`` words is a single shingle. ``chunk_sets`` limits the work per task and never affects the result.

    A null text or one without words has an empty set and matches nothing. A row with a null id matches nothing and
    has no component. Rows with the same id share one component. Empty input returns an empty DataFrame.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"width must be positive and threshold in (0, 1], not {width} and {threshold}"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    sets = materialise(
        _build_shingle_sets(
            BlockedCorpus(docs.select("doc_id", "text")), width, min_jaccard
        )
    )
    members = checkpoint(_build_neighbourhoods(sets))
    oversized = materialise(
        _count_chunks(members, chunk_sets, "n_stored").filter("n_stored > 1")
    )
    members = members.join(oversized, "owner", "left").fillna(1, "n_stored")

    in_first_chunk = _chunk_id("n_stored") == 0
    first_pass = members.withColumn("n_probing", lit(1))
    edges = _find_similarity_edges(
        sets, first_pass.filter(in_first_chunk), first_pass, min_jaccard
    )
    components = connected_components(edges.union(sets.select("doc_id", "copy_of")))
    if not oversized.isEmpty():
        remaining = members.filter(~in_first_chunk)
        probes = checkpoint(_exclude_largest_component(remaining, components))
        chunk_counts = materialise(_count_chunks(probes, chunk_sets, "n_probing"))
        edges = _find_similarity_edges(
            sets,
            probes.join(chunk_counts, "owner"),
            remaining.join(chunk_counts, "owner"),
            min_jaccard,
        )
        components = connected_components(edges.union(components))

    labelled = sets.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return labelled.select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from ``jaccard_components``, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id or no words match nothing and are kept.
    """
    components = jaccard_components(docs, width, threshold)
    duplicates = components.filter("doc_id > component_id").select("doc_id")
    return docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def _hash_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles, including duplicates, and each text's offsets into them."""
    words = texts.ascii_lower().words()
    word_hashes = words.hashes()
    counts = words.counts()
    hashes = hash_windows(word_hashes, width)
    is_short = (counts > 0) & (counts < width)
    starts = words.bounds[:-1][is_short]
    lengths = counts[is_short]
    positional_hashes = mix64(
        word_hashes[concat_ranges(starts, lengths)]
        + mix64(concat_ranges(np.ones_like(lengths), lengths))
    )
    hashes[starts] = np.add.reduceat(
        positional_hashes, lengths_to_offsets(lengths)[:-1]
    )
    n_shingles = np.where(is_short, 1, np.maximum(counts - width + 1, 0))
    return hashes[concat_ranges(words.bounds[:-1], n_shingles)], lengths_to_offsets(
        n_shingles
    )


def _build_shingle_sets(
    corpus: BlockedCorpus, width: int, min_jaccard: Fraction
) -> DataFrame:
    """Build each document's shingle set as a row of ``SHINGLE_SET_SCHEMA``.

    Shingles that occur only once in the corpus sort first, and only their count is kept.
    """
    counter = HashCounter(corpus.key_bits)

    def build_block_sets(block: Block, lookup_results: pa.Table) -> pa.Table:
        hashes, offsets = _hash_shingles(block.texts, width)
        counts = counter.read(lookup_results, hashes)[0]
        shared = np.flatnonzero(counts > 1)
        log_counts = np.log2(counts[shared]).astype(np.int64)
        tokens = log_counts << HASH_BITS | (
            hashes[shared] >> np.uint64(64 - HASH_BITS)
        ).view(np.int64)
        token_offsets = np.searchsorted(shared, offsets)
        ids = block.rows["doc_id"].cast(pa.int64())
        first_id_by_tokens = {}
        rows = []
        for doc_id, n_total, doc_tokens in zip(
            ids.to_pylist(),
            np.diff(offsets).tolist(),
            np.split(tokens, token_offsets[1:-1]),
        ):
            n_singletons = n_total - len(doc_tokens)
            doc_tokens = np.sort(doc_tokens)
            doc_tokens = doc_tokens[find_run_offsets(doc_tokens)[:-1]]
            size = n_singletons + len(doc_tokens)
            prefix_length = size - ceil(min_jaccard * size) + 1 - n_singletons
            if doc_id is None or not size or prefix_length <= 0:
                rows.append((size, None, None, None))
            elif not n_singletons and doc_tokens.tobytes() in first_id_by_tokens:
                rows.append(
                    (size, first_id_by_tokens[doc_tokens.tobytes()], None, None)
                )
            else:
                rows.append(
                    (size, None, doc_tokens[:prefix_length], doc_tokens.tobytes())
                )
                if not n_singletons:
                    first_id_by_tokens[doc_tokens.tobytes()] = doc_id
        columns = map(
            pa.array,
            zip(*rows),
            (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()),
        )
        names = ["doc_id", "place", "n_shingles", "copy_of", "leading", "tokens"]
        return pa.table([ids, block.places(np.arange(len(ids))), *columns], names=names)

    return corpus.meet(
        counter.take(corpus, lambda block: _hash_shingles(block.texts, width)[:1]),
        build_block_sets,
        SHINGLE_SET_SCHEMA,
    )


def _build_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return one row for each ``owner`` and each set that shares one of the prefix shingles it owns."""
    postings = sets.select(
        explode("leading").alias("token"), "place", "doc_id", "n_shingles"
    )
    owners = postings.groupBy("token").agg(
        F.min("place").alias("owner"), count("*").alias("n_sets")
    )
    members = postings.join(owners.filter("n_sets > 1"), "token")
    return members.select("owner", "place", "doc_id", "n_shingles").distinct()


def _count_chunks(members: DataFrame, chunk_sets: int, output_col: str) -> DataFrame:
    """Compute the number of chunks needed for each neighbourhood's members."""
    load = F.sum(greatest(col("n_shingles") / TYPICAL_SHINGLE_COUNT, lit(1)))
    return members.groupBy("owner").agg(
        least(F.ceil(load / chunk_sets), count("*")).alias(output_col)
    )


def _chunk_id(count_col: str) -> Column:
    return pmod(xxhash64("place"), col(count_col))


def _explode_chunk_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _exclude_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Drop each neighbourhood's largest component, leaving the members whose edges could still merge components."""
    labelled = members.join(
        components.withColumnRenamed("id", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    sizes = labelled.groupBy("owner", "component_id").count()
    largest = sizes.groupBy("owner").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("component_id")
    )
    return labelled.join(
        materialise(largest), ["owner", "component_id"], "left_anti"
    ).drop("component_id")


def _find_similarity_edges(
    sets: DataFrame, probes: DataFrame, members: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return spanning edges that connect all similar (probe, member) pairs.

    A neighbourhood has ``n_probing`` probe chunks and ``n_stored`` member chunks. Each combination is one tile.
    """

    def assign_tiles(
        df: DataFrame, is_probe: bool, row: Column, column: Column
    ) -> DataFrame:
        return df.select(
            "place",
            "owner",
            row.alias("row"),
            column.alias("column"),
            lit(is_probe).alias("probing"),
        )

    assignments = assign_tiles(
        probes, True, _chunk_id("n_probing"), _explode_chunk_ids("n_stored")
    )
    assignments = assignments.union(
        assign_tiles(
            members, False, _explode_chunk_ids("n_probing"), _chunk_id("n_stored")
        )
    )
    roles = assignments.groupBy("place", *TILE_KEYS).agg(
        bool_or("probing").alias("probes"), bool_or(~col("probing")).alias("is_stored")
    )
    tiles = roles.join(
        sets.filter("tokens IS NOT NULL").select(
            "place", "doc_id", "n_shingles", "tokens"
        ),
        "place",
    )
    return tiles.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: _join_tile(tile, min_jaccard), "doc_id long, root long"
    )


def _join_tile(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Run the similarity join within a tile and link each set to the smallest id in its connected component."""
    ids, sizes, probes, is_stored = columns_to_numpy(
        tile, "doc_id", "n_shingles", "probes", "is_stored"
    )
    paths = _encode_token_paths(Texts.of(tile["tokens"]))
    union_find = UnionFind(ids)
    probes, members = np.flatnonzero(probes), np.flatnonzero(is_stored)
    if len(probes) and len(members):
        tree = PrefixTree([paths[row] for row in members], sizes[members])
        for member, matches in tree.search(
            [paths[row] for row in probes], sizes[probes], min_jaccard
        ):
            union_find.unite(np.append(probes[matches], members[member]))
    return pa.table({"doc_id": ids, "root": union_find.roots}).filter(
        ids != union_find.roots
    )


def _encode_token_paths(packed_tokens: Texts) -> list[np.ndarray]:
    """Encode each set's tokens as dense ids, most frequent first, dropping tokens that occur only once in the tile."""
    _, inverse, counts = np.unique(
        packed_tokens.data.view(np.int64), return_inverse=True, return_counts=True
    )
    dense_ids = np.count_nonzero(counts > 1) - np.cumsum(counts > 1)
    shared = np.flatnonzero(counts[inverse] > 1)
    offsets = np.searchsorted(shared, packed_tokens.bounds[1:-1] // 8)
    return [path[::-1] for path in np.split(dense_ids[inverse[shared]], offsets)]


class PrefixTree:
    """A path-compressed trie of integer sets, each in ascending order.

    Paths are stored in sorted order, so each node is a contiguous range of paths. ``forks`` holds the length of the
    common prefix of each path and the next. A set's size may exceed its path length, because a path can omit
    elements that no probe contains.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray) -> None:
        self.order = sorted(
            range(len(paths)), key=lambda row: paths[row].astype(">u4").tobytes()
        )
        self.paths, self.sizes = [paths[row] for row in self.order], sizes[self.order]
        self.lengths = np.array([len(path) for path in self.paths])
        self.forks = np.array(
            [_common_prefix_length(*pair) for pair in zip(self.paths, self.paths[1:])],
            np.int64,
        )

    def search(
        self, probes: list[np.ndarray], sizes: np.ndarray, min_jaccard: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each stored set that has matches, with the indices of the matching probes."""
        n_words = (
            1
            + max((path[-1] for path in (*probes, *self.paths) if len(path)), default=0)
            // 64
        )
        elements = np.concatenate(probes)
        columns = offsets_to_segment_ids(
            lengths_to_offsets(np.array([len(probe) for probe in probes]))
        )
        bitsets = np.zeros((n_words, len(probes)), np.uint64)
        np.add.at(
            bitsets.ravel(), elements // 64 * len(probes) + columns, _bit_mask(elements)
        )
        remaining = np.cumsum(np.bitwise_count(bitsets)[::-1], axis=0, dtype=np.int32)[
            ::-1
        ]

        stack = [
            (
                0,
                len(self.paths),
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
            )
        ]
        while stack:
            start, end, parent_depth, active, overlap = stack.pop()
            depth = self.forks[start : end - 1].min(initial=self.lengths[start])
            edge = self.paths[start][parent_depth:depth]
            max_gain = self.lengths[start:end].max() - depth
            if len(edge):
                offsets = find_run_offsets(edge // 64)[:-1]
                hits = (
                    bitsets[edge[offsets] // 64].take(active, axis=1)
                    & np.add.reduceat(_bit_mask(edge), offsets)[:, None]
                )
                overlap = overlap + np.bitwise_count(hits).sum(axis=0, dtype=np.int64)
                max_gain = np.minimum(max_gain, remaining[edge[-1] // 64, active])
            max_overlap = overlap + max_gain
            can_match = (
                max_overlap * min_jaccard.denominator
                >= min_jaccard.numerator
                * (sizes[active] + self.sizes[start:end].min() - max_overlap)
            )
            active, overlap = active[can_match], overlap[can_match]
            if len(active) and end - start == 1:
                yield self.order[start], active
            elif len(active):
                offsets = [
                    start,
                    *(start + 1 + np.flatnonzero(self.forks[start : end - 1] == depth)),
                    end,
                ]
                stack += [
                    (*child, depth, active, overlap)
                    for child in zip(offsets, offsets[1:])
                ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.append(left[: len(right)] != right[: len(left)], True).argmax())


def _bit_mask(elements: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (elements % 64).astype(np.uint64)
