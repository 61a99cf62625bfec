"""Exact deduplication of long byte substrings using suffix arrays over corpus shards.

Identical substrings must be co-located in one shard. Each substring of the target length is therefore keyed by its
anchor (minimiser): its n-gram with the smallest hash, which identical substrings share. The steps are:

1. Count the anchors. A substring whose anchor occurs only once cannot be a duplicate and is filtered out.
2. Route the remaining substrings to the shard of the first text segment containing their anchor. Adjacent
   substrings usually go to the same shard, so they are shuffled as whole passages.
3. Build each shard's suffix array by external induced sorting. Adjacent suffixes with a long enough common prefix
   start with the same substring, and all but the earliest occurrence are duplicates.

Passages with a very frequent anchor are salted across several shards to limit skew. The earliest occurrences from
those shards are then compared substring by substring in a second pass, so the result remains exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    rank,
    sequence,
    shiftright,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from candlemill.llm.arrays import (
    GOLDEN_GAMMA,
    INT64_MAX,
    lengths_to_offsets,
    ranges_to_mask,
    mix64,
    offsets_to_segment_ids,
    find_run_offsets,
    find_true_runs,
)
from candlemill.llm.blocks import (
    OFFSET_BITS,
    OFFSET_MASK,
    Block,
    BlockedCorpus,
    HashCounter,
)
from candlemill.llm.frames import columns_to_numpy
from candlemill.llm.induced_sort import PADDING, build_suffix_array
from candlemill.llm.spill import Workspace
from candlemill.llm.texts import Texts, sliding_uint64_view

RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
PASSAGE_SCHEMA = (
    "shard long, salted boolean, doc_id long, start long, place long, passage binary"
)

# Runs of substring start positions. A null passage marks confirmed duplicates; the rest need a cross-shard check.
MATCH_SCHEMA = "place long, n_strings long, doc_id long, start long, passage binary"

SEGMENT_BYTES = 4096
# Chunk size for anchor selection, small enough to keep the arrays in the CPU cache.
CACHED_BYTES = 1 << 15
# Terminates each passage in a shard. This byte never appears in UTF-8.
SEPARATOR = 0xFF


@dataclass(frozen=True)
class ShardLimits:
    """Per-task resource limits. They do not affect the result."""

    anchor_copies: int = 2048
    """Passages are salted when their anchor occurs more than this many times."""
    memory_rows: int = 1 << 21
    """Arrays and queues with more items than this spill to disk."""


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, limits: ShardLimits = ShardLimits()
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset under the same id; the two occurrences may
    overlap. Substrings never span documents and are matched against the original input, not the deduplicated text.
    Each row of ``docs`` (``doc_id``, ``text``) is returned with ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal half-open byte ranges) and ``kept_bytes``, which is binary because a removal may split a character.
    Input columns with the same names are replaced.

    Null text is treated as empty, and a null id as the largest id. Duplicate rows get the same result, since neither
    is earlier. Empty input produces empty output.
    """
    if length < 8:
        raise ValueError(f"length must be at least 8, not {length}")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    blocks = BlockedCorpus(docs.drop(*result_schema.names))

    def find_matches(passages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(passages, length, Workspace(limits.memory_rows))

    matches_df = (
        _extract_passages(blocks, length, limits.anchor_copies)
        .groupBy("shard")
        .applyInArrow(find_matches, MATCH_SCHEMA)
    )
    duplicates_df = _resolve_shard_matches(matches_df, length).withColumn(
        "block", shiftright("place", OFFSET_BITS)
    )
    return blocks.annotate(
        duplicates_df,
        lambda block, duplicates: _remove_duplicate_spans(
            block.texts, duplicates, length
        ),
        result_schema,
    )


class _AnchorRuns:
    """A block's substring start positions, grouped into runs that share an anchor."""

    def __init__(self, block: Block, length: int) -> None:
        doc_offsets = block.texts.bounds
        start_limits = np.maximum(doc_offsets[1:] - length + 1, doc_offsets[:-1])
        change_points, anchors = _find_anchors(block.texts.data, length)
        boundaries = np.sort(
            np.concatenate([change_points, doc_offsets, start_limits]), kind="stable"
        )
        rows = np.searchsorted(doc_offsets[:-1], boundaries[:-1], "right") - 1
        is_valid = (boundaries[:-1] < boundaries[1:]) & (
            boundaries[:-1] < start_limits[rows]
        )
        self.starts = boundaries[:-1][is_valid]
        self.ends = boundaries[1:][is_valid]
        self.rows = rows[is_valid]
        self.anchors = mix64(
            anchors[np.searchsorted(change_points, self.starts, "right") - 1]
        )
        segment_in_doc = (self.starts - doc_offsets[self.rows]) // SEGMENT_BYTES
        self.stretches = block.places(
            offsets_to_segment_ids(find_run_offsets(self.rows, segment_in_doc))
        )


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring start positions where the anchor changes, and the hash of each new anchor."""
    ngram_size = max(8, 1 << (2 * length // 3).bit_length() - 1)
    n_candidates = length - ngram_size + 1
    uint64_windows = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_position = -1
    for start in range(0, len(data) - length + 1, CACHED_BYTES):
        hashes = mix64(
            uint64_windows[
                start : min(start + CACHED_BYTES + length - 1, len(data)) - 7
            ]
        )
        width = 8
        while width < ngram_size:
            hashes = (
                hashes[:-width] * (GOLDEN_GAMMA + np.uint64(width)) + hashes[width:]
            )
            width = 2 * width
        window_min = hashes & ~np.uint64(OFFSET_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        anchor_positions = window_min.view(np.int64) & OFFSET_MASK
        change_indices = np.flatnonzero(
            np.diff(anchor_positions, prepend=prev_position - start) != 0
        )
        change_points.append(change_indices + start)
        anchors.append(hashes[anchor_positions[change_indices]])
        prev_position = anchor_positions[-1] + start
    return np.concatenate(change_points), np.concatenate(anchors)


def _extract_passages(
    blocks: BlockedCorpus, length: int, salt_threshold: int
) -> DataFrame:
    """Extract passages covering all substrings with a repeated anchor, and assign each passage to a shard."""
    anchor_counter = HashCounter(blocks.key_bits, labelled=True)
    n_shards = blocks.count

    def get_anchor_occurrences(block):
        runs = _AnchorRuns(block, length)
        return runs.anchors, runs.stretches

    def extract_block_passages(block, count_results):
        runs = _AnchorRuns(block, length)
        counts, first_segments = anchor_counter.read(count_results, runs.anchors)
        # Round up to a power of four so that adjacent anchors with similar counts stay in one passage.
        n_salts = 4 ** np.ceil(
            np.log2(np.maximum(counts / salt_threshold, 1)) / 2
        ).astype(np.int64)
        boundaries = find_run_offsets(
            counts > 1, first_segments, n_salts, runs.stretches
        )
        is_repeated = counts[boundaries[:-1]] > 1
        first = boundaries[:-1][is_repeated]
        last = boundaries[1:][is_repeated] - 1
        starts = runs.starts[first]
        rows = runs.rows[first]
        shards = (
            mix64(
                mix64(first_segments[first])
                + (block.number % n_salts[first]).view(np.uint64)
            )
            % n_shards
        )
        return pa.table(
            {
                "shard": shards.view(np.int64),
                "salted": n_salts[first] > 1,
                "doc_id": block.ids[rows],
                "start": starts - block.texts.bounds[rows],
                "place": block.places(starts),
                "passage": _slice_bytes(
                    block.texts.data, starts, runs.ends[last] + length - 1 - starts
                ),
            }
        )

    return blocks.meet(
        anchor_counter.take(blocks, get_anchor_occurrences),
        extract_block_passages,
        PASSAGE_SCHEMA,
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, starts + lengths)],
        pa.binary(),
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], length: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's matches as ``MATCH_SCHEMA`` batches. Only a few integers per passage must stay in memory."""
    metadata = []

    def serialise_batch(batch):
        """Record a batch's metadata and return its delimited passages, skipping duplicates, which need no sorting."""
        is_duplicate_passage = _find_duplicate_passages(batch)
        sizes = np.diff(Texts.of(batch["passage"]).bounds)
        metadata.append(
            np.stack(
                [
                    *columns_to_numpy(batch, "place", "doc_id", "start", "salted"),
                    sizes,
                    is_duplicate_passage,
                ]
            )
        )
        texts = Texts.of(batch["passage"].filter(~is_duplicate_passage))
        return np.insert(texts.data, texts.bounds[1:], SEPARATOR)

    text = workspace.joined(
        chain(map(serialise_batch, batches), [np.zeros(PADDING)]), np.uint8
    )
    *columns, is_duplicate_passage = np.concatenate(metadata, axis=1)
    positions, doc_ids, starts, _, sizes = (
        column[is_duplicate_passage == 1] for column in columns
    )
    yield _build_match_batch(positions, sizes - length + 1, doc_ids, starts)

    positions, doc_ids, starts, salted, sizes = (
        column[is_duplicate_passage == 0] for column in columns
    )
    bounds = lengths_to_offsets(sizes + 1)
    base_order_keys = (
        np.unique(doc_ids, return_inverse=True)[1] << OFFSET_BITS
    ) + starts
    order_keys = workspace.zeros(bounds[-1], np.int64)
    for chunk in workspace.stretches(len(order_keys)):
        passage_ids = offsets_to_segment_ids(np.clip(bounds, chunk.start, chunk.stop))
        offsets = np.arange(chunk.start, chunk.stop) - bounds[passage_ids]
        order_keys[chunk] = np.where(
            offsets + length <= sizes[passage_ids],
            base_order_keys[passage_ids] + offsets,
            INT64_MAX,
        )

    is_duplicate = _flag_duplicate_strings(text, order_keys, length, workspace)
    for chunk in workspace.stretches(len(order_keys)):
        is_salted = np.repeat(
            salted == 1, np.diff(np.clip(bounds, chunk.start, chunk.stop))
        )
        for mask, is_resolved in (
            (is_duplicate[chunk], True),
            (is_salted & ~is_duplicate[chunk] & (order_keys[chunk] < INT64_MAX), False),
        ):
            run_starts, run_ends = (edge + chunk.start for edge in find_true_runs(mask))
            passage_ids = np.searchsorted(bounds, run_starts, "right") - 1
            offsets = run_starts - bounds[passage_ids]
            passages = (
                None
                if is_resolved
                else _slice_bytes(text, run_starts, run_ends - run_starts + length - 1)
            )
            yield _build_match_batch(
                positions[passage_ids] + offsets,
                run_ends - run_starts,
                doc_ids[passage_ids],
                starts[passage_ids] + offsets,
                passages,
            )


def _find_duplicate_passages(batch: pa.RecordBatch) -> np.ndarray:
    """Return a mask of passages that are exact duplicates of an earlier passage in the batch."""
    doc_ids, starts = columns_to_numpy(batch, "doc_id", "start")
    passage_codes = batch["passage"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((starts, doc_ids, passage_codes))
    earliest = order[find_run_offsets(passage_codes[order])[:-1]][passage_codes]
    return (doc_ids != doc_ids[earliest]) | (starts != starts[earliest])


def _flag_duplicate_strings(
    text: np.ndarray, order_keys: np.ndarray, length: int, workspace: Workspace
) -> np.ndarray:
    """Flag substrings that also occur with a smaller order key. The key is ``INT64_MAX`` where no substring starts."""
    suffixes, lcp = build_suffix_array(text, length, workspace)
    min_keys = workspace.zeros(len(order_keys) + 1, np.int64)
    is_duplicate = workspace.zeros(len(order_keys), bool)
    min_keys[:] = INT64_MAX

    def iter_lcp_intervals():
        last_interval_id = 0
        for chunk in workspace.stretches(len(order_keys)):
            chunk_interval_ids = last_interval_id + np.cumsum(lcp[chunk] < length)
            last_interval_id = chunk_interval_ids[-1]
            yield suffixes[chunk], order_keys[suffixes[chunk]], chunk_interval_ids

    for _, keys, interval_ids in iter_lcp_intervals():
        np.minimum.at(min_keys, interval_ids, keys)
    for suffix_starts, keys, interval_ids in iter_lcp_intervals():
        is_duplicate[suffix_starts] = (keys > min_keys[interval_ids]) & (
            keys < INT64_MAX
        )
    return is_duplicate


def _build_match_batch(
    positions: np.ndarray,
    n_strings: np.ndarray,
    docs: np.ndarray,
    starts: np.ndarray,
    passages: pa.Array | None = None,
) -> pa.RecordBatch:
    columns = [
        positions,
        n_strings,
        docs,
        starts,
        pa.nulls(len(positions), pa.binary()) if passages is None else passages,
    ]
    return pa.record_batch(
        columns, names=["place", "n_strings", "doc_id", "start", "passage"]
    )


def _resolve_shard_matches(matches_df: DataFrame, length: int) -> DataFrame:
    """Return duplicate runs confirmed within a shard, plus salted substrings that occur earlier in another shard."""
    is_unresolved = col("passage").isNotNull()
    offsets = explode(
        sequence(
            lit(0), when(is_unresolved, col("n_strings") - 1).otherwise(0).cast("int")
        )
    )
    substrings_df = matches_df.withColumn("step", offsets).select(
        (col("place") + col("step")).alias("place"),
        when(is_unresolved, 1).otherwise(col("n_strings")).alias("n_strings"),
        when(is_unresolved, struct("doc_id", col("start") + col("step"))).alias("time"),
        substring("passage", col("step") + 1, length).alias("string"),
    )
    substring_window = Window.partitionBy(
        coalesce("string", col("place").cast("string").cast("binary"))
    ).orderBy("time")
    ranked_df = substrings_df.withColumn("rank", rank().over(substring_window))
    return ranked_df.filter("time IS NULL OR rank > 1").select("place", "n_strings")


def _remove_duplicate_spans(
    texts: Texts, duplicates: pa.Table, length: int
) -> list[pa.Array]:
    """Remove the duplicate runs from a block's texts and return the ``RESULT_SCHEMA`` columns."""
    positions, n_strings = columns_to_numpy(duplicates, "place", "n_strings")
    starts = positions & OFFSET_MASK
    is_removed = ranges_to_mask(
        len(texts.data), starts, starts + n_strings + length - 1
    )
    spans = texts.words(is_removed)
    cumulative_removed = lengths_to_offsets(spans.lengths)[spans.bounds]
    span_starts = spans.starts - texts.bounds[spans.owners()]
    span_structs = pa.StructArray.from_arrays(
        [span_starts, span_starts + spans.lengths], ["start", "end"]
    )
    return [
        pa.array(np.diff(texts.bounds)),
        pa.array(np.diff(cumulative_removed)),
        pa.ListArray.from_arrays(spans.bounds.astype(np.int32), span_structs),
        Texts(texts.data[~is_removed], texts.bounds - cumulative_removed)
        .to_arrow()
        .cast(pa.binary()),
    ]
