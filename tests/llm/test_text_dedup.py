from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from candlemill.llm.blocks import BlockedCorpus, HashCounter
from candlemill.llm.components import connected_components
from candlemill.llm.debruijn_dedup import (
    compact_nonbranching_paths,
    remove_repeated_passages,
)
from candlemill.llm.jaccard_join import drop_near_duplicates, jaccard_components
from candlemill.llm.suffix_dedup import ShardLimits, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    make_corpus_with_duplicates,
)

ROWS = make_corpus_with_duplicates()


@pytest.mark.parametrize("key_bits", [20, 62])
def test_hash_counter_returns_count_and_min_label_of_duplicate_keys(
    small_blocks, key_bits
):
    keys = [
        (1 << key_bits) - 1 - doc_id % 40 * ((1 << key_bits) // 40)
        for doc_id in range(70)
    ]
    blocks = BlockedCorpus(
        make_documents_df(
            small_blocks, [(doc_id, "kalo " * 100) for doc_id in range(70)]
        )
    )
    hashes = np.array(keys, np.uint64) << np.uint64(64 - key_bits)
    counts_df = HashCounter(key_bits, labelled=True).take(
        blocks, lambda block: (hashes[block.ids], block.ids)
    )
    entries_df = counts_df.selectExpr(
        "bucket", "inline(arrays_zip(offsets, counts, labels))"
    )
    actual = collect_multiset(
        entries_df.selectExpr("bucket + offsets AS key", "counts", "labels")
    )
    assert set(actual) == {
        (key, n, keys.index(key)) for key, n in Counter(keys).items() if n > 1
    }


@pytest.mark.parametrize(
    ("width", "threshold", "chunk_sets"), [(3, 0.9, 1024), (3, 0.9, 4), (5, 0.8, 7)]
)
def test_jaccard_components_match_brute_force_for_any_chunk_size(
    small_blocks, width, threshold, chunk_sets
):
    docs_df = make_documents_df(small_blocks, ROWS, "block", "component_id", "tokens")
    actual = jaccard_components(docs_df, width, threshold, chunk_sets)
    assert collect_multiset(actual) == Counter(
        brute_force.jaccard_components(ROWS, width, threshold)
    )


def test_jaccard_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, " ".join(words[2:]))]
    assert collect_multiset(
        jaccard_components(make_documents_df(spark, rows), 1, 0.9)
    ) == Counter([(1, 10, 1), (2, 9, 1), (3, 8, 3)])


def test_drop_near_duplicates_keeps_one_document_per_component_with_all_columns(
    small_blocks,
):
    docs_df = make_documents_df(small_blocks, ROWS, "component_id")
    roots = {
        doc_id
        for doc_id, _, root in brute_force.jaccard_components(ROWS, 5, 0.8)
        if doc_id == root
    }
    assert collect_multiset(drop_near_duplicates(docs_df)) == Counter(
        {(*row, "extra") for row in ROWS if row[0] in roots}
    )


@pytest.mark.parametrize("task_links", [40, 1000])
def test_connected_components_handles_long_chains_and_hubs(spark, task_links):
    ids = random.Random(3).sample(range(1000), 160)
    edges = [
        *zip(ids[:60], ids[1:61]),
        *((ids[70], neighbour) for neighbour in ids[71:]),
        (ids[65], ids[65]),
    ]
    expected = brute_force.smallest_reachable(ids, edges)
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 4)], "one long, other long"), task_links
    )
    assert collect_multiset(actual) == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("width", [13, 2])
def test_remove_repeated_passages_matches_brute_force(small_blocks, width):
    deduped_df = remove_repeated_passages(
        make_documents_df(small_blocks, ROWS, "block", "n_words", "a.b"), width
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "block",
        "a.b",
        "n_words",
        "n_removed",
        "kept_text",
    ]
    expected = brute_force.without_repeated_passages(ROWS, width)
    assert collect_multiset(
        deduped_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == Counter(expected)


def test_compacted_paths_end_at_branches_or_missing_edges(spark):
    edges = [(0, 7), (1, 7), (2, 7), (3, 8), (4, 7), (5, 7), (9, 7)]
    paths_df = compact_nonbranching_paths(
        spark.createDataFrame(edges, "source long, colour int")
    )
    assert collect_multiset(paths_df) == Counter([(0, 3), (3, 1), (4, 2), (9, 1)])


@pytest.mark.parametrize(
    ("length", "limits"),
    [
        (100, ShardLimits()),
        (100, ShardLimits(3, 900)),
        (17, ShardLimits(anchor_copies=8)),
    ],
)
def test_remove_repeated_bytes_matches_brute_force_for_any_shard_limits(
    small_blocks, length, limits
):
    deduped_df = remove_repeated_bytes(
        make_documents_df(small_blocks, ROWS, "block", "n_bytes"), length, limits
    )
    actual = Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in deduped_df.collect()
    )
    assert actual == Counter(brute_force.without_repeated_bytes(ROWS, length))


@pytest.mark.parametrize(
    "operator", [jaccard_components, remove_repeated_passages, remove_repeated_bytes]
)
@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_row_count_is_preserved_for_input_without_text(spark, operator, rows):
    assert len(operator(make_documents_df(spark, rows)).collect()) == len(rows)
