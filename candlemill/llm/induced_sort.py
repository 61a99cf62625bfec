"""Suffix array construction for one shard by external induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is S-type if it is smaller than the next one and L-type otherwise; an LMS (leftmost S-type) suffix is an
S-type suffix that follows an L-type one. Once the LMS suffixes are sorted, an ascending sweep of a priority queue
induces the order of the L-type suffixes, and a descending sweep that of the S-type ones. The LMS suffixes are sorted
by ranking the LMS substrings between them and recursing on the string of ranks, which is at most half as long.

Only the first ``depth`` symbols of a suffix matter here, so the order of suffixes that share them is unspecified.
Arrays and queues are allocated from a ``Workspace`` and processed in chunks.
"""

from __future__ import annotations

import numpy as np

from candlemill.llm.arrays import find_run_offsets
from candlemill.llm.spill import SpillingQueue, Workspace
from candlemill.llm.texts import sliding_uint64_view

# Number of padding elements after a string, so that comparisons can read eight bytes at a time.
PADDING = 8

# A sweep pops 1 / BANDS of the alphabet from its queue at a time.
BANDS = 512


def build_suffix_array(
    padded: np.ndarray, depth: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of a byte string.

    The string must be followed by ``PADDING`` extra bytes. LCP values are capped at ``depth`` bytes.
    """
    return _RecursionLevel(padded, 256, depth, workspace).sort(measure=True)


class _RecursionLevel:
    """Suffix sorter for the string at one level of the recursion."""

    def __init__(
        self, padded: np.ndarray, alphabet_size: int, depth: int, workspace: Workspace
    ) -> None:
        self.symbols = padded[:-PADDING]
        self.eights = sliding_uint64_view(padded)
        self.size = len(self.symbols)
        self.alphabet = alphabet_size
        self.depth = depth
        self.workspace = workspace
        self.rises = workspace.zeros(self.size, bool)
        for chunk in reversed(workspace.stretches(self.size - 1)):
            symbols = self.symbols[chunk]
            next_symbols = self.symbols[1:][chunk]
            run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
            is_s_type = np.append(symbols < next_symbols, self.rises[chunk.stop])[
                run_ends
            ]
            self.rises[chunk] = np.repeat(is_s_type, np.diff(run_ends, prepend=-1))[:-1]

    def sort(self, measure: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array. LCP values are computed only if ``measure`` is true."""
        workspace = self.workspace
        lms_chunks = (
            np.flatnonzero(self.rises[1:][chunk] & ~self.rises[chunk]) + chunk.start + 1
            for chunk in workspace.stretches(self.size - 1)
        )
        lms = self._in_order(workspace.joined(lms_chunks, np.int64))
        lcp = workspace.zeros(len(lms), np.int32)
        if measure:
            for chunk in workspace.stretches(len(lms) - 1):
                lcp[1:][chunk] = self._common(lms[chunk], lms[1:][chunk], self.depth)
        return self._induce(lms, lcp, measure)

    def _in_order(self, lms: np.ndarray) -> np.ndarray:
        """Sort the LMS suffixes by suffix-sorting the reduced string of LMS substring ranks."""
        workspace, n_lms = self.workspace, len(lms)
        if n_lms < 2:
            return lms
        ends = workspace.zeros(n_lms, np.int64)
        lms_ids = workspace.zeros(self.size, np.uint32)
        ends[:-1], ends[-1] = lms[1:], self.size
        for chunk in workspace.stretches(n_lms):
            lms_ids[lms[chunk]] = np.arange(chunk.start, chunk.stop) + 1
        initial_order, _ = self._induce(
            lms, workspace.zeros(n_lms, np.int32), measure=False
        )
        id_chunks = (
            lms_ids[initial_order[chunk]] for chunk in workspace.stretches(self.size)
        )
        substring_order = workspace.joined(
            (ids[ids > 0] - 1 for ids in id_chunks), np.int64
        )

        ranks = workspace.zeros(n_lms + PADDING, np.uint32)
        max_rank = 0
        for chunk in workspace.stretches(n_lms - 1):
            previous = substring_order[chunk]
            current = substring_order[1:][chunk]
            length = (
                np.maximum(ends[previous] - lms[previous], ends[current] - lms[current])
                + 1
            )
            ranks[current] = max_rank + np.cumsum(
                self._common(lms[previous], lms[current], length) < length
            )
            max_rank = int(ranks[current[-1]])

        depth = self.depth // 2 + 1
        if max_rank + 1 == n_lms:
            order = substring_order
        elif n_lms <= workspace.rows:
            order = _sort_suffixes_in_memory(ranks[:n_lms], depth)
        else:
            order, _ = _RecursionLevel(ranks, max_rank + 1, depth, workspace).sort(
                measure=False
            )
        return workspace.joined(
            (lms[order[chunk]] for chunk in workspace.stretches(n_lms)), np.int64
        )

    def _induce(
        self, lms: np.ndarray, lcp: np.ndarray, measure: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run both sweeps. LCP values are relative to the previous suffix, so reversing shifts them by one."""
        l_suffixes, lcp = self._sweep(lms, lcp, measure, upward=True)
        suffixes, lcp = self._sweep(l_suffixes[::-1], lcp[:0:-1], measure, upward=False)
        return suffixes[::-1], lcp[:0:-1]

    def _sweep(
        self, seeds: np.ndarray, seed_lcp: np.ndarray, measure: bool, upward: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pop (priority, suffix, LCP) entries, pushing each suffix's predecessor if it has the type being induced.

        Entries are ordered by bucket, then by insertion time. Each symbol has two buckets, because induced suffixes
        precede seeds. The ascending sweep returns the L-type suffixes; the descending sweep returns all suffixes.
        """
        workspace, stride = self.workspace, self.size + 1
        queue = SpillingQueue(workspace)
        band_size = max(2 * self.alphabet // BANDS, 1)
        for chunk in workspace.stretches(len(seeds)):
            buckets, order = self._bucketed(seeds[chunk], upward)
            priorities = (buckets + 1) * stride + order + chunk.start
            queue.push(
                np.stack([priorities, seeds[chunk][order], seed_lcp[chunk][order]])
            )
        if upward and self.size:
            queue.push(
                np.array([[2 * int(self.symbols[-1]) * stride], [self.size - 1], [0]])
            )

        out_size = self.size - upward * np.count_nonzero(self.rises)
        out_suffixes = workspace.zeros(out_size, np.int64)
        out_lcp = workspace.zeros(out_size + 1, np.int32)
        bucket_min_lcp = np.zeros(2 * self.alphabet if measure else 0, np.int64)
        sequence = 1
        n_written = 0
        last_bucket = -1
        last_suffix = self.size
        while queue:
            entries = queue.pop_below((queue.least() // stride + band_size) * stride)
            inducing = np.flatnonzero(
                (entries[1] > 0) & (self.rises[entries[1] - 1] != upward)
            )
            if band_size > 1:
                entries, inducing = self._hold_back(queue, entries, inducing, upward)
            priorities, suffixes, lcp = entries
            buckets, order = self._bucketed(suffixes[inducing] - 1, upward)
            inducing, induced_lcp = inducing[order], np.zeros(len(inducing), np.int64)
            if measure:
                if priorities[0] // stride != last_bucket:
                    lcp[:1] = self._common(
                        np.array([last_suffix]), suffixes[:1], self.depth
                    )
                last_bucket = priorities[0] // stride
                last_suffix = suffixes[-1]
                induced_lcp = _induce_lcp(
                    lcp, inducing, buckets, bucket_min_lcp, self.depth
                )
            queue.push(
                np.stack(
                    [
                        buckets * stride + sequence + inducing,
                        suffixes[inducing] - 1,
                        induced_lcp,
                    ]
                )
            )
            sequence += len(suffixes)
            emitted = entries[1:, ~self.rises[suffixes]] if upward else entries[1:]
            (
                out_suffixes[n_written : n_written + emitted.shape[1]],
                out_lcp[n_written : n_written + emitted.shape[1]],
            ) = emitted
            n_written += emitted.shape[1]
        return out_suffixes, out_lcp

    def _hold_back(
        self,
        queue: SpillingQueue,
        entries: np.ndarray,
        inducing: np.ndarray,
        upward: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Requeue popped entries, starting at the first that sorts after a suffix induced by an earlier entry."""
        induced_buckets = np.full(entries.shape[1], 2 * self.alphabet)
        induced_buckets[inducing] = 2 * self._ranks(
            entries[1, inducing] - 1, upward
        ).astype(np.int64)
        out_of_order = (
            entries[0, 1:] // (self.size + 1)
            > np.minimum.accumulate(induced_buckets)[:-1]
        )
        n_ready = 1 + np.append(out_of_order, True).argmax()
        queue.push(entries[:, n_ready:])
        return entries[:, :n_ready], inducing[inducing < n_ready]

    def _ranks(self, suffixes: np.ndarray, upward: bool) -> np.ndarray:
        return (
            self.symbols[suffixes]
            if upward
            else self.alphabet - 1 - self.symbols[suffixes]
        )

    def _bucketed(
        self, suffixes: np.ndarray, upward: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted buckets that the suffixes are induced into, and the stable sort permutation."""
        ranks = self._ranks(suffixes, upward)
        order = np.argsort(ranks, kind="stable")
        return 2 * ranks[order].astype(np.int64), order

    def _common(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by direct comparison, capped at ``limit`` symbols."""
        itemsize = self.symbols.itemsize
        lcp_bytes = itemsize * np.minimum(limit, self.size - np.maximum(left, right))
        left = itemsize * left
        right = itemsize * right
        active = np.flatnonzero(lcp_bytes)
        offset = 0
        while len(active):
            diff_bits = (
                self.eights[left[active] + offset] ^ self.eights[right[active] + offset]
            )
            differs = diff_bits != 0
            mismatched = active[differs]
            diff_bits = diff_bits[differs]
            equal_bits = np.bitwise_count(
                ~diff_bits & (diff_bits - np.uint64(1))
            ).astype(np.int64)
            lcp_bytes[mismatched] = np.minimum(
                lcp_bytes[mismatched], offset + equal_bits // 8
            )
            offset += 8
            active = active[lcp_bytes[active] > offset]
        return lcp_bytes // itemsize


def _induce_lcp(
    lcp: np.ndarray,
    inducing: np.ndarray,
    buckets: np.ndarray,
    bucket_min_lcp: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Compute the LCP of each newly induced suffix with the previous suffix pushed into its bucket.

    This is one more than the minimum LCP popped between the two pushes. ``bucket_min_lcp`` tracks that minimum for
    each bucket across calls and is updated in place.
    """
    lcp = np.append(lcp, depth).astype(np.min_scalar_type(depth))
    offsets = find_run_offsets(buckets)
    first_indices = offsets[:-1]
    last_indices = offsets[1:] - 1
    min_lcp = np.roll(np.minimum.reduceat(lcp, inducing + 1), 1).astype(np.int64)
    min_lcp[first_indices] = np.minimum(
        bucket_min_lcp[buckets[first_indices]],
        np.minimum.accumulate(lcp)[inducing[first_indices]],
    )
    np.minimum(bucket_min_lcp, lcp.min(), out=bucket_min_lcp)
    bucket_min_lcp[buckets[last_indices]] = np.minimum.accumulate(lcp[::-1])[::-1][
        inducing[last_indices] + 1
    ]
    return np.minimum(min_lcp + 1, depth)


def _sort_suffixes_in_memory(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes of a string that fits in memory, the base case of the recursion.

    Uses generalised prefix doubling, packing as many ranks as fit into a 64-bit sort key in each round.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(ranks), np.int64)
        for step in range(63 // bits):
            shifted_ranks = ranks[step * prefix_length :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        prefix_length *= 63 // bits
        if prefix_length >= depth:
            return np.argsort(keys)
        ranks = np.unique(keys, return_inverse=True)[1] + 1
