"""Per-shard FM-index over word IDs (Ferragina and Manzini, 2000), with matching statistics by backward search.

The index stores neither the text nor its suffix array, only the Burrows-Wheeler transform in a wavelet tree and the
longest common prefix (LCP) array, used to shorten matches that can't be extended (Ohlebusch, Gog and Kügel,
2010). The search is vectorized across query passages, advancing one word at a time.
"""

from __future__ import annotations

import numpy as np

from tripgauge.llm.batches import sizes_to_offsets


class RankedBits:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self.counts = sizes_to_offsets(np.bitwise_count(self.words)).astype(np.uint32)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = ~(-1 << (positions & 63))
        return (
            self.counts.take(word_idx)
            + np.bitwise_count(self.words.take(word_idx) & mask.view(np.uint64))
        ).astype(int)


class WaveletTree:
    """A wavelet tree over a sequence with at least two distinct symbols, numbered contiguously from 0.

    Nodes are balanced by frequency rather than alphabet size, so frequent symbols are near the root and the size in
    bits is close to the sequence's entropy. The bits of all nodes are stored in one vector in level order.
    Branch ``2 * node`` leads to a node's lower symbols, and ``2 * node + 1`` to its upper symbols.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.frequencies = np.bincount(sequence)
        cum_counts = sizes_to_offsets(self.frequencies)
        midpoints = (cum_counts[:-1] + cum_counts[1:]) / 2
        low = np.array([0])
        high = np.array([len(midpoints)])
        levels = []
        n_nodes = 0
        while len(low):
            sizes = cum_counts[high] - cum_counts[low]
            n_nodes = n_nodes + len(low)
            middle = np.clip(
                np.searchsorted(midpoints, cum_counts[low] + sizes / 2),
                low + 1,
                high - 1,
            )
            bits = sequence >= np.repeat(middle.astype(sequence.dtype), sizes)
            low = np.concatenate([low, middle])
            high = np.concatenate([middle, high])
            is_internal = high - low > 1
            children = np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, ~low)
            levels.append((bits, sizes, middle, children.reshape(2, -1).T.ravel()))
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

        bits, sizes, self._middles, self._children = (
            np.concatenate(part) for part in zip(*levels)
        )
        self.bits = RankedBits(bits)
        starts = sizes_to_offsets(sizes)[:-1]
        ones = self.bits.ones_before(starts)
        is_leaf = self._children < 0
        child_starts = np.where(
            is_leaf,
            cum_counts[~self._children * is_leaf],
            starts[self._children * ~is_leaf],
        )
        # Adding a branch's shift to the rank of its bit at a position gives the corresponding position in the child.
        self._shifts = child_starts - np.column_stack([starts - ones, ones]).ravel()

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the LF mapping for each symbol's column of positions: the count of smaller symbols plus its rank."""
        result, active, nodes = (
            np.empty_like(positions),
            np.arange(len(symbols)),
            np.zeros(len(symbols), int),
        )
        while len(active):
            is_upper = symbols >= self._middles.take(nodes)
            ones = self.bits.ones_before(positions)
            branches = 2 * nodes + is_upper
            positions = (
                self._shifts.take(branches) + ones + ~is_upper * (positions - 2 * ones)
            )
            nodes = self._children.take(branches)
            if len(finished := np.flatnonzero(nodes < 0)):
                result[:, active[finished]] = positions[:, finished]
                pending = np.flatnonzero(nodes >= 0)
                active, nodes, symbols, positions = (
                    part.take(pending, -1)
                    for part in (active, nodes, symbols, positions)
                )
        return result


class MinSegmentTree:
    """An array-backed range-minimum tree for finding the nearest value below a bound."""

    def __init__(self, values: np.ndarray) -> None:
        self._n_leaves = 1 << len(values).bit_length()
        levels = [
            np.pad(
                values.astype(np.min_scalar_type(values.max())),
                (0, self._n_leaves - len(values)),
            )
        ]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._minima = np.concatenate([levels[-1], *reversed(levels)])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._minima[self._n_leaves + positions]

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the first index with a value below the bound, searching from each position (inclusive).

        ``step`` is the search direction, 1 or -1. Such a value must exist.
        """
        nodes = self._n_leaves + positions
        near_side = int(step < 0)
        active = np.arange(len(nodes))
        while len(active := active[self._minima[nodes[active]] >= bounds[active]]):
            adjacent = nodes[active] + step
            nodes[active] = np.where(adjacent % 2 == near_side, adjacent // 2, adjacent)
        active = np.arange(len(nodes))
        while len(active := active[nodes[active] < self._n_leaves]):
            near_child = 2 * nodes[active] + near_side
            nodes[active] = np.where(
                self._minima[near_child] < bounds[active], near_child, near_child + step
            )
        return nodes - self._n_leaves


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. Each 0 separator is treated as a distinct symbol."""
    is_separator = text == 0
    ranks = [
        np.where(
            is_separator, np.cumsum(is_separator), text + is_separator.sum()
        ).astype(np.int32)
        - 1
    ]
    suffix_array = np.argsort(ranks[0])
    while ranks[-1][suffix_array[-1]] < len(text) - 1:
        prev_ranks = ranks[-1]
        length = 1 << (len(ranks) - 1)
        keys = prev_ranks.take(suffix_array).astype(np.int64) << 32 | prev_ranks.take(
            suffix_array + length, mode="clip"
        )
        sort_order = np.argsort(keys, kind="stable")
        suffix_array = suffix_array.take(sort_order)
        keys = keys.take(sort_order)
        ranks.append(np.empty_like(prev_ranks))
        ranks[-1][suffix_array] = sizes_to_offsets(keys[1:] != keys[:-1])

    lcp = np.zeros(len(text) - 1, int)
    for level in reversed(range(len(ranks) - 1)):
        lcp += (
            ranks[level].take(suffix_array[:-1] + lcp)
            == ranks[level].take(suffix_array[1:] + lcp)
        ) * (1 << level)
    return suffix_array, lcp


class FMIndex:
    """An FM-index of passages, built from their word IDs (contiguous, starting at 1) and boundary offsets."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        text = np.insert(symbols, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self.n_rows = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._common = MinSegmentTree(np.pad(lcp, 1))

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in the index starting at each word of the query passages.

        ``min_occurrences`` sets how often a match must occur, per passage. Use 2 for a passage that is itself
        indexed, to exclude self-matches. All words must be in the index.
        """
        statistics = np.zeros(len(symbols), int)
        n_passages = len(offsets) - 1
        full_interval = np.array([[0], [self.n_rows]])
        intervals = np.tile(full_interval, n_passages)
        lengths = np.zeros(n_passages, int)
        positions = offsets[1:] - 1
        active = np.arange(n_passages)
        while len(active := active[positions[active] >= offsets[active]]):
            word_ids = symbols[positions[active]]
            next_intervals = self.transform.sorted_positions(
                word_ids, intervals.take(active, 1)
            )
            can_extend = (
                next_intervals[1] - next_intervals[0] >= min_occurrences[active]
            )
            is_rare = self.transform.frequencies[word_ids] < min_occurrences[active]

            intervals[:, active[can_extend]] = next_intervals[:, can_extend]
            lengths[active[can_extend]] += 1
            intervals[:, active[is_rare]], lengths[active[is_rare]] = full_interval, 0
            advanced = active[can_extend | is_rare]
            statistics[positions[advanced]] = lengths[advanced]
            positions[advanced] -= 1

            # Shorten the remaining matches to their parent LCP interval, which covers more suffixes, and retry.
            to_retry = active[~(can_extend | is_rare)]
            lengths[to_retry] = self._common.at(intervals[:, to_retry]).max(axis=0)
            intervals[:, to_retry[lengths[to_retry] == 0]] = full_interval
            to_retry = to_retry[lengths[to_retry] > 0]
            for side, step in enumerate([-1, 1]):
                intervals[side, to_retry] = self._common.nearest_below(
                    intervals[side, to_retry], lengths[to_retry], step
                )
        return statistics
