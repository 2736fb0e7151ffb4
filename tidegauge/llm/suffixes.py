"""In-memory suffix arrays for the sequences within a single task."""

import numpy as np

from tidegauge.llm.tasks import run_start_mask


class SuffixArray:
    """A generalized suffix array over integer sequences, built by prefix doubling.

    ``symbols`` holds the concatenated sequences and ``sizes`` their lengths. A suffix stops at the
    end of its sequence. ``order`` lists the positions in suffix order, and ``rank`` maps each
    position to the first index of its suffix in ``order``, so equal suffixes have equal ranks.
    """

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        n_symbols = len(symbols)
        self.order = np.arange(n_symbols)
        self.rank = np.zeros(n_symbols, np.int32)
        self._room = np.repeat(np.cumsum(sizes), sizes) - self.order
        self._levels = []

        active_idx = np.arange(n_symbols)
        keys = symbols
        width = 1
        while len(active_idx):
            key_order = np.argsort(keys)
            tied = self.order[active_idx] = self.order[active_idx[key_order]]
            is_run_start = run_start_mask(keys[key_order])
            self.rank = self.rank.copy()
            self.rank[tied] = np.maximum.accumulate(active_idx * is_run_start)
            self._levels.append(self.rank)

            # Stop sorting a suffix once its rank is unique or it has been compared in full.
            is_unique = is_run_start & np.append(is_run_start[1:], True)
            unresolved = np.flatnonzero(~is_unique & (self._room[tied] >= width))
            active_idx = active_idx[unresolved]
            tied = tied[unresolved]
            next_rank = (self.rank.take(tied + width, mode="clip") + 1) * (
                self._room[tied] > width
            )
            keys = self.rank[tied].astype(np.int64) << 32 | next_rank
            width *= 2

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: the prefix length each suffix in ``order`` shares with the next."""
        left, right = self.order[:-1], self.order[1:]
        max_lcp = np.minimum(self._room[left], self._room[right])
        pairs, matches_by_level = np.arange(len(left)), []
        for rank in self._levels:
            pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
            matches_by_level.append(pairs)

        lcp = np.zeros(len(left), np.int64)
        for level, pairs in reversed(list(enumerate(matches_by_level))):
            pairs = pairs[lcp[pairs] < max_lcp[pairs]]
            rank, offset = self._levels[level], lcp[pairs]
            lcp[pairs[rank[left[pairs] + offset] == rank[right[pairs] + offset]]] += (
                1 << level
            )
        return np.minimum(lcp, max_lcp)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ``[start, stop)`` spans, which must be sorted by start."""
    max_stops = np.maximum.accumulate(stops)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_run_start], max_stops[np.roll(is_run_start, -1)]


def range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty ``values[start:stop]``, by sparse-table doubling."""
    minima = np.zeros(len(starts), values.dtype)
    pending = np.arange(len(starts))
    width = 1
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[stops[pending] - width]
        )
        pending = pending[stops[pending] - starts[pending] > 2 * width]
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
