"""Prefix-free parsing (Boucher et al., 2019) of the texts within a single task.

A trigger is a fixed-width string whose minimum rolling hash is that of its first or last eight
bytes. A phrase runs from the start of one trigger to the end of the next. Whether a string is a
trigger depends only on its content, so no phrase suffix is a proper prefix of another. Corpus
suffixes therefore sort by phrase suffix, with ties broken by the parse suffixes that follow.
Unlike a hash-modulo test, this rule finds a trigger in every sufficiently long string, including
periodic ones: each window of ``min_bytes`` contains the trigger that closes its phrase.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidegauge.llm.suffixes import SuffixArray, range_minima
from tidegauge.llm.tasks import offsets, concat_ranges, slice_by_size

NGRAM_BYTES = 8
MIN_WINDOW_BYTES = NGRAM_BYTES + 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Phrases with window starts in ``[start, stop)``, and the index of each closing trigger."""

    owner: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    closer: np.ndarray


class PrefixFreeParse:
    """A batch of texts split at triggers. Positions index ``data``, the concatenated texts."""

    def __init__(self, texts: list[bytes], min_bytes: int):
        ngram_count = (min_bytes - NGRAM_BYTES) // 2 + 1
        self.min_bytes = min_bytes
        self.width = ngram_count + NGRAM_BYTES - 1
        self.data = b"".join(texts)
        self.bounds = offsets(np.array([len(text) for text in texts]))

        candidates = _find_triggers(self.data, ngram_count)
        candidates = candidates[candidates > 0]
        text_idx = np.searchsorted(self.bounds, candidates) - 1
        in_bounds = candidates + self.width <= self.bounds[text_idx + 1]
        self.triggers = candidates[in_bounds]
        self._owner = text_idx[in_bounds]
        self._text_end = self.bounds[self._owner + 1]

        start = np.maximum(np.append(0, self.triggers)[:-1], self.bounds[self._owner])
        stop = np.minimum(self.triggers, self._text_end - min_bytes + 1)
        nonempty = np.flatnonzero(start < stop)
        self.phrases = Phrases(
            self._owner[nonempty], start[nonempty], stop[nonempty], nonempty
        )

    def repeated_windows(self) -> np.ndarray:
        """Return the start offsets of windows that occur more than once, in ascending order."""
        _, start, stop, trigger_idx = self.phrases
        positions = concat_ranges(start, stop - start)
        trigger_idx = np.repeat(trigger_idx, stop - start)
        parse, parse_lcp = self._parse_suffixes()
        phrase_rank = self._phrase_suffix_ranks()
        parse_rank = np.argsort(parse.order)[trigger_idx]

        corpus_order = np.argsort(phrase_rank.astype(np.int64) << 32 | parse_rank)
        left, right = corpus_order[:-1], corpus_order[1:]
        same_suffix = phrase_rank[left] == phrase_rank[right]
        left = left[same_suffix]
        right = right[same_suffix]
        lcp = self.triggers[trigger_idx[left]] - positions[left]
        lcp += range_minima(parse_lcp, parse_rank[left], parse_rank[right])

        is_repeated = np.zeros(len(positions), bool)
        is_repeated[left[lcp >= self.min_bytes]] = True
        is_repeated[right[lcp >= self.min_bytes]] = True
        return positions[is_repeated]

    def _phrase_suffix_ranks(self) -> np.ndarray:
        """Return the rank of each window's phrase suffix in the dictionary's suffix array.

        The closing trigger's bytes are omitted; its rank is packed into every symbol of the phrase.
        """
        _, start, stop, trigger_idx = self.phrases
        trigger_pos = self.triggers[trigger_idx]
        phrase_ids = self._ranks(start, trigger_pos + self.width)
        unique_idx = np.unique(phrase_ids, return_index=True)[1]
        sizes = (trigger_pos - start)[unique_idx]
        trigger_rank = self._ranks(
            trigger_pos[unique_idx], trigger_pos[unique_idx] + self.width
        )
        phrase_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(start[unique_idx], sizes)
        ]
        dictionary = SuffixArray(
            np.repeat(trigger_rank, sizes) << 8 | phrase_bytes, sizes
        )
        return dictionary.rank[concat_ranges(offsets(sizes)[phrase_ids], stop - start)]

    def _parse_suffixes(self) -> tuple[SuffixArray, np.ndarray]:
        """Return the parse's suffix array and its LCP array in bytes, capped at ``min_bytes``."""
        ends = np.minimum(
            np.append(self.triggers, len(self.data))[1:] + self.width, self._text_end
        )
        parse = SuffixArray(self._ranks(self.triggers, ends), np.bincount(self._owner))
        starts = self.triggers[parse.order]
        max_lengths = np.minimum(self._text_end - self.triggers, self.min_bytes)[
            parse.order
        ]
        lcp = np.minimum(max_lengths[:-1], max_lengths[1:])
        padded = np.frombuffer(self.data + bytes(self.min_bytes), np.uint8)
        windows = sliding_window_view(padded, self.min_bytes)
        for batch in slice_by_size(lcp):
            mismatch = windows[starts[:-1][batch]] != windows[starts[1:][batch]]
            match_lengths = np.where(
                mismatch.any(axis=1), mismatch.argmax(axis=1), self.min_bytes
            )
            lcp[batch] = np.minimum(lcp[batch], match_lengths)
        return parse, lcp

    def _ranks(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the dense rank of each substring in lexicographic byte order."""
        seen: dict[bytes, int] = {}
        spans = zip(starts.tolist(), stops.tolist())
        codes = np.array(
            [seen.setdefault(self.data[a:b], len(seen)) for a, b in spans], np.int64
        )
        return np.argsort([seen[substring] for substring in sorted(seen)])[codes]


def _find_triggers(data: bytes, ngram_count: int) -> np.ndarray:
    """Return the starts of ``ngram_count``-hash windows whose leftmost minimum is at either end."""
    n_hashes = len(data) - NGRAM_BYTES + 1
    if n_hashes < ngram_count:
        return np.zeros(0, np.int64)
    # Reading eight bytes as an integer at every offset gives a base-256 polynomial rolling hash.
    rolling = np.ndarray(n_hashes, "<u8", data, strides=1)
    hashes = (rolling * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
    minima, span = hashes, 1
    while span < ngram_count - 1:
        step = min(span, ngram_count - 1 - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return np.flatnonzero(
        (hashes[:-span] <= minima[1:]) | (hashes[span:] < minima[:-1])
    )
