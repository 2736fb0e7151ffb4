"""A vectorised NumPy Aho-Corasick automaton that scans many chunks of a text at once."""

from collections.abc import Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_CODE_POINT_BITS = 21


class LongestMatcher:
    """Finds the longest pattern that starts at each position.

    The automaton is built from the reversed patterns and scans the text backwards. Its state
    depends only on the last N characters, where N is the maximum pattern length, so chunks that
    overlap by N can be scanned independently.
    """

    def __init__(self, patterns: Mapping[str, int], no_match: int):
        suffixes = {
            pattern[start:] for pattern in patterns for start in range(len(pattern))
        }
        # This sorts states by (parent, character), so every link points to an earlier state.
        states = ["", *sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1]))]
        state_ids = {state: i for i, state in enumerate(states)}
        transitions = [-1]
        failure_links = [0]
        outputs = [no_match]
        for state in states[1:]:
            prefixes = (state[:size] for size in reversed(range(len(state))))
            transitions.append(state_ids[state[1:]] << _CODE_POINT_BITS | ord(state[0]))
            failure_links.append(
                next(state_ids[prefix] for prefix in prefixes if prefix in state_ids)
            )
            outputs.append(patterns.get(state, outputs[failure_links[-1]]))
        self._moves, self._fallbacks, self._outputs = map(
            np.array, (transitions, failure_links, outputs)
        )
        self._overlap = len(states[-1])

    def scan(self, text: str) -> np.ndarray:
        """Return the value of the longest pattern starting at each position, or ``no_match``."""
        chunk_size = 8 * self._overlap
        reversed_code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)[::-1]
        padded = np.full(
            self._overlap + len(text) + chunk_size, (1 << _CODE_POINT_BITS) - 1
        )
        padded[self._overlap : self._overlap + len(text)] = reversed_code_points
        chunks = sliding_window_view(padded, self._overlap + chunk_size)[
            ::chunk_size
        ].T.copy()
        state = np.zeros(chunks.shape[1], np.int64)
        for step, code_points in enumerate(chunks):
            state = chunks[step] = self._advance(state, code_points)
        return self._outputs[chunks[self._overlap :].T.ravel()[: len(text)][::-1]]

    def _advance(self, state: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        next_state = np.zeros_like(state)
        active_idx = np.arange(len(state))
        while len(active_idx):
            transition = state << _CODE_POINT_BITS | code_points[active_idx]
            child = self._moves.searchsorted(transition, "right") - 1
            found = self._moves[child] == transition
            next_state[active_idx] = child * found
            retry_idx = np.flatnonzero(~found & (state > 0))
            active_idx = active_idx[retry_idx]
            state = self._fallbacks[state[retry_idx]]
        return next_state
