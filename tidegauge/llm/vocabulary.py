"""SentencePiece model loading and vocabulary lookup."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from tidegauge.errors import InputError
from tidegauge.llm.automaton import LongestMatcher

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece represents spaces with this character.
SPACE = "▁"
NO_PIECE = -1
# Limit the model size because it is shipped to every executor.
MAX_MODEL_BYTES = 64 << 20


def read_model(path: str | None = None) -> bytes:
    """Read the model file at ``path``, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name a SentencePiece model file, or set TOKENIZER_DIR.")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    if not file.is_file() or file.stat().st_size > MAX_MODEL_BYTES:
        raise InputError(
            f"{file} is not a model file of at most {MAX_MODEL_BYTES >> 20} MB."
        )
    return file.read_bytes()


class Vocabulary:
    """A model's literal text pieces, excluding control, unknown, byte and unused pieces."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.unknown = processor.unk_id()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(processor.get_piece_size())
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if not self.ids.keys() >= set("".join(self.ids)):
            raise InputError("Every character of a piece must be a piece itself.")
        self.joins_words = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.sizes = np.ones(processor.get_piece_size(), np.int64)
        # For each piece, the id of its longest proper prefix that is also a piece.
        self.shorter = np.full(processor.get_piece_size(), NO_PIECE)
        for piece, piece_id in self.ids.items():
            prefixes = (piece[:size] for size in reversed(range(len(piece))))
            self.shorter[piece_id] = next(
                (self.ids[p] for p in prefixes if p in self.ids), NO_PIECE
            )
            self.sizes[piece_id] = len(piece)
        self._matcher = LongestMatcher(self.ids, self.unknown)

    def longest_matches(self, text: str) -> np.ndarray:
        """Return the id of the longest piece starting at each position, or else the unknown id."""
        return self._matcher.scan(text)

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece occurrence in the text."""
        starts = [np.arange(len(text))]
        piece_ids = [self.longest_matches(text)]
        while len(starts[-1]):
            prefix_ids = self.shorter[piece_ids[-1]]
            valid_idx = np.flatnonzero(prefix_ids != NO_PIECE)
            starts.append(starts[-1][valid_idx])
            piece_ids.append(prefix_ids[valid_idx])
        return np.concatenate(starts), np.concatenate(piece_ids)


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Load the vocabulary of a serialized model, cached per process."""
    return Vocabulary(model)
