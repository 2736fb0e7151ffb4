"""SentencePiece tokenization with a backtracking BPE encoder, and detokenization.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible: running BPE on the pair's characters yields the same two pieces. The encoder takes the
longest Aho-Corasick match at the current position and accepts it if it is compatible with the
previous piece; otherwise it tries shorter matches or backtracks. Only one valid sequence reaches
any position, so failed positions are recorded in a bitfield and never revisited, which keeps the
runtime linear in the text length. Encoding is a single pass with no shuffle, vectorized over the
distinct words in each batch.
"""

import itertools
import math
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidegauge.errors import InputError
from tidegauge.llm.documents import sanitize_text
from tidegauge.llm.tasks import (
    join_strings,
    lengths,
    list_array,
    offsets,
    sliced_udf,
    slice_by_size,
    struct_array,
)
from tidegauge.llm.vocabulary import NO_PIECE, SPACE, load_vocabulary, read_model

# Number of slots (a prime) in each worker's cache of piece-pair compatibility results.
REMEMBERED_PAIRS = 2_999_999

_TEXT_BATCH_BYTES = 12 << 20
_WORD_BATCH_BYTES = 200_000


def encode(
    docs: DataFrame, model_path: str | None = None, add_end: bool = True
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, replacing any existing one.

    A null text is treated as empty and yields only the EOS id. Rows are encoded independently.
    """
    encode_batch = partial(
        _encode_texts, model=_load_validated_model(model_path), add_end=add_end
    )
    encode_udf = sliced_udf(
        docs.sparkSession, encode_batch, "array<int>", _TEXT_BATCH_BYTES
    )
    return docs.withColumn("ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. A null list decodes to an empty string."""
    decode_batch = partial(_decode_ids, model=read_model(model_path))
    decode_udf = sliced_udf(df.sparkSession, decode_batch, "string")
    return df.withColumn("decoded", decode_udf(col("ids").cast("array<int>")))


def round_trip(
    docs: DataFrame, model_path: str | None = None, add_end: bool = True
) -> DataFrame:
    """Encode and decode each row in one UDF, returning ``doc_id``, ``ids`` and ``decoded``."""
    round_trip_batch = partial(
        _round_trip, model=_load_validated_model(model_path), add_end=add_end
    )
    round_trip_udf = sliced_udf(
        docs.sparkSession,
        round_trip_batch,
        "ids array<int>, decoded string",
        _TEXT_BATCH_BYTES,
    )
    return docs.select("doc_id", round_trip_udf(sanitize_text()).alias("both")).select(
        "doc_id", "both.*"
    )


class BacktrackingEncoder:
    """Encoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        self.vocabulary = load_vocabulary(model)
        self.processor, ids = self.vocabulary.processor, self.vocabulary.ids
        self._texts = {NO_PIECE: ""} | {
            piece_id: piece for piece, piece_id in ids.items()
        }
        self._scores = {
            piece: self.processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        self._byte_ids = np.array(
            [self.processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        self._pairs = np.zeros(REMEMBERED_PAIRS, np.int64)
        self._verdicts = np.zeros(REMEMBERED_PAIRS, bool)

    def encode(self, texts: list[str], add_end: bool = False) -> pa.Array:
        """Return the token ids of each text, encoding each distinct word only once."""
        normalized = [self.processor.normalize(text).encode() for text in texts]
        words, word_offsets = self._cut(normalized)
        words = words.dictionary_encode()
        batches = slice_by_size(lengths(words.dictionary), _WORD_BATCH_BYTES)
        encoded_batches = (
            self._encode_words(words.dictionary[batch]) for batch in batches
        )
        encoded = pa.chunked_array(
            encoded_batches, pa.list_(pa.int32())
        ).combine_chunks()
        encoded = encoded.take(words.indices)
        bounds = encoded.offsets.to_numpy()[word_offsets]
        ids = encoded.flatten().to_numpy()
        if add_end:
            ids = np.insert(ids, bounds[1:], self.processor.eos_id())
        return list_array(np.diff(bounds) + add_end, ids)

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words with leading spaces; also return each text's first word index."""
        data = b"".join(texts)
        bounds = offsets(np.array([len(text) for text in texts]))
        splits = np.zeros(len(data) + 1, bool)
        if not self.vocabulary.joins_words:
            padded, (a, b, c) = np.frombuffer(data + bytes(3), np.uint8), SPACE.encode()
            splits = (padded[:-2] == a) & (padded[1:-1] == b) & (padded[2:] == c)
            splits[3:] &= ~splits[:-3]
        splits[bounds] = True
        splits = np.flatnonzero(splits)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        return words, np.searchsorted(splits, bounds)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        text = join_strings(words)
        bounds = offsets(pc.utf8_length(words).to_numpy())
        longest = self.vocabulary.longest_matches(text)
        # Split at positions that no piece spans, since the two sides encode independently.
        ends = np.arange(1, len(text) + 1)
        max_ends = np.maximum.accumulate(ends + self.vocabulary.sizes[longest] - 1)
        splits = np.append(True, max_ends == ends)
        splits[bounds] = True
        selected = self._backtrack(longest, np.flatnonzero(splits))

        last_char_idx = np.flatnonzero(selected != NO_PIECE)
        is_unknown = selected[last_char_idx] == self.vocabulary.unknown
        fallback_bytes = [text[i].encode() for i in last_char_idx[is_unknown].tolist()]
        counts = np.ones(len(last_char_idx), np.int64)
        counts[is_unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(selected[last_char_idx], counts).astype(np.int32)
        ids[np.repeat(is_unknown, counts)] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return list_array(
            np.diff(offsets(counts)[np.searchsorted(last_char_idx, bounds)]), ids
        )

    def _backtrack(self, longest: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return the piece ending at each character, or ``NO_PIECE``. Vectorized over segments."""
        sizes = self.vocabulary.sizes
        shorter = self.vocabulary.shorter
        selected = np.where(longest == self.vocabulary.unknown, longest, NO_PIECE)
        failed = np.zeros((len(longest) + sizes.max()) // 8 + 1, np.uint8)
        is_known = selected[splits[:-1]] == NO_PIECE
        start = splits[:-1][is_known]
        stop = splits[1:][is_known]
        position, piece = start.copy(), longest[start]
        while len(position):
            end = position + sizes[piece]
            prev_piece = np.where(position > start, selected[position - 1], NO_PIECE)
            candidates = np.flatnonzero(
                (end <= stop) & (failed[end >> 3] >> (end & 7) & 1 == 0)
            )
            accepted = candidates[
                self._compatible(prev_piece[candidates], piece[candidates])
            ]
            selected[end[accepted] - 1], position[accepted] = (
                piece[accepted],
                end[accepted],
            )
            piece = shorter[piece]
            piece[accepted] = longest.take(end[accepted], mode="clip")

            exhausted = np.flatnonzero(piece == NO_PIECE)
            while len(exhausted):
                failed_pos = position[exhausted]
                popped = selected[failed_pos - 1]
                selected[failed_pos - 1] = NO_PIECE
                np.bitwise_or.at(
                    failed, failed_pos >> 3, (1 << (failed_pos & 7)).astype(np.uint8)
                )
                position[exhausted], piece[exhausted] = (
                    failed_pos - sizes[popped],
                    shorter[popped],
                )
                exhausted = exhausted[piece[exhausted] == NO_PIECE]
            active = np.flatnonzero(position < stop)
            start = start[active]
            stop = stop[active]
            position = position[active]
            piece = piece[active]
        return selected

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent, using a fixed-size cache."""
        pair_keys = left + 1 << 32 | right + 1
        slots = pair_keys % len(self._pairs)
        results = self._verdicts[slots]
        misses = np.flatnonzero(self._pairs[slots] != pair_keys)
        if len(misses):
            _, unique_idx, inverse = np.unique(
                pair_keys[misses], return_index=True, return_inverse=True
            )
            for i in misses[unique_idx].tolist():
                results[i] = self._survive_merging(
                    self._texts[left[i]], self._texts[right[i]]
                )
                self._pairs[slots[i]], self._verdicts[slots[i]] = (
                    pair_keys[i],
                    results[i],
                )
            results[misses] = results[misses[unique_idx]][inverse]
        return results

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE (highest score first, leftmost on ties) reproduces both pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -math.inf)
                for a, b in itertools.pairwise(symbols)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])


@lru_cache(maxsize=1)
def _get_encoder(model: bytes) -> BacktrackingEncoder:
    return BacktrackingEncoder(model)


def _load_validated_model(path: str | None) -> bytes:
    """Load the model and check on a vocabulary sample that it uses BPE with byte fallback."""
    model = read_model(path)
    encoder = _get_encoder(model)
    sample_text = (
        "".join(list(encoder.vocabulary.ids)[::50]).replace(SPACE, " ") + "\U0010fffd"
    )
    if encoder.encode([sample_text])[0].as_py() != encoder.processor.encode(
        sample_text
    ):
        raise InputError(
            "The SentencePiece model must be of the BPE type, with byte fallback."
        )
    return model


def _encode_texts(texts: pa.Array, model: bytes, add_end: bool) -> pa.Array:
    return _get_encoder(model).encode(texts.to_pylist(), add_end)


def _decode_ids(lists: pa.Array, model: bytes) -> pa.Array:
    processor = load_vocabulary(model).processor
    ids = lists.flatten().to_numpy()
    bounds = itertools.pairwise(offsets(lengths(lists)))
    return pa.array(
        [processor.decode(ids[a:b]) if b > a else "" for a, b in bounds], pa.string()
    )


def _round_trip(texts: pa.Array, model: bytes, add_end: bool) -> pa.Array:
    ids = _encode_texts(texts, model, add_end)
    return struct_array(ids=ids, decoded=_decode_ids(ids, model))
