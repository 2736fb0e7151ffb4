"""Language identification using unigram models marginalised over all segmentations.

Each language assigns a probability to every piece of a shared, fixed vocabulary. The likelihood of
a word is the sum, over all its segmentations, of the product of the piece probabilities, computed
with the forward algorithm on the word's lattice. Training runs expectation maximisation (EM) on the
word counts of all labelled documents. Pieces never cross word boundaries, so a text's likelihood is
the product over its words, and a task scores each distinct word once. Words are lowercased and
stripped of non-letters.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tidegauge.errors import InputError
from tidegauge.folders import materialize
from tidegauge.llm.documents import sanitize_text
from tidegauge.llm.tasks import (
    Words,
    join_strings,
    lengths,
    offsets,
    run_start_mask,
    sliced_udf,
    slice_by_size,
    split_words,
    struct_array,
    ship_library,
)
from tidegauge.llm.vocabulary import SPACE, load_vocabulary, read_model

UNDETERMINED = "und"
# Limit on pieces x languages, which bounds the size of the model that is collected and broadcast.
MAX_MODEL_CELLS = 16_000_000
# Longer runs of non-whitespace are split into words of this length rather than truncated.
MAX_WORD_CHARS = 256

_TEXT_BATCH_BYTES = 12 << 20
_MAX_LATTICE_CHARS = 200_000
_MAX_LATTICE_CELLS = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model whose ``log_probs`` has one row per piece and one column per language."""

    vocabulary: bytes
    languages: tuple[str, ...]
    log_probs: np.ndarray


def train_language_model(
    labelled_docs: DataFrame,
    vocabulary_path: str | None = None,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, without deduplicating rows.

    Rows with a null language or no letters are ignored. A ``smoothing`` fraction of each language's
    probability mass is distributed uniformly, so that no text has zero probability.
    """
    spark = labelled_docs.sparkSession
    ship_library(spark)
    vocabulary_bytes = read_model(vocabulary_path)
    vocabulary = load_vocabulary(vocabulary_bytes)
    if vocabulary.joins_words:
        raise InputError(
            "No piece of the vocabulary may reach from one word into the next."
        )
    n_pieces = len(vocabulary.sizes)
    word_counts = (
        labelled_docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(col("lang").isNotNull())
        .mapInArrow(_count_words, "lang string, word string, n bigint")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts = materialize(word_counts, "language-words")
    labels = word_counts.select("lang").distinct()
    if labels.count() * n_pieces > MAX_MODEL_CELLS:
        raise InputError(
            f"At most {MAX_MODEL_CELLS // n_pieces} languages fit this vocabulary."
        )
    languages = tuple(sorted(row.lang for row in labels.collect()))

    shape = (n_pieces, len(languages))
    model = LanguageModel(
        vocabulary_bytes, languages, np.full(shape, -np.log(n_pieces), np.float32)
    )
    for _ in range(iterations):
        broadcast_model = spark.sparkContext.broadcast(model)
        expected_counts = (
            word_counts.mapInArrow(
                partial(_expected_piece_counts, shared=broadcast_model),
                "cell bigint, uses double",
            )
            .groupBy("cell")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        broadcast_model.unpersist()
        piece_counts = np.zeros(shape)
        piece_counts.flat[expected_counts["cell"].to_numpy()] = expected_counts[
            "uses"
        ].to_numpy()
        probs = (1 - smoothing) * piece_counts / piece_counts.sum(
            axis=0
        ) + smoothing / n_pieces
        model = LanguageModel(
            vocabulary_bytes, languages, np.log(probs).astype(np.float32)
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names.

    The prediction uses the full ``text`` and no other column. The score is the language's posterior
    under a uniform prior, and ties resolve to the first language by name. Null texts and texts with
    no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    spark = docs.sparkSession
    predict = partial(_predict, shared=spark.sparkContext.broadcast(model))
    predict_udf = sliced_udf(
        spark, predict, "lang_pred string, score double", _TEXT_BATCH_BYTES
    )
    predictions = docs.drop("lang_pred", "score").select(
        struct("*").alias("row"), predict_udf(sanitize_text()).alias("verdict")
    )
    return predictions.select("row.*", "verdict.*")


class Lattice:
    """Segmentation lattice for a batch of words: nodes are character boundaries, edges pieces."""

    def __init__(self, words: pa.Array, vocabulary_bytes: bytes):
        vocabulary = load_vocabulary(vocabulary_bytes)
        word_lengths = pc.utf8_length(words).to_numpy() + 1
        starts, self.piece = vocabulary.matches(SPACE + join_strings(words, SPACE))
        self.word = np.repeat(np.arange(len(words)), word_lengths)[starts]
        self._source = starts + self.word
        self._target = self._source + vocabulary.sizes[self.piece]
        node_offsets = offsets(word_lengths + 1)
        self._first = node_offsets[:-1]
        self._last = node_offsets[1:] - 1

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and language, marginalised over all segmentations."""
        forward = self._sweep(
            self._source, self._target, self._first, log_probs, self.piece
        )
        return forward[self._last]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior from the edge log-probabilities, using forward-backward."""
        edges = np.arange(len(weights))
        forward = self._sweep(self._source, self._target, self._first, weights, edges)
        backward = self._sweep(self._target, self._source, self._last, weights, edges)
        log_joint = forward[self._source] + weights + backward[self._target]
        return np.exp(log_joint - forward[self._last][self.word])

    def _sweep(self, tails, heads, origins, weights, labels) -> np.ndarray:
        """Compute each node's log-sum-exp over paths from its origin, vectorised across words."""
        depth = np.abs(heads - origins[self.word])
        order = np.argsort(depth << 32 | heads)
        tails = tails[order]
        heads = heads[order]
        labels = labels[order]
        is_new_node = run_start_mask(heads)
        depth_offsets = np.append(
            np.flatnonzero(run_start_mask(depth[order])), len(order)
        )
        sums = np.zeros((self._last[-1] + 1, *weights.shape[1:]))
        for start, stop in itertools.pairwise(depth_offsets.tolist()):
            group_starts = np.flatnonzero(is_new_node[start:stop])
            paths = sums.take(tails[start:stop], axis=0) + weights.take(
                labels[start:stop], axis=0
            )
            sums[heads[start + group_starts]] = np.logaddexp.reduceat(
                paths, group_starts
            )
        return sums


def _extract_normalized_words(texts: pa.Array) -> Words:
    """Return the words that contain a letter, keeping only lowercased letters and Unicode marks."""
    text_ids, word_ids, unique_words = split_words(texts)
    if lengths(unique_words).max(initial=0) > MAX_WORD_CHARS:
        chunked = pc.replace_substring_regex(
            texts, rf"[^ \t-\r]{{{MAX_WORD_CHARS}}}", r"\0 "
        )
        text_ids, word_ids, unique_words = split_words(chunked)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(unique_words), r"[^\pL\pM]+", ""
    )
    encoded = pc.if_else(pc.match_substring_regex(normalized, r"\pL"), normalized, None)
    encoded = encoded.dictionary_encode()
    word_ids = encoded.indices.fill_null(-1).to_numpy()[word_ids]
    return Words(text_ids[word_ids >= 0], word_ids[word_ids >= 0], encoded.dictionary)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(lengths(batch["text"]), _TEXT_BATCH_BYTES):
            text_ids, word_ids, unique_words = _extract_normalized_words(
                batch["text"][chunk]
            )
            labels = batch["lang"][chunk].dictionary_encode()
            label_ids = labels.indices.to_numpy().astype(np.int64)[text_ids]
            pairs, counts = np.unique(label_ids << 32 | word_ids, return_counts=True)
            lang = labels.dictionary.take(pairs >> 32)
            word = unique_words.take(pairs & 0xFFFFFFFF)
            yield pa.record_batch({"lang": lang, "word": word, "n": counts})


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Run the E-step on a partition, yielding the expected count per (piece, language) cell."""
    model = shared.value
    piece_counts = np.zeros(model.log_probs.size)
    for batch in batches:
        lang_ids = pc.index_in(
            batch["lang"], pa.array(model.languages, pa.string())
        ).to_numpy()
        word_counts = batch["n"].to_numpy()
        for chunk in slice_by_size(lengths(batch["word"]), _MAX_LATTICE_CHARS):
            lattice = Lattice(batch["word"][chunk], model.vocabulary)
            cells = lattice.piece * len(model.languages) + lang_ids[chunk][lattice.word]
            posteriors = lattice.edge_posteriors(model.log_probs.ravel()[cells])
            np.add.at(
                piece_counts, cells, posteriors * word_counts[chunk][lattice.word]
            )
    cells = np.flatnonzero(piece_counts)
    yield pa.record_batch({"cell": cells, "uses": piece_counts[cells]})


def _predict(texts: pa.Array, shared: Broadcast) -> pa.Array:
    model = shared.value
    if not model.languages:
        return struct_array(
            lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
        )
    text_ids, word_ids, unique_words = _extract_normalized_words(texts)
    word_scores = np.zeros((len(model.languages), len(unique_words)), np.float32)
    max_chunk_size = min(_MAX_LATTICE_CHARS, _MAX_LATTICE_CELLS // len(model.languages))
    for chunk in slice_by_size(lengths(unique_words), max_chunk_size):
        lattice = Lattice(unique_words[chunk], model.vocabulary)
        word_scores[:, chunk] = lattice.log_likelihoods(model.log_probs).T
    text_scores = np.array(
        [np.bincount(text_ids, scores[word_ids], len(texts)) for scores in word_scores]
    )
    has_letters = np.bincount(text_ids, minlength=len(texts)) > 0
    labels = pa.array([UNDETERMINED, *model.languages])
    return struct_array(
        lang_pred=labels.take((text_scores.argmax(axis=0) + 1) * has_letters),
        score=has_letters / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0),
    )
