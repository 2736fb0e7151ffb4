"""Quality filters that reject short or repetitive documents.

A suffix array is built over each document's words. An LCP interval whose suffixes share ``d`` words
is a repeat of length ``d``, and the innermost interval containing a suffix is the longest repeat
starting there. The spans of the maximal repeats are merged, and the rules limit both the fraction
of text they cover and the longest repeat. Filtering is a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tidegauge.llm.documents import sanitize_text
from tidegauge.llm.suffixes import SuffixArray, merge_spans
from tidegauge.llm.tasks import (
    encode_lists,
    list_array,
    offsets,
    run_start_mask,
    sliced_udf,
    split_words,
    struct_array,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_fraction double, longest_repeat bigint,
    repeat_spans array<struct<start:bigint, stop:bigint>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet to be kept.

    Base rules: at least ``min_words`` words, with at most ``max_window_percent`` of them in
    repeated trigrams. Repeat rules: repeats of ``min_repeat_words`` words or more cover at most
    ``max_covered_fraction`` of the characters in words, and none is longer than
    ``max_repeat_words``. By default a repeat must be longer than a sentence, because legitimate
    short pages often use the same line as header and footer.
    """

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat_words: int = 20
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 250


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return ``doc_id``, repetition metrics, ``base_failed`` and ``kept`` for each input row.

    ``repeat_spans`` holds the covered ``[start, stop)`` word ranges. The first occurrence of a
    repeat is included, and occurrences may overlap. A null or blank text has no words and fails the
    base rules. Each row is evaluated independently on its full text, so null ids and duplicate rows
    do not affect the result.
    """
    metrics_df = docs.select("doc_id", _metrics_column(docs, rules).alias("measures"))
    return _with_quality_flags(metrics_df.select("doc_id", "measures.*"), rules)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that ``repetition_report`` marks as kept, preserving all columns."""
    metrics_df = docs.select(
        struct("*").alias("row"), _metrics_column(docs, rules).alias("measures")
    )
    return (
        _with_quality_flags(metrics_df.select("row", "measures.*"), rules)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_flags(metrics_df: DataFrame, rules: RepetitionRules) -> DataFrame:
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * col("n_words")
    )
    is_repetitive = (col("covered_fraction") > rules.max_covered_fraction) | (
        col("longest_repeat") > rules.max_repeat_words
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | is_repetitive)}
    )


def _metrics_column(docs: DataFrame, rules: RepetitionRules) -> Column:
    compute_metrics = partial(_compute_metrics, min_repeat_words=rules.min_repeat_words)
    return sliced_udf(docs.sparkSession, compute_metrics, _METRICS_SCHEMA)(
        sanitize_text()
    )


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.Array:
    text_idx, codes, vocabulary = split_words(texts)
    n_words = np.bincount(text_idx, minlength=len(texts))
    bounds = offsets(n_words)
    cum_chars = offsets(pc.utf8_length(vocabulary).to_numpy()[codes])
    cum_symbols = offsets(
        pc.count_substring_regex(vocabulary, SYMBOL_PATTERN).to_numpy()[codes]
    )
    # Give each text a disjoint alphabet so they share one suffix array without cross-text repeats.
    starts, sizes = _find_maximal_repeats(text_idx * len(vocabulary) + codes, n_words)

    def find_covered_spans(min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = sizes >= min_words
        packed_starts = starts[mask] + (text_idx[starts[mask]] << 32)
        start, stop = merge_spans(packed_starts, packed_starts + sizes[mask])
        return start >> 32, start & 0xFFFFFFFF, stop & 0xFFFFFFFF

    def sum_by_text(span_text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(span_text_idx, values, len(texts)).astype(np.int64)

    span_text_idx, start, stop = find_covered_spans(WINDOW_WORDS)
    n_repeat_words = sum_by_text(span_text_idx, stop - start)
    span_text_idx, start, stop = find_covered_spans(min_repeat_words)
    word_chars = np.diff(cum_chars[bounds])
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_idx[starts], sizes)
    return struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=np.diff(cum_symbols[bounds]),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_repeat_words,
        covered_fraction=sum_by_text(span_text_idx, cum_chars[stop] - cum_chars[start])
        / np.maximum(word_chars, 1),
        longest_repeat=longest_repeat,
        repeat_spans=list_array(
            np.bincount(span_text_idx, minlength=len(texts)),
            struct_array(
                start=start - bounds[span_text_idx], stop=stop - bounds[span_text_idx]
            ),
        ),
    )


def _find_maximal_repeats(
    symbols: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one."""
    suffix_array = SuffixArray(symbols, sizes)
    lcp = np.pad(suffix_array.common_prefixes(), 1)
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[suffix_array.order] = np.maximum(lcp[:-1], lcp[1:])
    is_maximal = repeat_lengths > 0
    is_maximal[1:] &= repeat_lengths[1:] >= repeat_lengths[:-1]
    starts = np.flatnonzero(is_maximal)
    return starts, repeat_lengths[starts]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of the same text."""
    text_idx, codes, unique_lines = encode_lists(pc.split_pattern(texts, "\n"))
    is_nonblank = ~pc.ascii_is_space(unique_lines).to_numpy(zero_copy_only=False)[codes]
    line_keys = np.sort((text_idx << 32 | codes)[is_nonblank])
    return np.bincount(
        line_keys[~run_start_mask(line_keys)] >> 32, minlength=len(texts)
    )
