"""Tests for the repetition filter against a brute-force n-gram reference implementation."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_rows,
    random_text,
    split_words,
)
from tidegauge.llm.repetition import RepetitionRules, drop_repetitive, repetition_report

SHORT_REPEAT_RULES = RepetitionRules(min_repeat_words=5)


def repeated_positions(words: list[str], size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {n for start in starts for n in range(start, start + size)}


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_chars = sum(map(len, words))
    n_repeat_words = len(repeated_positions(words, 3))
    covered_fraction = sum(len(words[n]) for n in repeated_positions(words, 5)) / max(
        n_chars, 1
    )
    longest = next(
        size
        for size in range(len(words) + 1)
        if not repeated_positions(words, size + 1)
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    kept = not base_failed and covered_fraction <= 0.3 and longest <= 250
    n_symbols, n_duplicates = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        n_chars,
        n_symbols,
        n_duplicates,
        n_repeat_words,
        covered_fraction,
        longest,
        base_failed,
        kept,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    vocabulary = [
        "a",
        "bé",
        "#",
        "<c>",
        "\n",
        "\n",
        "\t",
        "\r\n",
        *split_words(random_text(rng, 25)),
    ]
    rows = edge_case_rows() + [
        (
            n,
            " ".join(
                rng.choices(vocabulary[: rng.randint(1, 33)], k=rng.randrange(130))
            ),
        )
        for n in range(300)
    ]
    report_df = repetition_report(
        create_documents_df(spark, rows), SHORT_REPEAT_RULES
    ).drop("repeat_spans")
    assert row_multiset(report_df, "*") == Counter(
        (doc_id, *expected_metrics(text)) for doc_id, text in rows
    )


def test_merges_overlapping_repeat_spans(spark):
    text = "x a b c d e y a b c d e a b c d e z"
    row = repetition_report(
        create_documents_df(spark, [(1, text)]), SHORT_REPEAT_RULES
    ).first()
    assert [tuple(span) for span in row.repeat_spans] == [(1, 6), (7, 17)]
    assert (row.longest_repeat, row.covered_fraction) == (5, pytest.approx(15 / 18))


def test_each_threshold_filters_independently(spark):
    rng = random.Random(2)
    short_passage = random_text(rng, 20)
    long_passage = random_text(rng, 251)
    docs_df = create_documents_df(
        spark,
        [
            (1, random_text(rng, 50)),
            (2, random_text(rng, 49)),
            (3, f"{short_passage} {random_text(rng, 60)} {short_passage}"),
            (4, f"{long_passage} {random_text(rng, 3000)} {long_passage}"),
        ],
    )
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert row_multiset(filtered_df, "doc_id") == {(1,): 1}
    lenient_rules = RepetitionRules(max_covered_fraction=0.5, max_repeat_words=251)
    assert set(row_multiset(drop_repetitive(docs_df, lenient_rules), "doc_id")) == {
        (1,),
        (3,),
        (4,),
    }


def test_keeps_short_document_with_identical_header_and_footer(spark):
    rng = random.Random(3)
    line = random_text(rng, 12)
    assert drop_repetitive(
        create_documents_df(spark, [(1, f"{line}\n{random_text(rng, 30)}\n{line}")])
    ).count()


def test_rejects_long_document_of_one_repeated_word(spark):
    row = repetition_report(create_documents_df(spark, [(1, "la " * 200_000)])).first()
    assert (row.n_repeat_words, row.longest_repeat, row.kept) == (
        200_000,
        199_999,
        False,
    )
