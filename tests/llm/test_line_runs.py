"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import os.path
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_rows,
    split_words,
)
from tidegauge.llm.line_runs import dedup_lines, drop_repeated_lines


def expected_line_dedup(texts: list[str], min_lines: int, min_chars: int) -> Counter:
    seen, result = [[]], Counter()
    for doc_id, text in enumerate(texts):
        nonblank, removed_indices = [
            line for line in text.split("\n") if split_words(line)
        ], set()
        for start in range(len(nonblank)):
            run = max(
                (os.path.commonprefix([nonblank[start:], prev]) for prev in seen),
                key=len,
            )
            if len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                removed_indices.update(range(start, start + len(run)))
            seen.append(nonblank[start:])
        nonblank_index, output_lines = -1, []
        for line in text.split("\n"):
            nonblank_index += bool(split_words(line))
            output_lines += [] if nonblank_index in removed_indices else [line]
        result[doc_id, "\n".join(output_lines)] += 1
    return result


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 20), (3, 0)])
def test_dedup_lines_matches_brute_force(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["Home", "About", "Yes.", "", " \r", "a line that is long enough alone"]
    texts = [
        "\n".join(
            rng.choice([*lines, f"own {n} {k}"]) for k in range(rng.randrange(14))
        )
        for n in range(60)
    ]
    texts += [texts[3], "\n".join(["again"] * 9)]
    result = dedup_lines(
        create_documents_df(spark, list(enumerate(texts))), min_lines, min_chars
    )
    assert row_multiset(result, "doc_id", "text") == expected_line_dedup(
        texts, min_lines, min_chars
    )


def test_removes_repeated_menu_and_keeps_short_line(spark):
    menu = "Home\nProducts\n\nAbout us\nHelp"
    rows = [
        (2, f"second\n{menu}\nmore\nHelp"),
        (1, f"{menu}\nfirst"),
        (None, menu),
        *edge_case_rows(),
    ]
    unchanged = Counter(
        (doc_id, text, (), 0) for doc_id, text in [rows[1], *edge_case_rows()]
    )
    changed = [
        (2, "second\nmore\nHelp", (1, 2, 3, 4, 5), 4),
        (None, "", (0, 1, 2, 3, 4), 4),
    ]
    assert row_multiset(
        dedup_lines(create_documents_df(spark, rows)), "*"
    ) == unchanged + Counter(changed)


def test_drops_only_documents_emptied_by_dedup(spark):
    line = "a line that is long enough alone"
    docs = create_documents_df(
        spark, [(1, line), (2, line), (3, f"{line}\nrest"), *edge_case_rows()]
    )
    deduped = drop_repeated_lines(docs)
    assert deduped.columns == docs.columns
    assert row_multiset(deduped, "doc_id", "text") == Counter(
        [(1, line), (3, "rest"), *edge_case_rows()]
    )
