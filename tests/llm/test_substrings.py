"""Tests for prefix-free parsing and substring deduplication against a brute-force reference."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from tidegauge.llm.prefix_free import PrefixFreeParse
from tidegauge.llm.substrings import remove_repeated_substrings


def repeated_starts(texts: list[bytes], size: int) -> list[list[int]]:
    windows = [
        [text[pos : pos + size] for pos in range(len(text) - size + 1)]
        for text in texts
    ]
    counts = Counter(itertools.chain(*windows))
    return [
        [pos for pos, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]


def expected_substring_dedup(rows, size: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    result = Counter()
    for (doc_id, _), text, starts in zip(rows, texts, repeated_starts(texts, size)):
        removal_mask = bytearray(len(text) + 1)
        for start in starts:
            removal_mask[start : start + size] = b"\1" * size
        boundaries = [
            pos
            for pos in range(len(removal_mask))
            if removal_mask[pos] != removal_mask[pos - 1]
        ]
        deduped_text = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result[
            doc_id,
            len(text),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            deduped_text,
        ] += 1
    return result


BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"ab" * 7, b"a" * 20, b"the quick brown fox", b"\xff"]
)


@trials(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(BYTE_FRAGMENTS, max_size=20).map(b"".join), min_size=1),
    st.integers(10, 41),
)
def test_finds_all_repeated_windows_in_corpus_order(texts, size):
    parsed = PrefixFreeParse(texts, size)
    starts = zip(parsed.bounds, repeated_starts(texts, size))
    assert parsed.repeated_windows().tolist() == [
        offset + pos for offset, doc_starts in starts for pos in doc_starts
    ]


@pytest.mark.parametrize("task_bucket_bytes", [2 << 20, 1500])
def test_removal_matches_brute_force_in_small_and_large_buckets(
    spark, task_bucket_bytes
):
    rng = random.Random(1)
    passage = random_text(rng, 400)
    ascii_text = "".join(rng.choices("abcdefgh", k=799))
    texts = [
        f"1{ascii_text[:400]}2",
        f"3{ascii_text[:400]}4",
        f"5{ascii_text[400:]}6",
        f"7{ascii_text[400:]}8",
        "z" * 400,
        "y" * 401,
        "ab" * 6000,
        "é" * 300,
        random_text(rng, 30) * 4,
    ]
    for _ in range(60):
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.randint(300, 900)]
        texts.append(
            excerpt.join(random_text(rng, rng.randrange(60)) for _ in range(2))
        )
    rows = edge_case_rows() + list(enumerate(texts))
    result_df = remove_repeated_substrings(
        create_documents_df(spark, rows), 400, task_bucket_bytes
    )
    assert row_multiset(result_df, "*") == expected_substring_dedup(rows, 400)


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=600))
    docs_df = create_documents_df(
        spark, [(1, text[:300]), (2, text[300:]), (3, text)]
    ).orderBy("doc_id")
    assert row_multiset(
        remove_repeated_substrings(docs_df.coalesce(1)), "removed_spans"
    ) == {((),): 3}
