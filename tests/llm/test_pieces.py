"""Test the backtracking encoder against the SentencePiece library."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.corpora import row_multiset, create_documents_df, edge_case_rows
from tests.support import create_df
from tidegauge.errors import InputError
from tidegauge.llm import pieces
from tidegauge.llm.vocabulary import read_model


@pytest.fixture(scope="module")
def encoder():
    return pieces.BacktrackingEncoder(read_model())


def assert_matches_sentencepiece(encoder, *texts):
    for text, ids in zip(texts, encoder.encode(texts).to_pylist(), strict=True):
        assert ids == encoder.processor.encode(text), repr(text)


@trials(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text(" ▁\n\r\tab=-.*"), min_size=1))
def test_encoding_matches_sentencepiece_for_arbitrary_text(encoder, texts):
    assert_matches_sentencepiece(encoder, *texts)


def test_concatenated_pieces_force_backtracking(encoder):
    rng = random.Random(1)
    vocabulary = list(encoder.vocabulary.ids)
    texts = (
        "".join(rng.choices(vocabulary, k=5)).replace("▁", "") for _ in range(3000)
    )
    assert_matches_sentencepiece(encoder, *texts)


def test_tie_breaking_matches_sentencepiece_for_repeated_characters(encoder):
    for character in " -=.a\r":
        runs = [character * size for size in (*range(70), 5000)]
        assert_matches_sentencepiece(encoder, *runs, *(f"x{run}the" for run in runs))


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_PAIRS", 3)
    encoder = pieces.BacktrackingEncoder(read_model())
    assert_matches_sentencepiece(
        encoder, "unseen words outnumber unseen cache slots " * 3
    )


def test_round_trip_handles_edge_cases(spark, encoder):
    rows = [*edge_case_rows(), (1, "unbroken" * 20_000)]
    processor = encoder.processor
    encoded = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, tuple(ids), processor.decode(ids)) for doc_id, ids in encoded
    )
    docs = create_documents_df(spark, rows)
    assert row_multiset(pieces.round_trip(docs), "*") == expected
    assert (
        row_multiset(pieces.decode(pieces.encode(docs)), "doc_id", "ids", "decoded")
        == expected
    )


def test_null_or_empty_ids_decode_to_empty_string(spark):
    df = create_df(spark, "ids array<bigint>", [(None,), ([],)])
    assert row_multiset(pieces.decode(df), "decoded") == {("",): 2}


def test_missing_model_file_raises(spark, tmp_path):
    with pytest.raises(InputError, match="not a model file"):
        pieces.encode(create_documents_df(spark, []), str(tmp_path / "absent.model"))
