"""Test language identification: lattice scores against brute force, and held-out accuracy."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import row_multiset, create_documents_df, edge_case_rows
from tidegauge.errors import InputError
from tidegauge.llm import language
from tidegauge.llm.language import Lattice, identify_languages, train_language_model
from tidegauge.llm.vocabulary import load_vocabulary, read_model

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "xa": ["the", "ing", "or"],
    "xb": ["het", "gin", "ro"],
    "xc": ["при", "вет", "да"],
}


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def enumerate_segmentations(text: str, ids: dict[str, int]) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_lengths = [
        size for size in range(1, len(text) + 1) if size == 1 or text[:size] in ids
    ]
    return [
        [ids.get(text[:n], 0), *rest]
        for n in prefix_lengths
        for rest in enumerate_segmentations(text[n:], ids)
    ]


def test_lattice_sums_over_all_segmentations():
    model = read_model()
    ids = load_vocabulary(model).ids
    log_probs = -np.random.default_rng(1).uniform(1, 9, (32_000, 2))
    words = ["therein", "a", "überall", "an\U00010400d"]
    lattice = Lattice(pa.array(words), model)
    posteriors = lattice.edge_posteriors(log_probs[lattice.piece, 0])
    for index, word in enumerate(words):
        paths = enumerate_segmentations(f"▁{word}", ids)
        path_probs = np.exp([log_probs[path].sum(axis=0) for path in paths])
        assert lattice.log_likelihoods(log_probs)[index] == pytest.approx(
            np.log(path_probs.sum(0))
        )
        expected = np.zeros(32_000)
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(expected, path, posterior)
        mask = lattice.word == index
        assert np.allclose(
            np.bincount(lattice.piece[mask], posteriors[mask], 32_000), expected
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, lang, 30), lang) for n in range(20) for lang in SYLLABLES
    ]
    rows += [(None, None, "xa"), (1, "123 !!", "letterless"), (2, "no label", None)]
    return train_language_model(create_documents_df(spark, rows, ", lang string"))


def test_training_skips_languages_without_letters(model):
    assert model.languages == tuple(SYLLABLES)
    assert np.exp(model.log_probs.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-4
    )


def test_unseen_documents_are_classified_using_full_text(spark, model):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, lang, 3).upper(), lang)
        for n in range(30)
        for lang in SYLLABLES
    ]
    rows.append(
        (
            99,
            generate_text(rng, "xa", 3000) + " " + generate_text(rng, "xb", 30_000),
            "xb",
        )
    )
    rows.append((98, generate_text(rng, "xc", 1000).replace(" ", ""), "xc"))
    predictions = identify_languages(
        create_documents_df(spark, rows, ", truth string"), model
    ).collect()
    assert all(
        row.lang_pred == row.truth and 0.5 < row.score <= 1 for row in predictions
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 34 ?! ́")]
    predictions = identify_languages(create_documents_df(spark, rows), model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in model.languages) == has_letters == (row.score > 0)
        assert math.isfinite(row.score)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = create_documents_df(spark, [(1, "some words", None)], ", lang string")
    predictions = identify_languages(docs, train_language_model(docs))
    assert row_multiset(predictions, "lang_pred", "score") == {("und", 0): 1}


def test_too_many_labels_raises_before_collect(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 64_000)
    with pytest.raises(InputError, match="At most 2 languages"):
        train_language_model(
            create_documents_df(
                spark, [(n, "word", f"l{n}") for n in range(3)], ", lang string"
            )
        )
