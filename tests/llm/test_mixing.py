"""Test per-source size targets and the pivotal sampling used to meet them."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    edge_case_rows,
    split_words,
)
from tidegauge.errors import InputError
from tidegauge.llm.mixing import mix_sources, build_mix_plan, pivotal_sample


def create_documents_with_source(spark, rows):
    return create_documents_df(spark, rows, ", source string")


def test_pivotal_sample_preserves_weighted_sum_and_expectations():
    rng = random.Random(1)
    probs = [0.1, 0.5, 0.9, 0.0, 0.35, 0.7]
    sizes = [50, 3, 17, 9, 400, 1]
    samples = np.array(
        [
            pivotal_sample(probs, sizes, [rng.random() for _ in sizes])
            for _ in range(20_000)
        ]
    )
    assert np.allclose(samples @ sizes, np.dot(probs, sizes))
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.015)


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    # In code point order the weights are B 5, a 2, é 1, null 5. B is capped first, then a.
    sizes = {"B": 10, "a": 70, "é": 500, None: 420}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    targets = dict(
        build_mix_plan(create_documents_with_source(spark, rows), (5, 2, 1))
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 6, None: 5 * 760 / 6}
    )


def test_multilevel_sampling_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.randint(1, 40), rng.choice("aaabc")) for n in range(1500)]
    plan = build_mix_plan(
        create_documents_with_source(spark, rows), (1, 2, 5), fan_in=12
    )
    error_by_source = defaultdict(float)
    for row in plan.collect():
        assert abs(row.copies - row.target / row.source_size) < 1
        error_by_source[row.source] += (
            row.taken - row.target * row.size / row.source_size
        )
    assert max(map(abs, error_by_source.values())) <= 20
    assert row_multiset(
        build_mix_plan(
            create_documents_with_source(spark, rows[::-1]), (1, 2, 5), fan_in=12
        ),
        "*",
    ) == row_multiset(plan, "*")


def test_mix_row_counts_match_plan(spark):
    rows = [
        (doc_id, text, None if doc_id == 9007 else "a")
        for doc_id, text in edge_case_rows()
    ]
    rows += [(1, "not wanted", "unweighted")]
    docs = create_documents_with_source(spark, rows)
    weights = {"a": 1, None: 1}
    plan = build_mix_plan(docs, weights).collect()
    sizes = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == sizes
    assert {row.copies for row in plan if row.source == "a" and row.size} == {3}
    assert {
        row.copies for row in plan if row.source == "unweighted" or not row.size
    } == {0}
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    assert row_multiset(mixed, "doc_id") == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(InputError):
        build_mix_plan(create_documents_with_source(spark, []), (1, -1))
