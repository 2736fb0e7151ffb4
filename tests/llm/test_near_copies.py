"""Test BagMinHash signatures, and check near-duplicate clusters against an all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    id_sort_key,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import create_df
from tidegauge.llm.bag_minhash import Bags, compute_signatures
from tidegauge.llm.near_copies import (
    NearDuplicateSettings,
    bucket_components,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def count_shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def expected_clusters(rows) -> Counter:
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    bags = [count_shingles(text) for _, text in rows]
    labels = np.arange(len(rows))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        if overlap and 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap):
            labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    return Counter(
        (doc_id, rows[label][0], (labels == label).sum(), label == index)
        for index, ((doc_id, _), label) in enumerate(zip(rows, labels))
    )


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [([1, 1, 1], [1, 2, 3]), ([3, 20, 7], [30, 7, 7]), ([1000, 5, 1], [777, 6, 90])],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    elements = np.random.default_rng(1).integers(0, 1 << 63, (150, 3)).astype(np.uint64)
    bags = Bags(
        np.arange(301) * 3, np.tile(elements, 2).ravel(), np.tile(left + right, 150)
    )
    signatures = compute_signatures(bags, 160)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.012
    )
    assert (compute_signatures(bags, 160, slack=-3) == signatures).all()
    assert (compute_signatures(bags.take(np.array([7])), 160) == signatures[7]).all()


@pytest.mark.parametrize("block_shingles", [200_000, 700])
def test_clusters_match_brute_force(spark, block_shingles):
    rng = random.Random(1)
    base = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 150)]
    for _ in range(6):
        chain.append(mutate_text(rng, chain[-1], 3))
    texts = [mutate_text(rng, base, rng.randrange(5)) for _ in range(130)]
    texts += [f"{passage} {random_text(rng, rng.randint(6, 40))}" for _ in range(50)]
    texts += [
        *chain,
        "la " * 104,
        "la " * 84,
        "la " * 30,
        "one two",
        "one  two",
        "two one",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts)) + edge_case_rows()
    settings = NearDuplicateSettings(block_shingles=block_shingles)
    assert row_multiset(
        cluster_near_duplicates(create_documents_df(spark, rows), settings), "*"
    ) == expected_clusters(rows)


@pytest.mark.parametrize("block_shingles", [200_000, 100])
def test_finds_near_duplicates_when_bucket_leader_is_unrelated(spark, block_shingles):
    rng = random.Random(2)
    texts = [random_text(rng, 100) for _ in range(8)]
    texts += [mutate_text(rng, texts[3], 1), mutate_text(rng, texts[6], 1)]
    members = create_df(
        spark,
        "bucket bigint, node bigint, uses bigint, leader bigint",
        [(1, node, len(texts), 0) for node in range(1, len(texts))],
    )
    nodes = [(node, 96, text) for node, text in enumerate(texts)]
    nodes = create_df(spark, "node bigint, weight bigint, text string", nodes)
    roots = bucket_components(
        members, nodes, NearDuplicateSettings(block_shingles=block_shingles)
    )
    assert row_multiset(roots, "*") == {(8, 3): 1, (9, 6): 1}


def test_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(3)
    text = random_text(rng, 200)
    rows = [(5, text), (4, mutate_text(rng, text, 1)), (None, text), *edge_case_rows()]
    docs = create_documents_df(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert row_multiset(deduped, "doc_id") == Counter(
        row[:1] for row in expected_clusters(rows).elements() if row[3]
    )
