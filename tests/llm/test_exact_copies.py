"""Test block-based exact duplicate detection against grouping by normalised text."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from tests.llm.corpora import (
    row_multiset,
    create_documents_df,
    id_sort_key,
    edge_case_rows,
)
from tidegauge.llm import exact_copies as module
from tidegauge.llm.exact_copies import find_exact_duplicates


def expected_duplicate_groups(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: id_sort_key(row[0])):
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    )


def test_small_blocks_distinguish_prefixes_and_permutations(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaé \t\n", k=rng.randrange(12))) for _ in range(1500)]
    rows = list(enumerate(texts + ["ab" * n for n in range(12)]))
    assert row_multiset(
        find_exact_duplicates(create_documents_df(spark, rows), block_bytes=3), "*"
    ) == expected_duplicate_groups(rows)


def test_handles_edge_cases_and_large_duplicate_group(spark):
    long_text = edge_case_rows()[9][1]
    rows = edge_case_rows() + [
        (1, long_text.replace("\n", "  ")),
        (2, long_text + "."),
        (None, "x"),
    ]
    rows += [(n, "the same text") for n in range(100, 700)]
    assert row_multiset(
        find_exact_duplicates(create_documents_df(spark, rows), 32_768), "*"
    ) == expected_duplicate_groups(rows)


def test_hash_collision_triggers_retry(spark, monkeypatch):
    hash_fn = module._handle
    monkeypatch.setattr(
        module,
        "_handle",
        lambda block, attempt: hash_fn(block if attempt else lit(0), attempt),
    )
    rows = [(1, "one"), (2, "two"), (3, "one")]
    assert row_multiset(
        find_exact_duplicates(create_documents_df(spark, rows)), "*"
    ) == expected_duplicate_groups(rows)
