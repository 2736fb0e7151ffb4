"""Test suffix arrays, salted joins, indexing and connected components against naive references."""

import os.path
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.llm.corpora import row_multiset
from tests.support import create_df
from tidegauge.llm.distributed import (
    connected_components,
    count_by_key,
    with_global_index,
    salted_join,
)
from tidegauge.llm.suffix_table import longest_previous_factors, suffix_array, with_lcp
from tidegauge.llm.suffixes import SuffixArray, range_minima
from tidegauge.llm.tasks import slice_by_size


def shared(left: list, right: list) -> int:
    return len(os.path.commonprefix([left, right]))


@trials(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4))
def test_suffix_array_order_rank_and_lcp_match_brute_force(sequences):
    suffixes = [items[start:] for items in sequences for start in range(len(items))]
    symbols = np.array([item for items in sequences for item in items], np.int64)
    actual = SuffixArray(symbols, np.array([len(items) for items in sequences]))
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[position] for position in actual.order] == sorted_suffixes
    assert actual.rank.tolist() == [
        sorted_suffixes.index(suffix) for suffix in suffixes
    ]
    assert actual.common_prefixes().tolist() == list(
        map(shared, sorted_suffixes, sorted_suffixes[1:])
    )


def test_range_minima():
    values = np.random.default_rng(1).integers(0, 99, 40)
    starts, stops = np.triu_indices(41, 1)
    expected = [values[a:b].min() for a, b in zip(starts, stops)]
    assert range_minima(values, starts, stops).tolist() == expected


def test_slice_by_size_does_not_split_items():
    slices = list(slice_by_size(np.array([3, 3, 50, 0, 0, 4, 4]), 10))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(3)
    items = [rng.choices([1, 2, 3], [6, 2, 1], k=rng.randint(1, 14)) for _ in range(25)]
    return [*items, items[4], [1] * 13, [1, 2] * 7]


def test_distributed_suffix_array_and_lcp_match_brute_force(spark, sequences):
    df = create_df(
        spark, "sequence bigint, symbols array<bigint>", list(enumerate(sequences))
    )
    rows = with_lcp(suffix_array(df)).orderBy("index").collect()
    sorted_suffixes = sorted(
        items[start:] for items in sequences for start in range(len(items))
    )
    assert [sequences[row.sequence][row.offset :] for row in rows] == sorted_suffixes
    assert [row.shared for row in rows] == [
        0,
        *map(shared, sorted_suffixes, sorted_suffixes[1:]),
    ]


def test_longest_previous_factors_span_block_boundaries(spark, sequences):
    df = create_df(
        spark, "sequence bigint, symbols array<bigint>", list(enumerate(sequences))
    )
    expected, seen = [], [[]]
    for sequence_id, items in enumerate(sequences):
        for start in range(len(items)):
            expected.append(
                (sequence_id, start, max(shared(items[start:], prev) for prev in seen))
            )
            seen.append(items[start:])
    actual = longest_previous_factors(df, block_rows=16).collect()
    assert sorted(map(tuple, actual)) == [row for row in expected if row[2]]


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(20_000).select("id", expr("if(id % 2 = 0, -1, id % 999) AS k"))
    counts = count_by_key(df, "k").filter("k != 5")
    joined = salted_join(df, counts, "k", ["id"], "left").withColumn(
        "p", spark_partition_id()
    )
    assert row_multiset(joined, "id", "uses") == row_multiset(
        df.join(counts, "k", "left"), "id", "uses"
    )
    assert max(row_multiset(joined, "p", "uses").values()) < 3_500


def test_global_index_is_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = with_global_index(
        spark.range(500).repartition(5), [desc("id")], "test"
    ).collect()
    assert sorted((row["index"], row.id) for row in rows) == [
        (n, 499 - n) for n in range(500)
    ]


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = list(range(100, 120))
    random.Random(1).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 800)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    roots = connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect()
    expected = {2: 1, 999: 500} | dict.fromkeys(range(101, 120), 100)
    expected |= dict.fromkeys(range(501, 800), 500)
    assert sorted(map(tuple, roots)) == sorted(expected.items())
