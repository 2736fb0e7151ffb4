"""Skew-tolerant joins, global row indexing and connected components.

Designed to scale even when a single key accounts for a third of the rows.
"""

import itertools
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tidegauge.folders import materialize

# Only the most frequent keys are salted. Any other key has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 100
# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_by_key(df: DataFrame, key: str, *aggregates) -> DataFrame:
    """Count the rows per key as ``uses``, producing a lookup table for ``salted_join``."""
    return df.groupBy(key).agg(count("*").alias("uses"), *aggregates)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to reduce skew.

    The ``uses`` column of ``lookup_df`` is the approximate row count per key. Lookup rows for hot
    keys are replicated once per salt, and each row of ``df`` gets its salt by hashing ``salt_cols``.
    Only the salt counts of at most ``MAX_HOT_KEYS`` keys are broadcast. ``lookup_df`` is read twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = least(ceil(col("uses") / ROWS_PER_SALT), lit(4 * n_partitions))
    hot_keys = (
        lookup_df.filter(col("uses") > ROWS_PER_SALT)
        .orderBy(desc("uses"))
        .limit(MAX_HOT_KEYS)
        .select(key, n_salts.alias("_salts"))
    )
    salt = pmod(xxhash64(*salt_cols), coalesce("_salts", lit(1)))
    salted_df = df.join(broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts").join(replicated_df, [key, "_salt"], how).drop("_salt")
    )


def with_global_index(df: DataFrame, order_by: list, label: str) -> DataFrame:
    """Add a consecutive, zero-based ``index`` column in the given order, using a distributed sort.

    Only the per-partition row counts pass through a single task and are broadcast.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, label).withColumn(
        "_part", shiftright("_place", _ROW_BITS)
    )
    offset = F.sum("count").over(Window.orderBy("_part")) - col("count")
    partition_offsets = (
        sorted_df.groupBy("_part").count().select("_part", offset.alias("_start"))
    )
    index = col("_start") + col("_place") % (1 << _ROW_BITS)
    return sorted_df.join(broadcast(partition_offsets), "_part").select(
        *df.columns, index.alias("index")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. Small-star and large-star steps (Kiveris et al., 2014) alternate
    until only stars remain. Neither step increases the edge count or builds adjacency lists.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("other")
    )
    for is_large_star in itertools.cycle((False, True)):
        forward_edges = materialize(edges.filter("node != other").distinct(), "links")
        reverse_edges = forward_edges.select(
            col("other").alias("node"), col("node").alias("other")
        )
        node_stats = count_by_key(
            forward_edges.union(reverse_edges),
            "node",
            least("node", F.min("other")).alias("least"),
            count_if(col("other") < col("node")).alias("n_smaller"),
        )
        if not node_stats.filter("n_smaller > 0 AND uses > 1").count():
            return forward_edges.withColumnRenamed("other", "root")
        joined_edges = salted_join(
            reverse_edges if is_large_star else forward_edges,
            node_stats,
            "node",
            ["other"],
        )
        source_node = when(col("other") == col("least"), col("node")).otherwise(
            col("other")
        )
        edges = joined_edges.select(
            source_node.alias("node"), col("least").alias("other")
        )
