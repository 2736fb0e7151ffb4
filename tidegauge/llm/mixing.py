"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source sampled at a rate of 1.4 includes every document once, plus an extra copy with probability
0.4. Independent Bernoulli draws would miss the target by many documents. Instead, pairs of
undecided documents randomly redistribute their expected word counts, preserving the sum and each
document's expectation, until one has an inclusion probability of 0 or 1. Each leaf of a few
thousand documents leaves one undecided, and these are combined in a tree reduction. The last one in
each source is rounded to the nearest integer, so the source misses its target by at most half of
that document's size.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tidegauge.errors import InputError
from tidegauge.folders import materialize
from tidegauge.functions.columns import lookup
from tidegauge.llm.distributed import (
    count_by_key,
    with_global_index,
    salted_join,
    union_all,
)
from tidegauge.llm.documents import (
    WORD_PATTERN,
    document_key,
    pack_rows_with_key,
    repeat_rows,
    sanitize_text,
)
from tidegauge.llm.tasks import ship_library

Weights = Mapping[str | None, float] | Sequence[float]


def build_mix_plan(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 2048,
) -> DataFrame:
    """Return each input row's number of ``copies`` in the mix and their word count, ``taken``.

    ``weights`` is either a mapping from ``source`` to weight (default 0) or a sequence assigned
    cyclically to the sources in code point order, nulls last. The word budget is ``total_share``
    times the corpus word count. Each ``target`` is capped at ``max_repeats`` times its source's
    size, and the excess is redistributed to the other sources by weight. Each node of the reduction
    tree processes about ``fan_in`` documents.

    Null is treated as its own source. Texts with no words have size 0 and are never sampled. Rows
    with the same id, text and source form one sampling unit and get the same number of copies. The
    result depends only on the rows and the seed, not on row order or partitioning.
    """
    allocations = _allocate_copies(
        docs, weights, total_share, max_repeats, seed, fan_in
    )
    return repeat_rows(allocations, "n_rows").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "origin.source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 2048,
) -> DataFrame:
    """Return the mixed corpus with all columns, repeating rows according to ``build_mix_plan``."""
    allocations = _allocate_copies(
        docs, weights, total_share, max_repeats, seed, fan_in
    )
    keyed_rows = pack_rows_with_key(docs).withColumn(
        "origin", _source_join_key("row.source")
    )
    joined = keyed_rows.join(
        allocations.select("key", "origin", "copies"), ["key", "origin"]
    )
    return repeat_rows(joined, "copies").select("row.*")


def _source_join_key(source_col: str):
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("source"))


def _allocate_copies(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or min(values) < 0
        or total_share < 0
        or max_repeats < 1
        or fan_in < 2
    ):
        raise InputError(
            "Give weights and a share of 0 or more, max_repeats >= 1 and fan_in >= 2."
        )
    ship_library(docs.sparkSession)
    units = docs.groupBy(
        document_key().alias("key"),
        _source_join_key("source").alias("origin"),
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
    ).agg(count("*").alias("n_rows"))
    units = materialize(units, "mix-units").withColumn(
        "words", col("size") * col("n_rows")
    )
    sources = count_by_key(units, "origin", F.sum("words").alias("source_size"))
    sources = _with_targets(_with_weights(sources, weights), total_share, max_repeats)

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    undecided = salted_join(units, sources, "origin", ["key"]).select(
        *units.columns,
        "source_size",
        "target",
        floor(rate).alias("copies"),
        (rate - floor(rate)).alias("chance"),
        pmod(xxhash64(lit(seed), "key"), ceil(col("uses") / fan_in)).alias("node"),
    )
    level_width = sources.agg(F.max("uses")).first()[0] or 0
    decided = []
    while level_width > 1:
        random_bits = xxhash64(lit(seed), lit(len(decided)), "key", "origin")
        with_draws = undecided.withColumn(
            "coin", shiftrightunsigned(random_bits, 11) / float(1 << 53)
        )
        sampled = with_draws.groupBy("origin", "node").applyInArrow(
            _pivotal_sample_node, with_draws.schema
        )
        sampled = materialize(sampled.drop("coin"), "mix-level")
        is_undecided = (col("chance") > 0) & (col("chance") < 1)
        decided.append(sampled.filter(~is_undecided))
        undecided = sampled.filter(is_undecided).withColumn(
            "node", floor(col("node") / fan_in)
        )
        level_width = math.ceil(level_width / fan_in)
    extra_copy = (col("chance") >= 0.5).cast("bigint")
    return union_all([*decided, undecided]).withColumn(
        "copies", col("copies") + extra_copy
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = lookup(
            "origin.source", {name: float(w) for name, w in weights.items()}, 0.0
        )
    else:
        sources = with_global_index(
            sources, [asc_nulls_last("origin.source")], "mix-order"
        )
        weight = lit([float(w) for w in weights])[
            (col("index") % len(weights)).cast("int")
        ]
    return materialize(sources.withColumn("weight", weight), "mix-sources")


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    cap = col("source_size") * max_repeats
    is_capped, prev_n_capped = lit(False), -1
    target, max_words_per_weight = lit(0.0), 0.0
    while True:
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(target, cap.cast("double")))
        remaining_words = total_words * total_share - capped_words
        target = col("weight") * remaining_words / uncapped_weight
        max_words_per_weight = max(
            max_words_per_weight, remaining_words / uncapped_weight
        )
        is_capped = col("weight") * max_words_per_weight > cap
        prev_n_capped = n_capped


def _pivotal_sample_node(units: pa.Table) -> pa.Table:
    # Pair large documents first, so the one left undecided tends to be small.
    units = units.sort_by([("words", "descending"), ("coin", "ascending")])
    probs = pivotal_sample(
        *(units[name].to_pylist() for name in ("chance", "words", "coin"))
    )
    col_index = units.schema.get_field_index("chance")
    return units.set_column(
        col_index, units.field(col_index), pa.array(probs, pa.float64())
    )


def pivotal_sample(
    probs: list[float], sizes: list[int], draws: list[float]
) -> list[float]:
    """Round inclusion probabilities to 0 or 1, leaving at most one fractional.

    The expectation of each probability and their size-weighted sum are preserved.
    """
    probs, pivot = list(probs), None
    for i, draw in enumerate(draws):
        if not 0 < probs[i] < 1:
            continue
        if pivot is None:
            pivot = i
            continue
        pivot_mass = probs[pivot] * sizes[pivot]
        total_mass = pivot_mass + probs[i] * sizes[i]
        lower = max(0.0, total_mass - sizes[i])
        upper = min(total_mass, sizes[pivot])
        winner, loser = (
            (pivot, i) if draw * (upper - lower) < pivot_mass - lower else (i, pivot)
        )
        if total_mass >= sizes[winner]:
            probs[winner], probs[loser] = (
                1.0,
                (total_mass - sizes[winner]) / sizes[loser],
            )
            pivot = loser
        else:
            probs[winner], probs[loser] = total_mass / sizes[winner], 0.0
            pivot = winner
    return probs
