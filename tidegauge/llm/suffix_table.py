"""A distributed suffix array over many integer sequences.

A suffix is identified by ``sequence`` and ``offset`` and stops at the end of its sequence; ``room``
is its length. Its ``path`` holds the ranks of its prefixes of length 1, 2, 4, ..., for as many
rounds as were needed to sort it. Paths sort in the same order as suffixes, so prefix doubling can
skip a suffix once its rank is unique, and a sequence once all of its suffixes are resolved. No step
collects all suffixes with a common prefix into a single task.
"""

import itertools
import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    concat,
    floor,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    zip_with,
)

from tidegauge.folders import materialize
from tidegauge.llm.distributed import (
    count_by_key,
    with_global_index,
    salted_join,
    union_all,
)
from tidegauge.llm.tasks import ship_library

_POSITION_COLUMNS = ["sequence", "offset"]
_SUFFIX_COLUMNS = [*_POSITION_COLUMNS, "room", "path"]


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Return every suffix of each ``sequence`` of ``symbols``, with its sort-order ``index``."""
    suffixes = sequences.select(
        "sequence",
        size("symbols").alias("size"),
        posexplode("symbols").alias("offset", "rank"),
    ).select(
        *_POSITION_COLUMNS,
        (col("size") - col("offset")).alias("room"),
        array("rank").alias("path"),
        (col("offset") + 1 < col("size")).alias("tied"),
    )
    sequence_window = Window.partitionBy("sequence")
    finished = []
    for width in (1 << level for level in itertools.count()):
        second_half = coalesce(
            lead("path", width).over(sequence_window.orderBy("offset")), array()
        )
        sort_key = when(col("tied"), concat(F.slice("path", -1, 1), second_half))
        has_ties = F.max("tied").over(sequence_window)
        state = suffixes.select(
            *_SUFFIX_COLUMNS, sort_key.alias("halves"), has_ties.alias("busy")
        )
        state = materialize(state, "doubling")
        finished.append(state.filter(~col("busy")).select(_SUFFIX_COLUMNS))
        tied = state.filter(col("halves").isNotNull())
        if tied.isEmpty():
            return with_global_index(
                union_all(finished), ["path", *_POSITION_COLUMNS], "suffix-array"
            )

        ranks = count_by_key(tied, "halves").orderBy("halves")
        ranks = ranks.withColumn("rank", monotonically_increasing_id())
        reranked = salted_join(tied, ranks, "halves", _POSITION_COLUMNS).select(
            *_POSITION_COLUMNS,
            "room",
            array_append("path", col("rank")).alias("path"),
            ((col("uses") > 1) & (col("room") > 2 * width)).alias("tied"),
        )
        resolved = state.filter("busy AND halves IS NULL").select(
            *_SUFFIX_COLUMNS, lit(False)
        )
        suffixes = reranked.union(resolved)


def with_lcp(suffixes: DataFrame) -> DataFrame:
    """Compute the LCP array: the prefix length each suffix has ``shared`` with its predecessor.

    The rank paths give the longest power-of-two prefix that two adjacent suffixes have in common.
    Binary lifting then tries each smaller power, comparing the ranks just past the matched prefix.
    """
    predecessors = suffixes.select(
        (col("index") + 1).alias("index"),
        *(col(c).alias(f"other_{c}") for c in _SUFFIX_COLUMNS),
    )
    rank_matches = zip_with(
        "path", "other_path", lambda rank, other_rank: rank == other_rank
    )
    levels = coalesce(
        array_size(F.filter(rank_matches, lambda is_match: is_match)), lit(0)
    )
    min_lcp = least(
        "room", "other_room", floor(F.pow(2, col("levels") - 1)).cast("int")
    )
    pairs = (
        suffixes.join(predecessors, "index", "left")
        .withColumn("levels", levels)
        .withColumn("shared", min_lcp)
        .select(
            "index",
            *_POSITION_COLUMNS,
            "other_sequence",
            "other_offset",
            "levels",
            "shared",
        )
    )
    pairs = materialize(pairs, "neighbours")

    active = pairs.limit(0)
    for level in reversed(range((pairs.agg(F.max("levels")).first()[0] or 0) - 1)):
        active = active.union(pairs.filter(col("levels") == level + 2))
        ranks = suffixes.filter((size("path") > level) & (col("room") >= 1 << level))
        ranks = ranks.select(*_POSITION_COLUMNS, col("path")[level])
        for side in ("", "other_"):
            join_keys = [f"{side}sequence", "reached"]
            active = active.withColumn("reached", col(f"{side}offset") + col("shared"))
            active = active.join(
                ranks.toDF(*join_keys, f"{side}rank"), join_keys, "left"
            )
        increment = when(col("rank") == col("other_rank"), 1 << level).otherwise(0)
        active = active.withColumn("shared", col("shared") + increment).select(
            pairs.columns
        )
        active = materialize(active, "prefix-lengths")
    return active.union(pairs.filter("levels < 2")).select(
        "index", *_POSITION_COLUMNS, "shared"
    )


def longest_previous_factors(
    sequences: DataFrame, block_rows: int = 50_000
) -> DataFrame:
    """Return the ``length`` of the longest match between each position and any earlier position.

    Positions are ordered by ``sequence``, then ``offset``; those without a match are omitted. The
    length is the depth of the innermost LCP interval containing the suffix and an earlier one.
    Blocks of the suffix array are scanned independently. The few suffixes whose interval may cross
    a block boundary are rescanned together with those of other blocks, in a tree reduction.
    """
    ship_library(sequences.sparkSession)
    suffixes = suffix_array(sequences)
    n_suffixes = suffixes.count()
    pending = with_lcp(suffixes).withColumns({"length": lit(0), "open": lit(True)})
    resolved, block_size = [], block_rows
    while True:
        blocks = pending.groupBy(floor(col("index") / block_size))
        scanned = materialize(
            blocks.applyInArrow(_find_nearest_earlier_suffixes, pending.schema),
            "intervals",
        )
        if block_size >= n_suffixes:
            return (
                union_all([*resolved, scanned])
                .filter("length > 0")
                .select(*_POSITION_COLUMNS, "length")
            )
        resolved.append(scanned.filter(~col("open")))
        pending = scanned.filter("open")
        block_size = block_size * max(2, math.isqrt(block_rows))


def _find_nearest_earlier_suffixes(block: pa.Table) -> pa.Table:
    """Find each suffix's nearest earlier suffix on both sides, using a monotonic stack."""
    block = block.sort_by("index")
    positions = list(zip(*(block[name].to_pylist() for name in _POSITION_COLUMNS)))
    lcp = block["shared"].to_pylist()
    match_lengths = block["length"].to_pylist()
    is_open = [False] * len(block)
    stack: list[tuple[int, int]] = []
    for row, depth in enumerate(lcp):
        while stack and positions[stack[-1][0]] > positions[row]:
            top_row, top_depth = stack.pop()
            match_lengths[top_row] = max(match_lengths[top_row], depth)
            is_open[top_row] = not stack and top_depth > 0
            depth = min(depth, top_depth)
        if stack:
            match_lengths[row] = max(match_lengths[row], depth)
        stack.append((row, depth))
    for row, _ in stack:
        is_open[row] = True

    # For the next round, each open (unresolved) suffix needs its LCP with the previous open suffix.
    for row in range(1, len(block)):
        if not is_open[row - 1]:
            lcp[row] = min(lcp[row], lcp[row - 1])
    updates = {"shared": lcp, "length": match_lengths, "open": is_open}
    columns = {name: updates.get(name, block[name]) for name in block.column_names}
    return pa.table(columns, block.schema)
