"""Exact deduplication by deterministic dictionary encoding of text blocks.

Each text is split into fixed-size blocks. The distinct blocks are sorted and assigned integer ids.
Adjacent ids are then paired, and the distinct pairs are sorted and assigned new ids, until each
text is reduced to a single id. Two texts end with the same id at the same level if and only if they
are equal, so hash collisions cannot affect the result. Only distinct blocks are shuffled as bytes,
and each level halves the remaining data.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tidegauge.errors import InputError
from tidegauge.folders import materialize
from tidegauge.llm.distributed import count_by_key, salted_join, union_all
from tidegauge.llm.documents import sanitize_text

# Matches any run of whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are compared after collapsing each run of whitespace to one space; null counts as empty.
    Exactly one row per group is marked ``kept``, even among identical rows: one with the smallest
    id, nulls last. The digest is computed on the normalised text and is not used for grouping.
    """
    if block_bytes < 1:
        raise InputError("block_bytes must be at least 1.")
    normalized_bytes = regexp_replace(
        sanitize_text(), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    block_starts = sequence(lit(1), greatest(length("data"), lit(1)), lit(block_bytes))
    texts = docs.select("doc_id", normalized_bytes.alias("data")).select(
        "doc_id",
        sha2("data", 256).alias("text_sha256"),
        transform(
            block_starts, lambda start: substring("data", start, block_bytes)
        ).alias("blocks"),
    )
    rows, block_ids = _assign_block_ids(texts)
    members = materialize(
        rows.join(_reduce_to_content_ids(block_ids), "row"), "identities"
    )
    canonical_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "row"))
    groups = materialize(
        count_by_key(members, "identity", canonical_row.alias("first")), "copy-groups"
    )
    return salted_join(members, groups, "identity", ["row"]).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        col("uses").alias("group_size"),
        (col("row") == col("first.row")).alias("kept"),
        "text_sha256",
    )


def _assign_sorted_ids(df: DataFrame, value: str) -> DataFrame:
    """Assign each distinct value an id (``name``) from its partition and sort position within it."""
    value_counts = count_by_key(df, value).sortWithinPartitions(value)
    return value_counts.withColumn("name", monotonically_increasing_id())


def _handle(block: Column, attempt: int) -> Column:
    return struct(
        *(xxhash64(lit(f"{field}{attempt}"), block).alias(field) for field in "ab")
    )


def _assign_block_ids(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with unique ``row`` ids, and a DataFrame with one row per block.

    Each block has an id (``name``), a position (``place``) and its document's ``last`` position.
    Blocks are joined to their ids on a short hash (``handle``) to avoid shuffling their bytes twice.
    The hashes are first checked for collisions, and recomputed with a new seed if any are found.
    """
    blocks = texts.select(explode_outer("blocks").alias("block"))
    for attempt in itertools.count():
        block_hash = _handle(col("block"), attempt).alias("handle")
        block_lookup = materialize(
            _assign_sorted_ids(blocks, "block").select(block_hash, "name", "uses"),
            "blocks",
        )
        if count_by_key(block_lookup, "handle").filter("uses > 1").isEmpty():
            break
    block_hashes = transform("blocks", lambda block: _handle(block, attempt))
    rows = texts.withColumns(
        {"blocks": block_hashes, "row": monotonically_increasing_id()}
    )
    rows = materialize(rows, "block-rows")
    block_positions = rows.select(
        "row",
        (size("blocks") - 1).alias("last"),
        posexplode("blocks").alias("place", "handle"),
    )
    return rows.drop("blocks"), salted_join(
        block_positions, block_lookup, "handle", ["row", "place"]
    )


def _reduce_to_content_ids(block_ids: DataFrame) -> DataFrame:
    """Merge adjacent ids until each ``row`` has one; that id and its level form its ``identity``."""
    level_results = []
    for level in itertools.count():
        is_left = col("place") % 2 == 0
        pair = struct(
            F.max(when(is_left, col("name"))).alias("left"),
            F.max(when(~is_left, col("name"))).alias("right"),
        )
        pairs = block_ids.groupBy("row", "last", shiftright("place", 1).alias("half"))
        pairs = materialize(pairs.agg(pair.alias("pair")), "block-pairs")
        content_id = struct(lit(level).alias("level"), col("pair.left").alias("name"))
        level_results.append(
            pairs.filter("last = 0").select("row", content_id.alias("identity"))
        )
        pairs = pairs.filter("last > 0").select(
            "row",
            shiftright("last", 1).alias("last"),
            col("half").alias("place"),
            "pair",
        )
        if pairs.isEmpty():
            return union_all(level_results)
        pair_lookup = materialize(_assign_sorted_ids(pairs, "pair"), "pair-names")
        block_ids = salted_join(pairs, pair_lookup, "pair", ["row", "place"])
