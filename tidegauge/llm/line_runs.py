"""Line deduplication: remove repeated runs of lines, keeping the first occurrence.

Lines are mapped to integer ids. A unique line cannot be part of a repeat, so each document is split
into candidate runs of duplicated lines. The distinct candidates are indexed in a distributed suffix
array (see ``suffix_table``), whose LCP intervals give, for every line, the longest run starting
there that also occurs earlier. Only ids and digests are shuffled until the final join to the texts.
"""

import itertools
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidegauge.folders import materialize
from tidegauge.llm.distributed import count_by_key, salted_join
from tidegauge.llm.documents import (
    WHITE_SPACE,
    WORD_PATTERN,
    digest,
    document_key,
    pack_rows_with_key,
    sanitize_text,
)
from tidegauge.llm.suffix_table import longest_previous_factors
from tidegauge.llm.tasks import sliced_udf

_EDIT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("removed_lines", pa.list_(pa.int32())),
        ("longest_run", pa.int32()),
    ]
)


def dedup_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 20) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_lines`` and ``longest_run`` for each row.

    A maximal run of lines is removed if another occurrence starts earlier, in the same text or one
    with a smaller id, and it has at least ``min_lines`` lines and ``min_chars`` characters. For
    example, a repeated menu of short lines is removed, but a single "Yes." is kept. Lines are split
    on line feeds, indexed from 0 and matched exactly. Blank lines neither count towards nor break a
    run, and are removed with the preceding line.

    Null text stays null. Null ids sort last, and texts that share an id are ordered by a hash.
    Rows with the same id and text are treated as one document and get the same result.
    """
    return _apply_line_dedup(
        docs.select("doc_id", "text"), min_lines, min_chars
    ).select(
        "row.doc_id",
        "row.text",
        coalesce("edit.removed_lines", array()).alias("removed_lines"),
        coalesce("edit.longest_run", lit(0)).alias("longest_run"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, dropping documents that become blank."""
    deduped = _apply_line_dedup(docs, min_lines, min_chars)
    return deduped.filter(
        coalesce(col("edit.text").rlike(WORD_PATTERN), lit(True))
    ).select("row.*")


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return the ``key``, start ``line`` and ``length`` of runs that have an earlier occurrence.

    Positions and lengths count non-blank lines only.
    """
    candidates = materialize(_find_candidate_runs(docs), "stretches")
    distinct_runs = count_by_key(
        candidates,
        "digest",
        F.min(struct("key", "line")).alias("first"),
        first("symbols").alias("symbols"),
    )
    distinct_runs = distinct_runs.orderBy("first").withColumn(
        "sequence", monotonically_increasing_id()
    )
    distinct_runs = materialize(distinct_runs, "distinct-stretches")

    subrun_matches = longest_previous_factors(distinct_runs).join(
        distinct_runs.select("sequence", "first"), "sequence"
    )
    subrun_matches = subrun_matches.selectExpr(
        "first.key", "first.line + offset AS line", "length"
    )
    duplicates = salted_join(
        candidates, distinct_runs.select("digest", "uses", "first"), "digest", ["key"]
    )
    duplicates = duplicates.filter(struct("key", "line") != col("first"))
    return subrun_matches.union(duplicates.select("key", "line", "length"))


def _find_candidate_runs(docs: DataFrame) -> DataFrame:
    """Return the maximal runs of lines that each occur more than once, as arrays of line ids."""
    non_blank = F.filter(
        split(sanitize_text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    lines = docs.select(
        document_key().alias("key"), transform(non_blank, digest).alias("digests")
    )
    lines = materialize(lines, "lines")
    lines = lines.select("key", posexplode("digests").alias("line", "digest"))
    line_ids = (
        count_by_key(lines, "digest").filter("uses > 1").sortWithinPartitions("digest")
    )
    line_ids = line_ids.withColumn("id", monotonically_increasing_id())
    sorted_lines = sort_array(collect_set(struct("line", "id")))
    return (
        salted_join(lines, line_ids, "digest", ["key", "line"])
        .groupBy("key")
        .agg(sorted_lines.alias("lines"))
        .select("key", posexplode("lines").alias("place", "entry"))
        .select("key", "entry.*", (col("entry.line") - col("place")).alias("skipped"))
        .groupBy("key", "skipped")
        .agg(F.min("line").alias("line"), sorted_lines["id"].alias("symbols"))
        .select(
            "key",
            "line",
            "symbols",
            size("symbols").alias("length"),
            digest(col("symbols").cast("string")).alias("digest"),
        )
    )


def _apply_line_dedup(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return each ``row`` with deduplicated text, and the ``edit`` applied (null if unchanged)."""
    runs = find_repeated_runs(docs).groupBy("key")
    runs = runs.agg(sort_array(collect_list(array("line", "length"))).alias("runs"))
    edit_udf = sliced_udf(
        docs.sparkSession,
        partial(_edit_texts, min_lines=min_lines, min_chars=min_chars),
        "text string, removed_lines array<int>, longest_run int",
    )
    text_to_edit = when(col("runs").isNotNull(), sanitize_text("row.text"))
    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    edit = edit_udf.asNondeterministic()(struct(text_to_edit.alias("text"), "runs"))
    edited = (
        pack_rows_with_key(docs)
        .join(runs, "key", "left")
        .select("row", edit.alias("edit"))
    )
    text = coalesce("edit.text", "row.text")
    return edited.withColumn("row", col("row").withField("text", text))


def _edit_texts(rows: pa.Array, min_lines: int, min_chars: int) -> pa.Array:
    edits = (
        row["runs"] and _delete_runs(row["text"], row["runs"], min_lines, min_chars)
        for row in rows.to_pylist()
    )
    return pa.array(edits, _EDIT_TYPE)


def _delete_runs(
    text: str, runs: list[list[int]], min_lines: int, min_chars: int
) -> tuple | None:
    lines = text.split("\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip(WHITE_SPACE)]
    offsets = [0, *itertools.accumulate(len(lines[i]) for i in non_blank_indices)]
    non_blank_indices.append(len(lines))
    removed, prev_stop, longest_run = [], 0, 0
    for start, length in runs:
        stop = start + length
        if (
            stop > prev_stop
            and length >= min_lines
            and offsets[stop] - offsets[start] >= min_chars
        ):
            removed += range(
                non_blank_indices[max(start, prev_stop)], non_blank_indices[stop]
            )
            prev_stop = stop
            longest_run = max(longest_run, length)
    if not removed:
        return None
    removed_set = set(removed)
    return (
        "\n".join(line for i, line in enumerate(lines) if i not in removed_set),
        removed,
        longest_run,
    )
