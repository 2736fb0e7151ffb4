"""Suffix-array deduplication: remove every byte covered by a long repeated substring.

The corpus is parsed into prefix-free phrases (see ``prefix_free``). Identical windows start in
phrases that end with the same trigger, so the suffix order can be partitioned into one bucket per
trigger, and single-phrase buckets need no sorting. For the other buckets, an excerpt (the phrase
plus the trailing bytes its windows cover) is shuffled to the bucket's task. The task combines the
suffix arrays of the dictionary and the parse into the corpus suffix order, in which identical
windows are adjacent.

Buckets too large for one task are resolved exactly by two aggregations with map-side combining.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tidegauge.errors import InputError
from tidegauge.folders import materialize
from tidegauge.llm.distributed import count_by_key, salted_join
from tidegauge.llm.documents import digest, document_key
from tidegauge.llm.prefix_free import MIN_WINDOW_BYTES, PrefixFreeParse
from tidegauge.llm.suffixes import merge_spans
from tidegauge.llm.tasks import (
    SLICE_BYTES,
    lengths,
    list_array,
    offsets,
    concat_ranges,
    run_start_mask,
    sliced_udf,
    struct_array,
)

# In periodic text, consecutive phrases end with the same trigger. They are merged into one row as
# long as they start in the same block of this many bytes.
_RUN_BYTES = 4096


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, task_bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed_spans`` and ``kept_bytes`` for each input row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs at another position, in the same or another document. All occurrences are removed, and
    they may overlap. Spans are the maximal removed ranges ``[start, stop)`` and may split a
    multi-byte character. Null text is treated as empty. Duplicate rows count as repeats of each
    other, and ids may be null or non-unique. ``task_bucket_bytes`` limits memory use per task and
    does not affect the result.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise InputError(f"min_bytes must be at least {MIN_WINDOW_BYTES}.")
    data = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(document_key().alias("key"), data.alias("data"))
    spans = _find_repeated_spans(texts, min_bytes, task_bucket_bytes)
    spans = spans.groupBy("key").agg(sort_array(collect_set("span")).alias("spans"))
    spans = spans.select("key", _merge_sorted_spans(col("spans")).alias("spans"))

    removed_spans = coalesce("spans", array())
    n_bytes = length("data")
    kept_segments = zip_with(
        array_prepend(removed_spans["stop"], 0),
        array_append(removed_spans["start"], n_bytes),
        lambda start, stop: substring("data", start + 1, stop - start).cast("string"),
    )
    return texts.join(spans, "key", "left").select(
        "key.doc_id",
        n_bytes.cast("bigint").alias("n_bytes"),
        removed_spans.alias("removed_spans"),
        array_join(kept_segments, "").cast("binary").alias("kept_bytes"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, task_bucket_bytes: int
) -> DataFrame:
    """Return the ``key`` and ``span`` of repeated windows, merged within each phrase."""
    parse_udf = sliced_udf(
        texts.sparkSession,
        partial(_parse_phrases, min_bytes=min_bytes),
        "array<struct<bucket:bigint, start:int, windows:int, periodic:boolean>>",
    )
    phrases = materialize(
        texts.select("key", parse_udf("data").alias("phrases")), "phrases"
    )
    phrases = phrases.select("key", inline("phrases"))
    excerpt_size = col("windows") + (min_bytes - 1)
    buckets = count_by_key(
        phrases,
        "bucket",
        F.sum(excerpt_size).alias("bytes"),
        F.max("periodic").alias("loops"),
    )
    buckets = materialize(buckets.filter("uses > 1 OR loops").drop("loops"), "triggers")
    is_small = col("bytes") <= task_bucket_bytes
    small_bytes, n_large = buckets.agg(
        F.sum(when(is_small, col("bytes"))), count_if(~is_small)
    ).first()

    def extract_excerpts(selected_phrases: DataFrame) -> DataFrame:
        phrases_by_doc = selected_phrases.groupBy("key").agg(
            collect_set(struct("bucket", "start", "windows")).alias("wanted")
        )
        joined = texts.join(phrases_by_doc, "key").select(
            "key", "data", inline("wanted")
        )
        excerpt = substring("data", col("start") + 1, excerpt_size)
        return joined.select("key", "bucket", "start", excerpt.alias("excerpt"))

    candidates = salted_join(
        phrases.drop("periodic"), buckets, "bucket", ["key", "start"]
    )
    candidates = materialize(candidates.drop("uses"), "shared-phrases")
    n_groups = math.ceil((small_bytes or 1) / SLICE_BYTES)
    excerpts = extract_excerpts(candidates.filter(is_small))
    template = excerpts.select(
        "key", lit(None).cast("struct<start:int, stop:int>").alias("span")
    )
    spans = excerpts.groupBy(pmod("bucket", lit(n_groups))).applyInArrow(
        lambda group: _sort_buckets(group, min_bytes), template.schema
    )
    if not n_large:
        return spans
    skewed_phrases = candidates.filter(~is_small)
    return spans.union(
        _count_windows(skewed_phrases, extract_excerpts(skewed_phrases), min_bytes)
    )


def _count_windows(
    phrases: DataFrame, excerpts: DataFrame, min_bytes: int
) -> DataFrame:
    """Find repeated spans in large buckets by counting windows and excluding the unique ones.

    A unique window has a single position, which the aggregation returns directly. This avoids the
    skew of joining on, or collecting rows under, an excerpt or window that many documents share.
    """
    excerpt_counts = count_by_key(
        excerpts, "excerpt", F.min(struct("key", "start")).alias("place")
    )
    shift = explode(sequence(lit(0), length("excerpt") - min_bytes))
    window_hash = digest(substring("excerpt", col("shift") + 1, min_bytes))
    unique_windows = (
        excerpt_counts.withColumn("shift", shift)
        .groupBy(window_hash)
        .agg(
            F.sum("uses").alias("uses"),
            F.min(struct("place.*", "shift")).alias("place"),
        )
        .filter("uses = 1")
        .groupBy("place.key", "place.start")
        .agg(collect_list("place.shift").alias("single"))
    )
    repeated_shifts = array_except(
        sequence(lit(0), col("windows") - 1), coalesce("single", array())
    )
    spans = transform(
        repeated_shifts,
        lambda shift: _span_struct(
            col("start") + shift, col("start") + shift + min_bytes
        ),
    )
    return (
        phrases.select("key", "start", "windows")
        .distinct()
        .join(unique_windows, ["key", "start"], "left")
        .select("key", spans.alias("spans"))
        .select("key", explode(_merge_sorted_spans(col("spans"))).alias("span"))
    )


def _span_struct(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _merge_sorted_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and stops must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > get(spans, i - 1).stop)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span.stop < get(spans, i + 1).start),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: _span_struct(first.start, last.stop),
    )


def _parse_phrases(texts: pa.Array, min_bytes: int) -> pa.Array:
    """Parse texts into phrases, each with its end trigger's hash and the windows starting in it."""
    parsed = PrefixFreeParse(texts.to_pylist(), min_bytes)
    text_idx, start, stop, trigger_idx = parsed.phrases
    end_triggers = (
        parsed.data[pos : pos + parsed.width]
        for pos in parsed.triggers[trigger_idx].tolist()
    )
    bucket = np.fromiter(map(xxhash.xxh3_64_intdigest, end_triggers), np.uint64).view(
        np.int64
    )
    start = start - parsed.bounds[text_idx]
    stop = stop - parsed.bounds[text_idx]
    is_run_start = run_start_mask(text_idx, bucket, start // _RUN_BYTES)
    is_run_end = np.roll(is_run_start, -1)
    phrases = struct_array(
        bucket=bucket[is_run_start],
        start=start[is_run_start].astype(np.int32),
        windows=(stop[is_run_end] - start[is_run_start]).astype(np.int32),
        periodic=~is_run_end[is_run_start],
    )
    return list_array(
        np.bincount(text_idx[is_run_start], minlength=len(texts)), phrases
    )


def _sort_buckets(excerpts: pa.Table, min_bytes: int) -> pa.Table:
    """Find the repeated spans in the excerpts of one or more complete buckets."""
    encoded = excerpts["excerpt"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = lengths(encoded.dictionary)
    parsed = PrefixFreeParse(encoded.dictionary.to_pylist(), min_bytes)
    # Duplicate excerpts are parsed only once, so mark all of their windows as repeated.
    is_duplicate = np.bincount(codes) > 1
    is_repeated = np.zeros(len(parsed.data), bool)
    is_repeated[
        concat_ranges(
            parsed.bounds[:-1][is_duplicate], sizes[is_duplicate] - min_bytes + 1
        )
    ] = True
    is_repeated[parsed.repeated_windows()] = True

    positions = np.flatnonzero(is_repeated)
    excerpt_idx = np.searchsorted(parsed.bounds, positions, "right") - 1
    packed_positions = excerpt_idx << 32 | positions - parsed.bounds[excerpt_idx]
    start, stop = merge_spans(packed_positions, packed_positions + min_bytes)
    span_counts = np.bincount(start >> 32, minlength=len(sizes))
    row_idx = np.repeat(np.arange(len(codes)), span_counts[codes])
    span_idx = concat_ranges(offsets(span_counts)[codes], span_counts[codes])
    base = excerpts["start"].to_numpy()[row_idx]
    spans = struct_array(
        start=base + start[span_idx].astype(np.int32),
        stop=base + stop[span_idx].astype(np.int32),
    )
    return pa.table({"key": excerpts["key"].take(row_idx), "span": spans})
