"""Deduplicate streams, including those with heavily repeated keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` over the lifetime of the stream, treating null as a regular key.

    Spark's stateful deduplication has no map-side step and would send every duplicate of a key to
    one task, so each Arrow batch is deduplicated before the shuffle to limit skew.
    """
    return deduplicate_within_batches(stream_df, key).dropDuplicates([key])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key`` in each Arrow batch, without a shuffle or state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)
