"""Shared document helpers for text sanitisation, word matching and join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tidegauge.folders import Folder

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_KEY_TYPE = "struct<unnamed:boolean, doc_id:bigint, text_hash:bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents.parquet`` of a data folder."""
    return spark.read.parquet((Folder(spark, data_dir) / "documents.parquet").literal)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def digest(value: Column) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash, for use as a compact shuffle key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null join key that distinguishes documents with duplicate or null ids.

    Keys sort by id, nulls last. Rows with the same id and text share a key.
    """
    # Match the type read back from Parquet. Otherwise a join casts the key and reshuffles the texts.
    return struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(_KEY_TYPE)


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_col``."""
    repeat_idx = explode(sequence(lit(1), col(count_col)))
    return df.filter(col(count_col) > 0).withColumn("_turn", repeat_idx).drop("_turn")
