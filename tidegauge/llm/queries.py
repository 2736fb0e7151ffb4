"""Queries that run each operator with production settings on a directory's ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from tidegauge.llm.documents import read_documents
from tidegauge.llm.exact_copies import find_exact_duplicates
from tidegauge.llm.language import identify_languages, train_language_model
from tidegauge.llm.licenses import scan_licenses
from tidegauge.llm.line_runs import dedup_lines
from tidegauge.llm.mixing import build_mix_plan
from tidegauge.llm.near_copies import cluster_near_duplicates
from tidegauge.llm.pieces import round_trip
from tidegauge.llm.repetition import repetition_report
from tidegauge.llm.substrings import remove_repeated_substrings
from tidegauge.llm.surrogates import replace_personal_data

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
SECRET_CONFIG_KEY = "spark.tidegauge.surrogates.secret"


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with surrogates, keyed by the session's secret if one is set."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    return replace_personal_data(read_documents(spark, data_dir), secret)


def repeated_substring_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes; return counts and a hash of the remaining text."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the 75% that are not ``held_out``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix the same size as the corpus."""
    return build_mix_plan(read_documents(spark, data_dir), SOURCE_WEIGHTS)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses that each document matches or contains."""
    return scan_licenses(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence."""
    return dedup_lines(read_documents(spark, data_dir))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the group's canonical document."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return repetition_report(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )
