"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the full output of the previous
stage. Every stage except the last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tidegauge.folders import materialize
from tidegauge.llm.documents import read_documents
from tidegauge.llm.line_runs import drop_repeated_lines
from tidegauge.llm.mixing import mix_sources
from tidegauge.llm.near_copies import drop_near_duplicates
from tidegauge.llm.pieces import round_trip
from tidegauge.llm.queries import SOURCE_WEIGHTS
from tidegauge.llm.repetition import drop_repetitive


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that this leaves blank."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. Upsampled rows keep their id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and the SHA-256 digest of the decoded text."""
    return round_trip(docs).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each output in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
