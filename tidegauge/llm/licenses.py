"""Licence detection by canonical digest lookup, using only built-in Spark functions.

Each text is canonicalized: it is lowercased, spellings are standardized, and copyright lines, list
markers and non-alphanumeric characters are removed. The SHA-256 of the full text is hash-joined to
the digests of known licences. Each paragraph and line is also hashed and joined, to detect headers
and notices in longer documents. Matching is exact by design: one changed word prevents a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    printf,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidegauge.folders import Folder, materialize
from tidegauge.llm.documents import document_key, repeat_rows, sanitize_text
from tidegauge.llm.license_texts import (
    EQUIVALENT_SPELLINGS,
    NAMES,
    NOTICE_PREFIXES,
    TEXTS,
)

# Catalogues with up to this many digests are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_DIGESTS = 200_000

_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]"
_COPYRIGHT_LINE_PATTERN = (
    r"copyright[ :]*+(?:copyright|\d{4}|[\[<{]).*"
    rf"(?:\n{_NON_ALPHANUMERIC_PATTERN}*+all rights reserved{_NON_ALPHANUMERIC_PATTERN}*+$)?"
)
_LIST_MARKER_PATTERN = r"(?:\d{1,2}|[a-z])[.)] "
_IGNORED_PATTERN = rf"(?md)^{_NON_ALPHANUMERIC_PATTERN}*+(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match documents against a licence catalogue, returning one row per input row.

    The output columns are ``doc_id``, ``canonical_sha256``, ``text_license`` (the licence matching
    the full text, or null) and ``licenses`` (a sorted list of the licences matching the full text
    or any paragraph or line).

    ``catalogue`` has the columns ``license`` and ``text``. If several licences share a canonical
    text, the first by name is used. Null text is treated as empty, and an empty canonical form
    never matches. Document IDs may be null or duplicated.
    """
    catalogue = builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    license_digests_df = (
        catalogue.select(
            "license", _digest(_canonicalize_lines(sanitize_text())).alias("digest")
        )
        .filter(col("digest") != _digest(lit("")))
        .groupBy("digest")
        .agg(F.min("license").alias("license"))
    )
    license_digests_df = materialize(license_digests_df, "license-digests")
    if license_digests_df.count() <= MAX_BROADCAST_DIGESTS:
        license_digests_df = broadcast(license_digests_df)

    parts = concat(array("form"), split("form", "\n\n"), split("form", "\n"))
    digests = transform(array_distinct(parts), _digest)
    is_full_text = col("part") == 0
    results_df = (
        docs.select(
            document_key().alias("key"),
            _canonicalize_lines(sanitize_text()).alias("form"),
        )
        .select("key", posexplode(digests).alias("part", "digest"))
        .join(license_digests_df, "digest", "left")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy("key")
        .agg(
            count_if(is_full_text).alias("n_rows"),
            F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
            F.max(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    return repeat_rows(results_df, "n_rows").select(
        "key.doc_id", "canonical_sha256", "text_license", "licenses"
    )


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default licence catalogue.

    Includes common short licences (with and without titles), file headers and one-line notices.
    """

    def explode_literals(values, name: str) -> Column:
        return explode(lit(list(values))).alias(name)

    def create_license_df(pairs: list[tuple[str, str]]) -> DataFrame:
        rows = (
            struct(lit(spdx).alias("license"), lit(text).alias("text"))
            for spdx, text in pairs
        )
        return spark.range(0, 1, 1, 1).select(inline(array(*rows)))

    title_templates = ("", "%s License", "The %s License", "The %1$s License (%1$s)")
    texts_df = create_license_df(list(TEXTS.items())).select(
        "*", explode_literals(title_templates, "title")
    )
    texts_df = texts_df.select(
        "license", concat(printf("title", "license"), "text").alias("text")
    )

    spdx_ids = sorted({*TEXTS, *NAMES})
    notices_df = (
        create_license_df(
            [(spdx, name) for spdx in spdx_ids for name in (spdx, *NAMES.get(spdx, ()))]
        )
        .select("*", explode_literals(NOTICE_PREFIXES, "opening"))
        .select("*", explode_literals(("", "a", "the"), "article"))
        .select("*", explode_literals(("", "License"), "ending"))
        .select("license", concat_ws(" ", "opening", "article", "text", "ending"))
    )
    return texts_df.union(notices_df)


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """A catalogue from a folder with one file per licence, such as ``GPL-3.0-only.txt``."""
    files_df = spark.read.text(Folder(spark, folder).literal, wholetext=True)
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(license_name.alias("license"), col("value").alias("text"))


def _canonicalize_lines(text: Column) -> Column:
    """Convert text to its canonical form, preserving newlines."""
    text = lower(text)
    for variant, standard in EQUIVALENT_SPELLINGS:
        text = replace(text, lit(variant), lit(standard))
    return regexp_replace(
        regexp_replace(text, _IGNORED_PATTERN, ""), f"{_NON_ALPHANUMERIC_PATTERN}+", ""
    )


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256)
