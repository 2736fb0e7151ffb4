"""Parse exports from multiple companies, stored in an uploads table with one whole file per row.

Each folder holds one company's input. Files are selected by name alone, so only the selected
files are parsed. Headers are resolved once per file rather than once per record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    min_by,
    posexplode_outer,
    transform,
    when,
)

from tidegauge.folders import Folder
from tidegauge.functions import csv_text
from tidegauge.functions.columns import lookup, explode_variants
from tidegauge.functions.dates import parse_date_prefix
from tidegauge.functions.numbers import parse_amount
from tidegauge.functions.text import slug
from tidegauge.sources.roles import COLUMN_CANDIDATES, REQUIRED_ROLES, FILE_STEMS

_ROLES = tuple(
    dict.fromkeys(role for roles in COLUMN_CANDIDATES.values() for role in roles)
)
_IS_CANDIDATE_SQL = "contains(file_name, stem) AND endswith(file_name, '.csv')"


def read_upload_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the files at ``<root>/<folder>/<name>.csv`` into an uploads DataFrame."""
    files_df = spark.read.format("binaryFile").load(
        f"{Folder(spark, root).literal}/*/*.csv"
    )
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        "split_part(path, '/', -2) AS folder",
        "split_part(path, '/', -1) AS file_name",
        "make_valid_utf8(string(content)) AS content",
    )


def find_candidate_files(
    uploads_df: DataFrame, stems: Sequence[str] = FILE_STEMS
) -> DataFrame:
    """Return one row for each CSV upload and each stem its file name contains."""
    return _explode_stems(uploads_df, stems).filter(_IS_CANDIDATE_SQL)


def select_best_candidates(candidates_df: DataFrame) -> DataFrame:
    """For each folder and stem, select the latest upload of the file name that sorts first."""
    best_candidate = expr(
        "min(struct(file_name, -file_id AS latest_first, file_id)) AS best"
    )
    selected_df = candidates_df.groupBy("folder", "stem").agg(best_candidate)
    return selected_df.select("folder", "stem", "best.file_id", "best.file_name")


def summarize_file_selection(uploads_df: DataFrame) -> DataFrame:
    """Return the selected file (null if none) and candidate name count per folder and stem."""
    file_names_df = (
        _explode_stems(uploads_df, FILE_STEMS)
        .groupBy(
            "folder", "stem", expr(f"IF({_IS_CANDIDATE_SQL}, file_name, NULL) AS name")
        )
        .agg(F.max("file_id").alias("latest_upload"))
    )
    return file_names_df.groupBy("folder", "stem").agg(
        min_by("latest_upload", "name").alias("file_id"),
        F.min("name").alias("file_name"),
        count("name").alias("candidate_names"),
    )


def load_selected_files(
    uploads_df: DataFrame, stems: Sequence[str] = FILE_STEMS
) -> DataFrame:
    """Select the best file per folder and stem and load it with ``load_files``."""
    return load_files(
        select_best_candidates(find_candidate_files(uploads_df, stems)), uploads_df
    )


def load_files(selected_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Add ``content``, normalized ``headers`` and one ``<role>_at`` per role to each selected file.

    ``<role>_at`` is the 1-based position of the role's column in the headers, or null if absent.
    """
    # Never broadcast the file contents: text compresses so well that size estimates are too low.
    contents_df = uploads_df.select("folder", "file_id", "content")
    files_df = contents_df.join(selected_df.hint("shuffle_hash"), ["folder", "file_id"])
    headers = transform(csv_text.fields(csv_text.first_record("content")), slug)
    return files_df.withColumn("headers", headers).withColumns(
        {f"{role}_at": _find_role_position(role) for role in _ROLES}
    )


def get_column_roles(files_df: DataFrame) -> DataFrame:
    """Return the matched column name and position for each loaded file and role of its stem."""
    roles = explode_variants(
        {"role_stem": stem, "role": role, "column_position": col(f"{role}_at")}
        for stem in FILE_STEMS
        for role in COLUMN_CANDIDATES[stem]
    )
    return (
        files_df.select("folder", "stem", "headers", roles)
        .filter("stem = role_stem")
        .selectExpr(
            "folder",
            "stem",
            "role",
            "element_at(headers, column_position) AS column_name",
            "column_position",
        )
    )


def parse_typed_records(files_df: DataFrame) -> DataFrame:
    """Parse loaded files into one typed row per data record, with nulls for missing roles."""
    return (
        parse_files(files_df)
        .filter("record_no > 0")
        .drop("repeats_header", "missing_role")
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return the ``parse_typed_records`` rows plus a header placeholder (record 0) per file.

    Record 0 has no values and is present even for an empty file. On every row, ``repeats_header``
    flags duplicate column names and ``missing_role`` holds the file's first missing required role.
    """
    missing_role_cases = " ".join(
        f"WHEN stem = '{stem}' AND {role}_at IS NULL THEN '{role}'"
        for stem in FILE_STEMS
        for role in REQUIRED_ROLES[stem]
    )
    validated_df = files_df.selectExpr(
        "*",
        "size(headers) > size(array_distinct(headers)) AS repeats_header",
        f"CASE {missing_role_cases} END AS missing_role",
        """CASE WHEN stem != 'churn' THEN NULL
                WHEN subscription_at IS NOT NULL THEN 'subscription'
                WHEN account_at IS NOT NULL THEN 'account'
                ELSE 'none' END AS churn_key""",
    )
    text_exprs = [
        f"nullif(try_element_at(fields, {role}_at), '') AS {role}_text"
        for role in _ROLES
    ]
    date_sources = {
        "start_date": "start_text",
        "end_date": "end_text",
        "churn_date": "date_text",
    }
    invalid_date_sql = " OR ".join(
        f"({text_col} IS NOT NULL AND {date_col} IS NULL)"
        for date_col, text_col in date_sources.items()
    )
    return (
        validated_df.select(
            "*", posexplode_outer(csv_text.records("content")).alias("line", "record")
        )
        .withColumn("fields", when(col("line") > 0, csv_text.fields("record")))
        .selectExpr("*", *text_exprs)
        .withColumns(
            {
                date_col: parse_date_prefix(text_col)
                for date_col, text_col in date_sources.items()
            }
        )
        .select(
            "folder",
            "stem",
            expr("coalesce(line, 0L) AS record_no"),
            col("subscription_text").alias("subscription_id"),
            col("account_text").alias("account_id"),
            *date_sources,
            parse_amount("amount_text").alias("mrr"),
            expr(invalid_date_sql).alias("bad_date"),
            "churn_key",
            "repeats_header",
            "missing_role",
        )
    )


def _explode_stems(uploads_df: DataFrame, stems: Sequence[str]) -> DataFrame:
    stem = explode(lit(list(stems))).alias("stem")
    return uploads_df.select("folder", stem, "file_id", "file_name")


def _find_role_position(role: str) -> Column:
    stems = [stem for stem in FILE_STEMS if role in COLUMN_CANDIDATES[stem]]
    candidates = lookup(
        "stem", {stem: lit(list(COLUMN_CANDIDATES[stem][role])) for stem in stems}
    )
    positions = transform(candidates, lambda name: array_position("headers", name))
    return get(array_remove(positions, 0), 0).cast("int")
