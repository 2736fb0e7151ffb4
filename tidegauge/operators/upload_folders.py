"""Upload folder validation, and metrics for all valid folders in a single query plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, last, max_by

from tidegauge.catalog import GROSS_MARGIN
from tidegauge.functions.numbers import WIDE_CENTS_TYPE
from tidegauge.functions.verdicts import improvement
from tidegauge.operators import kpis
from tidegauge.operators.bands import TIE_TOLERANCE
from tidegauge.operators.ledger import compute_account_balances
from tidegauge.operators.lifecycle import build_multi_company_ledger
from tidegauge.operators.points import build_metric_points
from tidegauge.operators.ranking import with_rank
from tidegauge.operators.timeline import Timeline
from tidegauge.sources.roles import (
    REQUIRED_ROLES,
    FILE_STEMS,
    format_missing_role_message,
)

_SIZE_BAND_SQL = (
    "CASE WHEN size < 20 THEN 'small' WHEN size < 200 THEN 'medium' ELSE 'large' END"
)


def folder_status(uploads: DataFrame, parsed_rows: DataFrame) -> DataFrame:
    """Return each folder's ``status`` (ok or its most severe error) and a ``detail`` message.

    ``parsed_rows`` is the output of ``parse_files``; ``uploads`` adds the folders that have no
    relevant files to parse.
    """
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{status}' AS status, {detail} AS detail)"
        for status, condition, detail in _iter_validation_checks()
    )
    return (
        parsed_rows.unionByName(uploads.select("folder"), allowMissingColumns=True)
        .groupBy("folder")
        .agg(expr(f"CASE {when_clauses} END AS verdict"))
        .select("folder", "verdict.*")
    )


def compute_folder_metrics(
    parsed_rows: DataFrame,
    failed_folders: DataFrame,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Compute monthly metrics for every folder not in ``failed_folders``.

    Sums cannot overflow, so one folder's amounts cannot fail the job for the others. Only monetary
    values too large for their column type become null.
    """
    keys = ["folder"]
    records = parsed_rows.filter("record_no > 0")
    ledger = build_multi_company_ledger(
        records.filter("stem = 'subscription'").join(failed_folders, keys, "left_anti"),
        by_subscription=records.filter("churn_key = 'subscription'"),
        by_account=records.filter("churn_key = 'account'"),
        keys=keys,
        cents_type=WIDE_CENTS_TYPE,
    )
    flows = kpis.aggregate_period_flows(compute_account_balances(ledger, keys), keys)
    return kpis.compute_metrics_from_flows(flows, keys, gross_margin)


def compute_peer_ranks(folder_metrics: DataFrame) -> DataFrame:
    """Rank folders within their size band by the latest non-null value of each main metric."""
    customer_count = last("starting_customers").over(
        Timeline(("folder",), "month").whole()
    )
    latest_metrics = (
        build_metric_points(folder_metrics.withColumn("size", customer_count))
        .filter("value IS NOT NULL")
        .groupBy(
            "folder", "metric", "direction", expr(_SIZE_BAND_SQL).alias("size_band")
        )
        .agg(F.max("month").alias("month"), max_by("value", "month").alias("value"))
        .withColumn("score", improvement("value", "direction"))
    )
    return with_rank(latest_metrics, ["metric", "size_band"], TIE_TOLERANCE).selectExpr(
        "folder",
        "metric",
        "month",
        "value",
        "size_band",
        "peers",
        "place",
        "try_divide(peers - place, peers - 1) AS percentile",
    )


def _iter_validation_checks() -> Iterator[tuple[str, str, str]]:
    """Yield (status, condition SQL, message SQL) for each folder-level check, most severe first."""
    for stem in FILE_STEMS:
        yield "missing_file", f"count_if(stem = '{stem}') = 0", f"'No CSV name contains {stem}.'"
    for stem in FILE_STEMS:
        message = f"'Two headers of the {stem} file are equal once normalised.'"
        yield "duplicate_header", f"bool_or(stem = '{stem}' AND repeats_header)", message
    for stem in FILE_STEMS:
        for role in REQUIRED_ROLES[stem]:
            condition = f"bool_or(stem = '{stem}' AND missing_role = '{role}')"
            yield "missing_column", condition, f"'{format_missing_role_message(stem, role)}'"
    for stem in FILE_STEMS:
        first_bad_record = f"min(record_no) FILTER (WHERE stem = '{stem}' AND bad_date)"
        message = f"format_string('Record %d of the {stem} file has an unreadable date.', {first_bad_record})"
        yield "bad_date", f"{first_bad_record} IS NOT NULL", message
    yield "no_start", "count(start_date) = 0", "'No subscription has a start date.'"
    yield "ok", "true", "'Both files are usable.'"
