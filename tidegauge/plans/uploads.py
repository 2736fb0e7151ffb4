"""Queries over multiple companies' uploaded CSV exports, from file selection to summary boards."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.catalog import BOARD_K, DEFAULT_WINDOW, GROSS_MARGIN
from tidegauge.jobs import upload_run
from tidegauge.operators.upload_folders import compute_peer_ranks
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sources import uploads
from tidegauge.sources.tables import Tables

_RECORD_COLUMNS = ("folder", "record_no", "subscription_id", "account_id")


def export_file_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the subscription file and the churn file in each upload folder."""
    return uploads.summarize_file_selection(_read_uploads(spark, data_dir))


def export_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-to-role mapping for each selected file."""
    return uploads.get_column_roles(
        uploads.load_selected_files(_read_uploads(spark, data_dir))
    )


def export_subscription_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all companies' subscription records as one typed table."""
    files = uploads.load_selected_files(
        _read_uploads(spark, data_dir), ["subscription"]
    )
    records = uploads.parse_typed_records(files)
    subscriptions = records.select(
        *_RECORD_COLUMNS, "start_date", "end_date", "mrr", "bad_date"
    )
    return OutputDirectory(spark, output_dir).publish(
        "subscription_rows", subscriptions
    )


def export_churn_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all companies' churn records as one typed table, including their join key."""
    files = uploads.load_selected_files(_read_uploads(spark, data_dir), ["churn"])
    churn = uploads.parse_typed_records(files).select(
        *_RECORD_COLUMNS, "churn_date", "bad_date", "churn_key"
    )
    return OutputDirectory(spark, output_dir).publish("churn_rows", churn)


def export_folder_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate folders for the metric job and quarantine invalid ones with the failure reason."""
    return upload_run.validate_folders(
        _read_uploads(spark, data_dir), OutputDirectory(spark, output_dir)
    )


def export_folder_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Write the monthly metric table for every valid folder."""
    files = _read_uploads(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    return upload_run.publish_folder_metrics(files, output, gross_margin)


def export_folder_boards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = DEFAULT_WINDOW,
    k: float = BOARD_K,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Write a summary board of risks and opportunities for every valid folder."""
    files = _read_uploads(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    return upload_run.publish_folder_boards(files, output, window, k, gross_margin)


def export_folder_peer_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each company's latest growth and churn ranks among peers of similar size."""
    files = _read_uploads(spark, data_dir)
    output = OutputDirectory(spark, output_dir)
    metrics_df = upload_run.publish_folder_metrics(files, output)
    return output.publish("peer_ranks", compute_peer_ranks(metrics_df))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["export_files"]
