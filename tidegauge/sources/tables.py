"""Read input tables from ``<data_dir>/<name>.parquet``, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.folders import Folder
from tidegauge.sources.roles import normalize_churn, normalize_subscriptions

# Timestamps are timezone-naive UTC, so results do not depend on the session time zone.
SCHEMAS = {
    "accounts": """
        account_id string, account_name string, industry string, country string,
        signup_date date, referral_source string, plan_tier string, seats int,
        is_trial boolean, churn_flag boolean""",
    "subscriptions": """
        subscription_id string, account_id string, start_date date, end_date date,
        plan_tier string, seats int, mrr_amount string, arr_amount decimal(18,2),
        is_trial boolean, upgrade_flag boolean, downgrade_flag boolean, churn_flag boolean,
        billing_frequency string, auto_renew_flag boolean""",
    "churn_events": """
        churn_event_id string, account_id string, churn_date date, reason_code string,
        refund_amount_usd decimal(18,2), preceding_upgrade_flag boolean,
        preceding_downgrade_flag boolean, is_reactivation boolean, feedback_text string""",
    "cancellations": """
        cancellation_id bigint, sub_id string, customer_id string, cancelled_at timestamp_ntz""",
    "feature_usage": """
        usage_id string, subscription_id string, usage_date date, feature_name string,
        usage_count int, usage_duration_secs int, error_count int, is_beta_feature boolean""",
    "support_tickets": """
        ticket_id string, account_id string, submitted_at timestamp_ntz, closed_at timestamp_ntz,
        resolution_time_hours double, priority string, first_response_time_minutes int,
        satisfaction_score int, escalation_flag boolean""",
    "export_files": """
        file_id bigint, folder string, file_name string, content string,
        uploaded_at timestamp_ntz""",
    "boards": """
        board_id bigint, board_name string, frequency string, period_choice string,
        custom_periods int, scenario_count int, scenarios array<struct<label:string,k:string>>""",
    "metric_series": """
        series_id bigint, board_id bigint, segment string, metric string, label string,
        value_format string, direction string""",
    "metric_readings": """
        reading_id bigint, series_id bigint, period_start date, value double,
        starting_base bigint, received_at timestamp_ntz""",
    "known_events": """
        event_id bigint, board_id bigint, event_month date, label string, is_rebase boolean""",
    "known_event_edits": """
        edit_id bigint, event_id bigint, board_id bigint, action string, month_text string,
        label string, is_rebase boolean, edited_at timestamp_ntz""",
}


class Tables:
    """Batch and streaming readers for the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def subscriptions(self, *extra_columns: str) -> DataFrame:
        """Read the subscription export and map its columns to the standard schema."""
        return normalize_subscriptions(
            self.spark.read.parquet(self._path("subscriptions")), extra_columns
        )

    def churn(self, name: str = "churn_events", *extra_columns: str) -> DataFrame:
        """Read a churn export and map its columns to the standard schema."""
        return normalize_churn(self.spark.read.parquet(self._path(name)), extra_columns)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder.literal}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return (self.folder / f"{name}.parquet").literal
