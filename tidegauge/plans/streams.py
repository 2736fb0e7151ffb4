"""Catch-up runs of the streaming jobs: process available data, stop, and return the table.

Rerunning with the same ``state_dir`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.plans.inputs import BoardTables
from tidegauge.sources.tables import Tables
from tidegauge.streaming.events import EventListJob
from tidegauge.streaming.readings import BandAlerts, BaselineMonitorJob
from tidegauge.streaming.revenue import (
    CancellationMatchJob,
    ChurnedRevenueJob,
    MonthlyRevenueJob,
)
from tidegauge.streaming.uploads import UploadIngestJob
from tidegauge.streaming.usage import DailyUsageJob


def stream_band_alerts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Maintain band breach alerts, updating or retracting them on late or corrected readings."""
    tables = BoardTables(spark, data_dir)
    return BandAlerts(tables.settings(), state_dir).catch_up(
        tables.stream("metric_readings")
    )


def stream_baseline_monitor(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track each series' latest value, change and baseline state."""
    readings = Tables(spark, data_dir).stream("metric_readings")
    return BaselineMonitorJob(spark, state_dir).catch_up(readings)


def stream_known_event_edits(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Apply edits to the known events, handling late and duplicate deliveries."""
    tables = Tables(spark, data_dir)
    return EventListJob(tables["known_events"], state_dir).catch_up(
        tables.stream("known_event_edits")
    )


def stream_export_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest uploads and return each folder's selected files with their stored record counts."""
    return UploadIngestJob(spark, state_dir).catch_up(
        Tables(spark, data_dir).stream("export_files")
    )


def stream_monthly_mrr(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update monthly revenue, active customers and growth as subscriptions arrive."""
    subscriptions = Tables(spark, data_dir).stream("subscriptions")
    return MonthlyRevenueJob(spark, state_dir).catch_up(subscriptions)


def stream_churned_revenue(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate churned accounts, refunds and affected recurring revenue by month."""
    tables = Tables(spark, data_dir)
    return ChurnedRevenueJob(tables.subscriptions(), state_dir).catch_up(
        tables.stream("churn_events")
    )


def stream_cancellation_match(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Match cancellations to their subscriptions regardless of arrival order."""
    tables = Tables(spark, data_dir)
    job = CancellationMatchJob(spark, state_dir)
    input_stream = job.arrivals(
        tables.stream("subscriptions"), tables.stream("cancellations")
    )
    return job.catch_up(input_stream)


def stream_daily_feature_usage(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate daily usage per feature, deduplicating redelivered events."""
    return DailyUsageJob(spark, state_dir).catch_up(
        Tables(spark, data_dir).stream("feature_usage")
    )
