"""Recurring-revenue metrics and summary boards for a single company."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegauge import catalog
from tidegauge.catalog import BOARD_K, GROSS_MARGIN
from tidegauge.folders import materialize
from tidegauge.functions.columns import lookup
from tidegauge.functions.verdicts import range_tone
from tidegauge.operators import breakdowns, company, kpis, lifecycle, narratives, views
from tidegauge.operators.bands import BAND_COLUMNS, TIE_TOLERANCE, with_bands
from tidegauge.operators.points import unpivot_metrics
from tidegauge.operators.timeline import Timeline
from tidegauge.sinks.outputs import OutputDirectory
from tidegauge.sources.tables import Tables

SEGMENT_BY = ("industry", "country")


def subscription_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metrics' base table: subscriptions joined to their account's churn events."""
    tables = Tables(spark, data_dir)
    churn = tables.churn("churn_events", "churn_event_id")
    lifecycle_df = lifecycle.build_lifecycle_rows(tables.subscriptions(), churn).select(
        "subscription_id",
        "account_id",
        "churn_event_id",
        "start_month",
        "end_month",
        "churn_month",
        "inactive_month",
        "mrr",
    )
    return OutputDirectory(spark, output_dir).publish(
        "subscription_lifecycle", lifecycle_df
    )


def monthly_kpis(
    spark: SparkSession, data_dir: str, gross_margin: float = GROSS_MARGIN
) -> DataFrame:
    """Compute monthly revenue, customer counts, churn rates and raw lifetime value."""
    tables = Tables(spark, data_dir)
    return kpis.compute_monthly_kpis(
        tables.subscriptions(), tables.churn(), gross_margin
    )


def kpis_by_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs from a churn export keyed by the cancelled subscription."""
    tables = Tables(spark, data_dir)
    return kpis.compute_monthly_kpis(
        tables.subscriptions(), tables.churn("cancellations")
    )


def kpis_without_churn_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs from subscription dates only, without joining churn data."""
    return kpis.compute_monthly_kpis(Tables(spark, data_dir).subscriptions())


def kpis_latest_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs using each account's latest churn to avoid double-counting revenue."""
    tables = Tables(spark, data_dir)
    return kpis.compute_monthly_kpis(
        tables.subscriptions(), lifecycle.get_latest_churn(tables.churn())
    )


def monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gross_margin: float = GROSS_MARGIN,
) -> DataFrame:
    """Write the full metric table as CSV: KPIs, growth, smoothed churn and caution flags."""
    metrics_df = _build_metric_table(Tables(spark, data_dir), gross_margin)
    return OutputDirectory(spark, output_dir).publish(
        "monthly_metrics", metrics_df, "csv"
    )


def metric_records_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metric table as one JSON record per month, for a front end."""
    records = company.front_end_records(_build_metric_table(Tables(spark, data_dir)))
    return OutputDirectory(spark, output_dir).publish("metric_records", records, "json")


def band_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write band chart data for each scenario, period selection and main metric."""
    charts = company.chart_data(_build_metric_table(Tables(spark, data_dir)))
    return OutputDirectory(spark, output_dir).publish(
        "charts", charts, "csv", company.CHART
    )


def company_board(spark: SparkSession, data_dir: str, k: float = BOARD_K) -> DataFrame:
    """Summarize each main metric's latest range, momentum, persistence, baseline and cautions."""
    summary = company.summary(_build_metric_table(Tables(spark, data_dir)), k=k)
    return summary.select(*company.BOARD_COLUMNS)


def company_narratives(
    spark: SparkSession,
    data_dir: str,
    k: float = BOARD_K,
    shown_periods: int | None = None,
) -> DataFrame:
    """Generate text summaries of the company's board, one row per main metric."""
    metrics_df = _build_metric_table(Tables(spark, data_dir))
    narratives_df = narratives.with_narratives(
        company.summary(metrics_df, k=k, shown_periods=shown_periods)
    )
    return narratives_df.select(
        "metric", "metric_name", "month", "value_text", *narratives.TEXT_COLUMNS
    )


def company_rebased_bands(
    spark: SparkSession, data_dir: str, k: float = BOARD_K
) -> DataFrame:
    """Compute bands for the main metrics, resetting at each of the company's rebase events."""
    tables = Tables(spark, data_dir)
    return company.rebased_bands(_build_metric_table(tables), tables["known_events"], k)


def company_board_detail(
    spark: SparkSession,
    data_dir: str,
    shown_periods: int = catalog.DEFAULT_CUSTOM_PERIODS,
) -> DataFrame:
    """Return the latest months of each main metric, with all signals and the latest known event."""
    tables = Tables(spark, data_dir)
    metrics_df = _build_metric_table(tables)
    known_events = tables["known_events"]
    return company.detail(metrics_df, known_events, shown_periods=shown_periods)


def company_chart_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenarios: Sequence[catalog.Scenario] = catalog.STANDARD_SCENARIOS,
    custom_periods: int = catalog.DEFAULT_CUSTOM_PERIODS,
) -> DataFrame:
    """Write all chart data for every scenario, frequency and period selection."""
    tables = Tables(spark, data_dir)
    metrics_df = _build_metric_table(tables)
    known_events = tables["known_events"]
    views_df = views.chart_views(metrics_df, known_events, scenarios, custom_periods)
    return OutputDirectory(spark, output_dir).publish("chart_views", views_df)


def segment_monthly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment_by: Sequence[str] = SEGMENT_BY,
) -> DataFrame:
    """Write monthly metrics segmented by the given account columns."""
    metrics_df = _build_segment_table(Tables(spark, data_dir), segment_by)
    return OutputDirectory(spark, output_dir).publish(
        "segment_monthly_metrics", metrics_df
    )


def segment_bands(
    spark: SparkSession, data_dir: str, segment_by: Sequence[str] = SEGMENT_BY
) -> DataFrame:
    """Flag band breaches in each segment's main metrics for all standard scenarios."""
    metrics_df = _build_segment_table(Tables(spark, data_dir), segment_by)
    tone = range_tone("signal", "direction").alias("tone")
    bands_df = company.main_metric_bands(
        metrics_df, segment_by, tolerance=TIE_TOLERANCE
    )
    return bands_df.select(
        *segment_by, "metric", "scenario", "month", "value", *BAND_COLUMNS, tone
    )


def segment_boards(
    spark: SparkSession,
    data_dir: str,
    segment_by: Sequence[str] = SEGMENT_BY,
    k: float = BOARD_K,
) -> DataFrame:
    """Build a summary board per segment to drill down into company-wide signals."""
    metrics_df = materialize(
        _build_segment_table(Tables(spark, data_dir), segment_by), "segment-metrics"
    )
    summary = company.summary(metrics_df, segment_by, k, tolerance=TIE_TOLERANCE)
    return summary.select(*segment_by, *company.BOARD_COLUMNS)


def kpis_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, customers and churn by day, week, month and quarter."""
    return breakdowns.aggregate_by_frequency(Tables(spark, data_dir).subscriptions())


def kpi_bands_by_frequency(
    spark: SparkSession, data_dir: str, k: float = BOARD_K
) -> DataFrame:
    """Compute one-year rolling bands for growth and churn at every frequency."""
    metrics = ("mrr_growth_rate", *catalog.CHURN_METRICS)
    points = unpivot_metrics(kpis_by_frequency(spark, data_dir), metrics)
    timeline = Timeline(("frequency", "metric"), "period_start")
    bands_df = with_bands(
        points, timeline, lookup("frequency", catalog.PERIODS_PER_YEAR), k
    )
    return bands_df.select(
        "frequency", "metric", "period_start", "value", *BAND_COLUMNS
    )


def plan_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MRR and exact customer counts by plan, by billing frequency, by both and in total."""
    subscriptions = Tables(spark, data_dir).subscriptions(
        "plan_tier", "billing_frequency"
    )
    return breakdowns.aggregate_by_plan(subscriptions)


def _build_metric_table(
    tables: Tables, gross_margin: float = GROSS_MARGIN
) -> DataFrame:
    return kpis.monthly_metrics(tables.subscriptions(), tables.churn(), gross_margin)


def _build_segment_table(tables: Tables, segment_by: Sequence[str]) -> DataFrame:
    subscriptions = tables.subscriptions()
    churn = tables.churn()
    return kpis.compute_segment_metrics(
        subscriptions, churn, tables["accounts"], segment_by
    )
