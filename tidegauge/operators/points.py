"""Board points: the common input schema for all signal operators.

A board point is one period of one series. In addition to its timeline's columns, it has:

- ``value``: a finite number or null;
- ``metric`` and ``direction``: the metric name, and ``lower`` if lower values are better;
- ``periods_per_year``: 365, 52, 12 or 4;
- ``shown_periods``: how many of the latest points the board shows, null for all;
- ``caution``: whether the value comes from a small customer or revenue base.

Points are built from readings submitted by a board's owner or from a monthly metric table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, max_by, when

from tidegauge import catalog
from tidegauge.functions.columns import lookup, explode_variants
from tidegauge.functions.numbers import finite_or_null
from tidegauge.functions.verdicts import (
    caution_for_metric,
    has_small_customer_base,
    has_small_revenue_base,
)
from tidegauge.operators.timeline import Timeline, repartition_by_series, with_recency

SERIES_TIMELINE = Timeline(("series_id",), "period_start")


def get_latest_readings(
    readings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Deduplicate readings, keeping the highest ``reading_id`` per series and period.

    Uses an aggregation rather than a window, so resubmitted readings are combined before the
    shuffle. The result is then repartitioned by series if ``num_partitions`` is given.
    """
    points = readings.groupBy("series_id", "period_start").agg(
        F.max("reading_id").alias("reading_id"),
        max_by("value", "reading_id").alias("value"),
        max_by("starting_base", "reading_id").alias("starting_base"),
    )
    # The repartition must not come last, or a downstream join could override its partition count.
    return repartition_by_series(points, SERIES_TIMELINE, num_partitions).withColumn(
        "value", finite_or_null("value")
    )


def get_series_settings(series: DataFrame, boards: DataFrame) -> DataFrame:
    """Return each series with its board's ``frequency`` and ``shown_periods``."""
    custom_sql = f"greatest(1, coalesce(nullif(custom_periods, 0), {catalog.DEFAULT_CUSTOM_PERIODS}))"
    shown_periods = lookup(
        "period_choice", catalog.PERIOD_CHOICES | {"custom": expr(custom_sql)}
    )
    board_settings = boards.select(
        "board_id", "frequency", shown_periods.alias("shown_periods")
    )
    return series.join(board_settings, "board_id", "left")


def with_settings(points: DataFrame, settings: DataFrame) -> DataFrame:
    """Add each series' settings. An unknown series or frequency defaults to monthly."""
    periods_per_year = lookup(
        "frequency", catalog.PERIODS_PER_YEAR, default=catalog.DEFAULT_WINDOW
    )
    return points.join(settings, "series_id", "left").withColumn(
        "periods_per_year", periods_per_year
    )


def build_reading_points(points: DataFrame, settings: DataFrame) -> DataFrame:
    """Build board points from the output of ``get_latest_readings`` and ``get_series_settings``."""
    has_small_base = caution_for_metric(
        "metric",
        has_small_customer_base("starting_base"),
        has_small_revenue_base("starting_base", "value"),
    )
    return with_settings(points, settings).withColumn("caution", has_small_base)


def unpivot_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Explode each row into one row per metric, adding ``metric`` and ``value``.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so later windows avoid a shuffle.
    """
    variants = (
        {"metric": name, "value": expr(f"double(`{name}`)")} for name in metrics
    )
    return df.select("*", explode_variants(variants))


def build_metric_points(df: DataFrame, shown_periods: int | None = None) -> DataFrame:
    """Build board points from the five main metrics of a monthly metric table."""
    caution_flags = col("customer_churn_caution"), col("revenue_churn_caution")
    return unpivot_metrics(df, catalog.MAIN_METRICS).withColumns(
        {
            "direction": lookup(
                "metric", dict.fromkeys(catalog.CHURN_METRICS, "lower"), "higher"
            ),
            "periods_per_year": lit(catalog.PERIODS_PER_YEAR["monthly"]),
            "shown_periods": lit(shown_periods).cast("int"),
            "caution": caution_for_metric("metric", *caution_flags),
        }
    )


def with_visibility(points: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``recency`` and ``visible``. Hidden points are retained as history for calculations."""
    return with_recency(points, timeline).withColumn(
        "visible", expr("shown_periods IS NULL OR recency <= shown_periods")
    )


def with_value_age(points: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``age``: 1 for a series' latest value, 2 for the previous one; null for null values.

    This lets latest-value calculations use a single aggregation instead of a sliding window.
    """
    remaining_count = count("value").over(timeline.from_here())
    return points.withColumn("age", when(isnotnull("value"), remaining_count))
