"""Audit how corrected readings changed previously reported signals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, min_by

from tidegauge.functions.numbers import finite_or_null
from tidegauge.operators.bands import BAND_COLUMNS, with_bands
from tidegauge.operators.points import SERIES_TIMELINE, with_settings
from tidegauge.operators.timeline import repartition_by_series, estimate_num_partitions


def restated_signals(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the points whose signal differs between the original and the latest readings."""
    versions = readings.groupBy("series_id", "period_start").agg(
        min_by("value", "reading_id").alias("first_value"),
        max_by("value", "reading_id").alias("current_value"),
    )
    versions = repartition_by_series(
        versions, SERIES_TIMELINE, estimate_num_partitions(readings)
    ).withColumns(
        {name: finite_or_null(name) for name in ("first_value", "current_value")}
    )
    was_corrected = expr("bool_or(NOT first_value <=> current_value)").over(
        SERIES_TIMELINE.whole()
    )
    points = with_settings(versions, settings).withColumn(
        "was_corrected", was_corrected
    )
    points = points.filter("was_corrected")
    for version in ("first", "current"):
        version_points = points.withColumn("value", col(f"{version}_value"))
        banded_points = with_bands(
            version_points, SERIES_TIMELINE, col("periods_per_year")
        )
        points = banded_points.withColumn(f"{version}_signal", col("signal")).drop(
            *BAND_COLUMNS
        )
    return points.filter("first_signal != current_signal").select(
        "series_id",
        "period_start",
        "first_value",
        "current_value",
        "first_signal",
        "current_signal",
    )
