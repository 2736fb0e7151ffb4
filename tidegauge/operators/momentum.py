"""Momentum signals based on period-over-period and year-over-year changes in a metric."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, col, date_sub, expr, lag, when

from tidegauge.catalog import PERIODS_PER_YEAR
from tidegauge.functions.columns import lookup
from tidegauge.functions.verdicts import change_tone, overall_tone
from tidegauge.operators.timeline import Timeline


def with_momentum(points: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``previous_change`` and ``seasonal_change``. All points must have a non-null value.

    The lags are one row and ``periods_per_year`` rows, regardless of calendar gaps.
    """
    window = timeline.ordered()
    seasonal_lags = {
        offset: lag("value", offset).over(window)
        for offset in PERIODS_PER_YEAR.values()
    }
    return points.withColumns(
        {
            "previous_change": col("value") - lag("value").over(window),
            "seasonal_change": col("value") - lookup("periods_per_year", seasonal_lags),
        }
    )


def latest_change_agg(baseline_condition: str, tolerance: float = 0.0) -> Column:
    """Return an aggregate for the latest value minus the value matching ``baseline_condition``.

    Requires an ``age`` column. A change with an absolute value below ``tolerance`` counts as 0.
    """
    change_sql = f"max(value) FILTER (WHERE age = 1) - max(value) FILTER (WHERE {baseline_condition})"
    return expr(f"IF(abs({change_sql}) < {tolerance:e}, 0, {change_sql})")


def with_momentum_tones(changes: DataFrame) -> DataFrame:
    """Classify both changes by ``direction``; risk in either takes precedence over opportunity."""
    return changes.withColumns(
        {
            "previous_tone": change_tone("previous_change", "direction"),
            "seasonal_tone": change_tone("seasonal_change", "direction"),
        }
    ).withColumn("momentum_tone", overall_tone("previous_tone", "seasonal_tone"))


def with_calendar_momentum(points: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the year-over-year change by calendar date, so gaps cannot shift the comparison.

    For a weekly ``frequency``, a year is 52 weeks so that weekdays align. Each point is exploded
    into a value row keyed by its own date and a probe row keyed by the date a year earlier. This
    needs only a sort within each series, whereas a self-join would shuffle all points twice more.
    """
    period = col(timeline.period)
    year_ago = lookup(
        "frequency", {"weekly": date_sub(period, 364)}, add_months(period, -12)
    )
    date_window = Window.partitionBy(*timeline.keys, "year_ago_period")
    return (
        points.selectExpr("*", "explode(array(false, true)) AS _asks")
        .withColumn("year_ago_period", when(col("_asks"), year_ago).otherwise(period))
        .withColumn(
            "year_ago_value", expr("max(IF(_asks, NULL, value))").over(date_window)
        )
        .filter("_asks")
        .selectExpr("* EXCEPT (_asks)", "value - year_ago_value AS seasonal_change")
    )
