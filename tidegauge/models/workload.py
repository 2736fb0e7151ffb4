"""Forecast daily support tickets from a linear trend, weekday seasonality and priority mix."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    nullifzero,
    percentile,
    try_divide,
    when,
)

from tidegauge.functions.columns import explode_variants
from tidegauge.functions.text import normalize_category
from tidegauge.operators.timeline import Timeline, fill_gaps

PRIORITIES = ("low", "medium", "high", "urgent")
HALF_LIFE_DAYS = 120
MIN_WEIGHT = 1e-30
HORIZON_DAYS = 28

# A day is an incident if its count exceeds the rolling median for that weekday by this many
# Poisson standard deviations.
INCIDENT_STDDEV_THRESHOLD = 3


def forecast_tickets(
    tickets: DataFrame,
    start_date: dt.date,
    horizon: int = HORIZON_DAYS,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` ticket counts per priority and day from ``start_date``.

    The model is fitted on all days before ``start_date``, with weights that halve every
    ``half_life`` days down to ``MIN_WEIGHT``. Counts on incident days are capped first so that a
    single outage does not inflate a month of forecasts.
    """
    weight = greatest(F.pow(2, col("offset") / half_life), lit(MIN_WEIGHT))
    daily_counts = _daily_counts(tickets, start_date, horizon).withColumn(
        "weight", weight
    )
    shares = {
        name: _weighted_history_sum(name) / nullifzero(_weighted_history_sum("total"))
        for name in PRIORITIES
    }
    per_priority = explode_variants(
        {
            "priority": name,
            "day": date_add(lit(start_date), "offset"),
            "forecast": expr(f"zeroifnull(expected * {name}_share)"),
            "actual": col(name),
        }
        for name in PRIORITIES
    )
    return (
        _with_expected_counts(_with_capped_history(daily_counts))
        .withColumns({f"{name}_share": share for name, share in shares.items()})
        .filter("offset >= 0")
        .select(per_priority)
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the actual ticket count and the absolute and relative forecast error."""
    return forecasts.agg(
        expr("sum(actual) AS tickets"),
        expr("sum(abs(forecast - actual)) AS absolute_error"),
        expr("sum(abs(forecast - actual)) / nullif(sum(actual), 0) AS relative_error"),
    )


def _daily_counts(tickets: DataFrame, start_date: dt.date, horizon: int) -> DataFrame:
    """Count tickets per day of history and horizon, keeping later unpartitioned windows small."""
    valid_tickets = (
        tickets.filter(col("submitted_at") < start_date + dt.timedelta(horizon))
        .select(
            "ticket_id",
            datediff("submitted_at", lit(start_date)).alias("offset"),
            normalize_category("priority").alias("priority"),
        )
        .filter(col("priority").isin(*PRIORITIES))
        .distinct()
    )
    calendar = tickets.sparkSession.range(0, horizon, numPartitions=1)
    daily_counts = (
        valid_tickets.unionByName(
            calendar.selectExpr("int(id) AS offset"), allowMissingColumns=True
        )
        .groupBy("offset")
        .agg(
            count("priority").alias("total"),
            *(expr(f"count_if(priority = '{name}') AS {name}") for name in PRIORITIES),
        )
    )
    return fill_gaps(
        daily_counts, Timeline(period="offset"), zero=["total", *PRIORITIES]
    )


def _with_capped_history(daily_counts: DataFrame) -> DataFrame:
    """Add ``seen``: historical daily totals since the first ticket, capped on incident days."""
    first_ticket_offset = expr("min(IF(total > 0, offset, NULL))").over(
        Window.partitionBy()
    )
    median_window = _weekday_window().orderBy("offset").rowsBetween(-4, 4)
    cap = f"usual + {INCIDENT_STDDEV_THRESHOLD} * sqrt(usual + 1)"
    return (
        daily_counts.withColumn(
            "seen", when(col("offset").between(first_ticket_offset, -1), col("total"))
        )
        .withColumn("usual", percentile("seen", 0.5).over(median_window))
        .withColumn("seen", expr(f"IF(seen > {cap}, {cap}, seen)"))
    )


def _weighted_history_sum(count_column: str) -> Column:
    return expr(f"sum(IF(offset < 0, weight * {count_column}, 0))").over(
        Window.partitionBy()
    )


def _weekday_window() -> WindowSpec:
    return Window.partitionBy(expr("pmod(offset, 7)"))


def _with_expected_counts(daily_counts: DataFrame) -> DataFrame:
    """Add ``expected``: the weighted linear trend of ``seen``, scaled by the weekday factor."""
    global_window = Window.partitionBy()

    def weighted_mean(value: str, window: WindowSpec = global_window) -> Column:
        total, weight = (
            expr(f"sum(nvl2(seen, weight, 0) * {x})").over(window) for x in (value, 1)
        )
        return try_divide(total, weight)

    history_stats = {
        "level": weighted_mean("seen"),
        "middle": weighted_mean("offset"),
        "days_seen": count("seen").over(global_window),
        "weekday_level": weighted_mean("seen", _weekday_window()),
    }
    covariance = weighted_mean("(offset - middle) * (seen - level)")
    slope = try_divide(covariance, weighted_mean("pow(offset - middle, 2)"))
    # Ignore the slope if history is shorter than twice the default horizon; it is mostly noise.
    trend = f"level + IF(days_seen >= {2 * HORIZON_DAYS}, slope * (offset - middle), 0)"
    weekday_factor = "coalesce(weekday_level / nullif(level, 0), 1)"
    fitted = daily_counts.withColumns(history_stats).withColumn("slope", slope)
    return fitted.withColumn(
        "expected", expr(f"greatest({trend}, 0) * {weekday_factor}")
    )
