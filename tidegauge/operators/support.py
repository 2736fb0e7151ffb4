"""Support ticket metrics: volume anomalies, and response and resolution times by segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    expr,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
)

from tidegauge.functions.columns import sum_columns
from tidegauge.functions.dates import period_date, period_number
from tidegauge.functions.numbers import finite_or_null
from tidegauge.functions.text import normalize_category
from tidegauge.operators.bands import BAND_COLUMNS, TIE_TOLERANCE, with_bands
from tidegauge.operators.joins import asof_join
from tidegauge.operators.timeline import Timeline, fill_gaps

# Sentinel epoch day for open-ended intervals, later than any real date.
_OPEN_END_DAY = 2**31 - 1

# Reduces an account's start dates, latest first, to the disjoint intervals in ``taken``. ``free``
# holds the intervals not assigned to a later start. Each start adds its own interval to ``free``
# and is then assigned the free portions that precede its end.
_ACTIVE_INTERVALS_SQL = """
    aggregate(
        starts,
        struct(
            CAST(array() AS array<struct<since:int, until:int>>) AS free,
            CAST(array() AS array<struct<since:int, until:int, start_date:date>>) AS taken),
        (so_far, s) -> struct(
            transform(
                filter(array_prepend(so_far.free, s.own), f -> f.until > s.until),
                f -> struct(greatest(f.since, s.until) AS since, f.until AS until)) AS free,
            concat(so_far.taken, transform(
                filter(array_prepend(so_far.free, s.own), f -> f.since < s.until),
                f -> struct(
                    f.since AS since, least(f.until, s.until) AS until, s.start_date AS start_date
                ))) AS taken),
        all_days -> all_days.taken)"""

_SEAT_BAND_SQL = """
    CASE WHEN seats < 10 THEN 'small'
         WHEN seats < 50 THEN 'medium'
         WHEN seats >= 50 THEN 'large' END"""


def compute_workload_bands(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute weekly ticket counts per industry with rolling 52-week bands."""
    industry_timeline = Timeline(("industry",))
    week = period_number("submitted_at", "weekly")
    weekly_counts = (
        tickets.select("ticket_id", "account_id", week.alias("period"))
        .distinct()
        .groupBy("account_id", "period")
        .agg(count("*").alias("value"))
        .join(accounts.select("account_id", "industry"), "account_id", "left")
        .groupBy("industry", "period")
        .agg(*sum_columns(["value"]))
    )
    filled_counts = fill_gaps(
        weekly_counts,
        industry_timeline,
        zero=["value"],
        until=tickets.agg(F.max(week)).scalar(),
    )
    return with_bands(
        filled_counts, industry_timeline, window=52, tolerance=TIE_TOLERANCE
    ).select(
        "industry",
        period_date("period", "weekly").alias("week_start"),
        col("value").alias("tickets"),
        *BAND_COLUMNS,
    )


def get_effective_terms(account_days: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the latest-started active subscription's ``terms`` per ``account_id`` and ``day``.

    Ties are broken by the highest subscription ID; ``terms`` is null if none is active. A range
    join would pair each of a reseller's days with all of its subscriptions. To avoid this fan-out,
    the latest active start date is resolved first, using one row per start date, and only the
    subscriptions starting on that date are joined.
    """
    subscription_intervals = subscriptions.filter(
        "account_id IS NOT NULL AND start_date IS NOT NULL"
    ).withColumn("until", coalesce(unix_date("end_date"), lit(_OPEN_END_DAY)))
    # Among subscriptions with the same start date, the effective one between two consecutive end
    # dates is the one with the highest ID that lasts at least until the later of the two.
    end_timeline = Timeline(("account_id", "start_date"), "until")
    effective_intervals = (
        subscription_intervals.groupBy(*end_timeline.keys, "until")
        .agg(F.max(struct("subscription_id", "terms")).alias("best"))
        .withColumns(
            {
                "best": F.max("best").over(end_timeline.from_here()),
                "since": lag("until", 1, -_OPEN_END_DAY).over(end_timeline.ordered()),
            }
        )
    )
    join_condition = expr("""owner = account_id AND start_date = latest_start
           AND since <= unix_date(day) AND unix_date(day) < until""")
    return (
        _get_latest_active_start(account_days, subscription_intervals)
        .join(
            effective_intervals.withColumnRenamed("account_id", "owner"),
            join_condition,
            "left",
        )
        .select("account_id", "day", "best.terms")
    )


def _get_latest_active_start(
    account_days: DataFrame, subscription_intervals: DataFrame
) -> DataFrame:
    """Return ``latest_start``, the latest start of any active subscription, per account and day.

    Each account's distinct start dates are converted to disjoint intervals in which the result is
    constant. An as-of join then matches each day to its interval.
    """
    start_timeline = Timeline(("account_id",), "start_date")
    next_start = lead(unix_date("start_date"), 1, _OPEN_END_DAY).over(
        start_timeline.ordered()
    )
    start_interval = struct(
        unix_date("start_date").alias("since"), next_start.alias("until")
    )
    sorted_starts = sort_array(
        collect_list(struct("start_date", "until", "own")), asc=False
    )
    active_intervals = (
        subscription_intervals.groupBy("account_id", "start_date")
        .agg(F.max("until").alias("until"))
        .withColumn("own", start_interval)
        .groupBy("account_id")
        .agg(sorted_starts.alias("starts"))
        .selectExpr("account_id", f"explode({_ACTIVE_INTERVALS_SQL}) AS stretch")
        .withColumn("day", date_from_unix_date("stretch.since"))
    )
    account_days = account_days.select("account_id", "day").distinct()
    return asof_join(
        account_days, active_intervals, Timeline(("account_id",), "day"), "stretch"
    ).selectExpr(
        "account_id",
        "day",
        "IF(unix_date(day) < stretch.until, stretch.start_date, NULL) AS latest_start",
    )


def compute_latency_by_plan(tickets: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute response and resolution times by the plan and seat band in effect at submission.

    Percentiles are exact, computed from a histogram of ticket counts per response time.
    """
    seat_band = expr(_SEAT_BAND_SQL).alias("seat_band")
    terms = struct(normalize_category("plan_tier").alias("plan_tier"), seat_band)
    resolution_hours = when(
        col("resolution_time_hours") >= 0, finite_or_null("resolution_time_hours")
    )
    ticket_times = tickets.select(
        "ticket_id",
        "account_id",
        to_date("submitted_at").alias("day"),
        col("first_response_time_minutes").alias("minutes"),
        resolution_hours.alias("hours"),
        "escalation_flag",
    )
    effective_terms = get_effective_terms(
        ticket_times, subscriptions.withColumn("terms", terms)
    )
    latency_timeline = Timeline(("plan_tier", "seat_band"), "minutes")
    histogram = (
        ticket_times.distinct()
        .join(effective_terms, ["account_id", "day"], "left")
        .groupBy("terms.plan_tier", "terms.seat_band", "minutes")
        .agg(
            expr("count(*) AS tickets"),
            expr("count_if(escalation_flag) AS escalated"),
            expr("count(minutes) AS answered"),
            expr("count(hours) AS resolved"),
            expr("sum(hours) AS hours"),
        )
        .withColumns(
            {
                "this_fast": F.sum("answered").over(latency_timeline.so_far()),
                "all_answered": F.sum("answered").over(latency_timeline.whole()),
            }
        )
    )
    percentiles = (
        expr(
            f"min(IF(100 * this_fast >= {p} * all_answered, minutes, NULL)) AS response_p{p}"
        )
        for p in (50, 90)
    )
    return histogram.groupBy(*latency_timeline.keys).agg(
        *sum_columns(["tickets", "escalated"]),
        *percentiles,
        expr("sum(hours) / nullif(sum(resolved), 0) AS mean_resolution_hours"),
    )
