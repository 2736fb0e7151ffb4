"""Baseline signal: detect level shifts in a metric.

The mean of the last three values is compared with the mean of the twelve before them. The shift
is structural if it exceeds the threshold: the largest of 1.5 standard deviations of those
twelve, 5% of their mean, and a small absolute floor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    lag,
    posexplode,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from tidegauge.functions.columns import lookup
from tidegauge.functions.numbers import subtract_with_tolerance
from tidegauge.functions.verdicts import change_tone, improvement
from tidegauge.operators.timeline import Timeline

RECENT_PERIODS = 3
BASELINE_PERIODS = 12
REQUIRED_PERIODS = RECENT_PERIODS + BASELINE_PERIODS

SHIFT_STDDEV_MULTIPLIER = 1.5
MIN_RELATIVE_SHIFT = 0.05
MIN_ABSOLUTE_SHIFT = 0.0001


def with_baseline(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``recent_average``, ``baseline_average``, ``shift``, ``threshold`` and ``shifted``.

    Input values must be non-null. The added columns are null until the series has enough history.
    """
    recent_window = timeline.trailing(RECENT_PERIODS)
    baseline_window = timeline.trailing(BASELINE_PERIODS, skip=RECENT_PERIODS)
    has_enough_history = row_number().over(timeline.ordered()) >= REQUIRED_PERIODS
    stats = {
        "recent_average": when(has_enough_history, avg("value").over(recent_window)),
        "baseline_average": when(
            has_enough_history, avg("value").over(baseline_window)
        ),
        "baseline_deviation": stddev_samp("value").over(baseline_window),
    }
    return with_shift(observations.withColumns(stats))


def latest_baseline_aggs() -> list[Column]:
    """Return the aggregates ``with_shift`` needs for the latest value only. Requires ``age``."""
    has_enough_history = f"max(age) >= {REQUIRED_PERIODS}"
    recent_filter = f"FILTER (WHERE age <= {RECENT_PERIODS})"
    baseline_filter = (
        f"FILTER (WHERE age > {RECENT_PERIODS} AND age <= {REQUIRED_PERIODS})"
    )
    return [
        expr(
            f"IF({has_enough_history}, avg(value) {recent_filter}, NULL) AS recent_average"
        ),
        expr(
            f"IF({has_enough_history}, avg(value) {baseline_filter}, NULL) AS baseline_average"
        ),
        expr(f"stddev_samp(value) {baseline_filter} AS baseline_deviation"),
    ]


def with_shift(averages: DataFrame) -> DataFrame:
    """Compare the recent and baseline averages, adding ``shift``, ``threshold`` and ``shifted``."""
    threshold = f"""IF(baseline_average IS NULL, NULL, greatest(
        {SHIFT_STDDEV_MULTIPLIER} * baseline_deviation,
        {MIN_RELATIVE_SHIFT} * abs(baseline_average),
        {MIN_ABSOLUTE_SHIFT}
    ))"""
    shift = subtract_with_tolerance("recent_average", "baseline_average")
    return averages.withColumns(
        {"shift": shift, "threshold": expr(threshold)}
    ).selectExpr("* EXCEPT (baseline_deviation)", "abs(shift) > threshold AS shifted")


def with_baseline_state(shifts: DataFrame) -> DataFrame:
    """Classify the shift according to ``direction``, adding ``baseline_tone`` and ``state``."""
    state_by_tone = {"opportunity": "positive_shift", "risk": "negative_shift"}
    default_state = expr("IF(shift IS NULL, 'not_enough_history', 'no_shift')")
    return shifts.withColumn(
        "baseline_tone", change_tone(expr("IF(shifted, shift, 0)"), "direction")
    ).withColumn("state", lookup("baseline_tone", state_by_tone, default=default_state))


def compute_baseline_warmup(points: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each series' first ``visible`` period with a baseline and its warm-up length."""
    running_count = count("value").over(timeline.so_far())
    is_ready = col("value").isNotNull() & (running_count >= REQUIRED_PERIODS)
    return (
        points.withColumn("is_ready", is_ready)
        .filter("visible")
        .groupBy(*timeline.keys)
        .agg(
            expr("count(*) AS visible_periods"),
            expr(
                f"min(`{timeline.period}`) FILTER (WHERE is_ready) AS first_ready_period"
            ),
            expr("count(*) - max(recency) FILTER (WHERE is_ready) AS warmup_periods"),
        )
    )


def with_mean_shift(shifts: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``mean_shift`` over the current and previous point, and ``favourable`` (false for 0)."""
    recent_mean, baseline_mean = (
        (col(name) + lag(name).over(timeline.ordered())) / 2
        for name in ("recent_average", "baseline_average")
    )
    mean_shifts = shifts.withColumn(
        "mean_shift", subtract_with_tolerance(recent_mean, baseline_mean)
    )
    return mean_shifts.withColumn(
        "favourable", improvement("mean_shift", "direction") > 0
    )


def get_baseline_segments(shifts: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one row per pair of consecutive points that both have a non-null shift."""
    return (
        with_mean_shift(shifts, timeline)
        .select(
            *timeline.keys,
            lag(timeline.period).over(timeline.ordered()).alias("from_period"),
            col(timeline.period).alias("to_period"),
            "mean_shift",
            "favourable",
        )
        .filter("mean_shift IS NOT NULL")
    )


def detect_level_shifts(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Detect successive level shifts per series, restarting history at each one's recent window.

    Each test depends only on the last fifteen values, so a restart just suppresses detections
    that follow it too closely. All tests run in one window pass, then a fold over the candidates
    (at most one per period) keeps those at least ``BASELINE_PERIODS`` points apart.
    """
    ordered_window = timeline.ordered()
    shifts = with_baseline(observations, timeline).withColumns(
        {
            "ordinal": row_number().over(ordered_window),
            "found_period": col(timeline.period),
            "epoch_start": lag(timeline.period, RECENT_PERIODS - 1).over(
                ordered_window
            ),
        }
    )
    fields = ("found_period", "epoch_start", "recent_average", "baseline_average")
    candidates = sort_array(collect_list(struct("ordinal", *fields))).alias("positives")
    change_points = expr(
        f"""aggregate(positives, slice(positives, 1, 1), (kept, next) ->
              IF(next.ordinal - element_at(kept, -1).ordinal >= {BASELINE_PERIODS},
                 concat(kept, array(next)), kept))"""
    )
    return (
        shifts.filter("shifted")
        .groupBy(*timeline.keys)
        .agg(candidates)
        .select(*timeline.keys, posexplode(change_points).alias("position", "change"))
        .select(
            *timeline.keys,
            expr("position + 1L AS change_no"),
            *(f"change.{name}" for name in fields),
        )
    )
