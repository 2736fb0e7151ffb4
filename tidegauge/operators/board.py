"""Board views: details for every visible period, and the latest signals for each series.

Both take board points (see ``points``) and partition by series only once.
Columns that a caller does not select are pruned, along with their window computations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tidegauge.catalog import BOARD_K
from tidegauge.functions.verdicts import range_tone
from tidegauge.operators import baseline, momentum
from tidegauge.operators.bands import with_bands, with_center_and_spread, with_signal
from tidegauge.operators.baseline import REQUIRED_PERIODS
from tidegauge.operators.persistence import latest_streak
from tidegauge.operators.points import with_value_age, with_visibility
from tidegauge.operators.timeline import Timeline

TONE_COLUMNS = ("range_tone", "momentum_tone", "persistence_tone", "baseline_tone")


def with_yearly_bands(
    points: DataFrame, timeline: Timeline, k: float = BOARD_K, window: int | None = None
) -> DataFrame:
    """Add bands and signal over ``window`` points (default: one year at the series' frequency)."""
    return with_bands(points, timeline, _resolve_window_size(window), k)


def detail(
    points: DataFrame,
    timeline: Timeline,
    k: float | Column = BOARD_K,
    window: int | None = None,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return every visible point with its bands, momentum and baseline comparison.

    Momentum and baseline skip null values. Those rows go into a separate window partition, where
    all results are null, which avoids having to join them back in.
    """
    lookback_points = _filter_to_lookback_range(points, timeline, window)
    banded = with_bands(
        lookback_points, timeline, _resolve_window_size(window), k, tolerance
    )
    flagged = banded.withColumn("has_value", col("value").isNotNull())
    split_timeline = timeline.split_by("has_value")
    shifts = baseline.with_baseline(
        momentum.with_momentum(flagged, split_timeline), split_timeline
    )
    return baseline.with_baseline_state(shifts.filter("visible"))


def with_history_stats(
    points: DataFrame, timeline: Timeline, window: int | None = None
) -> DataFrame:
    """Compute the window statistics for ``get_latest_signals``, which do not depend on ``k``."""
    lookback_points = _filter_to_lookback_range(points, timeline, window)
    return with_center_and_spread(
        lookback_points, timeline, _resolve_window_size(window)
    ).filter("value IS NOT NULL")


def get_latest_signals(
    history: DataFrame,
    timeline: Timeline,
    k: float | Column = BOARD_K,
    tolerance: float = 0.0,
    min_change: float = 0.0,
) -> DataFrame:
    """Return each series' latest visible non-null point with the tones of its four signals.

    Bands, the seasonal change and the baseline use the full history. The previous change, the
    streak and the caution count use only visible points. A breach must exceed ``tolerance``, and
    a change smaller than ``min_change`` is treated as 0.
    """
    latest_columns = (
        timeline.period,
        "value",
        "center_band",
        "spread",
        "caution",
        "visible",
    )
    is_previous = "age = 2 AND visible"
    is_year_ago = "age = periods_per_year + 1"
    caution_filter = "FILTER (WHERE visible AND caution)"
    latest = (
        with_signal(history, k, tolerance)
        .groupBy(*dict.fromkeys([*timeline.keys, "metric", "direction"]))
        .agg(
            *(
                expr(f"max(`{name}`) FILTER (WHERE age = 1) AS `{name}`")
                for name in latest_columns
            ),
            momentum.latest_change_agg(is_previous, min_change).alias(
                "previous_change"
            ),
            momentum.latest_change_agg(is_year_ago, min_change).alias(
                "seasonal_change"
            ),
            latest_streak().alias("streak"),
            *baseline.latest_baseline_aggs(),
            expr(f"count(*) {caution_filter} AS cautioned_periods"),
            expr(f"min(`{timeline.period}`) {caution_filter} AS first_cautioned"),
            expr(f"max(`{timeline.period}`) {caution_filter} AS last_cautioned"),
        )
        .filter("visible")
    )
    shifts = baseline.with_shift(with_signal(latest, k, tolerance))
    return (
        baseline.with_baseline_state(momentum.with_momentum_tones(shifts))
        .withColumn("range_tone", range_tone("signal", "direction"))
        .selectExpr("*", "IF(streak = 0, 'normal', range_tone) AS persistence_tone")
        .withColumn(
            "risk_count",
            expr(" + ".join(f"int({tone} = 'risk')" for tone in TONE_COLUMNS)),
        )
    )


def _filter_to_lookback_range(
    points: DataFrame, timeline: Timeline, window: int | None
) -> DataFrame:
    """Add ``visible`` and ``age``, keeping only visible points and their lookback history."""
    in_band_window = col("recency") - col("shown_periods") < _resolve_window_size(
        window
    )
    in_comparison_range = expr(
        f"age - shown_periods <= greatest(periods_per_year, {REQUIRED_PERIODS})"
    )
    points_with_age = with_value_age(with_visibility(points, timeline), timeline)
    return points_with_age.filter(col("visible") | in_band_window | in_comparison_range)


def _resolve_window_size(window: int | None) -> int | Column:
    return col("periods_per_year") if window is None else window
