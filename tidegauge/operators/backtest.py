"""Board reliability checks: gap detection in series and backtesting of warnings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, lag, lead

from tidegauge.catalog import PERIODS_PER_YEAR, STANDARD_SCENARIOS
from tidegauge.functions.columns import lookup, explode_variants
from tidegauge.functions.dates import period_date, period_number
from tidegauge.functions.verdicts import is_breach, range_tone
from tidegauge.operators import baseline, momentum
from tidegauge.operators.bands import with_center_and_spread, with_signal
from tidegauge.operators.points import SERIES_TIMELINE
from tidegauge.operators.timeline import Timeline

LOOKAHEAD_PERIODS = 3

_OUTCOME_CONDITIONS = {
    "hits": "fires AND worsens",
    "false_alarms": "fires AND NOT worsens",
    "misses": "NOT fires AND worsens",
    "quiet": "NOT fires AND NOT worsens",
}


def find_series_gaps(points: DataFrame) -> DataFrame:
    """Return one row per missing period within a series, with the start and length of its gap.

    Periods follow the ``frequency`` column; unknown frequencies default to monthly.
    """
    resolved_frequency = lookup(
        "frequency", {name: name for name in PERIODS_PER_YEAR}, default="monthly"
    )

    def convert_by_frequency(convert, column):
        return lookup(
            "frequency", {name: convert(column, name) for name in PERIODS_PER_YEAR}
        )

    normalized = points.withColumn("frequency", resolved_frequency)
    normalized = normalized.withColumn(
        "period", convert_by_frequency(period_number, "period_start")
    )
    return (
        normalized.withColumn(
            "next", lead("period").over(Timeline(SERIES_TIMELINE.keys).ordered())
        )
        .filter("next > period + 1")
        .selectExpr("*", "explode(sequence(period + 1, next - 1)) AS missing")
        .select(
            "series_id",
            convert_by_frequency(period_date, "missing").alias("missing_period"),
            "frequency",
            convert_by_frequency(period_date, col("period") + 1).alias("gap_start"),
            expr("bigint(next - period - 1) AS gap_periods"),
        )
    )


def warning_backtest(
    points: DataFrame, lookahead_periods: int = LOOKAHEAD_PERIODS
) -> DataFrame:
    """Score how well each warning predicts unfavourable baseline shifts, per metric and window.

    A point is evaluated if it has a baseline with no negative shift and at least
    ``lookahead_periods`` points follow it. The warnings are a band breach under each standard
    scenario, momentum at risk, and consecutive breaches.
    """
    observations = with_center_and_spread(
        points, SERIES_TIMELINE, col("periods_per_year")
    ).filter("value IS NOT NULL")
    for scenario in STANDARD_SCENARIOS:
        signals = with_signal(observations, scenario.k).withColumnRenamed(
            "signal", scenario.name
        )
        observations = signals.drop("upper_band", "lower_band")
    observations = momentum.with_momentum_tones(
        momentum.with_momentum(observations, SERIES_TIMELINE)
    )
    observations = baseline.with_baseline_state(
        baseline.with_baseline(observations, SERIES_TIMELINE)
    )

    lookahead_window = SERIES_TIMELINE.ordered().rowsBetween(1, lookahead_periods)
    eligible_points = observations.withColumns(
        {
            "following": count("*").over(lookahead_window),
            "worsens": bool_or(col("state") == "negative_shift").over(lookahead_window),
            "broke_before": lag(is_breach("normal"), 1, False).over(
                SERIES_TIMELINE.ordered()
            ),
        }
    ).filter(
        f"following = {lookahead_periods:d} AND state IN ('no_shift', 'positive_shift')"
    )
    warnings = {
        s.name: range_tone(s.name, "direction") == "risk" for s in STANDARD_SCENARIOS
    }
    warnings["momentum"] = col("momentum_tone") == "risk"
    warnings["persistence"] = warnings["normal"] & col("broke_before")
    return (
        eligible_points.select(
            "*",
            explode_variants(
                {"warning": name, "fires": condition}
                for name, condition in warnings.items()
            ),
        )
        .groupBy("metric", col("periods_per_year").alias("window_size"), "warning")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _OUTCOME_CONDITIONS.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(hits, hits + false_alarms) AS precision",
            "try_divide(hits, hits + misses) AS recall",
        )
    )
