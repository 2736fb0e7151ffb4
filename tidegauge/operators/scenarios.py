"""Sensitivity scenarios: user input normalization and per-series multiplier calibration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    desc,
    expr,
    get,
    greatest,
    lit,
    nullif,
    nullifzero,
    rank,
    row_number,
    struct,
)

from tidegauge.catalog import BOARD_K, STANDARD_SCENARIOS
from tidegauge.functions.numbers import finite_or_null, parse_number
from tidegauge.functions.text import slug, trim_to_null
from tidegauge.operators.bands import CENTER_DISTANCE_SQL
from tidegauge.operators.timeline import Timeline

MAX_SCENARIOS = 8
MIN_K = 0.1

# Calibration searches multipliers from 0.10 to 5.00, expressed as integer steps of 0.05.
_STEPS_PER_UNIT = 20
_FIRST_STEP, _LAST_STEP = 2, 100


def resolve_board_scenarios(boards: DataFrame) -> DataFrame:
    """Return one row per board and scenario, with a valid ``scenario_id``, ``label`` and ``k``.

    Unedited boards use the standard scenarios. Each list is truncated or padded to the requested
    count. Blank labels and missing, zero or unparseable multipliers fall back to their defaults.
    """
    default_scenarios = array(
        *(
            struct(lit(scenario.label).alias("label"), lit(str(scenario.k)).alias("k"))
            for scenario in STANDARD_SCENARIOS
        )
    )
    requested_count = "coalesce(nullif(scenario_count, 0), size(typed))"
    clamped_count = f"greatest(1, least({MAX_SCENARIOS}, {requested_count}))"
    label = coalesce(
        trim_to_null("entry.label"), expr("concat('Scenario ', position + 1)")
    )
    k = coalesce(
        nullifzero(finite_or_null(parse_number("entry.k", "double"))), lit(BOARD_K)
    )
    label_slug = coalesce(nullif(slug("label"), lit("")), lit("scenario"))
    return (
        boards.withColumn("typed", coalesce("scenarios", default_scenarios))
        .selectExpr(
            "board_id",
            "typed",
            f"explode(sequence(0, {clamped_count} - 1)) AS position",
        )
        .withColumn("entry", get("typed", "position"))
        .withColumns({"label": label, "k": F.round(greatest(k, lit(MIN_K)), 2)})
        .withColumn("scenario_id", concat_ws("_", label_slug, "position"))
        .select("board_id", "position", "scenario_id", "label", "k")
    )


def calibrate_multiplier(
    centered_points: DataFrame, timeline: Timeline, alert_percent: int = 5
) -> DataFrame:
    """Find each series' smallest multiplier with a breach rate of at most ``alert_percent``.

    Each point has a minimum step that puts it within the bands. With points sorted by that step
    descending, the result is the first row after the allowed number of breaches. ``k`` and
    ``breaks`` are null if even the largest multiplier produces too many breaches.
    """
    normalized_distance = f"({CENTER_DISTANCE_SQL}) / nullif(spread, 0)"
    min_in_band_step = (
        f"greatest({_FIRST_STEP}, ceil({_STEPS_PER_UNIT} * {normalized_distance}))"
    )
    rank_window = Window.partitionBy(*timeline.keys).orderBy(desc("step"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        centered_points.filter("value IS NOT NULL AND center_band IS NOT NULL")
        .withColumn("step", expr(min_in_band_step))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "wider_points": rank().over(rank_window) - 1,
                "judged_periods": count("*").over(unbounded_window),
            }
        )
        .filter(f"place = judged_periods * {alert_percent:d} DIV 100 + 1")
        .select(
            *timeline.keys,
            "judged_periods",
            expr(f"IF(step <= {_LAST_STEP}, step / {_STEPS_PER_UNIT}, NULL) AS k"),
            expr(f"IF(step <= {_LAST_STEP}, bigint(wider_points), NULL) AS breaks"),
        )
    )
