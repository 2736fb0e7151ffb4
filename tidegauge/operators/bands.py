"""Range signal: detect values outside the range expected from their recent history.

The center band is the rolling mean; the upper and lower bands lie ``k`` sample standard
deviations from it. A signal is ``above_band``, ``below_band``, ``normal`` or, while the window
contains too few values, ``warming_up``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tidegauge.catalog import BOARD_K, DEFAULT_WINDOW, STANDARD_SCENARIOS, Scenario
from tidegauge.errors import InputError
from tidegauge.functions.columns import explode_variants
from tidegauge.functions.numbers import FLOAT_TOLERANCE
from tidegauge.operators.rolling import with_rolling_stats
from tidegauge.operators.timeline import Timeline

BAND_COLUMNS = ("center_band", "upper_band", "lower_band", "signal")
MIN_WINDOW = 3

# Tolerance for series of small counts and their ratios, which often lie exactly on a band.
TIE_TOLERANCE = 1e-9

# Distance from the center band, minus an allowance for floating-point error. Rounding must not
# cause a breach for a value exactly on a band or in a constant window.
CENTER_DISTANCE_SQL = (
    f"abs(value - center_band) * (1 - 1e-12) - abs(center_band) * {FLOAT_TOLERANCE}"
)


def validate_window(window: int) -> None:
    """Raise ``InputError`` if ``window`` is smaller than ``MIN_WINDOW``."""
    if window < MIN_WINDOW:
        raise InputError(
            f"The window must hold at least {MIN_WINDOW} periods, not {window}."
        )


def with_center_and_spread(
    points: DataFrame, timeline: Timeline, window: int | Column = DEFAULT_WINDOW
) -> DataFrame:
    """Add the rolling mean (``center_band``) and standard deviation (``spread``) of ``value``.

    Neither depends on the multiplier ``k``. Both are null until half the window, and at least
    three rows, have non-null values.
    """
    if isinstance(window, int):
        validate_window(window)
    has_enough_history = f"window_count >= greatest({MIN_WINDOW}, _window DIV 2)"
    return (
        with_rolling_stats(points, timeline, window)
        .withColumn("_window", lit(window))
        .selectExpr(
            "* EXCEPT (_window, window_count, window_mean, window_std)",
            f"IF({has_enough_history}, window_mean, NULL) AS center_band",
            f"IF({has_enough_history}, window_std, NULL) AS spread",
        )
    )


def with_signal(
    rolling_stats: DataFrame, k: float | Column = BOARD_K, tolerance: float = 0.0
) -> DataFrame:
    """Add ``upper_band``, ``lower_band`` and ``signal``; a breach must exceed ``tolerance``."""
    return (
        rolling_stats.withColumn("_width", col("spread") * k)
        .selectExpr(
            "*",
            "center_band + _width AS upper_band",
            "center_band - _width AS lower_band",
            f"""CASE WHEN center_band IS NULL THEN 'warming_up'
                     WHEN {CENTER_DISTANCE_SQL} > _width + {tolerance:e}
                     THEN IF(value > center_band, 'above_band', 'below_band')
                     ELSE 'normal' END AS signal""",
        )
        .drop("_width")
    )


def with_bands(
    points: DataFrame,
    timeline: Timeline,
    window: int | Column = DEFAULT_WINDOW,
    k: float | Column = BOARD_K,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add the three bands and the signal for ``value``. After warm-up, nulls are ``normal``."""
    return with_signal(
        with_center_and_spread(points, timeline, window), k, tolerance
    ).drop("spread")


def explode_scenarios(
    df: DataFrame, scenarios: Sequence[Scenario] = STANDARD_SCENARIOS
) -> DataFrame:
    """Explode each row into one row per scenario, adding ``scenario`` and ``k``."""
    return df.select(
        "*", explode_variants({"scenario": s.name, "k": float(s.k)} for s in scenarios)
    )


def with_scenario_bands(
    points: DataFrame,
    timeline: Timeline,
    window: int | Column = DEFAULT_WINDOW,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
    tolerance: float = 0.0,
) -> DataFrame:
    """Return bands and a signal per point and scenario, computing rolling statistics only once."""
    scenario_points = explode_scenarios(
        with_center_and_spread(points, timeline, window), scenarios
    )
    return with_signal(scenario_points, col("k"), tolerance).drop("spread")


def count_signals(signals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``periods`` grouped by ``keys`` and signal."""
    return signals.groupBy(*keys, "signal").agg(count("*").alias("periods"))
