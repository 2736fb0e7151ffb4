"""Point-level signals for every series tracked by a board."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr

from tidegauge.catalog import BOARD_K
from tidegauge.functions.formats import (
    format_change,
    format_signal,
    format_value,
    metric_name,
)
from tidegauge.operators import (
    backtest,
    bands,
    baseline,
    board,
    momentum,
    persistence,
    restatements,
)
from tidegauge.operators.bands import BAND_COLUMNS
from tidegauge.operators.points import SERIES_TIMELINE, with_settings, with_visibility
from tidegauge.operators.scenarios import resolve_board_scenarios, calibrate_multiplier
from tidegauge.plans.inputs import BoardTables
from tidegauge.sinks.outputs import OutputDirectory

_POINT_KEYS = ("series_id", "period_start")


def visible_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points shown on each series' board: all, the last twelve or a custom number."""
    points = with_visibility(BoardTables(spark, data_dir).points(), SERIES_TIMELINE)
    return points.filter("visible").select(*_POINT_KEYS, "value", "recency")


def series_bands(spark: SparkSession, data_dir: str, k: float = BOARD_K) -> DataFrame:
    """Compute one-year rolling bands for every point in each series."""
    bands_df = board.with_yearly_bands(
        BoardTables(spark, data_dir).points(), SERIES_TIMELINE, k
    )
    return bands_df.selectExpr(
        *_POINT_KEYS, "value", "periods_per_year AS window_size", *BAND_COLUMNS
    )


def scenario_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and normalize each board's user-entered sensitivity scenarios."""
    return resolve_board_scenarios(BoardTables(spark, data_dir)["boards"])


def scenario_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every point's bands for each scenario configured on its board."""
    tables = BoardTables(spark, data_dir)
    scenario_points = _with_yearly_center(tables.points()).join(
        tables.scenarios(), "series_id"
    )
    bands_df = bands.with_signal(scenario_points, col("k"))
    output_df = bands_df.select(
        *_POINT_KEYS, "scenario_id", "k", "value", *BAND_COLUMNS
    )
    return OutputDirectory(spark, output_dir).publish("scenario_bands", output_df)


def signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each signal per series and standard scenario."""
    points = BoardTables(spark, data_dir).points()
    bands_df = bands.with_scenario_bands(
        points, SERIES_TIMELINE, col("periods_per_year")
    )
    return bands.count_signals(bands_df, ["series_id", "scenario"])


def sensitivity_calibration(
    spark: SparkSession, data_dir: str, alert_percent: int = 5
) -> DataFrame:
    """Find each series' smallest multiplier that keeps past alerts within ``alert_percent``."""
    return calibrate_multiplier(
        _with_yearly_center(BoardTables(spark, data_dir).points()),
        SERIES_TIMELINE,
        alert_percent,
    )


def break_episodes(spark: SparkSession, data_dir: str, k: float = BOARD_K) -> DataFrame:
    """Find every run of consecutive band breaches in each series' history."""
    bands_df = board.with_yearly_bands(
        BoardTables(spark, data_dir).points(), SERIES_TIMELINE, k
    )
    return persistence.break_episodes(_drop_null_values(bands_df), SERIES_TIMELINE)


def restated_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find range signals that changed because readings were corrected after submission."""
    tables = BoardTables(spark, data_dir)
    return restatements.restated_signals(tables["metric_readings"], tables.settings())


def series_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's changes and tones at lags of one period and one year of periods."""
    changes = momentum.with_momentum(
        _drop_null_values(BoardTables(spark, data_dir).points()), SERIES_TIMELINE
    )
    numbered = changes.withColumn("ordinal", count("*").over(SERIES_TIMELINE.so_far()))
    return momentum.with_momentum_tones(numbered).select(
        *_POINT_KEYS,
        "value",
        "ordinal",
        "previous_change",
        "seasonal_change",
        "previous_tone",
        "seasonal_tone",
        "momentum_tone",
    )


def calendar_seasonal_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's year-over-year change against the same calendar period."""
    observed = _drop_null_values(BoardTables(spark, data_dir).points())
    return momentum.with_calendar_momentum(observed, SERIES_TIMELINE).select(
        *_POINT_KEYS, "value", "year_ago_period", "year_ago_value", "seasonal_change"
    )


def series_baseline_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for a baseline shift at every point in each series."""
    baseline_df = baseline.with_baseline(
        _drop_null_values(BoardTables(spark, data_dir).points()), SERIES_TIMELINE
    )
    return baseline.with_baseline_state(baseline_df).selectExpr(
        *_POINT_KEYS,
        "recent_average",
        "baseline_average",
        "shift",
        "threshold",
        "state",
        "baseline_tone AS tone",
    )


def baseline_warmup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the baseline comparison becomes available in each series' visible range."""
    points = with_visibility(BoardTables(spark, data_dir).points(), SERIES_TIMELINE)
    return baseline.compute_baseline_warmup(points, SERIES_TIMELINE)


def baseline_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return favourable and unfavourable segments between the recent average and the baseline."""
    visible_df = board.detail(BoardTables(spark, data_dir).points(), SERIES_TIMELINE)
    return baseline.get_baseline_segments(visible_df, SERIES_TIMELINE)


def automatic_rebase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose rebase points by detecting successive level shifts in each series."""
    readings = BoardTables(spark, data_dir).figures_by_series()
    return baseline.detect_level_shifts(_drop_null_values(readings), SERIES_TIMELINE)


def formatted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the name, value, change and signal for every point of a known series."""
    tables = BoardTables(spark, data_dir)
    settings = tables.settings().withColumn(
        "metric_name", coalesce("label", metric_name("metric"))
    )
    points = with_settings(tables.figures_by_series(), settings).filter(
        "metric IS NOT NULL"
    )
    previous_value = expr("lag(value) IGNORE NULLS").over(SERIES_TIMELINE.ordered())
    changes = points.withColumn("change", col("value") - previous_value)
    return board.with_yearly_bands(changes, SERIES_TIMELINE).select(
        *_POINT_KEYS,
        "metric_name",
        format_value("value", "value_format").alias("value_text"),
        format_change("change", "value_format").alias("change_text"),
        format_signal("signal").alias("signal_text"),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' missing periods at its board's frequency; a gap shifts every window."""
    return backtest.find_series_gaps(BoardTables(spark, data_dir).points())


def warning_backtest(
    spark: SparkSession, data_dir: str, look_ahead: int = backtest.LOOKAHEAD_PERIODS
) -> DataFrame:
    """Backtest how well each warning type predicts an unfavourable baseline shift."""
    known_series_points = (
        BoardTables(spark, data_dir).points().filter("metric IS NOT NULL")
    )
    return backtest.warning_backtest(known_series_points, look_ahead)


def _drop_null_values(points: DataFrame) -> DataFrame:
    return points.filter("value IS NOT NULL")


def _with_yearly_center(points: DataFrame) -> DataFrame:
    return bands.with_center_and_spread(
        points, SERIES_TIMELINE, col("periods_per_year")
    )
