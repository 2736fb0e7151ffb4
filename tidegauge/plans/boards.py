"""Board queries: summaries, chart data, signal interpretations and risk watchlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tidegauge.catalog import BOARD_K
from tidegauge.operators import board, events, narratives, reads
from tidegauge.operators.bands import BAND_COLUMNS
from tidegauge.operators.points import SERIES_TIMELINE
from tidegauge.operators.ranking import get_top_n_with_total
from tidegauge.plans.inputs import BoardTables
from tidegauge.sinks.outputs import OutputDirectory


def board_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: float = BOARD_K,
) -> DataFrame:
    """Write each series' latest value with its range, momentum, persistence and baseline status."""
    summary = _build_summary(spark, data_dir, k).selectExpr(
        "series_id",
        "board_id",
        "segment",
        "metric",
        "has_data",
        "period_start",
        "value",
        "signal",
        "range_tone",
        "previous_change",
        "seasonal_change",
        "momentum_tone",
        "streak",
        "persistence_tone",
        "shift",
        "baseline_tone",
        "IF(has_data, caution_code, NULL) AS caution_code",
        "risk_count",
    )
    return OutputDirectory(spark, output_dir).publish("board_summary", summary)


def scenario_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest signal and streak under each of its board's scenarios."""
    tables = BoardTables(spark, data_dir)
    history = board.with_history_stats(tables.points(), SERIES_TIMELINE).join(
        tables.scenarios(), "series_id"
    )
    scenario_timeline = SERIES_TIMELINE.split_by("scenario_id", "k")
    return board.get_latest_signals(history, scenario_timeline, col("k")).select(
        *scenario_timeline.keys,
        "period_start",
        "value",
        "signal",
        "range_tone",
        "streak",
    )


def board_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: float = BOARD_K,
) -> DataFrame:
    """Write every visible point with its signals, small-sample warning and latest known event."""
    tables = BoardTables(spark, data_dir)
    points = tables.points(tables.figures_with_event())
    detail = events.with_explained(board.detail(points, SERIES_TIMELINE, k)).select(
        "series_id",
        "period_start",
        "value",
        *BAND_COLUMNS,
        "previous_change",
        "seasonal_change",
        "recent_average",
        "baseline_average",
        "shift",
        "state",
        "event_id",
        "event_label",
        "explained",
        "caution",
    )
    return OutputDirectory(spark, output_dir).publish("board_detail", detail)


def range_reads(spark: SparkSession, data_dir: str, k: float = BOARD_K) -> DataFrame:
    """Classify each series' latest range signal, distinguishing contraction from slower growth."""
    return _build_summary(spark, data_dir, k).selectExpr(
        "series_id",
        "period_start",
        "value",
        "signal",
        "range_tone",
        "tone_label",
        "range_code AS read_code",
    )


def momentum_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series' momentum by its latest period-over-period and year-over-year change."""
    return _build_summary(spark, data_dir).selectExpr(
        "series_id",
        "previous_change",
        "seasonal_change",
        "momentum_tone",
        "early_label",
        "momentum_code AS read_code",
    )


def persistence_reads(
    spark: SparkSession, data_dir: str, k: float = BOARD_K
) -> DataFrame:
    """Classify each series' current band breach as absent, new or persistent."""
    return _build_summary(spark, data_dir, k).selectExpr(
        "series_id",
        "streak",
        "persistence_tone",
        "streak_label",
        "persistence_code AS read_code",
    )


def baseline_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series deviates from its baseline and whether the shift is structural."""
    return _build_summary(spark, data_dir).selectExpr(
        "series_id",
        "recent_average",
        "baseline_average",
        "shift",
        "state",
        "baseline_tone",
        "baseline_code AS read_code",
    )


def caution_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report small-sample warnings for churn series, at the latest or any other visible point."""
    return _build_summary(spark, data_dir).selectExpr(
        "series_id",
        "zeroifnull(cautioned_periods) AS cautioned_periods",
        "first_cautioned AS first_period",
        "last_cautioned AS last_period",
        "caution_code",
    )


def board_narratives(
    spark: SparkSession, data_dir: str, k: float = BOARD_K
) -> DataFrame:
    """Describe each series' signals in plain business language with formatted values."""
    return narratives.with_narratives(_build_summary(spark, data_dir, k)).select(
        "series_id",
        "board_id",
        "segment",
        "metric_name",
        "period_start",
        "value_text",
        *narratives.TEXT_COLUMNS,
    )


def board_risk_watchlist(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each board's top at-risk series, ranked by risk signal count, then streak length."""
    at_risk_series = (
        _build_summary(spark, data_dir)
        .filter("has_data AND risk_count > 0")
        .selectExpr("*", "IF(persistence_tone = 'risk', streak, 0) AS risk_streak")
    )
    sort_order = [desc("risk_count"), desc("risk_streak")]
    return get_top_n_with_total(
        at_risk_series, ["board_id"], sort_order, "series_id", places
    ).selectExpr(
        "board_id",
        "place",
        "series_id",
        "segment",
        "metric",
        "risk_count",
        "risk_streak",
        "total AS series_at_risk",
    )


def _build_summary(spark: SparkSession, data_dir: str, k: float = BOARD_K) -> DataFrame:
    tables = BoardTables(spark, data_dir)
    latest_signals = board.get_latest_signals(
        board.with_history_stats(tables.points(), SERIES_TIMELINE), SERIES_TIMELINE, k
    )
    return reads.summarize(tables.settings(), latest_signals, SERIES_TIMELINE.keys)
