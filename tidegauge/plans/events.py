"""Queries that relate known business events to their boards' series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidegauge.catalog import BOARD_K
from tidegauge.functions.verdicts import is_breach, range_tone
from tidegauge.operators import events
from tidegauge.operators.bands import BAND_COLUMNS
from tidegauge.operators.board import with_yearly_bands
from tidegauge.operators.points import SERIES_TIMELINE, with_visibility
from tidegauge.plans.inputs import BoardTables
from tidegauge.sinks.outputs import OutputDirectory

_POINT_KEYS = ("series_id", "period_start")


def known_events_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of known events with all users' additions and removals applied."""
    tables = BoardTables(spark, data_dir)
    merged = events.apply_edits(tables["known_events"], tables["known_event_edits"])
    return OutputDirectory(spark, output_dir).publish("known_events", merged)


def latest_known_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with the most recent known event of its board."""
    readings = BoardTables(spark, data_dir).figures_with_event()
    return readings.select(
        *_POINT_KEYS, "event_id", "event_label", "event_month", "months_since"
    )


def explained_breaks(
    spark: SparkSession, data_dir: str, k: float = BOARD_K
) -> DataFrame:
    """Return each band breach with the recent event that explains it, if any."""
    tables = BoardTables(spark, data_dir)
    bands_df = with_yearly_bands(
        tables.points(tables.figures_with_event()), SERIES_TIMELINE, k
    )
    event_columns = (
        when(col("explained"), col(name)).alias(name)
        for name in ("event_id", "event_label", "months_since")
    )
    tone = range_tone("signal", "direction").alias("tone")
    breaches = events.with_explained(bands_df.filter(is_breach("signal")))
    return breaches.select(
        *_POINT_KEYS, "value", "signal", tone, "explained", *event_columns
    )


def visible_known_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered event markers for each series' visible chart range."""
    tables = BoardTables(spark, data_dir)
    visible_df = with_visibility(
        tables.points(tables.figures_with_event()), SERIES_TIMELINE
    ).filter("visible")
    return events.build_chart_markers(
        visible_df, tables["metric_series"], tables["known_events"]
    )


def rebased_bands(spark: SparkSession, data_dir: str, k: float = BOARD_K) -> DataFrame:
    """Compute bands that reset at each rebase event, so a new level is not compared to the old."""
    tables = BoardTables(spark, data_dir)
    series = tables["metric_series"]
    known_events = tables["known_events"]
    readings = events.with_epoch(tables.figures(), series, known_events, tables.tasks())
    bands_df = with_yearly_bands(
        tables.points(readings), SERIES_TIMELINE.split_by("epoch_start"), k
    )
    return bands_df.select(*_POINT_KEYS, "epoch_start", "value", *BAND_COLUMNS)


def known_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each known event's impact on its board's series, relative to the preceding year."""
    tables = BoardTables(spark, data_dir)
    return events.compute_event_impact(
        tables.figures(), tables["metric_series"], tables["known_events"]
    )
