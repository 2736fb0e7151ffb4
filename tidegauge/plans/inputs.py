"""Shared inputs for queries over board series."""

from pyspark.sql import DataFrame

from tidegauge.operators.events import with_series_event
from tidegauge.operators.points import (
    get_latest_readings,
    build_reading_points,
    get_series_settings,
)
from tidegauge.operators.scenarios import resolve_board_scenarios
from tidegauge.operators.timeline import estimate_num_partitions
from tidegauge.sources.tables import Tables


class BoardTables(Tables):
    """Reader for the board series and settings in a data directory."""

    def tasks(self) -> int | None:
        """Estimate the partition count, using the reading count as an upper bound on points."""
        return estimate_num_partitions(self["metric_readings"])

    def figures(self) -> DataFrame:
        """Return the latest reading for each series and period."""
        return get_latest_readings(self["metric_readings"])

    def figures_by_series(self) -> DataFrame:
        """Return the latest readings, partitioned by series for downstream window functions."""
        return get_latest_readings(self["metric_readings"], self.tasks())

    def figures_with_event(self) -> DataFrame:
        """Return the latest readings, each with the most recent known event of its board."""
        series = self["metric_series"]
        known_events = self["known_events"]
        return with_series_event(self.figures(), series, known_events, self.tasks())

    def settings(self) -> DataFrame:
        """Return each series with its board's settings."""
        return get_series_settings(self["metric_series"], self["boards"])

    def scenarios(self) -> DataFrame:
        """Return board scenarios keyed by series, to avoid shuffling points by board."""
        series_scenarios = self["metric_series"].join(
            resolve_board_scenarios(self["boards"]), "board_id"
        )
        return series_scenarios.select("series_id", "scenario_id", "k")

    def points(self, readings: DataFrame | None = None) -> DataFrame:
        """Build board points from the latest readings; pass ``readings`` to carry extra columns."""
        readings = self.figures_by_series() if readings is None else readings
        return build_reading_points(readings, self.settings())
