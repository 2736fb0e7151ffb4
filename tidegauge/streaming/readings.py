"""Incrementally update signals from a stream of readings.

A late or corrected reading can change any later result in its series but never affects other
series. Each batch therefore merges its readings and recomputes only the affected series.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tidegauge.catalog import BOARD_K
from tidegauge.functions.verdicts import is_breach
from tidegauge.jobs.stores import PointStore
from tidegauge.operators.baseline import latest_baseline_aggs, with_shift
from tidegauge.operators.board import with_yearly_bands
from tidegauge.operators.momentum import latest_change_agg
from tidegauge.operators.points import SERIES_TIMELINE, with_value_age, with_settings
from tidegauge.operators.timeline import repartition_by_series, estimate_num_partitions
from tidegauge.sinks.stored_table import VersionedTable
from tidegauge.streaming.job import StreamJob


class _SeriesJob(StreamJob):
    name: str
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        super().__init__(spark, state_dir)
        self.points = PointStore(self.folder / "points")
        self.results = VersionedTable(
            self.folder / self.name, self.schema, self.keys, bucket_by=["series_id"]
        )

    @abstractmethod
    def evaluate(self, points_df: DataFrame) -> DataFrame:
        """Compute result rows from the full history of each series in ``points_df``."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        loaded_df = self.points.apply_load(batch_df, batch_id)
        affected_series_df = loaded_df.select("series_id")
        points_df = self.points.read(affected_series_df) if batch_id else loaded_df
        points_df = repartition_by_series(
            points_df, SERIES_TIMELINE, estimate_num_partitions(points_df)
        )
        self.results.replace(
            batch_id, self.evaluate(points_df), scope=affected_series_df
        )

    def read(self) -> DataFrame:
        return self.results.read()


class BandAlerts(_SeriesJob):
    """Maintain alerts for points outside their bands, retracting any that no longer apply."""

    name = "alerts"
    schema = """series_id bigint, period_start date, value double,
                upper_band double, lower_band double, signal string"""
    keys = ("series_id", "period_start")

    def __init__(
        self, settings: DataFrame, state_dir: str | None = None, k: float = BOARD_K
    ):
        super().__init__(settings.sparkSession, state_dir)
        self.settings = settings
        self.k = k

    def evaluate(self, points_df: DataFrame) -> DataFrame:
        bands_df = with_yearly_bands(
            with_settings(points_df, self.settings), SERIES_TIMELINE, self.k
        )
        return bands_df.filter(is_breach("signal"))


class BaselineMonitorJob(_SeriesJob):
    """Track each series' latest value, its change, and whether its baseline has shifted."""

    name = "monitor"
    schema = """series_id bigint, period_start date, value double, previous_change double,
                recent_average double, baseline_average double, shift double, threshold double,
                shifted boolean"""
    keys = ("series_id",)

    def evaluate(self, points_df: DataFrame) -> DataFrame:
        latest_df = (
            with_value_age(points_df.filter("value IS NOT NULL"), SERIES_TIMELINE)
            .groupBy("series_id")
            .agg(
                F.max("period_start").alias("period_start"),
                max_by("value", "period_start").alias("value"),
                latest_change_agg("age = 2").alias("previous_change"),
                *latest_baseline_aggs(),
            )
        )
        return with_shift(latest_df)
