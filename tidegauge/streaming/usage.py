"""Incrementally aggregate daily usage per feature from the raw usage stream."""

from pyspark.sql import DataFrame, SparkSession

from tidegauge.operators.usage import aggregate_daily_usage
from tidegauge.sinks.stored_table import VersionedTable
from tidegauge.streaming.job import StreamJob
from tidegauge.streaming.repeats import deduplicate_stream


class DailyUsageJob(StreamJob):
    """Maintain usage totals per day and feature, dropping duplicates and including late events.

    Spark's state store holds both the processed IDs and the totals, so each micro-batch contains
    only the daily totals that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        super().__init__(spark, state_dir)
        self.days = VersionedTable(
            self.folder / "days",
            """usage_date date, feature_name string, event_count bigint, beta_events bigint,
               uses bigint, duration_secs bigint, errors bigint""",
            keys=["usage_date", "feature_name"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter("usage_date IS NOT NULL").drop("subscription_id")
        return aggregate_daily_usage(deduplicate_stream(valid_df, "usage_id"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.days.read()
