"""Maintain the known events table from a stream of edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidegauge.operators.events import get_latest_valid_edits, normalize_events
from tidegauge.sinks.stored_table import VersionedTable
from tidegauge.sources.tables import SCHEMAS
from tidegauge.streaming.job import StreamJob


class EventListJob(StreamJob):
    """Maintain events as if all edits had been applied in ``edit_id`` order.

    Each event, even a deleted one, stores the ID of its latest edit, so a late edit with a lower
    ID has no effect. ``initial_events_df`` seeds version 0 and is ignored when the job resumes.
    """

    def __init__(self, initial_events_df: DataFrame, state_dir: str | None = None):
        super().__init__(initial_events_df.sparkSession, state_dir)
        schema = f"{SCHEMAS['known_events']}, edit_id bigint"
        self.events = VersionedTable(
            self.folder / "events", schema, ["event_id"], sequence="edit_id"
        )
        if not self.events.versions():
            self.events.upsert(
                0, normalize_events(initial_events_df).withColumn("edit_id", lit(None))
            )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.upsert(batch_id + 1, get_latest_valid_edits(batch_df))

    def read(self) -> DataFrame:
        return self.events.read().drop("edit_id")
