"""Base class for streaming jobs, handling the state directory, startup and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegauge.folders import Folder, unique_work_path
from tidegauge.session import is_local


class StreamJob(ABC):
    """A job that applies a stream to versioned tables in micro-batches.

    The batch ID is the table version that a batch writes, and a batch reads only earlier versions.
    Writes are therefore idempotent: a batch replayed after a restart writes the same changes, and
    no rows are lost or duplicated. Pass the same ``state_dir`` to resume.

    Jobs do not set a watermark, so rows are processed no matter how late they arrive.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        self.folder = Folder(spark, state_dir or unique_work_path(spark, "stream"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to ``apply_batch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current snapshot of the output table."""

    def start(self, stream_df: DataFrame, **trigger_kwargs: object) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self.apply_batch)
        )
        with _use_local_state_partitions(stream_df.sparkSession):
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()


@contextmanager
def _use_local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to the default parallelism in local mode.

    This avoids Spark's default of 200 state stores, which are never coalesced. A query copies its
    config at startup, so the session can be restored afterwards. Explicit user settings and
    cluster sessions are left unchanged.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if not is_local(spark) or spark.conf.get(conf_key, None):
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
