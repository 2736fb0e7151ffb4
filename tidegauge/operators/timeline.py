"""Time series definitions, window specifications and partitioning.

A series has one row per period, so its length is bounded by the calendar regardless of data
volume. Operators aggregate to that grain before applying window functions. The number of series
is unbounded, so the partition count scales with the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lead, least

from tidegauge.errors import InputError
from tidegauge.functions.columns import sum_columns

ROWS_PER_TASK_CONF_KEY = "spark.tidegauge.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Timeline:
    """The partition keys that identify a series, and the column that orders its rows."""

    keys: Sequence[str] = ()
    period: str = "period"

    def split_by(self, *keys: str) -> "Timeline":
        """Return a timeline further partitioned by ``keys``, which needs no additional shuffle."""
        return Timeline((*self.keys, *keys), self.period)

    def ordered(self) -> WindowSpec:
        """Return a window partitioned by the series keys and ordered by period."""
        return Window.partitionBy(*self.keys).orderBy(self.period)

    def so_far(self) -> WindowSpec:
        """Return a cumulative window up to and including the current row."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, 0)

    def from_here(self, skip: int = 0) -> WindowSpec:
        """Return a window from ``skip`` rows after the current row to the end of the series.

        Rows are sorted in descending order so that evaluation takes linear time.
        """
        descending_window = Window.partitionBy(*self.keys).orderBy(desc(self.period))
        return descending_window.rowsBetween(Window.unboundedPreceding, -skip)

    def whole(self) -> WindowSpec:
        """Return an unbounded window, evaluated in the same pass as the ordered windows."""
        return self.ordered().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, num_rows: int, skip: int = 0) -> WindowSpec:
        """Return a window of ``num_rows`` rows ending ``skip`` rows before the current row."""
        return self.ordered().rowsBetween(1 - num_rows - skip, -skip)


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Estimate the partition count for windows over ``df``; None if Spark's default suffices.

    Spark sizes tasks by compressed shuffle bytes, but chained windows buffer a task's rows
    uncompressed, once per sort. Partitions are therefore sized by row count.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK))
    )
    if rows_per_task < 1:
        raise InputError(
            f"{ROWS_PER_TASK_CONF_KEY} must be at least 1, not {rows_per_task}."
        )
    num_partitions = math.ceil(df.count() / rows_per_task)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_partitions
        if num_partitions
        > min(spark.sparkContext.defaultParallelism, shuffle_partitions)
        else None
    )


def repartition_by_series(
    df: DataFrame, timeline: Timeline, num_partitions: int | None
) -> DataFrame:
    """Repartition by series keys if ``num_partitions`` is set, replacing the window shuffle."""
    return df.repartition(num_partitions, *timeline.keys) if num_partitions else df


def fill_gaps(
    df: DataFrame,
    timeline: Timeline,
    zero: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Fill missing integer periods by repeating each row up to the next one.

    Columns in ``zero`` are set to 0 in added rows; the rest are forward-filled. A series ends at
    ``until`` if given, otherwise at its last row. No calendar table or join is needed.
    """
    period = col(timeline.period)
    gap_end = lead(period).over(timeline.ordered()) - 1
    fill_end = coalesce(gap_end, period) if until is None else least(gap_end, until)
    zero_filled_columns = {name: expr(f"IF(_step = 0, `{name}`, 0)") for name in zero}
    return (
        df.withColumn("_steps", fill_end - period)
        .filter("_steps >= 0")
        .selectExpr("*", "explode(sequence(0, _steps)) AS _step")
        .withColumns({timeline.period: period + col("_step"), **zero_filled_columns})
        .drop("_steps", "_step")
    )


def with_recency(points: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``recency``: 1 for a series' latest row, 2 for the one before, and so on."""
    return points.withColumn("recency", count("*").over(timeline.from_here()))


def compute_running_totals(
    deltas: DataFrame,
    timeline: Timeline,
    measures: Sequence[str],
    until: Column | None = None,
) -> DataFrame:
    """Sum the deltas of ``measures`` per period and return gap-filled running totals."""
    cumulative_window = timeline.so_far()
    period_deltas = deltas.groupBy(*timeline.keys, timeline.period).agg(
        *sum_columns(measures)
    )
    running_totals = period_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )
    return fill_gaps(running_totals, timeline, until=until)
