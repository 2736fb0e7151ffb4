"""As-of and null-safe join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, last, lit

from tidegauge.operators.timeline import Timeline, repartition_by_series


def asof_join(
    left: DataFrame,
    right: DataFrame,
    timeline: Timeline,
    value_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``value_col`` from the series' latest right row at or before each left row's period.

    ``right`` must have the timeline's columns and a non-null ``value_col``, with at most one row
    per series and period. The two sides are unioned, sorted and forward-filled, so there is no
    fan-out and the result stays partitioned by series for downstream windows. If
    ``num_partitions`` is omitted, Spark chooses the partition count.
    """
    combined = left.withColumn("_is_row", lit(True)).unionByName(
        right, allowMissingColumns=True
    )
    combined = repartition_by_series(combined, timeline, num_partitions)
    right_first_window = Window.partitionBy(*timeline.keys).orderBy(
        timeline.period, "_is_row"
    )
    last_non_null = last(value_col, ignorenulls=True)
    forward_filled = last_non_null.over(
        right_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.withColumn(value_col, forward_filled).filter("_is_row").drop("_is_row")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        expr(f"`{name}` <=> `{alias}`") for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
