"""Rolling count, mean and standard deviation over the last N rows.

Spark recomputes a sliding frame from scratch for every row and only supports a constant frame
size. Large windows, and windows whose size varies by series, therefore use blocks of N rows:
each window is a prefix of the current block plus a suffix of the previous one. Both parts are
running aggregates, so the cost per row is independent of N. They are merged with the pairwise
variance formula of Chan, Golub and LeVeque. Values are never subtracted from a running sum, so
an outlier causes no residual rounding error after it leaves the window.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, count, expr, lag, lit, row_number, stddev_samp

from tidegauge.operators.timeline import Timeline

# Up to this size, a sliding frame is no slower than the block algorithm with its extra sorts.
MAX_SLIDING_FRAME_ROWS = 16


def with_rolling_stats(
    points: DataFrame, timeline: Timeline, window: int | Column
) -> DataFrame:
    """Add ``window_count``, ``window_mean`` and ``window_std`` of the window's non-null values.

    Rows with a null ``value`` count towards the window size. A ``window`` column must be constant
    within each series. ``window_std`` is the sample standard deviation, exactly 0 for equal values.
    """
    value = expr("double(value)")
    if isinstance(window, int) and window <= MAX_SLIDING_FRAME_ROWS:
        frame = timeline.trailing(window)
        return points.withColumns(
            {
                "window_count": count(value).over(frame),
                "window_mean": avg(value).over(frame),
                "window_std": stddev_samp(value).over(frame),
            }
        )
    row_index = row_number().over(timeline.ordered()) - 1
    indexed_points = points.withColumns(
        {"_number": value, "_index": row_index, "_size": lit(window)}
    )
    return _merge_block_stats(indexed_points, timeline).select(
        *points.columns, "window_count", "window_mean", "window_std"
    )


def _merge_block_stats(points: DataFrame, timeline: Timeline) -> DataFrame:
    block_timeline = timeline.split_by("_block")
    offset_window = timeline.split_by("_offset").ordered()
    suffix_moments = _moment_columns("_old", block_timeline.from_here(skip=1))
    return (
        points.selectExpr(
            "*", "_index DIV _size AS _block", "_index % _size AS _offset"
        )
        .withColumns(suffix_moments)
        .withColumns(
            {name: lag(name, 1, 0).over(offset_window) for name in suffix_moments}
        )
        .withColumns(_moment_columns("_new", block_timeline.so_far()))
        .selectExpr(
            "*",
            "_old_count + _new_count AS window_count",
            *_mean_and_m2_sql("_old"),
            *_mean_and_m2_sql("_new"),
        )
        .selectExpr(
            "*",
            "_new_mean - _old_mean AS _gap",
            "try_divide(_new_count, window_count) AS _share",
        )
        .selectExpr(
            "*",
            "_old_mean + _gap * _share AS window_mean",
            """sqrt(try_divide(_old_squares + _new_squares + _old_count * _share * _gap * _gap,
                               window_count - 1)) AS window_std""",
        )
    )


def _moment_columns(prefix: str, frame: WindowSpec) -> dict[str, Column]:
    agg_names = ("count", "avg", "max", "var_pop")
    return {
        f"{prefix}_{name}": expr(f"{name}(_number)").over(frame) for name in agg_names
    }


def _mean_and_m2_sql(prefix: str) -> tuple[str, str]:
    """Return SQL for the mean and the sum of squared deviations (M2).

    Both are 0 when there are no values. If all values are equal, the mean is exactly that value.
    """
    return (
        f"coalesce(IF({prefix}_var_pop = 0, {prefix}_max, {prefix}_avg), 0) AS {prefix}_mean",
        f"coalesce({prefix}_count * {prefix}_var_pop, 0) AS {prefix}_squares",
    )
