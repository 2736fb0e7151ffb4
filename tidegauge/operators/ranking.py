"""Skew-resistant top-N and full rankings over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

NUM_SALT_BUCKETS = 1024
# Scores are bucketed on a log scale, with this many buckets per factor of e.
NUM_SCORE_BUCKETS = 1024


def get_top_n_with_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    id_col: str,
    places: int,
) -> DataFrame:
    """Return the top ``places`` rows per group, with rank as ``place`` and group size as ``total``.

    Ties are broken by the lowest ``id_col``. Rows are first ranked within salt buckets, which
    spreads a skewed group across tasks and limits its final ranking to at most
    ``places * NUM_SALT_BUCKETS`` rows.
    """
    salted_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by, id_col)
    group_window = Window.partitionBy(*group_cols).orderBy(*order_by, id_col)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    bucket_size_on_first_row = when(col("place") == 1, col("total"))
    return (
        df.withColumn("_slice", pmod(xxhash64(id_col), lit(NUM_SALT_BUCKETS)))
        .withColumns(
            {
                "place": row_number().over(salted_window),
                "total": count("*").over(salted_window.rowsBetween(*unbounded_frame)),
            }
        )
        .filter(col("place") <= places)
        .withColumns(
            {
                "place": row_number().over(group_window),
                "total": F.sum(bucket_size_on_first_row).over(
                    group_window.rowsBetween(*unbounded_frame)
                ),
            }
        )
        .filter(col("place") <= places)
        .drop("_slice")
    )


def with_rank(df: DataFrame, group_cols: Sequence[str], tolerance: float) -> DataFrame:
    """Add the group size as ``peers`` and the rank by descending ``score`` as ``place``.

    The rank is 1 plus the number of rows whose score is higher by more than ``tolerance``. Each
    distinct score emits a count row at its own value and a probe row at ``score + tolerance``.
    Counts are summed within narrow score buckets and only bucket totals are combined, so no task
    processes a whole group. Group columns and scores must not be null.
    """
    score_entries = (
        df.groupBy(*group_cols, "score")
        .count()
        .withColumn("asks", explode(lit([False, True])))
        .withColumn("level", col("score") + col("asks").cast("int") * tolerance)
        .withColumn("count", expr("IF(asks, 0, count)"))
        .withColumn(
            "cell",
            expr(
                f"floor(signum(level) * log1p(abs(level) * 1e6) * {NUM_SCORE_BUCKETS})"
            ),
        )
    )
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("cell"))
    bucket_totals = score_entries.groupBy(*group_cols, "cell").agg(
        F.sum("count").alias("count")
    )
    bucket_totals = bucket_totals.select(
        *group_cols,
        "cell",
        F.sum("count").over(Window.partitionBy(*group_cols)).alias("peers"),
        (F.sum("count").over(descending_window) - col("count")).alias("above"),
    )
    bucket_window = Window.partitionBy(*group_cols, "cell").orderBy(
        desc("level"), desc("asks")
    )
    ranks = (
        score_entries.join(bucket_totals, [*group_cols, "cell"])
        .withColumn("place", 1 + col("above") + F.sum("count").over(bucket_window))
        .filter("asks")
    )
    return df.join(
        ranks.select(*group_cols, "score", "peers", "place"), [*group_cols, "score"]
    )
