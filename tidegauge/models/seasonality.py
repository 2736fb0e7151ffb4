"""Fit a trend and yearly seasonality per series to separate normal variation from real change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, when

from tidegauge.operators.timeline import Timeline

MIN_POINTS = 12
MIN_SPAN_DAYS = 365
DAYS_PER_YEAR = 365.25

# A regressor whose mean square is below this is treated as collinear with the earlier ones.
_ZERO_NORM_TOLERANCE = 1e-20


def with_seasonal_fit(observations: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``expected_value``, a least-squares fit on intercept, time and yearly sine and cosine.

    Series too short to estimate seasonality are dropped. The fit uses modified Gram-Schmidt in
    window aggregates: each regressor in turn is projected out of the value and the remaining
    regressors. This is numerically stable, handles collinear regressors and needs only one shuffle.
    """
    series_window = Window.partitionBy(*timeline.keys)
    period = timeline.period
    df = (
        observations.withColumns(
            {
                "_points": count("*").over(series_window),
                "_first": F.min(period).over(series_window),
                "_last": F.max(period).over(series_window),
            }
        )
        .filter(
            f"_points >= {MIN_POINTS} AND datediff(_last, _first) >= {MIN_SPAN_DAYS}"
        )
        .withColumn("_years", datediff(period, "_first") / DAYS_PER_YEAR)
        .selectExpr(
            "*",
            "1D AS _constant",
            "sin(2 * pi() * _years) AS _sine",
            "cos(2 * pi() * _years) AS _cosine",
            "value AS _residual",
        )
    )
    remaining = ["_constant", "_years", "_sine", "_cosine", "_residual"]
    while len(remaining) > 1:
        regressor = col(remaining.pop(0))
        mean_square = avg(regressor * regressor).over(series_window)
        scaled_regressor = when(
            mean_square > _ZERO_NORM_TOLERANCE, regressor / mean_square
        ).otherwise(0.0)
        df = df.withColumns(
            {
                name: col(name)
                - scaled_regressor * avg(regressor * col(name)).over(series_window)
                for name in remaining
            }
        )
    return df.select(*observations.columns, expr("value - _residual AS expected_value"))
