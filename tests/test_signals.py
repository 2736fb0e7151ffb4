"""Edge-case tests for bands, momentum, persistence and baseline signals."""

import random
import statistics

import pytest
from pyspark.sql.functions import col

from tests.support import collect_column, create_df, month
from tidegauge.errors import InputError
from tidegauge.operators import bands, baseline, board
from tidegauge.operators.points import SERIES_TIMELINE
from tidegauge.operators.rolling import with_rolling_stats

POINT_SCHEMA = """series_id string, period_start date, value double, metric string, direction string,
            periods_per_year int, shown_periods int, caution boolean"""
STABLE_VALUES = [0.07, 0.09] * 6


def _make_series_rows(
    series_id,
    values,
    metric="mrr_growth_rate",
    year=12,
    shown_periods=None,
    caution_indices=(),
):
    direction = "lower" if "churn" in metric else "higher"
    return [
        (
            series_id,
            month(n),
            value,
            metric,
            direction,
            year,
            shown_periods,
            n in caution_indices,
        )
        for n, value in enumerate(values)
    ]


def _compute_signal_codes(spark, values, window, k):
    bands_df = bands.with_bands(
        create_df(spark, POINT_SCHEMA, _make_series_rows("s", values)),
        SERIES_TIMELINE,
        window,
        k,
    )
    return "".join(
        signal[0] for signal in collect_column(bands_df, "signal", "period_start")
    )


def test_rolling_stats_match_per_window_reference(spark):
    rng = random.Random(5)
    series = {
        (window_size, length): [
            None if rng.random() < 0.2 else 1e6 + rng.random() for _ in range(length)
        ]
        for window_size in (3, 4, 12, 52, 365)
        for length in (
            1,
            window_size - 1,
            window_size,
            window_size + 1,
            2 * window_size + 7,
        )
    }
    series[12, 31][3] = 1e15
    rows = [
        row
        for key, values in series.items()
        for row in _make_series_rows(str(key), values, year=key[0])
    ]
    stats_df = with_rolling_stats(
        create_df(spark, POINT_SCHEMA, rows), SERIES_TIMELINE, col("periods_per_year")
    )
    stats_by_key = {
        (row.series_id, row.period_start): row for row in stats_df.collect()
    }
    for key, values in series.items():
        for n in range(len(values)):
            window = [
                v for v in values[max(0, n + 1 - key[0]) : n + 1] if v is not None
            ]
            expected_mean = statistics.fmean(window) if window else None
            expected_std = statistics.stdev(window) if len(window) > 1 else None
            row = stats_by_key[str(key), month(n)]
            assert row.window_count == len(window)
            assert row.window_mean == (
                expected_mean and pytest.approx(expected_mean, rel=1e-13)
            )
            assert row.window_std == (
                expected_std and pytest.approx(expected_std, rel=1e-7)
            )


@pytest.mark.parametrize("window", [12, 52])
def test_constant_window_is_normal_after_outlier(spark, window):
    signals = _compute_signal_codes(spark, [1e12] + [0.1] * (2 * window), window, k=0.1)
    assert signals[window:] == "n" * (window + 1)


def test_warm_up_skips_nulls_and_later_nulls_are_normal(spark):
    values = [1.0, None, 2.0, 9.0, None, None, None, 1.0, 2.0, -9.0]
    assert _compute_signal_codes(spark, values, window=6, k=1.0) == "wwwannwnnb"


def test_band_boundary_is_inclusive(spark):
    rows = [
        row
        for n in range(1, 200)
        for row in _make_series_rows(str(n), [0.3, 0.3, 0.3, n / 7], year=4)
    ]
    points_df = create_df(spark, POINT_SCHEMA, rows)
    for k, expected_breaks in ((1.5, 0), (1.5 - 1e-9, 199)):
        bands_df = board.with_yearly_bands(points_df, SERIES_TIMELINE, k)
        assert bands_df.filter("signal LIKE '%band'").count() == expected_breaks


def test_rejects_window_smaller_than_three(spark):
    with pytest.raises(InputError, match="at least 3"):
        _compute_signal_codes(spark, [1.0], window=2, k=1.0)


def test_level_shifts_reset_baseline_history(spark):
    values = [1.0] * 14 + [5.0] * 20 + [9.0] * 3
    shifts_df = baseline.detect_level_shifts(
        create_df(spark, POINT_SCHEMA, _make_series_rows("s", values)), SERIES_TIMELINE
    )
    assert collect_column(shifts_df, "found_period", "change_no") == [
        month(14),
        month(34),
    ]
    assert collect_column(shifts_df, "epoch_start", "change_no") == [
        month(12),
        month(32),
    ]
