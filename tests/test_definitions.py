"""Tests for each query against its reference SQL, on sample data and dirty edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import write_tables
from tidegauge.plans import get_all_queries, sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_definition(name)]


@pytest.fixture(scope="module")
def folders(spark, sample_data, awkward_dir):
    return {"sample": str(sample_data / "sf0.001"), "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single case is too small to use all cores."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_definition"
    ]

    def run_query(name, dataset):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("monthly_metrics", 0),
        ("company_board", 5),
        ("export_folder_boards", 0),
        ("export_folder_peer_ranks", 0),
        ("churn_drivers", 0),
        ("approx_active_customers", 0),
        ("plan_lifetime_value", 0),
        ("churn_prediction", 0),
        ("support_workload_forecast", 112),
        ("stream_band_alerts", 0),
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name, rows):
    assert QUERIES[name](spark, write_tables(tmp_path)).count() == rows
