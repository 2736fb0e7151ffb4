"""Tests for reading exports. All CSV content here, including malformed input, is synthetic."""

import csv
import io
import random

import pytest

from tests.support import assert_same_table, day, create_df, run_sql
from tidegauge.errors import InputError
from tidegauge.plans import sql
from tidegauge.plans.uploads import export_folder_validation
from tidegauge.sources import roles, uploads


def test_roles_resolve_by_candidate_order_not_column_order():
    headers = roles.normalize_headers(
        ["Price", "ID", " MRR ($) ", "tenant-id", "Created At"], "x"
    )
    assert roles.resolve_roles(headers, "subscription") == {
        "subscription": "id",
        "account": "tenant_id",
        "start": "created_at",
        "amount": "mrr",
    }


def test_missing_role_error_lists_candidate_columns():
    with pytest.raises(
        InputError, match="churn_date, cancelled_at, canceled_at, event_date, date"
    ):
        roles.resolve_roles(["account_id", "when"], "churn")


def test_null_markers_apply_to_dates_but_not_ids(spark):
    expected_dates = dict.fromkeys(["N/A", "NULL", "NaN", " "])
    expected_dates |= dict.fromkeys(
        ["15-Mar-2024", "20240315", "2024-3-15T08:00:00Z"], day("2024-03-15")
    )
    export_df = create_df(
        spark, "account string, date string", [(text, text) for text in expected_dates]
    )
    assert dict(roles.normalize_churn(export_df).collect()) == expected_dates


def test_subscription_key_takes_precedence_over_account_key(spark):
    export_df = create_df(
        spark, "customer_id string, sub_id string, date date", [("a", "s", None)]
    )
    assert roles.normalize_churn(export_df).columns == ["subscription_id", "churn_date"]


def test_reads_directory_tree_as_uploads(spark, tmp_path):
    (tmp_path / "north & co").mkdir()
    (tmp_path / "north & co" / "churn list.csv").write_text("date\n2024-01-02\n")
    (tmp_path / "north & co" / "notes.txt").write_text("not an export")
    files_df = uploads.load_selected_files(
        uploads.read_upload_tree(spark, str(tmp_path))
    )
    (row,) = uploads.parse_typed_records(files_df).collect()
    assert (row.folder, row.churn_date, row.churn_key) == (
        "north & co",
        day("2024-01-02"),
        "none",
    )


def test_folder_status_matches_sql_definition(
    spark, sample_data, awkward_dir, tmp_path
):
    for index, data_dir in enumerate([awkward_dir, str(sample_data / "sf0.01")]):
        status_df = export_folder_validation(
            spark, data_dir, str(tmp_path / str(index))
        )
        assert_same_table(
            status_df.drop("detail"),
            run_sql(data_dir, sql.load_definition("folder_status")),
        )
        quarantine_df = spark.read.parquet(
            str(tmp_path / str(index) / "quarantine")
        ).drop("bucket")
        assert_same_table(quarantine_df, status_df.filter("status != 'ok'"))
        missing_column_rows = quarantine_df.filter(
            "status = 'missing_column'"
        ).collect()
        assert missing_column_rows and all(
            "tried" in row.detail for row in missing_column_rows
        )
