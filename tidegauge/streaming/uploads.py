"""Incrementally ingest each company's records as its uploads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidegauge.functions.numbers import MONEY_TYPE
from tidegauge.sinks.stored_table import VersionedTable
from tidegauge.sources.uploads import (
    select_best_candidates,
    find_candidate_files,
    load_files,
    parse_typed_records,
)
from tidegauge.streaming.job import StreamJob

_FILE_KEYS = ["folder", "stem"]


class UploadIngestJob(StreamJob):
    """Track the selected file per folder and stem, and load its rows into the ``records`` table.

    An upload is parsed only if it supersedes the selected file; its records replace the old ones.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None = None):
        super().__init__(spark, state_dir)
        self.choices = VersionedTable(
            self.folder / "choices",
            "folder string, stem string, file_id bigint, file_name string",
            keys=_FILE_KEYS,
            bucket_by=["folder"],
        )
        self.records = VersionedTable(
            self.folder / "records",
            f"""folder string, stem string, record_no bigint, subscription_id string,
                account_id string, start_date date, end_date date, churn_date date, mrr {MONEY_TYPE},
                bad_date boolean, churn_key string""",
            keys=[*_FILE_KEYS, "record_no"],
            bucket_by=["folder"],
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = find_candidate_files(batch_df)
        affected_keys_df = incoming_df.select(*_FILE_KEYS)
        candidates_df = incoming_df.unionByName(
            self.choices.read(batch_id - 1, scope=affected_keys_df)
        )
        newly_selected_df = self.choices.replace(
            batch_id, select_best_candidates(candidates_df), scope=affected_keys_df
        )
        records_df = parse_typed_records(load_files(newly_selected_df, batch_df))
        self.records.replace(
            batch_id, records_df, scope=newly_selected_df.select(*_FILE_KEYS)
        )

    def read(self) -> DataFrame:
        """Return each selected file with its stored record count in the ``records`` column."""
        version = self.records.last_version()
        counts_df = (
            self.records.read(version)
            .groupBy(*_FILE_KEYS)
            .agg(count("*").alias("records"))
        )
        return (
            self.choices.read(version)
            .join(counts_df, _FILE_KEYS, "left")
            .fillna({"records": 0})
        )
