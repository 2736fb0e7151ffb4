"""Publishing a job's tables under stable names."""

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegauge.folders import Folder, unique_work_path
from tidegauge.sinks.buckets import (
    BUCKET_COLUMN,
    get_initial_bucket_count,
    get_affected_buckets,
    write_buckets,
)

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Marks a staged run as complete. Spark's readers skip names that start with an underscore.
_READY_MARKER = "_READY"
_BUCKET_COUNT_FILE = "_BUCKETS"


class OutputDirectory:
    """A job's output directory. Defaults to a new directory under the shared work directory.

    Tables are written to a staging directory and moved into place once complete, so a failed
    run leaves the existing table unchanged. Replaced tables are backed up under ``_previous``.
    If a move is interrupted, the next ``read`` or publish of that table completes it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or unique_work_path(spark, "output"))

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace the table ``name`` with ``df`` and read it back from storage."""
        staged_dir = self._stage(name)
        options = FORMAT_OPTIONS[file_format]
        df.write.save(
            staged_dir.path, file_format, partitionBy=list(partition_by), **options
        )
        (staged_dir / _READY_MARKER).write_bytes(b"")
        return self.read(name, df.schema, file_format)

    def publish_part(self, name: str, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Replace rows matching ``keys_df`` in the Parquet table ``name`` and return the new rows.

        The table is hash-bucketed by the columns of ``keys_df``, and only the affected buckets
        are read and rewritten.
        """
        table_dir = self.folder / name
        staged_dir = self._stage(name)
        keys = keys_df.columns
        self._finish_moves(name)
        if not table_dir.exists():
            init_dir = self._stage(name)
            (init_dir / _BUCKET_COUNT_FILE).write_bytes(
                b"%d" % get_initial_bucket_count(self.spark)
            )
            init_dir.move_to(table_dir)
        num_buckets = int((table_dir / _BUCKET_COUNT_FILE).read_bytes())
        existing_buckets = set(table_dir.names()) - {_BUCKET_COUNT_FILE}
        # A new table gets at least one file, so that it can be read even if it has no rows.
        affected_buckets = (
            get_affected_buckets(keys_df, keys, num_buckets)
            if existing_buckets
            else [f"{BUCKET_COLUMN}=0"]
        )

        def read_buckets(buckets: Iterable[str]) -> DataFrame:
            paths = ((table_dir / bucket).literal for bucket in buckets)
            return self.spark.read.schema(df.schema).parquet(*paths)

        buckets_to_merge = existing_buckets.intersection(affected_buckets)
        merged_df = (
            df.unionByName(
                read_buckets(buckets_to_merge).join(keys_df, keys, "left_anti")
            )
            if buckets_to_merge
            else df
        )
        written_buckets = write_buckets(merged_df, keys, num_buckets, staged_dir)
        for bucket in set(affected_buckets) - set(written_buckets):
            df.limit(0).write.parquet((staged_dir / bucket).path)
        (staged_dir / _BUCKET_COUNT_FILE).write_bytes(b"%d" % num_buckets)
        (staged_dir / _READY_MARKER).write_bytes(b"")
        self._finish_moves(name)
        published_df = read_buckets({*affected_buckets, *written_buckets})
        return (
            published_df.join(keys_df, keys, "left_semi").select(*df.columns)
            if buckets_to_merge
            else published_df
        )

    def read(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the table as of its last completed run."""
        self._finish_moves(name)
        path = (self.folder / name).literal
        options = FORMAT_OPTIONS[file_format]
        return self.spark.read.load(path, file_format, schema, **options).select(
            *schema.names
        )

    def _stage(self, name: str) -> Folder:
        return (
            self.folder / "_staging" / name / f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        )

    def _finish_moves(self, name: str) -> None:
        """Move every complete staged run, or its buckets, into place, oldest first."""
        table_dir = self.folder / name
        staging_root = self.folder / "_staging" / name
        for run_id in staging_root.names():
            staged_dir = staging_root / run_id
            backup_dir = self.folder / "_previous" / f"{name}.{run_id}"
            entries = set(staged_dir.names())
            if {_READY_MARKER, _BUCKET_COUNT_FILE} <= entries:
                for bucket in (
                    entry for entry in entries if entry.startswith(f"{BUCKET_COLUMN}=")
                ):
                    _swap_directory(
                        staged_dir / bucket, table_dir / bucket, backup_dir / bucket
                    )
                staged_dir.move_to(backup_dir / "_run")
            elif _READY_MARKER in entries:
                _swap_directory(staged_dir, table_dir, backup_dir)


def _swap_directory(source: Folder, target: Folder, backup: Folder) -> None:
    if target.exists():
        target.move_to(backup)
    source.move_to(target)
