"""A versioned Parquet table that applies each batch of changes exactly once."""

import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lead, lit, struct
from pyspark.sql.types import StructType

from tidegauge.errors import InputError
from tidegauge.folders import Folder
from tidegauge.operators.joins import null_safe_join
from tidegauge.sinks.buckets import (
    get_initial_bucket_count,
    get_affected_buckets,
    write_buckets,
)

# Version digits are split into nested log directories to cap each listing at 1,000 entries.
_LOG_LEVELS = 7


class VersionedTable:
    """A merge-on-read table stored as per-version deltas and hash-bucketed by ``bucket_by``.

    Write cost is proportional to the changes. A read scans only the buckets in its scope and takes
    the latest change per key. A version becomes visible once it is committed to the log, so an
    interrupted write is never read and is safe to retry. When a bucket has ``merge_every``
    directories at one level, they are compacted into one at the next level. Other buckets are
    unaffected, and both the directory count per bucket and write amplification grow
    logarithmically with the number of versions.

    With ``sequence``, the change with the highest value in that column takes precedence regardless
    of arrival order. Without ``keys``, the table is append-only. Concurrent writers are unsupported.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str] = (),
        sequence: str | None = None,
        bucket_by: Sequence[str] = (),
        merge_every: int = 8,
    ):
        self.folder = folder
        self.keys = list(keys)
        self.sequence = sequence
        self.bucket_by = list(bucket_by)
        self.merge_every = merge_every
        self._schema = StructType.fromDDL(
            f"{schema}, _deleted boolean, _version bigint"
        )
        self.columns = self._schema.fieldNames()[:-2]

    def versions(self) -> list[int]:
        """Return all committed versions in ascending order."""
        return sorted({version for version, _ in self._log()})

    def last_version(self, max_version: int | None = None) -> int:
        """Return the latest committed version, at most ``max_version`` if given, or -1 if none."""
        return next((version for version, _ in self._log(max_version)), -1)

    def read(
        self, version: int | None = None, scope: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot as of ``version``, which defaults to the latest.

        ``scope`` holds a subset of the key columns and filters the result to matching rows. If it
        includes every ``bucket_by`` column, unrelated buckets are pruned from the scan.
        """
        num_buckets, buckets = self._layout(version)
        bucket_names = list(buckets)
        if (
            buckets
            and num_buckets > 1
            and scope is not None
            and {*self.bucket_by} <= {*scope.columns}
        ):
            bucket_names = get_affected_buckets(scope, self.bucket_by, num_buckets)
        paths = [path for bucket in bucket_names for path, _ in buckets.get(bucket, [])]
        return _drop_tombstones(self._resolve(paths, scope))

    def upsert(self, version: int, df: DataFrame) -> DataFrame:
        """Upsert ``df`` (at most one row per key) and return its rows, read back from storage.

        A row with ``_deleted`` set to true is a tombstone: it deletes its key and is not returned.
        """
        if version < 0:
            raise InputError(f"Versions count from 0, not from {version}.")
        if "_deleted" not in df.columns:
            df = df.withColumn("_deleted", lit(False))
        num_buckets, buckets = self._layout(version - 1)
        written_paths = self._write(
            df.withColumn("_version", lit(version)), num_buckets
        )
        for bucket, path in written_paths.items():
            buckets.setdefault(bucket, []).append([path, 0])
        self._merge(buckets, num_buckets)
        self._commit(version, [num_buckets, buckets])
        return _drop_tombstones(self._resolve(list(written_paths.values())))

    def replace(
        self, version: int, df: DataFrame, scope: DataFrame | None = None
    ) -> DataFrame:
        """Replace all rows in ``scope`` with ``df``, writing and returning only the changes."""
        if self.last_version(version - 1) < 0:
            return self.upsert(version, df)
        key_struct = struct(*self.keys).alias("key")
        row_struct = struct(*self.columns)
        before_df = self.read(version - 1, scope)
        after_df = df.to(before_df.schema).select(key_struct, row_struct.alias("after"))
        changes_df = (
            before_df.select(key_struct, row_struct.alias("before"))
            .join(after_df, "key", "full")
            .filter("NOT before <=> after")
            .selectExpr("coalesce(after, before) AS row", "after IS NULL AS _deleted")
        )
        return self.upsert(version, changes_df.select("row.*", "_deleted"))

    def _write(self, df: DataFrame, num_buckets: int) -> dict[str, str]:
        """Write ``df`` to a new directory and return each bucket's relative path."""
        dir_name = uuid.uuid4().hex
        df = df.select(*self._schema.fieldNames()).to(self._schema)
        buckets = write_buckets(df, self.bucket_by, num_buckets, self.folder / dir_name)
        return {bucket: f"{dir_name}/{bucket}" for bucket in buckets}

    def _merge(
        self, buckets: dict[str, list], num_buckets: int, level: int = 0
    ) -> None:
        tail = slice(-self.merge_every, None)
        full_tier = [level] * self.merge_every
        to_compact = {
            bucket: dirs
            for bucket, dirs in buckets.items()
            if [lvl for _, lvl in dirs[tail]] == full_tier
        }
        if not to_compact:
            return
        df = self._resolve(
            [path for dirs in to_compact.values() for path, _ in dirs[tail]]
        )
        # Retain tombstones while they mask older directories or could supersede a late change.
        if not self.sequence and all(
            len(dirs) == self.merge_every for dirs in to_compact.values()
        ):
            df = df.filter("NOT _deleted")
        compacted_paths = self._write(df.hint("rebalance"), num_buckets)
        for bucket, dirs in to_compact.items():
            dirs[tail] = (
                [[compacted_paths[bucket], level + 1]]
                if bucket in compacted_paths
                else []
            )
        self._merge(buckets, num_buckets, level + 1)

    def _commit(self, version: int, layout: list) -> None:
        padded_version = f"{version:0{4 * _LOG_LEVELS - 1},d}"
        version_dir = self.folder / f"log/{padded_version.replace(',', '/')}"
        temp_name = f"log-{uuid.uuid4().hex}"
        (self.folder / temp_name).write_bytes(json.dumps(layout).encode())
        (self.folder / temp_name).move_to(
            version_dir / f"{len(version_dir.names()):06d}.json"
        )

    def _layout(self, version: int | None) -> tuple[int, dict[str, list]]:
        """Return the bucket count and each bucket's paths and compaction levels, oldest first."""
        for _, entry in self._log(version):
            return json.loads(entry.read_bytes())
        return get_initial_bucket_count(self.folder.spark) if self.bucket_by else 1, {}

    def _log(self, max_version: int | None = None) -> Iterator[tuple[int, Folder]]:
        """Iterate over the commit log backwards from ``max_version``, latest attempt first."""

        def walk(
            folder: Folder, levels: int, base_version: int
        ) -> Iterator[tuple[int, Folder]]:
            for name in reversed(folder.names()):
                if not levels:
                    yield base_version, folder / name
                    continue
                first_version = base_version + int(name) * 1000 ** (levels - 1)
                if max_version is None or first_version <= max_version:
                    yield from walk(folder / name, levels - 1, first_version)

        return walk(self.folder / "log", _LOG_LEVELS, 0)

    def _resolve(self, paths: list[str], scope: DataFrame | None = None) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return spark.createDataFrame([], self._schema).limit(0)
        full_paths = ((self.folder / path).literal for path in paths)
        df = spark.read.schema(self._schema).parquet(
            *full_paths, recursiveFileLookup=True
        )
        if scope is not None:
            df = null_safe_join(df, scope.distinct(), scope.columns, "left_semi")
        if not self.keys or len({path.partition("/")[2] for path in paths}) == len(
            paths
        ):
            return df
        order_cols = [self.sequence, "_version"] if self.sequence else ["_version"]
        next_version = lead("_version").over(
            Window.partitionBy(*self.keys).orderBy(*order_cols)
        )
        return (
            df.withColumn("_newer", next_version)
            .filter("_newer IS NULL")
            .drop("_newer")
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT _deleted").drop("_deleted", "_version")
