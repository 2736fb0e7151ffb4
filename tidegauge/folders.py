"""Path utilities for Spark-supported file systems and shared storage for intermediate data.

``Folder`` handles only file names and marker files, never row data. This library never
deletes files.
"""

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidegauge.errors import InputError
from tidegauge.session import is_local


class Folder:
    """A local, HDFS or object-store path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    @property
    def literal(self) -> str:
        """The path with glob characters escaped so that ``spark.read`` treats it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._open()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return entry names sorted by code point, or an empty list if the directory is missing."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file at this path, which must not exist yet."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not exist yet."""
        fs, source = self._open()
        _, destination = target._open()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def unique_work_path(
    spark: SparkSession, prefix: str, work_dir: str | None = None
) -> str:
    """A path of its own for one run, under ``spark.checkpoint.dir``, else under ``work_dir``.

    Every executor must see this path and it must outlive any of them, so a machine-local
    temporary folder stands in only when there is neither and the session itself is local.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and work_dir:
        root = posixpath.join(work_dir, "work")
    if not root:
        if not is_local(spark):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = posixpath.join(tempfile.gettempdir(), "tidegauge")
    return posixpath.join(root, f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str, work_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a ``unique_work_path`` and read it back to avoid downstream recomputation."""
    folder = Folder(
        df.sparkSession, unique_work_path(df.sparkSession, prefix, work_dir)
    )
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.literal)
