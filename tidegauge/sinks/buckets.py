"""Hash bucketing, so updates read and rewrite only the affected partitions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tidegauge.folders import Folder

BUCKET_COLUMN = "bucket"
NUM_BUCKETS_CONF_KEY = "spark.tidegauge.buckets"
MIN_BUCKETS = 8


def get_initial_bucket_count(spark: SparkSession) -> int:
    """Return a new table's fixed bucket count (default: one per core, at least ``MIN_BUCKETS``)."""
    default = max(MIN_BUCKETS, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(NUM_BUCKETS_CONF_KEY, str(default)))


def compute_bucket_id(keys: Sequence[str], num_buckets: int) -> Column:
    """Compute a row's bucket ID. Keys are cast to string so int and bigint hash identically."""
    return pmod(F.hash(*(col(key).cast("string") for key in keys)), lit(num_buckets))


def get_affected_buckets(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> list[str]:
    """Return the directory names of the buckets these rows hash to (at most ``num_buckets``)."""
    buckets = df.select(compute_bucket_id(keys, num_buckets)).distinct().collect()
    return sorted(f"{BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in buckets)


def write_buckets(
    df: DataFrame, keys: Sequence[str], num_buckets: int, target: Folder
) -> list[str]:
    """Write one directory per bucket and return the directory names.

    With more than one bucket, rows are sorted by key within each file.
    """
    if num_buckets > 1:
        df = df.withColumn(BUCKET_COLUMN, compute_bucket_id(keys, num_buckets)).hint(
            "rebalance", BUCKET_COLUMN
        )
        df.sortWithinPartitions(BUCKET_COLUMN, *keys).write.parquet(
            target.path, partitionBy=BUCKET_COLUMN
        )
    else:
        df.write.parquet((target / f"{BUCKET_COLUMN}=0").path)
    return [name for name in target.names() if name.startswith(f"{BUCKET_COLUMN}=")]
