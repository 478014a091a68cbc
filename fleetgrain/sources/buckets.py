"""Hash partitioning by driver ID, so that an update only reads the buckets of the affected drivers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fleetgrain.sources import files

BUCKET_PARTITION_COLUMNS = ("bucket",)
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000


def get_or_init_bucket_count(
    spark: SparkSession, base_dir: str, get_initial_count: Callable[[], int]
) -> int:
    """Return the bucket count of a directory's tables. On first use, clamp and persist ``get_initial_count()``."""
    path = files.join(base_dir, "buckets.txt")
    if not files.is_file(spark, path):
        files.write_whole(
            spark, path, str(min(max(get_initial_count(), MIN_BUCKETS), MAX_BUCKETS))
        )
    return int(files.read_text(spark, path))


def with_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add the ``bucket`` partition column, derived from a hash of ``driver_id``."""
    return df.withColumn(
        "bucket", pmod(xxhash64(col("driver_id").cast("bigint")), lit(num_buckets))
    )


def get_distinct_buckets(df: DataFrame) -> list[int]:
    """Collect the distinct ``bucket`` values. The result size is bounded by ``MAX_BUCKETS``."""
    return [row.bucket for row in df.select("bucket").distinct().collect()]
