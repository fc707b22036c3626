"""Parquet directories bucketed and sorted by key, for shuffle-free joins and aggregations.

Spark only reads bucketing metadata from its catalog. A directory is temporarily registered as an
external table while it is written or opened, so only the data files persist.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadloom.llm.columns import shuffle_partitions


def default_buckets(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at the session's maximum bucket count."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(shuffle_partitions(spark), max_buckets)


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write `df` to a new directory. Each task writes one file per bucket it has rows for."""
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a directory written by `write_bucketed` with the same key and number of buckets."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"leadloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
