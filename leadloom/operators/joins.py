"""Equi-joins that salt hot keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which excludes joins against an aggregate, and it never splits the right side of a left
join. These joins handle both cases. Without hot keys they fall back to regular joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.skew import (
    MAX_PARTS,
    NO_HOT_KEYS,
    HotKeys,
    hot_keys,
    rows_per_task,
)
from leadloom.workspace import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key."""
    return salted_join(df, lookup_df, key, how, left_hot=hot_keys(df, key))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_hot: HotKeys = NO_HOT_KEYS,
    right_hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Compute `left.join(right, key, how)`, salting each side's hot keys across tasks.

    Hot keys can be detected on a side's upstream table to avoid computing that side twice.
    For a left join, every non-null key in `right_hot` must exist in `right`.
    """
    allowed = (
        ("inner", "left") if right_hot else ("inner", "left", "left_semi", "left_anti")
    )
    if how not in allowed:
        raise ValueError(
            f"Cannot salt a {how} join here; use one of {', '.join(allowed)}."
        )
    salt_cols = []
    if left_hot:
        salt_cols.append("_left_salt")
        left, right = _add_salt(
            left, right, left_hot.parts_of(F.col(key)), salt_cols[-1]
        )
    if right_hot:
        salt_cols.append("_right_salt")
        right, left = _add_salt(
            right, left, _right_salt_count(right_hot, key), salt_cols[-1]
        )
    if right_hot and how == "left":
        # A replicated left row may have no match for its salt even though its key has matches.
        joined = left.join(
            right.withColumn("_matched", F.lit(True)), [key, *salt_cols], how
        )
        is_only_copy = _right_salt_count(right_hot, key) == 1
        return joined.where(F.col("_matched").isNotNull() | is_only_copy).drop(
            "_matched", *salt_cols
        )
    return left.join(right, [key, *salt_cols], how).drop(*salt_cols)


def repeat_rows(df: DataFrame, count_col: str, spread: bool = True) -> DataFrame:
    """Repeat each row `count_col` times, adding a zero-based `copy_no`. Counts must be at least 1.

    With `spread`, the input is materialized, and rows with too many copies for one task are
    repartitioned in chunks so that the copies are generated in parallel.
    """
    chunk_size = rows_per_task(df.sparkSession)
    chunk_starts = F.expr(f"explode(sequence(0L, {count_col} - 1, {chunk_size}L))")
    chunks = df.withColumn("_first", chunk_starts)
    if spread:
        chunks = materialize(chunks)
        oversized = chunks.where(f"{count_col} > {chunk_size}")
        if num_partitions := min(oversized.count(), MAX_PARTS):
            repartitioned = oversized.repartition(num_partitions, *oversized.columns)
            chunks = chunks.where(f"{count_col} <= {chunk_size}").union(repartitioned)
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(_first + {chunk_size}, {count_col}) - 1))"
    )
    return chunks.withColumn("copy_no", copy_numbers).drop("_first")


def _right_salt_count(skewed_keys: HotKeys, key: str) -> Column:
    """Return the salt count per key. Null keys never match, so they need no replication."""
    return F.when(F.col(key).isNull(), 1).otherwise(skewed_keys.parts_of(F.col(key)))


def _add_salt(
    skewed_df: DataFrame, other_df: DataFrame, num_salts: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of `skewed_df` and replicate those of `other_df` once per salt value.

    The salt is a hash rather than a random number, so a task retried after executor loss sends
    every row to the same partition. The hash includes the partition ID so that identical rows
    from different partitions can get different salts.
    """
    row_hash = F.xxhash64(F.spark_partition_id(), *skewed_df.columns)
    return (
        skewed_df.withColumn(salt_col, F.pmod(row_hash, num_salts).cast("int")),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
