"""Detect hot keys, which have too many rows for a single task.

Placeholder phones, test contacts and deals caught in automation loops each account for a large
share of their table. They are detected by sampling the key column. Sampling only affects
partitioning: missing or overestimating a key does not change the result.
"""

import math
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.session import run_concurrently

ROWS_PER_TASK_SETTING = "spark.leadloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 100_000

# These limits bound the hot-key metadata that is collected or broadcast. Any key outside the top
# MAX_HOT_KEYS has under 0.1% of the rows and is processed without splitting.
MAX_HOT_KEYS = 1024
MAX_PARTS = 8192
SAMPLES_PER_PART = 32


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count at or below which a group is not worth splitting."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


@dataclass(frozen=True)
class HotKeys:
    """The partition count for each hot key, targeting about `part_rows` rows per partition."""

    parts: dict[Any, int] = field(default_factory=dict)
    part_rows: int = DEFAULT_ROWS_PER_TASK

    def __bool__(self) -> bool:
        return bool(self.parts)

    def parts_of(self, key: Column) -> Column:
        """Return the partition count for each row's key, or 1 if the key is not hot."""
        num_parts = F.when(key.isNull(), self.parts.get(None, 1))
        non_null_parts = {
            value: count for value, count in self.parts.items() if value is not None
        }
        if non_null_parts:
            parts_map = F.map_from_arrays(
                F.lit(list(non_null_parts)), F.lit(list(non_null_parts.values()))
            )
            num_parts = num_parts.when(key.isin(list(non_null_parts)), parts_map[key])
        return num_parts.otherwise(1)


NO_HOT_KEYS = HotKeys()


def hot_keys(rows: DataFrame, key: Column | str) -> HotKeys:
    """Find the values of `key`, including null, with too many rows for one shuffle partition."""
    return hot_keys_in_sample(
        rows.sample(get_sample_fraction(rows.sparkSession), seed=0), key
    )


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the fraction of rows to sample for hot-key detection."""
    return min(1.0, SAMPLES_PER_PART / rows_per_task(spark))


def hot_keys_in_sample(sample: DataFrame, key: Column | str) -> HotKeys:
    """Estimate a table's hot keys from a sample taken at the `get_sample_fraction` rate."""
    spark = sample.sparkSession
    min_rows = rows_per_task(spark)
    fraction = get_sample_fraction(spark)
    top_counts = (
        sample.select(key)
        .toDF("key")
        .rollup("key")
        .agg(F.expr("count(*) AS sampled"), F.expr("grouping(key) AS is_total"))
        .orderBy(F.desc("sampled"))
        .take(MAX_HOT_KEYS + 1)
    )
    if not top_counts:
        return NO_HOT_KEYS
    total_parts = min(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_PARTS
    )
    part_rows = max(min_rows, math.ceil(top_counts[0].sampled / fraction / total_parts))
    parts_by_key = {
        row.key: row.sampled / fraction / part_rows
        for row in top_counts
        if not row.is_total
    }
    return HotKeys(
        {value: int(count) for value, count in parts_by_key.items() if count >= 2},
        part_rows,
    )


def find_hot_keys_per_table(*table_keys: tuple[DataFrame, str]) -> list[HotKeys]:
    """Run `hot_keys` concurrently for each `(DataFrame, key)` pair."""
    spark = table_keys[0][0].sparkSession
    return run_concurrently(
        spark, *[partial(hot_keys, rows, key) for rows, key in table_keys]
    )
