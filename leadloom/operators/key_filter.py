"""Filter a table by a key list of any size."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

from leadloom.operators.bloom import MIN_BITS_PER_KEY, BloomFilter, get_hash_input_type
from leadloom.operators.joins import lookup_join
from leadloom.operators.key_ranges import (
    Range,
    compute_covering_ranges,
    key_bucket,
    within,
)
from leadloom.workspace import materialize

MAX_BROADCAST_SETTING = "spark.leadloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
MAX_BLOOM_SETTING = "spark.leadloom.maxBloomFilterBytes"
DEFAULT_MAX_BLOOM_BYTES = 128 << 20

# Per-entry overhead in a broadcast hash table, excluding the key itself.
_BYTES_PER_ENTRY = 56


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to measured data sizes."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


class KeyFilter:
    """Filter rows by the non-null `key` values in `keys_df`. If `keys_df` is None, all rows pass.

    The key list is sized once. A small list is broadcast and filters other tables exactly at scan
    time. A larger list uses a Bloom filter with two bytes per key, and a later exact join removes
    the false positives. A list that exceeds the Bloom filter size limit relies on that join alone.
    Integer key lists of any size also provide a few `ranges` for predicate pushdown.
    """

    def __init__(self, keys_df: DataFrame | None, key: str):
        self._key, self._keys = key, None
        self.row_count, self.is_small = None, False
        self.ranges: list[Range] | None = None
        if keys_df is not None:
            self._keys = keys_df.select(key).where(f"{key} IS NOT NULL")
            self._measure()

    def _measure(self) -> None:
        size_expr = (
            f"coalesce(sum(octet_length(string({self._key})) + {_BYTES_PER_ENTRY}), 0)"
        )
        key = F.col(self._key)
        aggregates = [F.count("*"), F.expr(size_expr)]
        if isinstance(self.key_type, IntegralType):
            buckets = self._keys.groupBy(key_bucket(key).alias("stretch"))
            stats = (
                buckets.agg(*aggregates, F.min(key), F.max(key))
                .drop("stretch")
                .collect()
            )
            self.ranges = compute_covering_ranges(row[2:] for row in stats)
        else:
            stats = self._keys.select(aggregates).collect()
        self.row_count, size_bytes = (sum(row[i] for row in stats) for i in (0, 1))
        self.is_small = size_bytes <= get_max_broadcast_bytes(self._keys.sparkSession)

    @classmethod
    def of(cls, keys: "KeyFilter | DataFrame | None", key: str) -> "KeyFilter":
        """Build a filter from `keys`, or return it unchanged if it is already a `KeyFilter`."""
        return keys if isinstance(keys, cls) else cls(keys, key)

    @property
    def key_type(self) -> DataType | None:
        """The data type of the key column, or None if there is no key list."""
        return None if self._keys is None else self._keys.schema[0].dataType

    def values(self, limit: int) -> list | None:
        """Return the sorted distinct keys if broadcastable and at most `limit`, otherwise None."""
        if not self.is_small:
            return None
        distinct_keys = self._keys.distinct().limit(limit + 1).toArrow()[0].to_pylist()
        return sorted(distinct_keys) if len(distinct_keys) <= limit else None

    @cached_property
    def bloom(self) -> BloomFilter | None:
        """The lazily built Bloom filter for a large key list, or None if not applicable."""
        if (
            self._keys is None
            or self.is_small
            or not get_hash_input_type(self.key_type)
        ):
            return None
        conf = self._keys.sparkSession.conf
        num_keys = self.row_count
        max_bytes = int(conf.get(MAX_BLOOM_SETTING, str(DEFAULT_MAX_BLOOM_BYTES)))
        if num_keys > max_bytes // 8:
            # Estimating the distinct count costs an extra scan, so only do it for large filters.
            num_keys = self._keys.select(F.approx_count_distinct(self._key)).first()[0]
        fits = num_keys * MIN_BITS_PER_KEY <= 8 * max_bytes
        return BloomFilter(self._keys, self._key, num_keys, max_bytes) if fits else None

    def filter_input(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` without a shuffle, possibly leaving false positives.

        Rows with the same key are either all kept or all dropped.
        """
        return self._likely(self._in_ranges(df, self._key))

    def _in_ranges(self, df: DataFrame, column: str) -> DataFrame:
        if self.ranges is None:
            return df
        is_numeric = isinstance(
            df.select(column).schema[0].dataType, IntegralType | DecimalType
        )
        return df.where(within(df[column], self.ranges)) if is_numeric else df

    def _likely(self, df: DataFrame) -> DataFrame:
        if self.is_small:
            return df.join(F.broadcast(self._keys), self._key, "left_semi")
        return self.bloom.filter(df) if self.bloom else df

    def filter_column(self, df: DataFrame, column: str) -> DataFrame:
        """Prefilter like `filter_input`, on a key column with a different name or type."""
        if self._keys is None:
            return df
        df, temp_cols = self._in_ranges(df, column), [
            f"_{i}" for i in range(len(df.columns))
        ]
        keyed = df.select("*", df[column].try_cast(self.key_type)).toDF(
            *temp_cols, self._key
        )
        return self._likely(keyed).select(temp_cols).toDF(*df.columns)

    def filter_result(self, df: DataFrame) -> DataFrame:
        """Remove the false positives of `filter_input` from a result with one row per key."""
        if self._keys is None or self.is_small:
            return df
        return df.join(self._keys.distinct(), self._key, "left_semi")

    def follow(self, df: DataFrame, join_key: str) -> tuple[DataFrame, "KeyFilter"]:
        """Return `df` prefiltered and materialized, plus a `join_key` filter for the next table.

        Without a broadcast or Bloom filter, return `df` unchanged and a no-op filter.
        """
        if not (self.is_small or self.bloom):
            return df, KeyFilter(None, join_key)
        filtered = materialize(self.filter_input(df))
        return filtered, KeyFilter(filtered, join_key)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into candidate matches and definite non-matches without a shuffle."""
        if self.is_small:
            unmatched = df.join(F.broadcast(self._keys), self._key, "left_anti")
        else:
            unmatched = self.bloom.filter(df, keep=False) if self.bloom else df.limit(0)
        return self._likely(df), unmatched

    def exclude(self, df: DataFrame) -> DataFrame:
        """Anti-join `df` exactly against the key list. Only candidates shuffle, at most once."""
        candidates, unmatched = self.split(df)
        if self._keys is None or self.is_small:
            return unmatched
        return unmatched.unionByName(
            materialize(lookup_join(candidates, self._keys, self._key, "left_anti"))
        )

    def attach(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join `df` to `lookup_df`, which must have few rows per key and only listed keys.

        Rows rejected by the filter bypass the join and are not shuffled.
        """
        joined = lookup_join(self._likely(df), lookup_df, self._key)
        if self.is_small:
            unmatched = df.join(F.broadcast(self._keys), self._key, "left_anti")
        elif self.bloom:
            unmatched = self.bloom.filter(df, keep=False)
        else:
            return joined
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add an exact key membership flag. At most the candidate rows are shuffled."""
        if self._keys is None:
            return df.withColumn(flag_col, F.lit(True))
        flags = self._keys.distinct().withColumn(flag_col, F.lit(True))
        if self.is_small:
            flagged = df.join(F.broadcast(flags), self._key, "left")
        else:
            flagged = self.attach(df, flags)
        return flagged.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
