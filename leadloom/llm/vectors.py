"""Utilities for embeddings stored as DataFrame columns or NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import expand_group_indices, list_array, to_single_array
from leadloom.operators.joins import lookup_join
from leadloom.operators.key_filter import get_max_broadcast_bytes
from leadloom.session import run_concurrently
from leadloom.workspace import materialize

# Inner products that overflow int64 saturate at plus or minus this value.
SCORE_LIMIT = np.iinfo(np.int64).max
# Estimated size of a row with a few numeric columns in a broadcast hash table.
_BYTES_PER_SIZE_ROW = 128


def finite_or_null(vector: Column | str) -> Column:
    """Return the vector, or null if any component is null or non-finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.when(F.forall(vector, lambda x: F.abs(x) < float("inf")), vector)


def quantized(embedding: Column | str, scale: int, offset: int = 0) -> Column:
    """Quantize each component x to `floor(scale * x) + offset`, as a double to avoid overflow."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return (
            F.when(F.abs(scaled) < 2.0**52, F.floor(scaled)).otherwise(scaled) + offset
        )

    return F.transform(embedding, quantize_component)


def with_norm(rows: DataFrame) -> DataFrame:
    """Add `vector`'s L2 norm as `length`, dropping rows without a `vec_id` or a finite norm."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    norms_df = rows.withColumn("length", F.sqrt(squared_norm))
    return norms_df.where(
        F.col("vec_id").isNotNull() & (F.col("length") < float("inf"))
    )


def row_fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of `columns` for identifying duplicate rows."""
    hashes = [F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (0, 1)]
    return F.concat_ws(":", *hashes).alias("fingerprint")


class DeduplicatedVectors:
    """Rows deduplicated on every column except `vec_id`.

    `distinct` has one row per group, with its row count `copies`, minimum id `least_id`, a unique
    numeric `key` and a 128-bit `fingerprint`. Rows with a null value column belong to no group.
    """

    def __init__(self, rows: DataFrame):
        value_cols = [name for name in rows.columns if name != "vec_id"]
        fingerprint = row_fingerprint(*value_cols)
        # Drop nulls last: a pushed-down filter would make Spark recompute the value columns.
        distinct_df = (
            rows.groupBy(*value_cols)
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
            .select("*", fingerprint, F.monotonically_increasing_id().alias("key"))
            .dropna(subset=value_cols)
        )
        has_null = F.array_contains(F.array(*map(F.isnull, value_cols)), True)
        members_df = rows.select(
            "vec_id", F.when(~has_null, fingerprint).alias("fingerprint")
        )
        self.distinct, self._members = run_concurrently(
            rows.sparkSession,
            lambda: materialize(distinct_df),
            lambda: materialize(members_df),
        )

    def spread(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join `results` back to every `vec_id` on `fingerprint`, salting skewed keys."""
        return lookup_join(self._members, results, "fingerprint", how).drop(
            "fingerprint"
        )


def join_sizes(
    rows: DataFrame, sizes: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join per-key `sizes` to wide `rows`, broadcasting `sizes` if it fits to avoid a shuffle."""
    sizes = materialize(sizes)
    if sizes.count() * _BYTES_PER_SIZE_ROW <= get_max_broadcast_bytes(
        rows.sparkSession
    ):
        return rows.join(F.broadcast(sizes), join_key, how)
    return lookup_join(rows, sizes, join_key, how)


def as_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `width` (default: the longest vector)."""
    lists = to_single_array(column)
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    width = lengths.max(initial=1) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    row_idx, col_idx = expand_group_indices(lengths)
    matrix = np.zeros((len(lists), width), values.dtype)
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, prescaling to avoid overflow and underflow. Rows must be nonzero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def exact_inner_products(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products of integer-valued vectors, saturating at `SCORE_LIMIT`.

    Uses the fastest numeric type for which the vector norms guarantee an exact result.
    """
    norms = np.linalg.norm(rows, axis=1), np.linalg.norm(other_rows, axis=1)
    if norms[0].max(initial=0) * norms[1].max(initial=0) < 2.0**52:
        return (rows @ other_rows.T).astype(np.int64)
    left, right = (
        matrix.clip(-(2.0**62), 2.0**62).astype(np.int64)
        for matrix in (rows, other_rows)
    )
    products = left @ right.T
    for i, j in np.argwhere(np.outer(*norms) >= 2.0**62):
        product = sum(int(x) * int(y) for x, y in zip(rows[i], other_rows[j]))
        products[i, j] = max(-SCORE_LIMIT, min(product, SCORE_LIMIT))
    return products


def checked_score(name: str) -> Column:
    """Return a column of `exact_inner_products` scores, failing the job if one overflowed."""
    overflow_error = F.raise_error(
        f"A {name} does not fit 64 bits; quantize with a smaller scale."
    )
    return (
        F.when(F.abs(name) < SCORE_LIMIT, F.col(name))
        .otherwise(overflow_error)
        .alias(name)
    )


def places(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    run_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    return expand_group_indices(np.diff(run_starts, append=len(group_ids)))[1]
