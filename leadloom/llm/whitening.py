"""PCA whitening: transform embeddings so that their leading components have identity covariance.

Vectors are deduplicated before fitting. Each distinct vector is weighted either by its row count,
or by one so that duplicates cannot bias the components. Tasks center their vectors on the weighted
mean and compute a partial covariance matrix. Only partial sums up to that size are shuffled or
collected. Each distinct vector is whitened once and joined back to the original rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.arrays import to_single_array
from leadloom.llm.columns import select_and_cast
from leadloom.llm.vectors import (
    DeduplicatedVectors,
    as_list_array,
    as_matrix,
    finite_or_null,
)
from leadloom.sinks.files import Folder
from leadloom.workspace import materialize

# Variances below this fraction of the largest are indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11
# Tree aggregation: values per shuffled chunk of a partial sum, and chunks merged at once.
PIECE_VALUES = 1 << 17
FAN_IN = 32


@dataclass(frozen=True)
class Moments:
    """The weighted mean and covariance of vectors whose weights sum to `weight`.

    `sums` holds the weighted sum of differences from `origin`, one of the input vectors. This
    avoids precision loss when the data is far from zero. Integer sums are exact up to 2^53.
    """

    weight: int
    origin: np.ndarray
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> "Moments":
        """Compute the moments of the `vector` column, weighted by the `weight` column."""
        total_weight, width, origin = rows.selectExpr(
            "coalesce(sum(weight), 0)", "coalesce(max(size(vector)), 0)", "min(vector)"
        ).first()
        origin = np.pad(np.array(origin or [], float), (0, width - len(origin or [])))
        sums = _tree_sum(
            rows, width, (width,), lambda matrix, weights: weights @ (matrix - origin)
        )

        def compute_partial_covariance(
            matrix: np.ndarray, weights: np.ndarray
        ) -> np.ndarray:
            centered = (matrix - origin - sums / total_weight) * np.sqrt(
                weights / total_weight
            )[:, None]
            return centered.T @ centered

        return cls(
            total_weight,
            origin,
            sums,
            _tree_sum(rows, width, (width, width), compute_partial_covariance),
        )

    def scaled_deviation(self, vector: Column) -> Column:
        """Return an integer-valued vector's squared distance from the mean, times `weight` squared.

        The result is exact, or null on int64 overflow.
        """
        origin = F.lit(self.origin)
        sums = F.lit(self.sums)
        shifted = F.zip_with(
            vector, origin, lambda x, x0: F.coalesce(x, F.lit(0.0)) - x0
        )
        deviations = F.zip_with(
            shifted, sums, lambda x, s: (x * self.weight - s).try_cast("long")
        )
        zero = F.lit(0).cast("long")
        return F.aggregate(
            deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
        )


@dataclass(frozen=True)
class Whitening:
    """The fitted transform `(vector - origin - shift) @ components / sqrt(variances)`.

    The columns of `components` are unit eigenvectors of the covariance in descending eigenvalue
    order, each with its largest-magnitude entry positive. `explained` holds their explained
    variance ratios.
    """

    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, moments: Moments, components: int | None = None) -> "Whitening":
        """Fit the leading `components` (default: all), excluding those with near-zero variance."""
        eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
        top_indices = np.flatnonzero(
            eigenvalues > _MIN_VARIANCE * eigenvalues.max(initial=0)
        )[::-1][:components]
        signs = [
            np.sign(column[np.abs(column).argmax()])
            for column in eigenvectors.T[top_indices]
        ]
        shift = moments.sums / max(moments.weight, 1)
        total_variance = np.trace(moments.covariance)
        principal_axes = eigenvectors[:, top_indices] * signs
        variances = eigenvalues[top_indices]
        return cls(
            moments.origin, shift, principal_axes, variances, variances / total_variance
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add a `whitened` column.

        Each `vector` must be finite, and is zero-padded or truncated to the fitted width.
        """
        broadcast_model = rows.sparkSession.sparkContext.broadcast(vars(self))

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = Whitening(**broadcast_model.value)
            projection = model.components / np.sqrt(model.variances)
            for batch in batches:
                centered = (
                    as_matrix(batch["vector"], len(model.origin))
                    - model.origin
                    - model.shift
                )
                yield batch.append_column(
                    "whitened", as_list_array(centered @ projection)
                )

        schema = f"{rows.schema.toNullable().toDDL()}, whitened array<double>"
        return rows.mapInArrow(whiten, schema)


def save_whitening(spark: SparkSession, model: Whitening, folder: str) -> None:
    """Write `model` to a new file `whitening.json` in `folder`."""
    fields = {name: value.tolist() for name, value in vars(model).items()}
    Folder(spark, folder).write_json("whitening.json", fields)


def load_whitening(spark: SparkSession, folder: str) -> Whitening:
    """Load a model written by `save_whitening`."""
    stored = Folder(spark, folder).read_json("whitening.json")
    fields = {name: np.array(value, float) for name, value in stored.items()}
    shape = len(fields["origin"]), len(fields["variances"])
    return Whitening(**fields | {"components": fields["components"].reshape(shape)})


class WhitenedVectors:
    """A table of `vec_id` and `vector`, whitened by the given `model` or one fitted to the data.

    The fit counts every row if `count_copies` is set, and each distinct vector once otherwise.
    Vectors that are null or have a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows with null or duplicate ids are still whitened, and other columns are ignored.
    The number of components is limited to the rank of the covariance, so a single distinct vector
    or an empty table yields none. For components with equal variance, the choice of orthogonal
    basis is arbitrary.
    """

    def __init__(
        self,
        vectors: DataFrame,
        components: int | None = None,
        count_copies: bool = False,
        model: Whitening | None = None,
    ):
        input_df = select_and_cast(vectors, vec_id="long", vector="array<double>")
        self._copies = DeduplicatedVectors(
            input_df.withColumn("vector", finite_or_null("vector"))
        )
        weight_expr = "copies" if count_copies else "1L"
        distinct_df = self._copies.distinct.selectExpr(
            "fingerprint", "vector", f"{weight_expr} AS weight"
        )
        self.moments = None if model else Moments.of(distinct_df)
        self.model = model or Whitening.fit(self.moments, components)
        self._distinct = materialize(self.model.apply(distinct_df))

    def rows(self, **derived: Column) -> DataFrame:
        """Return each row's `vec_id`, `whitened` and columns `derived` from `whitened` or `vector`."""
        results = self._distinct.withColumns(derived).select(
            "fingerprint", "whitened", *derived
        )
        return self._copies.spread(results)

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the output covariance and the identity."""
        whitened_df = self._distinct.selectExpr("whitened AS vector", "weight")
        covariance = Moments.of(whitened_df).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _tree_sum(
    rows: DataFrame,
    width: int,
    shape: tuple[int, ...],
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum `batch_fn(vectors, weights)` over all batches using tree aggregation.

    Each partition emits one partial sum, split into a few large chunks. Each merge combines at most
    `FAN_IN` partial sums of a chunk, and only the final total is collected to the driver.
    """
    schema = "task long, piece long, part array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            total += batch_fn(
                as_matrix(batch["vector"], width), batch["weight"].to_numpy()
            )
        for offset in range(0, total.size, PIECE_VALUES):
            chunk = as_list_array(
                total.reshape(1, -1)[:, offset : offset + PIECE_VALUES]
            )
            yield pa.record_batch(
                {"task": [partition_id], "piece": [offset], "part": chunk}
            )

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        total = as_matrix(chunks["part"]).sum(axis=0, keepdims=True)
        return chunks[:1].set_column(2, "part", as_list_array(total))

    sums_df = rows.select("vector", "weight").mapInArrow(sum_partition, schema)
    n_partials, total = rows.rdd.getNumPartitions(), np.zeros(shape)
    while n_partials > 1:
        grouped = sums_df.withColumn("task", F.expr(f"task div {FAN_IN}")).groupBy(
            "task", "piece"
        )
        sums_df = grouped.applyInArrow(merge_chunks, schema)
        n_partials = -(-n_partials // FAN_IN)
    if len(final_chunks := sums_df.toArrow().sort_by("piece")):
        total = (
            to_single_array(final_chunks["part"]).flatten().to_numpy().reshape(shape)
        )
    return total
