"""Exact top-k inner product search over vectors bucketed by norm.

The method follows Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a
matrix product", 2015. A query's k-th best score among the largest-norm vectors is a lower bound on
its top-k scores. Dividing this threshold by the query norm and a bucket's maximum norm gives the
minimum cosine similarity for a result from that bucket. If it exceeds 1, the query skips the
bucket. If it is high, coordinate-based pruning removes most candidates; otherwise norm-based
pruning is used. The remaining inner products are computed exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.columns import select_and_cast, shuffle_partitions
from leadloom.llm.slabs import make_table_builder
from leadloom.llm.vectors import (
    as_matrix,
    checked_score,
    exact_inner_products,
    places,
    quantized,
    with_norm,
)
from leadloom.workspace import materialize

# Norms within a class differ by at most this factor, so finite norms span under 4,000 classes.
_CLASS_RATIO = 1.1
# Maximum rows per bucket or query block, and the number of seed vectors for initial thresholds.
BLOCK_ROWS = 16_384
SEED_ROWS = 1024
# Coordinate pruning applies at or above this cosine and uses the query's largest coordinates.
_COORDINATE_PRUNING_THRESHOLD = 0.8
_FOCUS_COORDINATES = 3
# Widen every bound by this tolerance so that rounding errors never prune a valid result.
_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 64
_NO_THRESHOLD = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `(vec_id, vector)`, mapping each `embedding` component x to `floor(scale * x)`."""
    typed_df = select_and_cast(embeddings, vec_id="long", embedding="array<double>")
    return typed_df.select("vec_id", quantized("embedding", scale).alias("vector"))


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return up to `k` largest inner products per query as `(query_id, rank, vec_id, score)`.

    Both inputs have a `vec_id` and an integer-valued `vector`. Ranks start at 1, and ties go to
    the smaller id. Candidates with the same id as the query are excluded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate rows count as separate queries and
    candidates. Other columns are ignored, and an empty input returns no rows. Components are
    cast to double. The job fails only if a returned score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for.")
    norm_class = F.floor(F.log(_CLASS_RATIO, F.greatest("length", F.lit(1.0))))
    vectors = _select_valid_vectors(candidates).withColumn("class", norm_class)
    stats_rows = vectors.groupBy("class").agg(F.count("*"), F.max("length")).collect()
    class_stats = sorted(map(tuple, stats_rows), reverse=True)
    queries_with_thresholds = materialize(
        _with_thresholds(
            _select_valid_vectors(queries),
            _collect_seed_vectors(vectors, class_stats),
            k,
        )
    )
    tiled_queries, tiled_vectors = _assign_tiles(
        queries_with_thresholds, vectors, class_stats
    )
    schema = "query long, query_id long, vec_id long, score long"
    build_table = make_table_builder(schema)

    def search_tile(block: pa.Table, bucket: pa.Table) -> pa.Table:
        query_idx, ids, scores = NormBucket(bucket).best(
            block, block["threshold"].to_numpy(), k
        )
        query_columns = {
            "query": block["query"].take(query_idx),
            "query_id": block["vec_id"].take(query_idx),
        }
        return build_table(query_columns | {"vec_id": ids, "score": scores})

    tile_keys = "class", "part", "block"
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_vectors.groupBy(*tile_keys))
        .applyInArrow(search_tile, schema)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .withColumn("score", checked_score("score"))
    )


def _select_valid_vectors(table: DataFrame) -> DataFrame:
    return with_norm(select_and_cast(table, vec_id="long", vector="array<double>"))


def _collect_seed_vectors(vectors: DataFrame, class_stats: list[tuple]) -> pa.Table:
    """Collect up to `SEED_ROWS` from the top norm classes. Any subset gives valid thresholds."""
    offsets = np.cumsum([0, *(count for _, count, _ in class_stats)])
    seed_classes = [
        class_id
        for (class_id, _, _), offset in zip(class_stats, offsets)
        if offset < SEED_ROWS
    ]
    return vectors.where(F.col("class").isin(seed_classes)).limit(SEED_ROWS).toArrow()


def _with_thresholds(queries: DataFrame, seeds: pa.Table, k: int) -> DataFrame:
    """Add a unique `query` id and a `threshold`, the k-th best score among the seed vectors."""
    broadcast_seeds = queries.sparkSession.sparkContext.broadcast(seeds)

    def add_thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = NormBucket(broadcast_seeds.value)
        for batch in batches:
            thresholds = np.full(len(batch), _NO_THRESHOLD)
            query_idx, _, scores = bucket.best(batch, thresholds, k)
            is_kth = places(query_idx) == k - 1
            thresholds[query_idx[is_kth]] = scores[is_kth]
            yield batch.append_column("threshold", pa.array(thresholds))

    schema = "vec_id long, vector array<double>, length double, threshold long"
    return queries.mapInArrow(add_thresholds, schema).withColumn(
        "query", F.monotonically_increasing_id()
    )


def _assign_tiles(
    queries: DataFrame, vectors: DataFrame, class_stats: list[tuple]
) -> list[DataFrame]:
    """Add tile keys to both inputs: the norm `class`, a `part` of it, and the query `block`."""
    total_rows = sum(count for _, count, _ in class_stats)
    rows_per_part = min(
        BLOCK_ROWS,
        max(SEED_ROWS // 8, total_rows // shuffle_partitions(queries.sparkSession)),
    )
    n_blocks = queries.count() // BLOCK_ROWS + 1
    entries = [
        (class_id, -(-count // rows_per_part), max_norm)
        for class_id, count, max_norm in class_stats
    ]
    layout = F.array(*[F.struct(*map(F.lit, entry)) for entry in entries])
    layout = layout.cast("array<struct<class: long, parts: long, longest: double>>")
    can_meet_threshold = F.col("length") * F.col("longest") * (1 + _TOLERANCE) >= F.col(
        "threshold"
    )
    tiled_queries = (
        queries.select("*", F.inline(layout))
        .where(can_meet_threshold)
        .withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
        .withColumn("block", F.pmod(F.xxhash64("query"), F.lit(n_blocks)))
    )
    n_parts = F.map_from_arrays(layout["class"], layout["parts"])[F.col("class")]
    bucketed_vectors = vectors.withColumn(
        "part", F.pmod(F.xxhash64("vec_id", "vector"), n_parts)
    )
    return [
        tiled_queries,
        bucketed_vectors.withColumn(
            "block", F.expr(f"explode(sequence(0L, {n_blocks - 1}L))")
        ),
    ]


class NormBucket:
    """A task-local bucket of vectors with similar norms, sorted by descending norm."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("length", "descending")])
        self._ids = rows["vec_id"].to_numpy()
        self._lengths = rows["length"].to_numpy()
        self._vectors = as_matrix(rows["vector"])
        self._by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.products_computed = 0

    def best(
        self, queries: pa.Table, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query index, id and score of each query's top `k` that meet its threshold."""
        results = [(np.empty(0, np.int64),) * 3]
        if len(self._ids):
            vectors = as_matrix(queries["vector"], self._vectors.shape[1])
            ids = queries["vec_id"].to_numpy()
            norms = queries["length"].to_numpy()
            for query_idx, candidate_idx in self._survivors(vectors, norms, thresholds):
                scores = exact_inner_products(
                    vectors[query_idx], self._vectors[candidate_idx]
                )
                self.products_computed += scores.size
                row_idx, *ids_and_scores = _top(
                    scores,
                    ids[query_idx],
                    self._ids[candidate_idx],
                    thresholds[query_idx],
                    k,
                )
                results.append((query_idx[row_idx], *ids_and_scores))
        return tuple(map(np.concatenate, zip(*results)))

    def _survivors(
        self, vectors: np.ndarray, norms: np.ndarray, thresholds: np.ndarray
    ):
        """Yield batches of query indices with the candidates that remain after pruning."""
        min_norms = np.maximum(thresholds, 0) / np.maximum(norms, 1) * (1 - _TOLERANCE)
        n_candidates = np.searchsorted(-self._lengths, -min_norms, "right")
        min_cosines = min_norms / max(self._lengths[0], 1)
        for row in np.flatnonzero(
            (min_cosines >= _COORDINATE_PRUNING_THRESHOLD) & (n_candidates > 0)
        ):
            candidate_idx = self._within_angle(
                vectors[row] / max(norms[row], 1), np.arccos(min_cosines[row])
            )
            yield np.array([row]), candidate_idx[candidate_idx < n_candidates[row]]
        norm_pruning_idx = np.flatnonzero(
            (min_cosines < _COORDINATE_PRUNING_THRESHOLD) & (n_candidates > 0)
        )
        norm_pruning_idx = norm_pruning_idx[np.argsort(n_candidates[norm_pruning_idx])]
        for start in range(0, len(norm_pruning_idx), _QUERY_BATCH_SIZE):
            query_idx = norm_pruning_idx[start : start + _QUERY_BATCH_SIZE]
            yield query_idx, slice(n_candidates[query_idx[-1]])

    def _within_angle(self, direction: np.ndarray, max_angle: float) -> np.ndarray:
        """Return the indices of vectors that may be within `max_angle` of `direction`.

        The angle between two directions bounds the difference between their angles to any axis.
        """
        primary_axis, *other_axes = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        query_angles = np.arccos(direction.clip(-1, 1))
        radius = max_angle + _TOLERANCE
        if primary_axis not in self._by_coordinate:
            angles = self._angles(slice(None), primary_axis)
            self._by_coordinate[primary_axis] = np.argsort(angles), np.sort(angles)
        order, angles = self._by_coordinate[primary_axis]
        candidate_idx = order[
            slice(
                *np.searchsorted(
                    angles,
                    [
                        query_angles[primary_axis] - radius,
                        query_angles[primary_axis] + radius,
                    ],
                )
            )
        ]
        for axis in other_axes:
            candidate_idx = candidate_idx[
                np.abs(self._angles(candidate_idx, axis) - query_angles[axis]) <= radius
            ]
        return candidate_idx

    def _angles(self, rows, axis: int) -> np.ndarray:
        cosines = self._vectors[rows, axis] / np.maximum(self._lengths[rows], 1)
        return np.arccos(cosines.clip(-1, 1))


def _top(
    scores: np.ndarray,
    query_ids: np.ndarray,
    ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
):
    """Return row index, id and score of each row's top `k` that meet its threshold, best first."""
    is_self_match = query_ids[:, None] == ids
    scores[is_self_match] = _NO_THRESHOLD
    if len(ids) > k:
        thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
    row_idx, col_idx = np.nonzero((scores >= thresholds[:, None]) & ~is_self_match)
    order = np.lexsort((ids[col_idx], -scores[row_idx, col_idx], row_idx))
    top_k = order[places(row_idx[order]) < k]
    return row_idx[top_k], ids[col_idx[top_k]], scores[row_idx[top_k], col_idx[top_k]]
