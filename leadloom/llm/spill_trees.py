"""A forest of random-projection spill trees that groups similar vectors into the same leaves.

A node is split along a random direction, near the median, and vectors close to the boundary go to
both children (Liu, Moore, Gray and Yang, "An investigation of practical approximate nearest
neighbor algorithms", 2004). If every such split would spill too much, as in a cluster of
near-duplicates, the node is split by angle to its centroid instead (Dasgupta and Freund, "Random
projection trees and low dimensional manifolds", 2008), with enough overlap to keep every similar
pair together. A node that neither method can split is a dense cluster and remains a single leaf
regardless of size.

Trees are built in passes. A node that fits in one task is split down to its leaves there. A larger
node is partitioned across tasks, which all receive the same sample of it (the `is_guide` rows) and
therefore choose the same splits.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import GOLDEN_RATIO, label_connected_components, mix
from leadloom.llm.columns import repartition_and_group
from leadloom.llm.vectors import as_list_array, as_matrix, normalize_rows, join_sizes
from leadloom.workspace import materialize

# Directions are scaled to this norm and shuffled as 16-bit integers. The axes are integer-valued
# too, so dot products are exact and every split is deterministic across machines.
_DIRECTION_SCALE = 32767
_AXIS_SCALE = 64
_CANDIDATE_AXIS_COUNT = 4
# Maximum spill fraction of a balanced split, and minimum fraction a random split must separate.
_MAX_SPILL = 0.25
_MIN_SIDE = 0.125

_ROW_SCHEMA = "node long, key long, lot long, direction array<short>"
_SPLIT_SCHEMA = f"{_ROW_SCHEMA}, is_leaf boolean, is_core boolean"


@dataclass(frozen=True)
class ForestConfig:
    """Spill tree settings for finding pairs with a cosine similarity of at least `threshold`.

    The tree count for each root is derived from its size and variance, so that a pair at the
    threshold shares no leaf with probability about `miss`; closer pairs are missed far less often.
    `spill` is the overlap on each side of a split, in standard deviations of such a pair's distance
    along the axis. A task holds about `task_rows` vectors, plus a quarter as many sample rows.
    """

    threshold: float = 0.93
    miss: float = 1e-3
    spill: float = 0.35
    leaf_rows: int = 256
    task_rows: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss < 1):
            raise ValueError(
                "The threshold and the chance of a miss must lie between 0 and 1."
            )
        if not (self.spill > 0 and 0 < self.leaf_rows and self.task_rows >= 128):
            raise ValueError(
                "Spill and leaf_rows must be positive, and task_rows at least 128."
            )

    @property
    def angle(self) -> float:
        """The maximum angle between two vectors that meet the similarity threshold."""
        return math.acos(self.threshold)

    @property
    def margin(self) -> float:
        """The overlap on each side of a split along an axis with standard normal components."""
        return self.spill * math.sqrt(2 - 2 * self.threshold)

    def trees_for(self, size: int, variance: float) -> int:
        """Return the number of trees needed for `size` unit vectors with this total `variance`."""
        if size <= self.leaf_rows:
            return 1
        spill_fraction = min(
            math.erf(self.margin / math.sqrt(2 * max(variance, 1e-9))), _MAX_SPILL
        )
        overlap = 2 * self.spill
        expected_excess = math.sqrt(2 / math.pi) * math.exp(-overlap * overlap / 2)
        expected_excess -= overlap * math.erfc(overlap / math.sqrt(2))
        separation_prob = min(spill_fraction * expected_excess / overlap, 0.5)
        depth = math.ceil(math.log(size / self.leaf_rows, 2 / (1 + spill_fraction)))
        return math.ceil(
            math.log(self.miss, max(1 - (1 - separation_prob) ** depth, self.miss))
        )


def assign_candidate_leaves(points: DataFrame, config: ForestConfig) -> DataFrame:
    """Return `(key, leaf, is_core)` for every leaf in which a point may have a similar neighbour.

    Trees are built per `label`, whose points must have a unique `key` and a distinct, finite,
    non-zero `vector`. All points of a dense cluster are returned. Its core points lie within half
    the maximum angle of its centroid, so every pair of them meets the threshold. Dense clusters
    have negative ids, with the largest sorting first. Other leaves are returned as connected
    components, whose ids are hashed from their members and so are the same in every tree.
    """
    root_id = F.xxhash64(F.lit(config.seed), "label").alias("node")
    roots = points.select(root_id, "key", F.xxhash64("vector").alias("lot"), "vector")
    pending_df = roots.mapInArrow(_with_directions, _ROW_SCHEMA)
    nodes, leaf_dfs = roots, []
    while not leaf_dfs or not pending_df.isEmpty():
        split_df = materialize(
            _split_nodes(
                _assign_node_partitions(pending_df, nodes, config),
                config,
                is_root=not leaf_dfs,
            )
        )
        leaf_dfs.append(
            split_df.where("is_leaf").selectExpr("key", "node AS leaf", "is_core")
        )
        nodes = pending_df = split_df.where("NOT is_leaf").select(*pending_df.columns)
    return reduce(DataFrame.union, leaf_dfs)


def _with_directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        directions = np.rint(
            normalize_rows(as_matrix(batch["vector"])) * _DIRECTION_SCALE
        )
        direction_array = as_list_array(directions.astype(np.int16))
        yield batch.drop_columns("vector").append_column("direction", direction_array)


def _assign_node_partitions(
    rows: DataFrame, nodes: DataFrame, config: ForestConfig
) -> DataFrame:
    """Assign each row a `part` of its node, and replicate a large node's sample to every part."""
    large_nodes = nodes.groupBy("node").count().where(F.col("count") > config.task_rows)
    rows_with_counts = join_sizes(rows, large_nodes, "node").fillna({"count": 1})
    n_parts = F.ceil(F.col("count") / config.task_rows)
    is_sample = F.pmod(F.xxhash64("node", "lot"), "count") < config.task_rows // 4
    data_assignment = F.struct(
        F.pmod(F.xxhash64("key"), n_parts).alias("part"), F.lit(False).alias("is_guide")
    )
    sample_assignments = F.transform(
        F.sequence(F.lit(0), n_parts - 1),
        lambda part: F.struct(part.alias("part"), F.lit(True).alias("is_guide")),
    )
    assignments = F.when(
        (n_parts > 1) & is_sample, F.array_append(sample_assignments, data_assignment)
    ).otherwise(F.array(data_assignment))
    return rows_with_counts.select("*", F.inline(assignments))


def _split_nodes(
    partitioned_df: DataFrame, config: ForestConfig, is_root: bool
) -> DataFrame:
    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        partition = _NodePartition(rows, config)
        node_ids = [rows["node"][0].as_py()]
        if is_root:
            n_trees = config.trees_for(partition.node_size, partition.variance())
            node_ids = (
                _make_node_rng(node_ids[0]).integers(1 << 63, size=n_trees).tolist()
            )
        yield from map(partition.descend, node_ids)

    return repartition_and_group(partitioned_df, "node", "part").applyInArrow(
        build_subtrees, _SPLIT_SCHEMA
    )


class _NodePartition:
    """One task's partition of a node, plus its sample. An unpartitioned node is its own sample."""

    def __init__(self, rows: pa.Table, config: ForestConfig):
        self._forest = config
        self._is_whole = rows["count"][0].as_py() == 1
        is_sample = rows["is_guide"].to_numpy()
        directions = as_matrix(rows["direction"])
        self._keys, self._lots = (
            rows[name].to_numpy()[~is_sample] for name in ("key", "lot")
        )
        self._rows = directions[~is_sample]
        self._guides = self._rows if self._is_whole else directions[is_sample]
        self.node_size = len(self._rows) if self._is_whole else rows["count"][0].as_py()
        # Upper bound on the quantization error in the angle or cosine between two directions.
        self._error = 2 * math.sqrt(directions.shape[1]) / _DIRECTION_SCALE

    def variance(self) -> float:
        """Return the mean squared distance of the node's unit vectors from their centroid."""
        mean = self._guides.sum(axis=0, dtype=float) / max(len(self._guides), 1)
        return 1 - math.fsum(mean * mean) / _DIRECTION_SCALE**2

    def descend(self, root_id: int) -> pa.RecordBatch:
        """Route rows to the leaves under `root_id`, or to nodes with too few samples to split."""
        node_ids, rows, is_leaf, is_core = zip(*self._ends(root_id))
        sizes = list(map(len, rows))
        rows = np.concatenate(rows)
        is_leaf = np.repeat(is_leaf, sizes)
        return pa.record_batch(
            {
                "node": np.concatenate(list(map(np.broadcast_to, node_ids, sizes))),
                "key": self._keys[rows],
                "lot": self._lots[rows],
                "direction": as_list_array(self._rows).take(
                    pa.array(rows, mask=is_leaf)
                ),
                "is_leaf": is_leaf,
                "is_core": np.concatenate(is_core),
            }
        )

    def _ends(
        self, root_id: int
    ) -> Iterator[tuple[int | np.ndarray, np.ndarray, bool, np.ndarray]]:
        config = self._forest
        n_samples = len(self._guides)
        task_sample_limit = n_samples * config.task_rows / self.node_size / 2
        stop_size = (
            config.leaf_rows
            if self._is_whole
            else max(n_samples / 32, task_sample_limit)
        )
        stack = [(root_id, np.arange(n_samples), np.arange(len(self._rows)))]
        while stack:
            node_id, sample_idx, rows = stack.pop()
            is_small = len(sample_idx) <= stop_size and (
                self._is_whole or node_id != root_id
            )
            if not is_small and (children := self._split(node_id, sample_idx, rows)):
                stack += children
            elif node_id != root_id and not self._is_whole:
                yield node_id, rows, False, np.zeros(len(rows), bool)
            elif is_small:
                component_ids, rows = self._neighbourhoods(rows)
                yield component_ids, rows, True, np.zeros(len(rows), bool)
            else:
                angles = _angle_to_centre(self._guides[sample_idx])(
                    self._rows[rows].astype(float)
                )
                size = len(rows) if self._is_whole else self.node_size
                dense_cluster_id = -(size.bit_length() << 56 | node_id >> 7)
                yield dense_cluster_id, rows, True, angles < config.angle / 2 - self._error

    def _split(
        self, node_id: int, sample_idx: np.ndarray, rows: np.ndarray
    ) -> list[tuple]:
        """Return both children with their samples and rows, or [] if all splits spill too much."""
        rng = _make_node_rng(node_id)
        sample = self._guides[sample_idx].astype(float)
        left_id, right_id = rng.integers(1 << 63, size=2).tolist()
        for project, overlap, min_side_size in self._ways_to_split(rng, sample):
            sample_values = project(sample)
            lower_bound = _find_best_split(sample_values, overlap, min_side_size)
            if lower_bound is not None:
                row_values = (
                    sample_values
                    if self._is_whole
                    else project(self._rows[rows].astype(float))
                )
                return [
                    (
                        left_id,
                        sample_idx[sample_values <= lower_bound + overlap],
                        rows[row_values <= lower_bound + overlap],
                    ),
                    (
                        right_id,
                        sample_idx[sample_values > lower_bound],
                        rows[row_values > lower_bound],
                    ),
                ]
        return []

    def _ways_to_split(
        self, rng: np.random.Generator, sample: np.ndarray
    ) -> Iterator[tuple]:
        axes = np.rint(
            rng.standard_normal((sample.shape[1], _CANDIDATE_AXIS_COUNT)) * _AXIS_SCALE
        )
        overlap = 2 * self._forest.margin * _AXIS_SCALE * _DIRECTION_SCALE
        for axis in axes.T:
            yield (lambda points, axis=axis: points @ axis), overlap, _MIN_SIDE * len(
                sample
            )
        yield _angle_to_centre(sample), self._forest.angle + self._error, 1

    def _neighbourhoods(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return connected component ids and indices for the `rows` with a candidate neighbour."""
        points = self._rows[rows].astype(np.float32) / _DIRECTION_SCALE
        cosines = points @ points.T
        np.fill_diagonal(cosines, -1)
        adjacency = cosines >= self._forest.threshold - self._error
        src, dst = np.divmod(np.flatnonzero(adjacency), len(rows))
        roots = label_connected_components(src, dst, len(rows))
        hash_sums = np.zeros(len(rows), np.uint64)
        np.add.at(
            hash_sums, roots, mix(self._keys[rows].astype(np.uint64) + GOLDEN_RATIO)
        )
        connected_idx = np.unique(src)
        return (hash_sums[roots[connected_idx]] >> np.uint64(1)).astype(np.int64), rows[
            connected_idx
        ]


def _make_node_rng(node_id: int) -> np.random.Generator:
    return np.random.default_rng(node_id % (1 << 64))


def _angle_to_centre(sample: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    centroid = np.rint(sample.sum(axis=0, dtype=float) / max(len(sample), 1))

    def compute_angles(points: np.ndarray) -> np.ndarray:
        norm_products = np.sqrt(
            (points * points).sum(axis=1) * max(centroid @ centroid, 1)
        )
        return np.arccos((points @ centroid / norm_products).clip(-1, 1))

    return compute_angles


def _find_best_split(
    values: np.ndarray, overlap: float, min_side_size: float
) -> float | None:
    """Return the overlap start minimizing the children's pair count, or None if none is valid."""
    lower_bounds, size = np.sort(values), len(values)
    n_left_only = np.searchsorted(lower_bounds, lower_bounds, "right")
    n_right_only = size - np.searchsorted(lower_bounds, lower_bounds + overlap, "right")
    n_smaller_side = np.minimum(n_left_only, n_right_only)
    n_spilled = size - n_left_only - n_right_only
    is_valid = (n_smaller_side >= min_side_size) & (
        n_spilled <= _MAX_SPILL * (n_spilled + 2 * n_smaller_side)
    )
    pair_counts = (size - n_left_only) ** 2 + (size - n_right_only) ** 2
    return (
        lower_bounds[is_valid][pair_counts[is_valid].argmin()]
        if is_valid.any()
        else None
    )
