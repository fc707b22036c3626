"""Cover tree for exact maximum inner product search within score windows.

Vectors are augmented with one extra component so that they all have the same norm (Bachrach et al.,
"Speeding up the Xbox recommender system using a Euclidean transformation for inner-product spaces",
2014). For a given query, the inner product then depends only on angular distance, which is a
metric. A node's children are centred on its own vectors and satisfy the separation and covering
invariants at the next level's radius (Beygelzimer, Kakade and Langford, "Cover trees for nearest
neighbor", 2006). The angle between a query and a centre, plus or minus the covering radius, gives
lower and upper bounds on the query's inner product with every vector in that subtree.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from leadloom.llm.vectors import SCORE_LIMIT, exact_inner_products, places

# The covering radius of each level is a power of this base.
_LEVEL_RATIO = 1.3
# Nodes up to this size are not split. Also the batch size for exact scoring.
LEAF_ROWS = 256
# Smaller children are not worth bounding; their vectors are scored when the parent is expanded.
MIN_CHILD_ROWS = 16
# Leaves with a larger radius also stay in the parent, as their bounds are too loose for pruning.
MAX_LEAF_RADIUS = 1.0
_CENTRE_BATCH_SIZE = 64
# Margin added to angles so that rounding errors never prune a valid result.
_TOLERANCE = 1e-6

CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors with norm <= `max_norm` to unit vectors by scaling and prepending a component."""
    scaled = vectors / max_norm
    return np.column_stack(
        [np.sqrt((1 - (scaled * scaled).sum(axis=1)).clip(0)), scaled]
    )


@dataclass(frozen=True)
class BoundingBalls:
    """Balls with `centres` and angular `radii` that bound vectors from `lift_to_unit_sphere`."""

    centres: np.ndarray
    radii: np.ndarray
    length: float

    def bounds(
        self, queries: np.ndarray, indices=slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper inner product bounds for each query and selected ball."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        cosines = queries @ self.centres[indices, 1:].T / np.maximum(norms, 1)
        angles = np.arccos(cosines.clip(-1, 1))
        radii = self.radii[indices] + _TOLERANCE
        lower = np.cos(np.minimum(angles + radii, np.pi)) - _TOLERANCE
        upper = np.cos(np.maximum(angles - radii, 0)) + _TOLERANCE
        return lower * norms * self.length, upper * norms * self.length


class WindowedTopK:
    """Running top `k` results for each window `lows[query, w] <= score <= highs[query, w]`."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        is_empty = lows > highs
        # Once a window is full, its lower bound is raised to its k-th best score.
        self.floors = np.where(is_empty, SCORE_LIMIT, lows)
        self.highs = np.where(is_empty, -SCORE_LIMIT, highs)
        self._scores, self._ids = np.zeros((2, lows.size, k), np.int64)
        self._is_taken = np.zeros((lows.size, k), bool)

    def meet(
        self, queries: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Return whether each score range overlaps any of its query's current windows."""
        lower, upper = (
            b.clip(-SCORE_LIMIT, SCORE_LIMIT)[..., None] for b in (lower, upper)
        )
        return ((lower <= self.highs[queries]) & (upper >= self.floors[queries])).any(
            axis=-1
        )

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Insert each result into every window of its query where it ranks in the top `k`."""
        in_range = (scores[:, None] >= self.floors[queries]) & (
            scores[:, None] <= self.highs[queries]
        )
        result, window = np.nonzero(in_range)
        targets = queries[result] * self.floors.shape[1] + window
        ties_kth = self._is_taken[targets, -1] & (
            scores[result] == self._scores[targets, -1]
        )
        is_eligible = ~ties_kth | (ids[result] < self._ids[targets, -1])
        result = result[is_eligible]
        targets = targets[is_eligible]
        affected = np.unique(targets)
        old_slot, old_rank = np.nonzero(self._is_taken[affected])
        slots = np.append(targets, affected[old_slot])
        ids = np.append(ids[result], self._ids[affected[old_slot], old_rank])
        scores = np.append(scores[result], self._scores[affected[old_slot], old_rank])
        order = np.lexsort((ids, -scores, slots))
        rank = places(slots[order])
        is_top_k = rank < self._ids.shape[1]
        top_k = order[is_top_k]
        dest = (slots[order[is_top_k]], rank[is_top_k])
        self._ids[dest], self._scores[dest], self._is_taken[dest] = (
            ids[top_k],
            scores[top_k],
            True,
        )
        full_slots = affected[self._is_taken[affected, -1]]
        self.floors.put(full_slots, self._scores[full_slots, -1])

    def results(self) -> tuple[np.ndarray, ...]:
        """Return the query index, window index, id and score of every result."""
        query, window = np.divmod(np.nonzero(self._is_taken)[0], self.floors.shape[1])
        return query, window, self._ids[self._is_taken], self._scores[self._is_taken]


class CoverTree:
    """Cover tree over a non-empty set of integer-valued `vectors` identified by `ids`."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self._vectors, self._ids = vectors, ids
        max_norm = max(np.linalg.norm(vectors, axis=1).max(), 1)
        points = lift_to_unit_sphere(vectors, max_norm)
        nodes = [((points @ points.mean(axis=0)).argmax(), np.arange(len(points)))]
        self._own, self._children, radii = [], [], []
        while len(radii) < len(nodes):
            centre, members = nodes[len(radii)]
            radius, retained_rows, children = _split_node(points, centre, members)
            self._children.append(np.arange(len(nodes), len(nodes) + len(children)))
            self._own.append(retained_rows)
            radii.append(radius)
            nodes += children
        self._balls = BoundingBalls(
            points[[centre for centre, _ in nodes]], np.array(radii), max_norm
        )
        self.products_verified = 0

    def search(
        self, queries: np.ndarray, windows: WindowedTopK, predicate: CandidateFilter
    ) -> None:
        """Fill `windows` with the top-scoring vectors that satisfy `predicate(query_idx, rows)`.

        Queries traverse the tree as a batch, each in its own best-first order. The number of nodes
        expanded per query doubles every round, which tightens the lower bounds early while still
        batching many queries per node. Nodes outside all of a query's windows are pruned.
        """
        all_query_idx = np.arange(len(queries))
        max_scores = windows.highs.max(axis=1)
        pending = [self._bounded(queries, all_query_idx, np.zeros(1, int))]
        nodes_per_round = 1
        while pending:
            query, node, lower, upper = frontier = list(
                map(np.concatenate, zip(*pending))
            )
            order = np.lexsort((-lower, -np.minimum(upper, max_scores[query]), query))
            order = order[windows.meet(query[order], lower[order], upper[order])]
            is_next = places(query[order]) < nodes_per_round
            expanded, deferred = order[is_next], order[~is_next]
            pending = (
                [[column[deferred] for column in frontier]] if len(deferred) else []
            )
            for node_id in np.unique(node[expanded]):
                query_idx = query[expanded[node[expanded] == node_id]]
                self._verify(queries, query_idx, self._own[node_id], windows, predicate)
                pending.append(
                    self._bounded(queries, query_idx, self._children[node_id])
                )
            nodes_per_round = min(2 * nodes_per_round, len(self._own))

    def _bounded(
        self, queries: np.ndarray, query_idx: np.ndarray, nodes: np.ndarray
    ) -> list:
        lower, upper = self._balls.bounds(queries[query_idx], nodes)
        pairs = np.repeat(query_idx, len(nodes)), np.tile(nodes, len(query_idx))
        return [*pairs, lower.ravel(), upper.ravel()]

    def _verify(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        node_rows: np.ndarray,
        windows: WindowedTopK,
        predicate,
    ) -> None:
        vectors = queries[query_idx]
        highs = windows.highs[query_idx].max(axis=1, keepdims=True)
        for start in range(0, len(node_rows), LEAF_ROWS):
            rows = node_rows[start : start + LEAF_ROWS]
            scores = exact_inner_products(vectors, self._vectors[rows])
            self.products_verified += scores.size
            floors = windows.floors[query_idx].min(axis=1, keepdims=True)
            query, row = np.nonzero((scores >= floors) & (scores <= highs))
            is_eligible = predicate(query_idx[query], rows[row])
            query, row = query[is_eligible], row[is_eligible]
            windows.offer(query_idx[query], self._ids[rows[row]], scores[query, row])


def _split_node(
    points: np.ndarray, centre: int, members: np.ndarray
) -> tuple[float, np.ndarray, list]:
    """Split a node and return its radius, retained members and `(centre, members)` per child."""
    node_points = points[members]
    nearest_cos = node_points @ points[centre]
    radius = math.acos(np.clip(nearest_cos.min(), -1, 1))
    if len(members) <= LEAF_ROWS or radius < _TOLERANCE:
        return radius, members, []
    cover_cos = math.cos(
        _LEVEL_RATIO ** math.floor(math.log(radius, _LEVEL_RATIO) - 0.01)
    )
    parent = np.full(len(members), centre)
    while len(uncovered := np.flatnonzero(nearest_cos < cover_cos)):
        candidates = uncovered[:: -(-len(uncovered) // _CENTRE_BATCH_SIZE)]
        new_centres = candidates[
            _select_separated_points(node_points[candidates], cover_cos)
        ]
        cosines = node_points @ node_points[new_centres].T
        is_nearer = cosines.max(axis=1) > nearest_cos
        parent[is_nearer] = members[new_centres[cosines[is_nearer].argmax(axis=1)]]
        nearest_cos = np.maximum(nearest_cos, cosines.max(axis=1))
        if (nearest_cos[uncovered] >= cover_cos).sum() < 2 * len(new_centres):
            # Stop early: the remaining points would only form singleton children.
            break
    parent[nearest_cos < cover_cos] = -1
    centres, sizes = np.unique(parent, return_counts=True)
    is_wide = np.isin(centres, parent[nearest_cos < math.cos(MAX_LEAF_RADIUS)])
    centres = centres[
        (centres >= 0) & (sizes >= np.where(is_wide, LEAF_ROWS + 1, MIN_CHILD_ROWS))
    ]
    children = [(child, members[parent == child]) for child in centres]
    return radius, members[~np.isin(parent, centres)], children


def _select_separated_points(points: np.ndarray, cover_cos: float) -> np.ndarray:
    """Return a mask that greedily selects each point not covered by an earlier selected point."""
    covers = points @ points.T >= cover_cos
    is_selected = np.ones(len(points), bool)
    for i in range(len(points)):
        if is_selected[i]:
            is_selected[i + 1 :] &= ~covers[i, i + 1 :]
    return is_selected
