"""Solve the transportation problem for one block using successive shortest paths."""

import numpy as np

# Quantize values to this many steps so sums are exact and results are the same on any platform.
_STEPS = 2.0**32


def solve_balanced_assignment(
    values: np.ndarray, supply: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal row counts per worker and kind, and the dual price of each kind.

    Worker totals differ by at most one. Each worker has two demand nodes: a required base load,
    and one extra unit that can be filled by dummy supply instead of a row.
    """
    (num_workers, num_kinds), step = values.shape, (values.max() or 1) / _STEPS
    base_load, remainder = divmod(int(supply.sum()), num_workers)
    dummy_gains = np.repeat([-np.inf, 0], num_workers)
    gains = np.column_stack([np.tile(np.rint(values / step), (2, 1)), dummy_gains])
    remaining_supply = np.append(supply, num_workers - remainder)
    prices = np.zeros(num_kinds + 1)
    flow = np.zeros(gains.shape, np.int64)
    for node, demand in enumerate(np.repeat([base_load, 1], num_workers)):
        while demand:
            forward_edges, reverse_edges = _find_augmenting_path(
                gains, flow, remaining_supply, prices, node
            )
            amount = min(
                demand, remaining_supply[forward_edges[1][0]], *flow[reverse_edges]
            )
            flow[forward_edges] += amount
            flow[reverse_edges] -= amount
            remaining_supply[forward_edges[1][0]] -= amount
            demand -= amount
    return (flow[:num_workers] + flow[num_workers:])[:, :num_kinds], (
        prices[:num_kinds] - prices[num_kinds]
    ) * step


def _find_augmenting_path(
    gains: np.ndarray,
    flow: np.ndarray,
    remaining_supply: np.ndarray,
    prices: np.ndarray,
    node: int,
) -> tuple[tuple, tuple]:
    """Return the forward and reverse edges of the minimum-cost augmenting path for `node`.

    Edges are ordered starting from the one that consumes remaining supply. Increases `prices`
    in place so that every demand node is still assigned only its most profitable kinds.
    """
    distances = prices - gains[node]
    is_unvisited = np.ones(len(remaining_supply), bool)
    prev_node = np.full(len(remaining_supply), node)
    prev_kind = np.full(len(remaining_supply), -1)
    while True:
        is_nearest = is_unvisited & (distances == distances[is_unvisited].min())
        kind = np.where(is_nearest, remaining_supply + 1, 0).argmax()
        if remaining_supply[kind]:
            break
        is_unvisited[kind] = False
        if len(assigned_nodes := np.flatnonzero(flow[:, kind])):
            profits = gains[assigned_nodes] - prices
            new_distances = distances[kind] + profits[:, [kind]] - profits
            is_shorter = new_distances.min(axis=0) < distances
            prev_node[is_shorter], prev_kind[is_shorter] = (
                assigned_nodes[new_distances.argmin(axis=0)[is_shorter]],
                kind,
            )
            distances = np.minimum(distances, new_distances.min(axis=0))
    prices[~is_unvisited] += distances[kind] - distances[~is_unvisited]
    path = [kind]
    while prev_kind[path[-1]] >= 0:
        path.append(prev_kind[path[-1]])
    path = np.array(path)
    return (prev_node[path], path), (prev_node[path[:-1]], path[1:])
