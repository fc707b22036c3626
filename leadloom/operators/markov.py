"""Solve absorbing Markov chains of any size from their transition counts.

States are hashed into blocks, which partition the transition matrix into tiles. Each iteration
adds the paths through one more block, as in Kleene's algorithm, until the tiles hold the expected
visit counts between states. Each tile update reads at most three tiles, and a tile stores only
its nonzero rows and columns. There is no subtraction, so unreachable states get exactly 0.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES_PER_BLOCK = 1024
_TILE_KEY = ("chain", "i", "j")
_TILE_DATA_SCHEMA = "sources array<string>, targets array<string>, entries binary"


def solve_chains(transitions: DataFrame, chain_cols: Sequence[str] = ()) -> DataFrame:
    """Solve one Markov chain per group of `chain_cols`, in parallel.

    `transitions` has one row per chain, `state` and `next_state`, with three counts: `moves`, the
    number of transitions; `wins`, those that end the walk in success; and `starts`, the walks that
    begin with this transition. A transition to a null state ends the walk.

    Returns one row per state with `moves`, its outgoing transition count; `win_probability`, the
    probability that a walk from it ends in success; and `visit_probability`, the probability that
    a new walk ever reaches it.
    """
    chain_key = F.to_json(F.struct(F.lit(0), *chain_cols))
    transitions = materialize(
        transitions.withColumns(
            {"chain": chain_key, "source": F.expr("'at ' || state")}
        )
    )
    states = transitions.groupBy("chain", "source", *chain_cols, "state").agg(
        *[F.sum(name).alias(f"all_{name}") for name in ("moves", "wins", "starts")]
    )
    chains = states.groupBy("chain").agg(
        F.expr("count(*) AS n"), F.expr("sum(all_starts) walks")
    )
    num_blocks = (chains.agg(F.max("n")).first()[0] or 0) // STATES_PER_BLOCK + 1
    entries = (
        transitions.join(
            states.select("chain", "source", "all_moves"), ["chain", "source"]
        )
        .selectExpr(
            "chain", "source", "'at ' || next_state target", "moves / all_moves share"
        )
        .union(states.selectExpr("chain", "source", "'win'", "all_wins / all_moves"))
        .union(states.selectExpr("chain", "'start'", "source", "all_starts"))
        .where("target IS NOT NULL AND share > 0")
        .withColumn("i", F.expr(f"pmod(xxhash64(source), {num_blocks})"))
        .withColumn("j", F.expr(f"pmod(xxhash64(target), {num_blocks})"))
    )
    tiles = _apply_per_tile(entries, _build_transition_matrix)
    for block in range(num_blocks):
        tiles = _eliminate_block(materialize(tiles), block, num_blocks)
    metrics = tiles.mapInArrow(
        _compute_state_metrics, "chain string, source string, kind string, value double"
    )
    state_metrics = (
        metrics.groupBy("chain", "source")
        .pivot("kind", ["wins", "visits", "returns"])
        .sum()
    )
    return (
        states.join(state_metrics, ["chain", "source"], "left")
        .join(chains, "chain")
        .fillna(0.0, ["wins", "visits", "returns"])
        .selectExpr(
            *chain_cols,
            "state",
            "all_moves AS moves",
            "least(wins, 1) AS win_probability",
            "visits / greatest(walks, 1) / (1 + returns) AS visit_probability",
        )
    )


def _eliminate_block(tiles: DataFrame, block: int, num_blocks: int) -> DataFrame:
    """Add the paths through the pivot `block`, with any number of transitions inside it."""

    def replicate_tiles(df: DataFrame, role: str, axis_col: str) -> DataFrame:
        block_ids = F.expr(f"explode(sequence(0L, {num_blocks - 1}L))")
        return df.withColumn(axis_col, block_ids).withColumn("role", F.lit(role))

    def repartition_by_tile(df: DataFrame) -> DataFrame:
        # Tiles compress well but are expensive to compute, so AQE must not coalesce them by size.
        num_partitions = int(
            tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return df.repartition(num_partitions, *_TILE_KEY) if num_blocks > 1 else df

    current = tiles.withColumn("role", F.lit("own"))
    incoming = tiles.where(F.col("j") == block)
    is_pivot_row = F.col("i") == block
    diagonal = replicate_tiles(incoming.where(is_pivot_row), "loops", "j")
    outgoing = _apply_per_tile(
        repartition_by_tile(current.where(is_pivot_row).union(diagonal)),
        _apply_block_closure,
    )
    indirect = replicate_tiles(incoming, "into", "j").union(
        replicate_tiles(outgoing, "onward", "i")
    )
    return _apply_per_tile(
        repartition_by_tile(current.union(indirect)), _add_indirect_paths
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pd.DataFrame]
) -> DataFrame:
    def compute_tile(group: pa.Table) -> pa.Table:
        matrix = func(group)
        matrix = matrix.loc[matrix.any(axis=1), matrix.any(axis=0)]
        tile_data = {
            "sources": pa.array([list(matrix.index)], pa.list_(pa.string())),
            "targets": pa.array([list(matrix.columns)], pa.list_(pa.string())),
            "entries": pa.array([matrix.to_numpy(float).tobytes()]),
        }
        return pa.table({name: group[name][:1] for name in _TILE_KEY} | tile_data)[
            : matrix.size
        ]

    return df.groupBy(*_TILE_KEY).applyInArrow(
        compute_tile, f"chain string, i long, j long, {_TILE_DATA_SCHEMA}"
    )


def _build_transition_matrix(steps: pa.Table) -> pd.DataFrame:
    return (
        steps.to_pandas()
        .pivot(index="source", columns="target", values="share")
        .fillna(0)
    )


def _apply_block_closure(tiles: pa.Table) -> pd.DataFrame:
    """Multiply a tile by the pivot block's closure. Each squaring doubles the max path length."""
    outgoing = _get_matrix_by_role(tiles, "own")
    diagonal = _get_matrix_by_role(tiles, "loops")
    states = outgoing.index.union(diagonal.index)
    power = diagonal.reindex(index=states, columns=states, fill_value=0).to_numpy(float)
    total = outgoing.reindex(states, fill_value=0).to_numpy(float)
    while power.max(initial=0) > 1e-30:
        total = total + power @ total
        power = power @ power
        if total.max(initial=0) > 1e30:
            raise ValueError("The moves describe walks that never end.")
    return pd.DataFrame(total, states, outgoing.columns)


def _add_indirect_paths(tiles: pa.Table) -> pd.DataFrame:
    current, incoming, outgoing = (
        _get_matrix_by_role(tiles, role) for role in ("own", "into", "onward")
    )
    shared_states = incoming.columns.intersection(outgoing.index)
    current, indirect = current.align(
        incoming[shared_states] @ outgoing.loc[shared_states], fill_value=0.0
    )
    return current + indirect


def _get_matrix_by_role(tiles: pa.Table, role: str) -> pd.DataFrame:
    roles = tiles["role"].to_pylist()
    if role not in roles:
        return _decode_tile({"sources": [], "targets": [], "entries": b""})
    return _decode_tile(tiles.slice(roles.index(role), 1).to_pylist()[0])


def _decode_tile(tile: dict) -> pd.DataFrame:
    sources, targets = (
        pd.Index(tile[axis], dtype=object) for axis in ("sources", "targets")
    )
    entries = np.frombuffer(tile["entries"]).reshape(len(sources), len(targets))
    return pd.DataFrame(entries, sources, targets)


def _compute_state_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each state's expected `wins`, `visits` from the start, and `returns` to itself."""
    for tile in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        matrix = _decode_tile(tile)
        metrics = [
            (s, "returns", matrix.at[s, s])
            for s in matrix.index.intersection(matrix.columns)
        ]
        if "win" in matrix.columns:
            metrics += [
                (state, "wins", value) for state, value in matrix["win"].items()
            ]
        if "start" in matrix.index:
            metrics += [
                (state, "visits", value) for state, value in matrix.loc["start"].items()
            ]
        if metrics:
            columns = [[tile["chain"]] * len(metrics), *map(list, zip(*metrics))]
            yield pa.record_batch(columns, ["chain", "source", "kind", "value"])
