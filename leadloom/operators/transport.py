"""Allocate rows of several kinds to workers, maximizing total value with balanced loads.

This is a transportation problem. Starting from a round-robin allocation, workers are hashed into
blocks and each block is solved optimally in one task. The blocks' dual prices give an upper bound
on the global optimum. If the optimality gap exceeds the tolerance, workers are rehashed into half
as many blocks. Large random blocks are statistically similar, so one iteration is usually enough.
"""

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators import shortest_paths
from leadloom.operators.joins import lookup_join
from leadloom.workspace import materialize

# Pickle the solver by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(shortest_paths)

BLOCK_WORKERS = 1024
BLOCK_PAIRS = 1 << 20

_ALLOCATION_SCHEMA = "worker long, kind long, value double, rows long, price double"


def solve_balanced_transport(pairs: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return an integer `(worker, kind, rows)` allocation within `tolerance` of the optimal value.

    `pairs` is the cross join of every zero-based `worker` with every `kind`, with a non-negative
    `value` per allocated row. Rows are numbered consecutively from 0 across all kinds, and each
    kind covers the range `[first_row, end_row)`. Worker totals differ by at most one.
    """
    num_workers, num_kinds = pairs.selectExpr(
        "max(worker) + 1", "count_if(worker = 0)"
    ).first()
    num_workers = num_workers or 1
    workers_per_block = min(BLOCK_WORKERS, BLOCK_PAIRS // max(num_kinds, 1) + 1)
    assigned_before = f"({{}} + {num_workers - 1} - worker) div {num_workers}"
    round_robin_expr = f"{assigned_before.format('end_row')} - {assigned_before.format('first_row')} AS rows"
    allocation = pairs.selectExpr("worker", "kind", "value", round_robin_expr)
    num_blocks = -(-num_workers // workers_per_block)
    while True:
        allocation = materialize(_redealt(allocation, num_blocks))
        if (
            num_blocks == 1
            or _optimality_ratio(allocation, num_workers) >= 1 - tolerance
        ):
            return allocation.select("worker", "kind", "rows")
        num_blocks //= 2


def _redealt(deal: DataFrame, blocks: int) -> DataFrame:
    def solve_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("worker", "ascending"), ("kind", "ascending")])
        shape = len(block["worker"].unique()), -1
        values, row_counts = (
            block[name].to_numpy().reshape(shape) for name in ("value", "rows")
        )
        allocation, prices = shortest_paths.solve_balanced_assignment(
            values, row_counts.sum(axis=0)
        )
        columns = {name: block[name] for name in ("worker", "kind", "value")}
        return pa.table(
            columns
            | {"rows": allocation.ravel(), "price": np.tile(prices, len(allocation))}
        )

    with_block_id = deal.withColumn(
        "block", F.expr(f"pmod(xxhash64({blocks}, worker), {blocks})")
    )
    return with_block_id.groupBy("block").applyInArrow(solve_block, _ALLOCATION_SCHEMA)


def _optimality_ratio(deal: DataFrame, num_workers: int) -> float:
    """Return the ratio of the allocation's value to a dual upper bound on the optimum.

    For any prices, no allocation's value exceeds the total cost of all rows plus the profit each
    worker would make by filling their load with their most profitable kind.
    """
    avg_prices = deal.groupBy("kind").agg(F.avg("price").alias("price"))
    total_value, total_rows, total_cost, total_gain, positive_gain = (
        lookup_join(deal.drop("price"), avg_prices, "kind")
        .groupBy("worker")
        .agg(
            F.expr("sum(rows * value) AS value"),
            F.expr("sum(rows) AS rows"),
            F.expr("sum(rows * price) AS cost"),
            F.expr("max(value - price) AS gain"),
        )
        .selectExpr(
            "sum(value)",
            "sum(rows)",
            "sum(cost)",
            "sum(gain)",
            "sum(greatest(gain, 0))",
        )
        .first()
    )
    upper_bound = total_cost + total_rows // num_workers * total_gain + positive_gain
    return total_value / upper_bound if upper_bound > 0 else 1.0
