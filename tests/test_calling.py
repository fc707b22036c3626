"""Tests for call list outcomes, answer rates and agent workload planning."""

import random
from decimal import Decimal
from functools import cache
from itertools import accumulate

import numpy as np
import pytest

from leadloom.jobs import queries
from leadloom.operators import transport
from leadloom.operators.shortest_paths import solve_balanced_assignment
from leadloom.plans.calling.outcomes import answer_rates, summarize_call_outcomes
from leadloom.plans.calling.workloads import plan_workloads
from tests.support import assert_rows, at, collect_sorted_rows, table


def test_calls_and_orders_are_attributed_to_latest_assignment(spark):
    call_lists = table(
        spark,
        "call_lists",
        "row_id dealt_at phone campaign_mapped decision agent_id",
        (1, "2025-01-07", "a", "x", "call", 1),
        (2, "2025-01-07", "a", "x", "call", 2),
        (3, "2025-01-14", "a", "y", "call", 2),
        (4, "2025-01-15", "a", "y", "repeat", 2),
        (5, "2025-01-15", "a", "y", "call", None),
        (6, "2025-01-07", "b", "x", "call", 1),
    )
    calls = table(
        spark,
        "call_log",
        "started_at agent_id phone result",
        ("2025-01-07", 1, "a", "busy"),
        ("2025-01-08", 2, "a", "answered"),
        ("2025-01-16", 1, "a", "answered"),
        ("2025-01-28", 2, "a", "answered"),
        ("2025-01-28 00:00:01", 2, "a", "answered"),
        (None, 1, "b", "answered"),
    )
    order_rows = (
        ("b", "2025-01-06", 1),
        ("b", "2025-01-08", 10.5),
        ("b", "2025-01-21", 20),
    )
    orders = table(spark, "purchases", "phone order_date price", *order_rows)
    expected = [
        (1, "x", 2, 1, 0, 1, 1, 2, Decimal("30.5"), 50.0),
        (2, "x", 1, 0, 0, 0, 0, 0, 0, 0.0),
        (2, "y", 1, 1, 1, 0, 1, 0, 0, 0.0),
    ]
    assert_rows(summarize_call_outcomes(call_lists, calls, orders), expected)


def test_calls_are_classified_as_first_attempt_retry_or_follow_up(spark):
    calls = table(
        spark,
        "call_log",
        "call_id started_at phone result",
        (2, "2024-03-10 02:30", "a", "answered"),
        (1, "2024-03-10 02:30", "a", None),
        (3, "2024-03-24 02:30", "a", "Answered"),
        (4, "2024-04-08 09:00", "a", "answered"),
        (5, "2024-04-08 09:00", "0000000000", "answered"),
    )
    expected = [(7, 2, "first", 1, 0, 0.0), (7, 2, "retry", 1, 1, 100.0)]
    expected += [(7, 2, "follow_up", 1, 0, 0.0), (1, 9, "first", 1, 1, 100.0)]
    assert_rows(answer_rates(calls), expected)


def brute_force_optimum(values: np.ndarray, supply: list[int]) -> float:
    item_kinds = np.repeat(range(len(supply)), supply)

    @cache
    def solve(loads: tuple) -> float:
        if sum(loads) == len(item_kinds):
            return 0 if max(loads) - min(loads) <= 1 else -np.inf
        next_loads = [
            (*loads[:w], loads[w] + 1, *loads[w + 1 :]) for w in range(len(loads))
        ]
        return max(values[:, item_kinds[sum(loads)]] + list(map(solve, next_loads)))

    return solve((0,) * len(values))


def test_balanced_assignment_matches_brute_force_optimum():
    rng = random.Random(0)
    for _ in range(150):
        supply = [rng.randint(0, 4) for _ in range(rng.randint(1, 4))]
        rates = [0, 0.5, 0.5, rng.random(), rng.random()]
        workers = range(rng.randint(1, 4))
        values = np.array([rng.choices(rates, k=len(supply)) for _ in workers])
        assignment, _ = solve_balanced_assignment(values, np.array(supply))
        assert assignment.min() >= 0 and list(assignment.sum(axis=0)) == supply
        assert np.ptp(assignment.sum(axis=1)) <= 1
        assert (assignment * values).sum() == pytest.approx(
            brute_force_optimum(values, supply)
        )


@pytest.mark.parametrize("tolerance, passes", [(0.02, [4]), (1e-9, [4, 2, 1])])
def test_blocks_are_merged_until_optimality_gap_is_within_tolerance(
    spark, monkeypatch, tolerance, passes
):
    monkeypatch.setattr(transport, "BLOCK_WORKERS", 50)
    reassign, block_counts = transport._redealt, []
    monkeypatch.setattr(
        transport, "_redealt", lambda df, n: block_counts.append(n) or reassign(df, n)
    )
    values = np.random.default_rng(0).random((200, 4))
    supply = [5000, 1, 777, 3000]
    pairs = [
        (worker, kind, float(values[worker, kind]), end - supply[kind], end)
        for worker in range(200)
        for kind, end in enumerate(accumulate(supply))
    ]
    schema = "worker long, kind long, value double, first_row long, end_row long"
    result_rows = collect_sorted_rows(
        transport.solve_balanced_transport(
            spark.createDataFrame(pairs, schema), tolerance
        )
    )
    assignment = np.array([row[2] for row in result_rows]).reshape(200, 4)
    assert (
        block_counts == passes
        and list(assignment.sum(axis=0)) == supply
        and np.ptp(assignment.sum(axis=1)) == 1
    )
    optimum = (solve_balanced_assignment(values, np.array(supply))[0] * values).sum()
    assert (assignment * values).sum() >= (1 - tolerance) * optimum


def test_agents_are_assigned_campaigns_by_comparative_advantage(spark):
    calls = table(
        spark, "call_lists", "campaign_mapped", *[("x",)] * 3, *[("y",)] * 2, ("new",)
    )
    agents = table(spark, "leads", "agent_id", (1,), (2,)).select("agent_id")
    outcome_rows = [
        (1, "x", 50, 30),
        (2, "x", 50, 20),
        (1, "y", 50, 20),
        (9, "y", 150, 0),
    ]
    outcomes = spark.createDataFrame(
        outcome_rows, ["agent_id", "campaign_mapped", "dealt", "ordered"]
    )
    expected = [(1, "x", 3, 0.55, 1), (1, "y", 2, 0.25, 2), (1, "new", 1, 0.0, 0)]
    expected += [(2, "x", 3, 0.45, 2), (2, "y", 2, 0.1, 0), (2, "new", 1, 0.0, 1)]
    assert_rows(plan_workloads(calls, agents, outcomes), expected)
    assert plan_workloads(calls, agents.limit(0), outcomes).count() == 0
