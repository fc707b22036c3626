"""Allocation of campaign calls to agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import repeat_rows
from leadloom.operators.ordered import with_window_measures, running_sum, with_position
from leadloom.operators.transport import solve_balanced_transport
from leadloom.session import run_concurrently
from leadloom.workspace import materialize

# Prior weight, in rows, used to smooth an agent's order rate toward the campaign mean.
PRIOR_ROWS = 50


def plan_workloads(
    calls: DataFrame,
    agents: DataFrame,
    outcomes: DataFrame,
    prior_rows: int = PRIOR_ROWS,
) -> DataFrame:
    """Compute the `planned_rows` per agent and campaign in `calls` that maximize expected orders.

    Agent totals differ by at most one, and expected orders are within 0.1% of the optimum.
    `expected_rate` is estimated from historical `outcomes` and is 0 for campaigns with no history.
    The result is empty if there are no agents or no calls.
    """
    campaign_sizes = calls.groupBy("campaign_mapped").agg(
        F.expr("count(*) AS campaign_rows")
    )
    campaign_sizes, outcomes, indexed_agents = run_concurrently(
        calls.sparkSession,
        lambda: materialize(campaign_sizes),
        lambda: materialize(
            outcomes.select("agent_id", "campaign_mapped", "dealt", "ordered")
        ),
        lambda: materialize(with_position(agents, "agent_id")),
    )
    base_rates = outcomes.groupBy("campaign_mapped").agg(
        F.expr("sum(ordered) / sum(dealt) AS base")
    )
    campaigns = (
        with_window_measures(
            campaign_sizes,
            [],
            ["campaign_mapped"],
            end_row=running_sum(F.col("campaign_rows")),
        )
        .join(base_rates, "campaign_mapped", "left")
        .withColumn("agents", F.lit(max(indexed_agents.count(), 1)))
    )
    pairs = materialize(
        repeat_rows(campaigns, "agents")
        .join(
            indexed_agents.selectExpr("agent_id", "position - 1 AS copy_no"), "copy_no"
        )
        .join(outcomes, ["agent_id", "campaign_mapped"], "left")
        .fillna(0, ["base", "dealt", "ordered"])
        .selectExpr(
            "agent_id",
            "campaign_mapped",
            "campaign_rows",
            "copy_no AS worker",
            "end_row AS kind",
            "end_row - campaign_rows AS first_row",
            "end_row",
            f"(ordered + {prior_rows} * base) / (dealt + {prior_rows}) AS value",
        )
    )
    return pairs.join(solve_balanced_transport(pairs), ["worker", "kind"]).selectExpr(
        "agent_id",
        "campaign_mapped",
        "campaign_rows",
        "value expected_rate",
        "rows planned_rows",
    )


def assign_by_plan(calls: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `agent_id` and `expected_rate` to `calls` according to their `plan_workloads` result.

    Each agent's rows are spread evenly through a campaign, so no agent gets only the top or bottom
    of the list. Calls and planned slots are joined one-to-one on row number, so large campaigns do
    not skew the join. Both columns are null if there are no agents.
    """
    slots = repeat_rows(plan.where("planned_rows > 0"), "planned_rows").selectExpr(
        "campaign_mapped",
        "(copy_no + 0.5d) / planned_rows AS depth",
        "agent_id",
        "expected_rate",
    )
    slots = with_position(slots, "campaign_mapped", "depth", "agent_id")
    return (
        with_position(calls, "campaign_mapped", "row_id")
        .join(slots.select("position", "agent_id", "expected_rate"), "position", "left")
        .drop("position")
    )
