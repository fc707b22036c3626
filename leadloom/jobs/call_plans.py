"""Jobs that report the outcomes of past call lists and use them to plan the next list."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from leadloom.functions.dates import timestamp_literal
from leadloom.jobs import inputs
from leadloom.jobs.call_lists import call_tables
from leadloom.plans.calling.outcomes import summarize_call_outcomes
from leadloom.plans.calling.workloads import assign_by_plan, plan_workloads
from leadloom.plans.orders.status import qualifying_orders
from leadloom.plans.routing.calls import active_agents, decide_calls
from leadloom.plans.routing.routes import route
from leadloom.session import run_concurrently
from leadloom.settings import ORDER_WINDOW_HOURS, ROUTING_RULES, RoutingRules
from leadloom.sinks.exports import (
    Export,
    export_table,
    export_tables,
    empty_dataframe,
    open_export,
    run_stamp,
)
from leadloom.sources.schemas import SCHEMAS
from leadloom.sources.tables import Location, Sources
from leadloom.workspace import materialize

log = logging.getLogger(__name__)


def read_call_list(
    spark: SparkSession, output_dir: str, run_time: datetime
) -> DataFrame:
    """Read the calls written by `deal_out_to_agents` at `run_time` as `call_lists` rows."""
    calls = open_export(spark, f"{output_dir}/calls_{run_stamp(run_time)}", "calls")
    return calls.read(spark).withColumn("dealt_at", timestamp_literal(run_time))


def export_outcomes(
    crm: Sources,
    output_dir: str,
    run_time: datetime,
    follow_up_hours: int = ORDER_WINDOW_HOURS,
    file_format: str = "parquet",
) -> Export:
    """Write the outcomes of `crm.call_lists` to `<output_dir>/call_outcomes_<stamp>`.

    For a single list, pass `crm.replace(call_lists=read_call_list(...))`.
    """
    crm.check(inputs.LIST_OUTCOMES, inputs.CALL_LOG)
    orders = qualifying_orders(crm.purchases, crm.packages)
    outcomes = summarize_call_outcomes(
        crm.call_lists, crm.call_log, orders, follow_up_hours
    )
    export = export_table(outcomes, output_dir, "call_outcomes", run_time, file_format)
    log.info(
        "Wrote the outcomes of %d agents' campaigns to %s",
        export.row_count,
        export.path,
    )
    return export


def export_plan(
    audience: Location | DataFrame,
    crm: Sources,
    previous_lists: Location | DataFrame,
    output_dir: str,
    run_time: datetime,
    recent: timedelta = timedelta(days=30),
    rules: RoutingRules = ROUTING_RULES,
) -> Export:
    """Route an audience and write the optimal agent allocation to `<output_dir>/call_plan_<stamp>`.

    The plan is sorted by agent to enable data skipping when filtering on a single agent.
    """
    crm = crm.replace(audience=audience, call_lists=previous_lists)
    _, plan = _decide_and_plan(crm, run_time, recent, rules)
    export = export_table(_partition_by_agent(plan), output_dir, "call_plan", run_time)
    log.info("Wrote a plan of %d rows to %s", export.row_count, export.path)
    return export


def assign_calls_by_plan(
    audience: Location | DataFrame,
    crm: Sources,
    previous_lists: Location | DataFrame,
    output_dir: str,
    run_time: datetime,
    recent: timedelta = timedelta(days=30),
    rules: RoutingRules = ROUTING_RULES,
) -> dict[str, Export]:
    """Route an audience and assign each call to an agent according to the optimal plan.

    Writes `calls`, `set_aside` and `plan` to `<output_dir>/calls_<stamp>`. The first two use the
    same format as `deal_out_to_agents`, so `read_call_list` can read the output of either job.
    """
    crm = crm.replace(audience=audience, call_lists=previous_lists)
    decisions, plan = _decide_and_plan(crm, run_time, recent, rules)
    plan = materialize(plan)
    calls = assign_by_plan(decisions.where("decision = 'call'"), plan)
    df = calls.unionByName(
        decisions.where("decision <> 'call'"), allowMissingColumns=True
    )
    return export_tables(
        call_tables(df) | {"plan": _partition_by_agent(plan)},
        output_dir,
        "calls",
        run_time,
    )


def _partition_by_agent(plan: DataFrame) -> DataFrame:
    return plan.hint("rebalance", "agent_id").sortWithinPartitions("agent_id")


def _decide_and_plan(
    crm: Sources, run_time: datetime, recent: timedelta, rules: RoutingRules
) -> tuple[DataFrame, DataFrame]:
    crm.check(inputs.ROUTING, inputs.CALL_LISTS, inputs.LIST_OUTCOMES)
    orders = qualifying_orders(crm.purchases, crm.packages, rules.excluded_package_text)
    decisions, outcomes = run_concurrently(
        crm.spark,
        lambda: decide_calls(route(crm.audience, crm, rules), crm, run_time, recent),
        # Order rates do not depend on the call log, so skip reading it.
        lambda: summarize_call_outcomes(
            crm.call_lists, empty_dataframe(crm.spark, SCHEMAS["call_log"]), orders
        ),
    )
    agents = active_agents(crm.leads, run_time, recent)
    return decisions, plan_workloads(
        decisions.where("decision = 'call'"), agents, outcomes
    )
