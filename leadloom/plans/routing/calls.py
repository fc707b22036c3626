"""Call eligibility, agent assignment and uplift measurement for routed lists."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import hours_interval, timestamp_literal
from leadloom.functions.phones import is_valid_phone
from leadloom.functions.rates import snap_to_zero
from leadloom.operators.asof import with_event_measures
from leadloom.operators.joins import lookup_join
from leadloom.operators.ordered import next_non_null, with_position
from leadloom.plans.conversion.counts import SHEETS, filter_dated_rows
from leadloom.settings import ORDER_WINDOW_HOURS
from leadloom.sources.tables import Sources
from leadloom.workspace import materialize


def decide_and_assign_calls(
    routed: DataFrame, sources: Sources, run_time: datetime, recent: timedelta
) -> DataFrame:
    """Run `decide_calls` and assign an `agent_id` to each row marked `call`.

    Calls are assigned round-robin to active agents in campaign order, so workloads differ by at
    most one call, both per campaign and overall.
    """
    decisions = decide_calls(routed, sources, run_time, recent)
    active_agent_ids = active_agents(sources.leads, run_time, recent)
    agents = materialize(
        with_position(active_agent_ids, "agent_id").selectExpr(
            "agent_id", "position turn"
        )
    )
    calls = with_position(
        decisions.where("decision = 'call'"), "campaign_mapped", "row_id"
    )
    call_slots = calls.withColumn(
        "turn", (F.col("position") - 1) % max(agents.count(), 1) + 1
    )
    assigned_calls = call_slots.join(agents, "turn", "left").select(
        *decisions.columns, "agent_id"
    )
    return assigned_calls.unionByName(
        decisions.where("decision <> 'call'"), allowMissingColumns=True
    )


def active_agents(leads: DataFrame, run_time: datetime, recent: timedelta) -> DataFrame:
    """Return the distinct IDs of agents who were recently assigned a lead."""
    recent_leads = leads.where(_is_recent("distributed_at", run_time, recent))
    return recent_leads.select("agent_id").dropna().distinct()


def decide_calls(
    routed: DataFrame, sources: Sources, run_time: datetime, recent: timedelta
) -> DataFrame:
    """Return a call `decision` for each routed row.

    The decision is `call` or an exclusion reason: `unusable`, `repeat` (same phone as an earlier
    row), `held_back` (recently in a control group) or `recently_called`.
    """
    is_recent = partial(_is_recent, run_time=run_time, recent=recent)
    columns = ["row_id", "phone", "campaign_mapped"]
    candidates = materialize(routed.select(*columns))
    is_usable = is_valid_phone() & F.expr("phone <> '' AND campaign_mapped IS NOT NULL")
    recent_holdouts = sources.control_groups.where(
        F.col("held_back") & is_recent("drawn_at")
    )
    recent_calls = filter_dated_rows(sources.report_rows, "assignments").where(
        is_recent("happened_at")
    )
    phone_status = (
        candidates.where(is_usable)
        .selectExpr("phone", "row_id AS first_row", "string(NULL) AS hindrance")
        .union(recent_holdouts.selectExpr("phone", "NULL", "'held_back'"))
        .union(recent_calls.selectExpr("phone", "NULL", "'recently_called'"))
        .groupBy("phone")
        .agg(
            F.expr("min(first_row) AS first_row"), F.expr("min(hindrance) AS hindrance")
        )
    )
    decision_if_usable = F.expr(
        "if(row_id > first_row, 'repeat', coalesce(hindrance, 'call'))"
    )
    decision = (
        F.when(is_usable, decision_if_usable).otherwise("unusable").alias("decision")
    )
    return materialize(
        lookup_join(candidates, phone_status, "phone").select(*columns, decision)
    )


def _is_recent(column: str, run_time: datetime, recent: timedelta) -> Column:
    return F.col(column).between(
        timestamp_literal(run_time - recent), timestamp_literal(run_time)
    )


def calling_uplift(
    control_groups: DataFrame,
    report_rows: DataFrame,
    window_hours: int = ORDER_WINDOW_HOURS,
    z: float = 1.96,
) -> DataFrame:
    """Compute each campaign's conversion uplift over its control group, in percentage points.

    Each phone counts once per campaign, in its first group, whether or not it was later assigned
    for calling (intention to treat). `held_handed_out` counts control phones assigned anyway.
    Confidence limits use Newcombe's method, based on the Wilson intervals of the two rates.
    """
    first_allocations = materialize(
        control_groups.dropna()
        .where(is_valid_phone())
        .groupBy("campaign_name", "phone")
        .agg(F.expr("min(struct(drawn_at, row_id, held_back)) AS first"))
        .selectExpr(
            "campaign_name", "phone", "first.drawn_at AS happened_at", "first.held_back"
        )
    )
    event_time_exprs = [
        f"if(sheet = '{sheet}', happened_at, NULL) AS {sheet}" for sheet in SHEETS
    ]
    events = filter_dated_rows(report_rows).where(is_valid_phone())
    outcomes = with_event_measures(
        first_allocations,
        events.selectExpr("phone", "happened_at", "row_id", *event_time_exprs),
        "phone",
        "happened_at",
        ordered_at=next_non_null("conversions"),
        handed_out_at=next_non_null("assignments"),
    )
    is_control = F.col("held_back")
    deadline = F.col("happened_at") + hours_interval(window_hours)
    is_converted = F.col("ordered_at") <= deadline
    counts = outcomes.groupBy("campaign_name").agg(
        F.count_if(~is_control).alias("called_phones"),
        F.count_if(~is_control & is_converted).alias("called_ordered"),
        F.count_if(is_control).alias("held_phones"),
        F.count_if(is_control & is_converted).alias("held_ordered"),
        F.count_if(is_control & (F.col("handed_out_at") <= deadline)).alias(
            "held_handed_out"
        ),
    )
    treatment_rate, treatment_lower_margin, treatment_upper_margin = _wilson_interval(
        "called", z
    )
    control_rate, control_lower_margin, control_upper_margin = _wilson_interval(
        "held", z
    )
    uplift = treatment_rate - control_rate
    metrics = {
        "uplift_pts": uplift * 100,
        "lower_pts": (uplift - F.hypot(treatment_lower_margin, control_upper_margin))
        * 100,
        "upper_pts": (uplift + F.hypot(treatment_upper_margin, control_lower_margin))
        * 100,
        "extra_orders": uplift * F.col("called_phones"),
    }
    return counts.withColumns(
        {name: snap_to_zero(value) for name, value in metrics.items()}
    )


def _wilson_interval(group: str, z: float) -> tuple[Column, Column, Column]:
    """Return a group's conversion rate and its distances to the lower and upper Wilson bounds."""
    n = F.nullif(F.col(f"{group}_phones"), F.lit(0))
    rate = F.col(f"{group}_ordered") / n
    center = (rate * n + z * z / 2) / (n + z * z)
    half_width = z * F.sqrt(n * rate * (1 - rate) + z * z / 4) / (n + z * z)
    return rate, rate - center + half_width, center + half_width - rate
