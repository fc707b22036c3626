"""Funnel drop-off, velocity and stalled deal detection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between, seconds_between
from leadloom.functions.rates import percent_or_zero
from leadloom.operators.ordered import with_window_measures, key_sum, running_sum
from leadloom.plans.funnel.milestones import filter_funnel_deals, filter_funnel_stages
from leadloom.settings import SALES_FUNNEL, Funnel
from leadloom.workspace import materialize


def compute_dropoff(milestones: DataFrame, funnel: Funnel = SALES_FUNNEL) -> DataFrame:
    """Count deals that reached or dropped off before each level, per campaign family (`level2`)."""
    reached_sql = ", ".join(
        f"count_if(furthest_sort >= {sort_order})" for sort_order in funnel.level_sorts
    )
    return (
        milestones.groupBy("level2")
        .agg(F.expr(f"array(count(*), {reached_sql}) AS steps"))
        .selectExpr("*", "explode(sequence(1, size(steps) - 1)) AS funnel_level")
        .selectExpr(
            "level2",
            "funnel_level",
            "steps[0] AS deals",
            "steps[funnel_level] AS reached",
            "steps[funnel_level - 1] - steps[funnel_level] AS dropped",
        )
        .withColumn("step_pct", percent_or_zero("reached", F.expr("reached + dropped")))
    )


def compute_velocity(milestones: DataFrame, funnel: Funnel = SALES_FUNNEL) -> DataFrame:
    """Summarize the seconds between consecutive funnel levels, per campaign family (`level2`).

    The median and 90th percentile are exact. They are computed from a cumulative histogram of
    the durations, so no single task has to hold all of a family's deals.
    """
    milestone_cols = list(funnel.milestones)
    durations = F.array(
        *[
            seconds_between(start, end)
            for start, end in zip(milestone_cols, milestone_cols[1:])
        ]
    )
    group_keys = ["level2", "funnel_level"]
    histogram = materialize(
        milestones.select("level2", F.posexplode(durations).alias("step", "seconds"))
        .where("seconds IS NOT NULL")
        .groupBy("level2", F.expr("step + 2 AS funnel_level"), "seconds")
        .agg(F.expr("count(*) AS deals"))
    )
    deal_count = F.col("deals")
    cumulative = with_window_measures(
        histogram,
        group_keys,
        ["seconds"],
        so_far=running_sum(deal_count),
        n=key_sum(deal_count),
    )
    return cumulative.groupBy(*group_keys).agg(
        F.expr("sum(deals) AS deals"),
        F.expr("sum(double(seconds) * deals) / sum(deals) AS mean_seconds"),
        F.expr("min(seconds) FILTER (WHERE 2 * so_far >= n) AS median_seconds"),
        F.expr("min(seconds) FILTER (WHERE 10 * so_far >= 9 * n) AS p90_seconds"),
    )


def find_stalled_deals(
    deals: DataFrame,
    stage_history: DataFrame,
    stages: DataFrame,
    run_date: date,
    min_idle_days: int = 14,
    funnel: Funnel = SALES_FUNNEL,
) -> DataFrame:
    """Find deals in a non-final funnel stage with no stage change for at least `min_idle_days`."""
    open_stages = filter_funnel_stages(stages, funnel).where(
        F.col("stage_sort") < funnel.max_sort
    )
    latest_transitions = stage_history.groupBy("deal_id").agg(
        F.expr("max(entered_at) AS moved_at")
    )
    return (
        filter_funnel_deals(deals, funnel)
        .join(open_stages.selectExpr("status_id AS stage_id"), "stage_id", "left_semi")
        .join(latest_transitions, "deal_id", "left")
        .selectExpr(
            "deal_id",
            "contact_id",
            "stage_id",
            "coalesce(moved_at, created_at) AS last_moved_at",
        )
        .withColumn(
            "idle_days", days_between("last_moved_at", F.lit(run_date.isoformat()))
        )
        .where(F.col("idle_days") >= min_idle_days)
    )
