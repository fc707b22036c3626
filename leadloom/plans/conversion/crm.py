"""Conversion rates computed directly from CRM tables, without manually prepared sheets."""

from pyspark.sql import DataFrame

from leadloom.plans.conversion.counts import (
    SHEETS,
    campaign_week_counts,
    conversion_rate,
    combine_sheets,
    count_aggregates,
)
from leadloom.plans.funnel.milestones import deal_milestones
from leadloom.plans.shipments.versions import paid_current_versions
from leadloom.settings import SALES_FUNNEL, Funnel


def weekly_by_family(
    deals: DataFrame,
    stage_history: DataFrame,
    stages: DataFrame,
    shipments: DataFrame,
    campaigns: DataFrame,
    funnel: Funnel = SALES_FUNNEL,
) -> DataFrame:
    """Count deals reaching the assignment level and paid shipments per week and campaign family."""
    assignments = deal_milestones(deals, stage_history, stages, funnel).selectExpr(
        f"l{funnel.handout_level} AS happened_at", "campaign_id"
    )
    conversions = paid_current_versions(shipments).selectExpr(
        "current_order_date AS happened_at", "campaign_id"
    )
    return (
        campaign_week_counts(
            combine_sheets(assignments, conversions), campaign="campaign_id"
        )
        .join(campaigns, "campaign_id", "left")
        .groupBy("week", "level2")
        .agg(*count_aggregates())
        .where("assignments > 0")
        .select("week", "level2", *SHEETS, conversion_rate())
    )
