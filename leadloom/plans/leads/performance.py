"""Lead failure reasons and performance metrics for desks and agents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import month_start
from leadloom.functions.rates import percent
from leadloom.functions.text import remove_control_characters, normalize_whitespace
from leadloom.operators.joins import lookup_join
from leadloom.workspace import materialize

_CONVERTED_COUNT_EXPR = "count_if(status_id = 'CONVERTED') AS converted"


def top_failure_reasons(
    leads: DataFrame, campaigns: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each campaign's `top_n` failure reasons after normalizing case and whitespace."""
    normalized_reason = F.lower(
        normalize_whitespace(remove_control_characters("failure_reason"))
    )
    reason_counts = materialize(
        leads.where("failure_reason IS NOT NULL")
        .join(campaigns, "campaign_id", "left_semi")
        .groupBy("campaign_id", "failure_reason")
        .count()
        .groupBy("campaign_id", normalized_reason.alias("reason"))
        .agg(F.expr("sum(count) AS leads"))
    ).where("reason <> ''")
    # Spark applies the rank limit within each task before shuffling by campaign.
    rank_window = Window.partitionBy("campaign_id").orderBy(F.desc("leads"), "reason")
    return (
        reason_counts.withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .join(
            reason_counts.groupBy("campaign_id").agg(F.expr("sum(leads) AS total")),
            "campaign_id",
        )
        .join(campaigns, "campaign_id")
        .select(
            "campaign_id",
            "campaign_name",
            F.col("position").cast("bigint"),
            "reason",
            "leads",
            percent("leads", "total").alias("share_pct"),
        )
    )


def assignment_speed(leads: DataFrame) -> DataFrame:
    """Return lead counts and conversion rates per desk, split by assignment within 24 hours."""
    speed_expr = """CASE
        WHEN distributed_at IS NULL THEN 'not_handed_out'
        WHEN created_at IS NULL OR created_at > distributed_at THEN 'unknown'
        WHEN distributed_at <= created_at + INTERVAL 24 HOURS THEN 'within_24h'
        ELSE 'later'
    END AS speed"""
    desk_total = F.sum("leads").over(Window.partitionBy("distributor"))
    return (
        leads.groupBy("distributor", F.expr(speed_expr))
        .agg(F.expr("count(*) AS leads"), F.expr(_CONVERTED_COUNT_EXPR))
        .withColumn("conversion_pct", percent("converted", "leads"))
        .withColumn("share_pct", percent("leads", desk_total))
    )


def monthly_agent_performance(
    leads: DataFrame, deals: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Count leads, calls and paid leads per agent and month, and rank agents by paid leads."""
    paid_shipments = (
        shipments.where("freeze_price > 0").select("shipment_id").distinct()
    )
    shipped_deals = deals.where("shipment_id IS NOT NULL").select(
        "deal_id", "shipment_id"
    )
    paid_deals = lookup_join(shipped_deals, paid_shipments, "shipment_id", "left_semi")
    assigned_leads = leads.where(
        "agent_id IS NOT NULL AND created_at IS NOT NULL"
    ).select(
        "lead_id",
        "deal_id",
        "agent_id",
        "agent_login",
        "created_at",
        "status_id",
        "call_count",
    )
    monthly_stats = materialize(
        lookup_join(assigned_leads, paid_deals, "deal_id")
        .groupBy("agent_id", month_start("created_at").alias("month"))
        .agg(
            F.expr("min(agent_login) AS agent_login"),
            F.expr("count(*) AS leads"),
            F.expr(_CONVERTED_COUNT_EXPR),
            F.expr("coalesce(sum(call_count), 0) AS calls"),
            F.expr("count(shipment_id) AS paid_leads"),
        )
    )
    # Rank each month's distinct scores to keep the window small regardless of the agent count.
    rank_window = Window.partitionBy("month").orderBy(F.desc("paid_leads"))
    ranks = (
        monthly_stats.groupBy("month", "paid_leads")
        .count()
        .withColumn("month_rank", F.sum("count").over(rank_window) - F.col("count") + 1)
    )
    return monthly_stats.join(ranks, ["month", "paid_leads"]).select(
        *monthly_stats.columns,
        percent("paid_leads", "leads").alias("paid_pct"),
        "month_rank"
    )
