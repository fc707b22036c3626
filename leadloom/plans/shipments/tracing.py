"""Attribute paid shipments to leads and agents through their deals.

Each shipment row yields one row per deal-lead pair, or a single row if it has no match. Rows that
appear in both the frozen history and today's input are not deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import remove_control_characters
from leadloom.operators.joins import repeat_rows, salted_join
from leadloom.operators.key_filter import KeyFilter
from leadloom.operators.skew import hot_keys, find_hot_keys_per_table
from leadloom.plans.funnel.milestones import with_family
from leadloom.plans.shipments.versions import IS_PAID
from leadloom.sources.tables import Sources
from leadloom.workspace import materialize

# Freeze status labels: unique if the order date matches the frozen date, duplicate otherwise.
FROZEN_UNIQUE = "1.Đóng băng unique"
FROZEN_DUPLICATE = "2.Đóng băng trùng"


def freeze_status() -> Column:
    """Label a shipment by whether its order date is unchanged since it was frozen."""
    is_unchanged = F.col("order_date") == F.col("current_order_date")
    return F.when(is_unchanged, FROZEN_UNIQUE).otherwise(FROZEN_DUPLICATE)


def attribute_shipments(
    shipments: DataFrame,
    purchases: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    leads: DataFrame,
) -> DataFrame:
    """Enrich paid shipments with their campaign family, sales group, deal, lead and agent.

    Deals and leads are joined first, so the wide shipment rows need two shuffles instead of three.
    """
    paid_shipments = shipments.where(IS_PAID)
    shipped_deals = deals.where("shipment_id IS NOT NULL").select(
        "shipment_id", "deal_id", "utm_content"
    )
    linked_leads = leads.where("deal_id IS NOT NULL").select(
        "deal_id", "lead_id", "agent_login"
    )
    hot_order_ids, hot_shipment_ids, deals_hot_keys, leads_hot_keys = (
        find_hot_keys_per_table(
            (paid_shipments, "order_id"),
            (paid_shipments, "shipment_id"),
            (shipped_deals, "shipment_id"),
            (linked_leads, "deal_id"),
        )
    )
    deal_leads = salted_join(
        shipped_deals, linked_leads, "deal_id", "left", right_hot=leads_hot_keys
    )
    deal_leads_hot_keys = (
        hot_keys(deal_leads, "shipment_id") if leads_hot_keys else deals_hot_keys
    )

    order_groups = purchases.select("order_id", "group_id")
    enriched = with_family(
        salted_join(paid_shipments, order_groups, "order_id", "left", hot_order_ids),
        campaigns,
    )
    attributed = salted_join(
        enriched,
        deal_leads,
        "shipment_id",
        "left",
        hot_shipment_ids,
        deal_leads_hot_keys,
    )
    attribution_cols = [
        "level2",
        "group_id",
        "deal_id",
        "utm_content",
        "lead_id",
        "agent_login",
    ]
    return attributed.withColumn("freeze_status", freeze_status()).selectExpr(
        *shipments.columns,
        "date(shipment_modified_date) AS modified_date",
        "freeze_status",
        *attribution_cols,
    )


def build_campaign_extracts(
    shipments: DataFrame, campaigns: DataFrame, deals: DataFrame, leads: DataFrame
) -> DataFrame:
    """Cleaned `phone` and `current_order_date` of the attributed shipments of `campaigns`.

    The other columns of `campaigns` are carried along. Nothing of a chain is shown, so chains
    are only counted and each row is repeated that often. The deals and leads of other shipments
    are dropped where they are read, also if the campaigns' own are too many for a broadcast.
    """
    passthrough_cols = [name for name in campaigns.columns if name != "campaign_id"]
    paid_shipments = materialize(
        shipments.where(IS_PAID)
        .select("campaign_id", "shipment_id", "phone", "current_order_date")
        .join(campaigns, "campaign_id")
    )
    shipped_deals = deals.where("shipment_id IS NOT NULL").select(
        "deal_id", "shipment_id"
    )
    shipped_deals, deal_filter = KeyFilter(paid_shipments, "shipment_id").follow(
        shipped_deals, "deal_id"
    )
    pair_counts = (
        shipped_deals.join(
            deal_filter.filter_input(leads).groupBy("deal_id").count(),
            "deal_id",
            "left",
        )
        .groupBy("shipment_id")
        .agg(F.expr("sum(coalesce(count, 1)) AS chains"))
    )
    row_counts = paid_shipments.groupBy(*paid_shipments.columns).count()
    counted_df = salted_join(
        row_counts,
        pair_counts,
        "shipment_id",
        "left",
        left_hot=hot_keys(paid_shipments, "shipment_id"),
    ).select(
        "shipment_id",
        remove_control_characters("phone").alias("phone"),
        "current_order_date",
        *passthrough_cols,
        F.expr("count * coalesce(chains, 1) AS copies"),
    )
    return repeat_rows(counted_df, "copies").select(
        "phone", "current_order_date", *passthrough_cols
    )


def build_campaign_extract(
    shipments: DataFrame,
    campaigns: DataFrame,
    deals: DataFrame,
    leads: DataFrame,
    family: str,
    campaign_name: str,
) -> DataFrame:
    """Build the extract for all campaigns that exactly match `family` and `campaign_name`."""
    campaign_ids = find_campaign_ids(campaigns, family, campaign_name)
    return build_campaign_extracts(shipments, campaign_ids, deals, leads)


def find_campaign_ids(
    campaigns: DataFrame, family: str, campaign_name: str
) -> DataFrame:
    """Return the ids of all campaigns that exactly match `family` and `campaign_name`."""
    is_match = (F.col("level2") == family) & (F.col("campaign_name") == campaign_name)
    return campaigns.where(is_match).select("campaign_id")


def filter_sources_by_campaigns(sources: Sources, campaigns: DataFrame) -> Sources:
    """Filter `sources` to the campaigns' shipments, the paid shipments' deals, and their leads."""
    if not sources.needs_copy("shipments", "deals", "leads"):
        return sources
    campaign_filter = KeyFilter(campaigns, "campaign_id")
    sources = sources.narrowed("shipments", "campaign_id", campaign_filter)
    if not sources.needs_copy("deals", "leads"):
        return sources
    shipment_filter = KeyFilter(
        campaign_filter.filter_input(sources.shipments.where(IS_PAID)), "shipment_id"
    )
    sources = sources.narrowed("deals", "shipment_id", shipment_filter)
    if not sources.needs_copy("leads"):
        return sources
    return sources.narrowed(
        "leads",
        "deal_id",
        KeyFilter(shipment_filter.filter_input(sources.deals), "deal_id"),
    )
