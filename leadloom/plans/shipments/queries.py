"""Shipment queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.shipments import revenue, versions
from leadloom.sources.tables import Sources


def campaign_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up shipments, buyers and revenue at every level of the campaign hierarchy."""
    sources = Sources(spark, data_dir)
    return revenue.revenue_by_campaign_hierarchy(sources.shipments, sources.campaigns)


def utm_content_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals and revenue attributed to each advert."""
    sources = Sources(spark, data_dir)
    return revenue.revenue_by_advert(sources.deals, sources.shipments)


def shipment_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unshipped orders, duplicate shipments, price mismatches and shipments with no order."""
    sources = Sources(spark, data_dir)
    return revenue.reconcile_orders(sources.shipments, sources.purchases)


def todays_shipment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates today's shipment input would apply to the frozen history."""
    shipments = Sources(spark, data_dir).shipments
    return versions.classify_pending_changes(
        *versions.split_frozen_and_today(shipments)
    )


def frozen_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's frozen and current revenue, broken down by date and price changes."""
    return revenue.build_revenue_bridge(Sources(spark, data_dir).shipments)
