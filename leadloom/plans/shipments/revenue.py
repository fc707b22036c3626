"""Revenue reports based on the current version of each shipment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import month_start
from leadloom.operators.joins import lookup_join
from leadloom.plans.shipments.versions import paid_current_versions


def revenue_by_campaign_hierarchy(
    shipments: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Roll up shipments, buyers and revenue by family, sub-family and campaign, with a grand total.

    `depth` is the number of grouping levels. It distinguishes subtotals from unknown campaigns.
    """
    levels = ["level2", "level3", "campaign_name"]
    return (
        paid_current_versions(shipments)
        .join(campaigns, "campaign_id", "left")
        .rollup(*levels)
        .agg(
            F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
            F.expr("count(*) AS shipments"),
            F.expr("count(DISTINCT phone) AS buyers"),
            F.expr("sum(freeze_price) AS revenue"),
        )
        .select("depth", *levels, "shipments", "buyers", "revenue")
    )


def revenue_by_advert(deals: DataFrame, shipments: DataFrame) -> DataFrame:
    """Aggregate deals, paid deals and revenue by `utm_content`.

    Each shipment's revenue is split evenly across its deals.
    """
    shipped_deals = deals.where("shipment_id IS NOT NULL").select(
        "deal_id", "shipment_id", "utm_content"
    )
    revenue_shares = (
        paid_current_versions(shipments)
        .join(shipped_deals.groupBy("shipment_id").count(), "shipment_id")
        .selectExpr("shipment_id", "double(freeze_price) / count AS part")
    )
    # Most deals have no shipment, so they bypass the join.
    unshipped_deals = deals.where("shipment_id IS NULL").select("utm_content")
    return (
        lookup_join(shipped_deals, revenue_shares, "shipment_id")
        .unionByName(unshipped_deals, allowMissingColumns=True)
        .groupBy("utm_content")
        .agg(
            F.expr("count(*) AS deals"),
            F.expr("count(part) AS paid_deals"),
            F.expr("count(part) / count(*) * 100 AS paid_pct"),
            F.expr("coalesce(sum(part), 0) AS revenue"),
        )
    )


def reconcile_orders(shipments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reconcile each paid or shipped order with its shipments and set the outcome in `finding`."""
    shipment_totals = (
        paid_current_versions(shipments)
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.expr("count(*) AS shipments"), F.expr("sum(freeze_price) AS amount"))
    )
    finding_expr = """CASE
        WHEN is_known IS NULL THEN 'no_order'
        WHEN shipments IS NULL THEN 'not_shipped'
        WHEN shipments > 1 THEN 'shipped_twice'
        WHEN price IS DISTINCT FROM amount THEN 'price_differs'
        ELSE 'ok'
    END AS finding"""
    return (
        purchases.selectExpr("order_id", "price", "true AS is_known")
        .join(shipment_totals, "order_id", "full")
        .where("price > 0 OR shipments > 0")
        .selectExpr(
            "order_id",
            "price",
            "coalesce(shipments, 0) AS shipments",
            "coalesce(amount, 0) AS shipped_amount",
            finding_expr,
        )
    )


def build_revenue_bridge(shipments: DataFrame) -> DataFrame:
    """Build a monthly bridge: frozen revenue - moved out + moved in + repriced = current revenue.

    Each shipment is booked twice: with its frozen price and order month, and with its current ones.
    A missing current price falls back to the frozen price. Null dates form a separate group.
    """
    frozen_month = month_start("order_date")
    current_month = month_start("current_order_date")
    bookings = (
        paid_current_versions(shipments, "order_date", "current_price")
        .withColumn("is_now", F.explode(F.lit([False, True])))
        .withColumn(
            "month", F.when(F.col("is_now"), current_month).otherwise(frozen_month)
        )
        .withColumn("moved", ~frozen_month.eqNullSafe(current_month))
        .withColumn("price", F.coalesce("current_price", "freeze_price"))
    )
    amount_exprs = {
        "frozen_revenue": "if(is_now, 0, freeze_price)",
        "moved_out": "if(moved AND NOT is_now, freeze_price, 0)",
        "moved_in": "if(moved AND is_now, freeze_price, 0)",
        "repriced": "if(is_now, price - freeze_price, 0)",
        "current_revenue": "if(is_now, price, 0)",
    }
    sums = [
        F.expr(f"sum({expr})::DECIMAL(28, 2) AS {name}")
        for name, expr in amount_exprs.items()
    ]
    return bookings.groupBy("month").agg(*sums)
