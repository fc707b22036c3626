"""Sales analyses: monthly totals, product group transitions and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between, month_start
from leadloom.functions.rates import percent
from leadloom.operators.ordered import with_window_measures, next_row

HAS_PHONE_AND_DATE = "phone IS NOT NULL AND order_date IS NOT NULL"


def monthly_sales_by_family(orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by month, campaign family and product group.

    The join key, `campaign_name`, is not unique. Campaigns are deduplicated by name, keeping the
    lowest ID, to avoid double-counting orders.
    """
    family_lookup = campaigns.groupBy("campaign_name").agg(
        F.expr("min_by(level2, campaign_id) AS level2")
    )
    return (
        orders.join(family_lookup, "campaign_name", "left")
        .groupBy(month_start("order_date").alias("month"), "level2", "product_group")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count(DISTINCT phone) AS buyers"),
            F.expr("sum(price) AS revenue"),
        )
    )


def product_group_transitions(orders: DataFrame) -> DataFrame:
    """Return the frequency and mean gap of product group transitions in consecutive orders."""
    orders_with_next = with_window_measures(
        orders.where(HAS_PHONE_AND_DATE),
        ["phone"],
        ["order_date", "order_id"],
        after=next_row("product_group", "order_date"),
    )
    transition_stats = (
        orders_with_next.where("after IS NOT NULL")
        .groupBy(
            F.expr("product_group AS from_group"),
            F.expr("after.product_group AS to_group"),
        )
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT phone) AS phones"),
            F.avg(days_between("order_date", "after.order_date")).alias("mean_days"),
        )
    )
    # After aggregation, each window partition has at most one row per product group.
    share = percent("moves", F.sum("moves").over(Window.partitionBy("from_group")))
    return transition_stats.select(
        "from_group",
        "to_group",
        "moves",
        "phones",
        share.alias("share_pct"),
        "mean_days",
    )


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Return monthly retention and revenue for buyer cohorts defined by first order month.

    Pre-aggregating by phone and month limits each window partition to one row per month.
    """
    buyer_months = (
        orders.where(HAS_PHONE_AND_DATE)
        .groupBy("phone", month_start("order_date").alias("month"))
        .agg(F.expr("sum(price) AS revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("phone")))
    )
    cohort_age = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohort_stats = buyer_months.groupBy(
        "cohort_month", F.expr(f"{cohort_age} AS months_since")
    ).agg(
        F.expr("count(*) AS buyers"),
        F.expr("CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue"),
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohort_stats.withColumn(
        "cohort_size", F.first("buyers").over(cohort_window)
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "buyers",
        percent("buyers", "cohort_size").alias("retention_pct"),
        "revenue",
        F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
    )
