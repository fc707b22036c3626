"""Order queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.orders import sales, status
from leadloom.sources.tables import Sources


def _load_qualifying_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = Sources(spark, data_dir)
    return status.qualifying_orders(sources.purchases, sources.packages)


def purchase_status_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone's latest order with its product group and product rank."""
    sources = Sources(spark, data_dir)
    return status.purchase_status(sources.purchases, sources.packages)


def ranked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all qualifying orders, ranked per phone by product group and by recency."""
    order_columns = ["order_id", "phone", "order_date", "order_month", "price"]
    product_columns = ["package_name", "product", "product_group"]
    ranked = status.rank_orders(_load_qualifying_orders(spark, data_dir))
    return ranked.select(
        *order_columns, *product_columns, "product_rank", "recency_rank"
    )


def buyer_type_by_distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify buyers by distinct product groups and flag mismatches with the rank-based type."""
    return status.compare_buyer_types(_load_qualifying_orders(spark, data_dir))


def monthly_orders_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, buyers and revenue per campaign family and product group."""
    return sales.monthly_sales_by_family(
        _load_qualifying_orders(spark, data_dir), Sources(spark, data_dir).campaigns
    )


def cross_sell_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product group transitions between consecutive orders and their mean gap in days."""
    return sales.product_group_transitions(_load_qualifying_orders(spark, data_dir))


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for buyer cohorts defined by first order month."""
    return sales.retention_cohorts(_load_qualifying_orders(spark, data_dir))
