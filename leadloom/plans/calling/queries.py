"""Call analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.calling import outcomes
from leadloom.plans.orders.status import qualifying_orders
from leadloom.sources.tables import Sources


def call_list_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize calls, orders and revenue from assigned rows per agent and campaign."""
    sources = Sources(spark, data_dir)
    orders = qualifying_orders(sources.purchases, sources.packages)
    return outcomes.summarize_call_outcomes(
        sources.call_lists, sources.call_log, orders
    )


def best_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer rates for first calls, retries and follow-ups by weekday and hour."""
    return outcomes.answer_rates(Sources(spark, data_dir).call_log)
