"""Routing queries over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.orders.status import qualifying_orders
from leadloom.plans.routing import calls, controls
from leadloom.sources.tables import Sources

LAST_ROUTED = datetime(2025, 4, 1)


def control_group_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's conversion uplift from calling, relative to its control group."""
    sources = Sources(spark, data_dir)
    return calls.calling_uplift(sources.control_groups, sources.report_rows)


def misrouted_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assignments of buyers to non-buyer campaigns and vice versa."""
    sources = Sources(spark, data_dir)
    return controls.find_misrouted_assignments(
        sources.report_rows, qualifying_orders(sources.purchases, sources.packages)
    )
