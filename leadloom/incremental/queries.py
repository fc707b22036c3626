"""Queries that backfill stored tables in the scratch directory from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.incremental.backfill import backfill
from leadloom.incremental.deals import MilestoneTable, StayHistory
from leadloom.incremental.shipments import ShipmentHistory
from leadloom.incremental.weekly_counts import WeeklyCounts
from leadloom.plans.shipments.versions import split_frozen_and_today
from leadloom.sources.tables import Sources
from leadloom.workspace import new_scratch_path


def freeze_shipments_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the frozen shipments, merge in today's input, and return the current versions."""
    frozen_df, today_df = split_frozen_and_today(Sources(spark, data_dir).shipments)
    history = ShipmentHistory(spark, new_scratch_path(spark, "shipment-history"))
    history.apply(frozen_df, "frozen")
    history.apply(today_df, "today")
    version_cols = [
        "shipment_id",
        "table_source",
        "shipment_modified_date",
        "freeze_price",
    ]
    return history.read().select(
        *version_cols, "current_order_date", "order_id", "campaign_id", "phone"
    )


def incremental_deal_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deal milestones from incremental loads of the stage history."""
    sources = Sources(spark, data_dir)
    table = MilestoneTable(
        new_scratch_path(spark, "milestones"), sources.deals, sources.stages
    )
    return backfill(table, sources.stage_history, "history_id")


def stage_intervals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each deal's stage intervals incrementally, correcting for late-arriving entries."""
    table = StayHistory(spark, new_scratch_path(spark, "stays"))
    return backfill(table, Sources(spark, data_dir).stage_history, "history_id")


def weekly_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly row and phone counts per sheet and campaign from incremental loads."""
    table = WeeklyCounts(spark, new_scratch_path(spark, "weekly-counts"))
    return backfill(table, Sources(spark, data_dir).report_rows, "row_id")
