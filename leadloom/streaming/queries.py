"""Queries that run each streaming job on replayed input tables, using the shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.plans.conversion.counts import SHEETS, combine_sheets
from leadloom.sources.tables import Sources
from leadloom.streaming import aggregates, feeds, timelines
from leadloom.streaming.base import TableReplay
from leadloom.workspace import new_scratch_path


def stream_weekly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts and conversion rates per week and campaign."""
    job = aggregates.WeeklyConversionStream(
        spark, new_scratch_path(spark, "weekly-conversion")
    )
    return job.catch_up(TableReplay(Sources(spark, data_dir), "report_rows").stream())


def stream_purchase_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each phone's buyer type as orders arrive."""
    sources = Sources(spark, data_dir)
    job = aggregates.PurchaseStatusStream(
        new_scratch_path(spark, "purchase-status"), sources.packages
    )
    return job.catch_up(TableReplay(sources, "purchases").stream())


def stream_deal_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each deal's latest and furthest stage as stage changes arrive."""
    sources = Sources(spark, data_dir)
    job = aggregates.DealStageStream(
        new_scratch_path(spark, "deal-stage"), sources.deals, sources.stages
    )
    return job.catch_up(TableReplay(sources, "stage_history").stream())


def stream_stage_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of stage changes that suggest a loop or a user clicking through stages."""
    job = timelines.StageBurstStream(spark, new_scratch_path(spark, "stage-bursts"))
    return job.catch_up(TableReplay(Sources(spark, data_dir), "stage_history").stream())


def stream_assignment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each assignment to its first order within two weeks, using one stream per sheet."""
    replay = TableReplay(Sources(spark, data_dir), "report_rows")
    streams = [replay.stream().where(F.col("sheet") == sheet) for sheet in SHEETS]
    job = timelines.OrderMatchStream(spark, new_scratch_path(spark, "order-matches"))
    return job.catch_up(combine_sheets(*streams))


def stream_route_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route audience rows to campaigns as they arrive."""
    sources = Sources(spark, data_dir)
    job = feeds.RoutingStream(new_scratch_path(spark, "routing"), sources)
    return job.catch_up(TableReplay(sources, "audience").stream())


def stream_paid_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated feed of paid shipment versions for one campaign family."""
    sources = Sources(spark, data_dir)
    job = feeds.PaidShipmentStream(
        new_scratch_path(spark, "paid-shipments"), sources.campaigns
    )
    return job.catch_up(TableReplay(sources, "shipments").stream())


def stream_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest report sheets as they are uploaded and return the ingestion log."""
    job = feeds.UploadStream(spark, new_scratch_path(spark, "uploads"))
    return job.catch_up(TableReplay(Sources(spark, data_dir), "workbooks").stream())
