"""Run jobs against a directory of input tables, writing output to the shared scratch directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadloom.jobs import ingest, report, shipments
from leadloom.jobs.call_plans import assign_calls_by_plan, export_plan
from leadloom.jobs.daily import DailyRun
from leadloom.jobs.erasure import erase_customers
from leadloom.jobs.pair_reports import write_pair_reports
from leadloom.settings import CAMPAIGN_FAMILY, CAMPAIGN_NAME, RUN_TIME
from leadloom.sources.tables import Sources
from leadloom.workspace import new_scratch_path

_ATTRIBUTION_SUMMARY_COLUMNS = (
    "shipment_id",
    "table_source",
    "order_id",
    "phone",
    "freeze_price",
    "current_order_date",
    "modified_date",
    "freeze_status",
    "level2",
    "group_id",
    "deal_id",
    "utm_content",
    "lead_id",
    "agent_login",
)


def agent_campaign_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate calls per agent and campaign to maximize orders while keeping workloads equal."""
    sources = Sources(spark, data_dir)
    output_dir = new_scratch_path(spark, "calls")
    plan = export_plan(
        sources.locate("audience"),
        sources,
        sources.locate("call_lists"),
        output_dir,
        RUN_TIME,
    )
    return plan.read(spark)


def planned_call_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the routed audience to agents according to their planned campaign allocations."""
    sources = Sources(spark, data_dir)
    output_dir = new_scratch_path(spark, "calls")
    previous_lists = sources.locate("call_lists")
    exports = assign_calls_by_plan(
        sources.locate("audience"), sources, previous_lists, output_dir, RUN_TIME
    )
    return exports["calls"].read(spark).union(exports["set_aside"].read(spark))


def erase_customer_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables with opted-out customers' personal data erased and return audit counts."""
    output_dir = new_scratch_path(spark, "erasure")
    return erase_customers(Sources(spark, data_dir), output_dir, RUN_TIME).record.read(
        spark
    )


def campaign_shipments_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customers and order dates of one campaign's paid shipments."""
    sources = Sources(spark, data_dir)
    output_dir = new_scratch_path(spark, "shipments")
    export = shipments.export_campaign(
        sources, CAMPAIGN_FAMILY, CAMPAIGN_NAME, output_dir, RUN_TIME
    )
    return export.read(spark)


def export_shipments_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export paid shipments partitioned by campaign and return a per-campaign summary."""
    output_dir = new_scratch_path(spark, "shipments")
    return shipments.export_all_campaigns(
        Sources(spark, data_dir), output_dir, RUN_TIME
    )


def shipment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export paid shipments attributed to a deal, lead and agent, and return the main columns."""
    output_dir = new_scratch_path(spark, "shipments")
    export = shipments.export_attribution(
        Sources(spark, data_dir), output_dir, RUN_TIME
    )
    return export.read(spark).select(*_ATTRIBUTION_SUMMARY_COLUMNS)


def conversion_report_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the conversion report for the uploaded sheets and return its counts by section."""
    workbooks = Sources(spark, data_dir).workbooks
    output_dir = new_scratch_path(spark, "report")
    return report.write_report_from_workbooks(
        spark, workbooks, output_dir, RUN_TIME
    ).summary(spark)


def workbook_pair_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each pair of uploaded sheets and return a summary of the findings."""
    workbooks = Sources(spark, data_dir).workbooks
    output_dir = new_scratch_path(spark, "report")
    return write_pair_reports(spark, workbooks, output_dir, RUN_TIME).table("summary")


def _ingest_cells(spark: SparkSession, data_dir: str, file_filter: str) -> DataFrame:
    workbooks = Sources(spark, data_dir).workbooks.where(file_filter)
    exports = ingest.ingest_cells(
        spark, workbooks, new_scratch_path(spark, "workbooks")
    )
    return exports["cells"].read(spark)


def ingest_xlsx_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the typed cells from the first sheet of each XLSX upload."""
    return _ingest_cells(spark, data_dir, "NOT endswith(file_path, '.ods')")


def ingest_ods_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the typed cells from the first sheet of each ODS upload."""
    return _ingest_cells(spark, data_dir, "endswith(file_path, '.ods')")


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's status with any rejection reason, and quarantine rejected uploads."""
    workbooks = Sources(spark, data_dir).workbooks
    return ingest.validate(spark, workbooks, new_scratch_path(spark, "workbooks")).drop(
        "detail"
    )


def load_report_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the assignments and conversions from accepted uploads into one typed table."""
    workbooks = Sources(spark, data_dir).workbooks
    exports = ingest.load_report_sheets(
        spark, workbooks, new_scratch_path(spark, "workbooks")
    )
    return exports["rows"].read(spark)


def daily_products_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first daily phase, resume to complete all six products, and return row counts."""
    daily = DailyRun(
        Sources(spark, data_dir), new_scratch_path(spark, "daily"), RUN_TIME
    )
    next(daily.phases())
    counts = daily.run()
    stamps = [daily.stamp] * len(counts)
    return spark.createDataFrame(
        pa.table(
            {
                "product": list(counts),
                "run_stamp": stamps,
                "row_count": list(counts.values()),
            }
        )
    )
