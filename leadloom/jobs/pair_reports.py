"""Build a separate conversion report for each pair of uploaded sheets.

All reports are computed in one batch by the same Spark jobs, regardless of the number of pairs.
Each file is read and aggregated once, even if it belongs to multiple pairs.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.rates import snap_to_zero
from leadloom.jobs.report import write_reports
from leadloom.operators.joins import lookup_join
from leadloom.plans.conversion.counts import (
    REPORT,
    SHEETS,
    campaign_week_counts,
    count_aggregates,
)
from leadloom.settings import LABEL_FRAGMENTS, SEGMENTS
from leadloom.sinks.exports import (
    Export,
    open_export,
    publish_tables,
    run_stamp,
    write_tables,
)
from leadloom.workbooks.pairs import pair_uploads
from leadloom.workbooks.sheets import as_workbooks
from leadloom.workbooks.uploads import Uploads, report_workbooks
from leadloom.workspace import materialize

log = logging.getLogger(__name__)

# Sort keys for the rows within a report. Each table uses whichever of these columns it has.
_SORT_COLUMNS = (
    "section_no",
    "line_no",
    "position",
    "campaign_name",
    "week",
    "segment",
)


@dataclass(frozen=True)
class PairReports:
    """Reader for a directory of reports written by `write_pair_reports`."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a full table. Its `report` column, if present, is the pair's `assignments_path`."""
        return open_export(self.spark, self.path, name).read(self.spark)

    def of_pair(self, assignments_path: str, name: str = "printed") -> DataFrame:
        """Return the sorted rows of a report table for a single pair."""
        pair_df = self.table(name).where(F.col(REPORT) == assignments_path)
        return pair_df.orderBy(*_order(pair_df)).drop(REPORT)


def write_pair_reports(
    spark: SparkSession,
    workbooks: DataFrame | str,
    output_dir: str,
    run_time: datetime,
    fragments: Sequence[str] = LABEL_FRAGMENTS,
) -> PairReports:
    """Write a report for each valid pair in a DataFrame, directory or `read_workbook_pair` result.

    `<output_dir>/pair_reports_<stamp>` contains the report tables, the rendered `printed` lines,
    the `rejected` files with reasons, and a `summary`. The summary has one row per assignments
    sheet, with its matched file and status from `pair_uploads` and, for valid pairs, key findings.
    """
    sheets = report_workbooks(as_workbooks(spark, workbooks))
    uploads = Uploads(sheets)
    files = uploads.statuses.join(
        sheets.select("file_path", "uploaded_at"), "file_path"
    )
    pairs = materialize(pair_uploads(files))

    def write(path: str) -> dict[str, Export]:
        counts = _count_by_pair(pairs, uploads)
        exports = write_reports(
            counts, path, fragments=fragments, arranged=_sort_by_report
        )
        metrics = [
            exports[name].read(spark) for name in ("overview", "segments", "findings")
        ]
        extra_tables = {
            "summary": _build_summary(pairs, *metrics),
            "rejected": uploads.rejected(),
        }
        return exports | write_tables(extra_tables, path)

    name = f"pair_reports_{run_stamp(run_time)}"
    publish_tables(spark, output_dir, name, write)
    log.info("Wrote the reports to %s/%s", output_dir, name)
    return PairReports(spark, f"{output_dir}/{name}")


def _count_by_pair(pairs: DataFrame, uploads: Uploads) -> DataFrame:
    """Aggregate counts per valid pair. Empty pairs get a row of zeros so they are still reported."""
    report_rows = uploads.report_rows().withColumnRenamed("kind", "sheet")
    path_expr = "explode(array(assignments_path, conversions_path)) AS file_path"
    pair_files = pairs.where("status = 'ok'").selectExpr(
        f"assignments_path AS {REPORT}", path_expr
    )
    counts = lookup_join(
        pair_files, campaign_week_counts(report_rows, per=["file_path"]), "file_path"
    )
    return counts.groupBy(REPORT, "week", "campaign_name").agg(*count_aggregates())


def _build_summary(
    pairs: DataFrame, overview: DataFrame, segments: DataFrame, findings: DataFrame
) -> DataFrame:
    rates = (
        segments.groupBy(REPORT).pivot("segment", list(SEGMENTS)).max("conversion_pct")
    )
    metrics = overview.join(rates, REPORT).join(findings, REPORT)
    return pairs.join(
        metrics, F.col("assignments_path") == F.col(REPORT), "left"
    ).select(
        *pairs.columns,
        *SHEETS,
        "conversion_pct",
        "first_week",
        "last_week",
        *[F.col(segment).alias(f"{segment}_pct") for segment in SEGMENTS],
        snap_to_zero(F.col("correlation")).alias("correlation"),
        "verdict",
        "lift",
    )


def _order(rows: DataFrame) -> list[str]:
    return [REPORT, *[name for name in _SORT_COLUMNS if name in rows.columns]]


def _sort_by_report(rows: DataFrame) -> DataFrame:
    """Cluster and sort by report to enable Parquet page skipping when reading a single report."""
    return rows.hint("rebalance", REPORT).sortWithinPartitions(*_order(rows))
