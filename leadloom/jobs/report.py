"""Build and write the full conversion report."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.skew import rows_per_task
from leadloom.plans.conversion import pages, segments, tables
from leadloom.plans.conversion.counts import SHEETS, campaign_week_counts
from leadloom.plans.conversion.matrices import Matrices
from leadloom.session import run_concurrently
from leadloom.settings import LABEL_FRAGMENTS
from leadloom.sinks.exports import (
    Export,
    publish_tables,
    run_stamp,
    write_table,
    write_tables,
)
from leadloom.sources.tables import require_columns
from leadloom.workbooks.sheets import as_workbooks, read_workbook_folder
from leadloom.workbooks.uploads import Uploads, report_workbooks
from leadloom.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Maps each summary section to (source table, `name` expression, `week` expression).
_SECTIONS = {
    "overview": ("overview", "NULL", "NULL"),
    "week": ("weekly", "NULL", "week"),
    "campaign": ("campaigns", "campaign_name", "NULL"),
    "cell": ("cells", "campaign_name", "week"),
    "segment": ("segments", "segment", "NULL"),
}


@dataclass(frozen=True)
class Report:
    """The exported tables of one report, keyed by name."""

    tables: Mapping[str, Export]

    @property
    def row_count(self) -> int:
        """The number of rows in `summary`."""
        return sum(self.tables[table].row_count for table, _, _ in _SECTIONS.values())

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return all counts and conversion rates in one DataFrame, labeled by `section`."""
        sections = [
            self.tables[table]
            .read(spark)
            .selectExpr(
                f"'{section}' AS section",
                f"string({name_expr}) AS name",
                f"date({week_expr}) AS week",
                *SHEETS,
                "conversion_pct",
            )
            for section, (table, name_expr, week_expr) in _SECTIONS.items()
        ]
        return reduce(DataFrame.union, sections)


def write_reports(
    counts: DataFrame,
    path: str,
    file_format: str = "parquet",
    fragments: Sequence[str] = LABEL_FRAGMENTS,
    arranged: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, Export]:
    """Write the unrounded tables and rendered `printed` lines for each report in `counts`.

    Each table is computed once, then read back to render its section. If `counts` fits in a single
    task, it is coalesced to avoid further shuffles. `arranged` is applied to every table before
    writing to control partitioning and sort order.
    """
    spark, counts = counts.sparkSession, materialize(counts)
    is_small = counts.count() <= rows_per_task(spark)
    counts = counts.coalesce(1) if is_small else counts
    sections_dir = (
        f"{path}/printed"
        if file_format == "parquet"
        else new_scratch_path(spark, "printed")
    )
    exports, section_exports = {}, {}

    def write(name: str, build: Callable[[], DataFrame]) -> None:
        exports.update(write_tables({name: arranged(build())}, path, file_format))
        if name in pages.SECTIONS:
            lines = arranged(
                pages.render_section_lines(name, exports[name].read(spark), fragments)
            )
            section_path = f"{sections_dir}/section_no={pages.SECTIONS.index(name) + 1}"
            row_count = write_table(lines.drop("section_no"), section_path)
            section_exports[name] = Export(
                sections_dir, row_count, lines.schema.toNullable()
            )

    def write_all(**builders: Callable[[], DataFrame]) -> None:
        run_concurrently(
            spark, *[partial(write, name, build) for name, build in builders.items()]
        )

    def write_matrices() -> None:
        matrices = Matrices(counts, is_small)
        write_all(
            cells=matrices.cells,
            mix_matrix=matrices.mix,
            rate_matrix=matrices.rates,
            order_matrix=matrices.orders,
        )

    write_summaries = partial(
        write_all,
        overview=partial(tables.overview, counts),
        weekly=lambda: tables.summarize_by_week(counts).orderBy("week"),
        campaigns=partial(tables.by_campaign, counts, fragments, is_small),
        segments=partial(segments.by_segment, counts),
        findings=partial(segments.findings, counts),
    )
    run_concurrently(spark, write_matrices, write_summaries)
    lines = replace(
        section_exports["overview"],
        row_count=sum(s.row_count for s in section_exports.values()),
    )
    if file_format == "parquet":
        return exports | {"printed": lines}
    # Human-readable formats get a single sorted sheet with each text value in its own column.
    sheet = pages.expand_text_columns(
        lines.read(spark), max(len(t.schema) for t in exports.values())
    )
    sheet = (sheet.coalesce(1) if is_small else sheet).orderBy("section_no", "line_no")
    return exports | write_tables({"printed": sheet}, path, file_format)


def write_report_tables(
    report_rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    fragments: Sequence[str] = LABEL_FRAGMENTS,
) -> dict[str, Export]:
    """Write all tables of one report to `path` in a single pass over the input rows."""
    return write_reports(
        campaign_week_counts(report_rows), path, file_format, fragments
    )


def write_report(
    report_rows: DataFrame,
    output_dir: str,
    run_time: datetime,
    file_format: str = "parquet",
    fragments: Sequence[str] = LABEL_FRAGMENTS,
) -> Report:
    """Write the report to `<output_dir>/conversion_report_<stamp>`, scanning the input once.

    Requires the `sheet`, `happened_at` and `campaign_name` columns. Rows without a date are
    dropped. Use `combine_sheets` to build the input from two separate sheets.
    """
    require_columns(
        report_rows, "report_rows", ["sheet", "happened_at", "campaign_name"]
    )
    return _publish_report(report_rows, output_dir, run_time, file_format, fragments)


def read_workbook_pair(
    spark: SparkSession, assignments_path: str, conversions_path: str
) -> DataFrame:
    """Read two workbooks or workbook directories from any paths into one uploads DataFrame."""
    assignments_df = read_workbook_folder(spark, assignments_path, "assignments")
    uploads_df = assignments_df.union(
        read_workbook_folder(spark, conversions_path, "conversions")
    )
    return uploads_df.withColumn("file_path", F.concat_ws("/", "kind", "file_path"))


def write_report_from_workbooks(
    spark: SparkSession,
    workbooks: DataFrame | str,
    output_dir: str,
    run_time: datetime,
    file_format: str = "parquet",
    fragments: Sequence[str] = LABEL_FRAGMENTS,
) -> Report:
    """Write the report for a DataFrame or directory of uploads, plus a `rejected` files table."""
    uploads = Uploads(report_workbooks(as_workbooks(spark, workbooks)))
    report_rows = uploads.report_rows().withColumnRenamed("kind", "sheet")
    return _publish_report(
        report_rows,
        output_dir,
        run_time,
        file_format,
        fragments,
        rejected=uploads.rejected(),
    )


def _publish_report(
    report_rows: DataFrame,
    output_dir: str,
    run_time: datetime,
    file_format: str,
    fragments: Sequence[str],
    **extra_tables: DataFrame,
) -> Report:
    def write(path: str) -> dict[str, Export]:
        exports = write_report_tables(report_rows, path, file_format, fragments)
        return (
            exports | write_tables(extra_tables, path, file_format)
            if extra_tables
            else exports
        )

    name = f"conversion_report_{run_stamp(run_time)}"
    report = Report(publish_tables(report_rows.sparkSession, output_dir, name, write))
    for export in report.tables.values():
        log.info("Wrote %d rows to %s", export.row_count, export.path)
    return report
