"""Ingest uploaded workbooks into tables. Each job accepts a workbook DataFrame or a directory."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from leadloom.sinks.exports import Export, write_tables
from leadloom.workbooks.sheets import Sheets, as_workbooks
from leadloom.workbooks.uploads import Uploads, report_workbooks

log = logging.getLogger(__name__)


def ingest_cells(
    spark: SparkSession, workbooks: DataFrame | str, output_dir: str
) -> dict[str, Export]:
    """Write the typed `cells` of each workbook's first sheet and a table of `unreadable` files."""
    sheets = Sheets(as_workbooks(spark, workbooks))
    return _write(
        {"cells": sheets.cells(), "unreadable": sheets.unreadable()}, output_dir
    )


def validate(
    spark: SparkSession, workbooks: DataFrame | str, output_dir: str
) -> DataFrame:
    """Return each upload's status and write rejected uploads to `<output_dir>/quarantine`."""
    uploads = Uploads(as_workbooks(spark, workbooks))
    _write({"quarantine": uploads.rejected()}, output_dir)
    return uploads.statuses


def load_report_sheets(
    spark: SparkSession, workbooks: DataFrame | str, output_dir: str
) -> dict[str, Export]:
    """Write the dated `rows` of the accepted report sheets and a table of `rejected` files."""
    uploads = Uploads(report_workbooks(as_workbooks(spark, workbooks)))
    return _write(
        {"rows": uploads.report_rows(), "rejected": uploads.rejected()}, output_dir
    )


def _write(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, Export]:
    exports = write_tables(tables, output_dir)
    for export in exports.values():
        log.info("Wrote %d rows to %s", export.row_count, export.path)
    return exports
