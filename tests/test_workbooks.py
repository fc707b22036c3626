"""Tests for workbook ingestion and validation. All files, including corrupt ones, are synthetic."""

import csv
import io
import zipfile
from datetime import datetime

import pytest

from leadloom.jobs import ingest
from leadloom.streaming.feeds import UploadStream
from tests.support import assert_rows, at, records, table
from tests.workbook_files import ods_file, xlsx_file, xlsx_from_xml, make_zip_archive

FORMATS = {"xlsx": xlsx_file, "ods": ods_file}


def workbooks(spark, files):
    rows = [(path, path.split("/")[0], content) for path, content in files.items()]
    return table(spark, "workbooks", "file_path kind file_bytes", *rows)


def test_unreadable_files_are_reported_and_yield_no_cells(spark, tmp_path):
    rows = [["h"], ["value"]]
    corrupt_files = {
        "empty.xlsx": b"",
        "cut.xlsx": xlsx_file(rows)[:-30],
        "cut.ods": ods_file(rows)[:80],
        "other format.ods": xlsx_file(rows),
        "other format.xlsx": ods_file(rows),
        "no sheet.ods": make_zip_archive({"content.xml": "<text/>"}),
        "breaks late.xlsx": xlsx_from_xml(
            "<row><c><v>1</v></c></row>" * 5000 + "<row>"
        ),
        "lost string.xlsx": xlsx_from_xml('<row r="2"><c t="s"><v>7</v></c></row>'),
    }
    uploads = workbooks(spark, corrupt_files | {"good.ods": ods_file(rows)})
    outputs = ingest.ingest_cells(spark, uploads, str(tmp_path))
    assert_rows(
        outputs["cells"].read(spark), [("good.ods", 2, 1, "h", "value", None, None)]
    )
    assert {row.file_path for row in records(outputs["unreadable"].read(spark))} == set(
        corrupt_files
    )


def parse_cell_timestamp(value):
    """Parse a date or text cell as a datetime. Return None if blank; raise ValueError if invalid."""
    if isinstance(value, datetime) or not str(value).strip():
        return value if isinstance(value, datetime) else None
    return datetime.strptime(
        str(value), "%Y-%m-%d %H:%M:%S" if " " in str(value) else "%Y-%m-%d"
    )


@pytest.mark.parametrize("suffix", FORMATS)
def test_validate_assigns_statuses_and_quarantines_invalid_files(
    spark, suffix, tmp_path
):
    header = ["CAMPAIGN_NAME", None, "NGAY_CHIA", "NGAY_CHIA"]
    valid_rows = [
        ["a", 1, date, "junk"]
        for date in (at("2024-01-01"), "2024-02-29", " \xa0", None)
    ]
    cases = {
        "assignments/fine": ([header, *valid_rows, [None] * 4], "ok", 4),
        "assignments/no rows": ([header], "ok", 0),
        "assignments/no such day": (
            [header, *valid_rows, ["a", 1, "2023-02-29"]],
            "bad_date",
            5,
        ),
        "assignments/plain number": ([header, ["a", 1, 45292]], "bad_date", 1),
        "conversions/other sheet": ([header, ["a", 1, "soon"]], "missing_column", 1),
        "audience/misspelt": ([["Phone", "cap"]], "missing_column", 0),
        "audience/header too low": ([[None], ["phone", "cap"]], "missing_column", 1),
        "notes/anything": ([[1], [2]], "ok", 1),
    }
    files = {
        f"{name}.{suffix}": FORMATS[suffix](case[0]) for name, case in cases.items()
    }
    expected = [(f"{name}.{suffix}", *case[1:]) for name, case in cases.items()]
    files[f"notes/empty.{suffix}"] = b""
    expected.append((f"notes/empty.{suffix}", "unreadable", None))

    statuses = ingest.validate(spark, workbooks(spark, files), str(tmp_path))
    columns = ["file_path", "status", "data_rows"]
    assert_rows(statuses.select(*columns), expected)
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").select(*columns)
    assert_rows(quarantine, [row for row in expected if row[1] != "ok"])
