"""Tests for generating one report per upload pair. All workbooks are synthetic."""

import statistics
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest

from leadloom import cli
from leadloom.jobs import report
from leadloom.jobs.pair_reports import PairReports, write_pair_reports
from leadloom.settings import RUN_TIME
from leadloom.workbooks.pairs import pair_uploads
from tests.support import assert_rows, at, records, table
from tests.workbook_files import xlsx_file

FIRST = at("2024-03-05")
SECOND = at("2024-03-13")
LATER = at("2024-05-01")


def make_assignments_workbook(*rows) -> bytes:
    return xlsx_file([["NGAY_CHIA", "CAMPAIGN_NAME"], *rows])


def orders(*rows) -> bytes:
    return xlsx_file([["CURRENT_ORDER_DATE", "CAMPAIGN"], *rows])


def find_nearest_upload(upload, uploads):
    candidates = [candidate for candidate in uploads if candidate.kind == "conversions"]
    return min(
        candidates, key=lambda c: (abs(c.uploaded_at - upload.uploaded_at), c.file_path)
    )


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    assignments = (
        [[FIRST, "x NoBuy"]] * 3 + [[FIRST, "y isbuy"]] + [[SECOND, "y isbuy"]] * 2
    )
    conversions = (
        [FIRST, "x NoBuy"],
        [SECOND, "y isbuy"],
        [LATER, "y isbuy"],
        [LATER, "z nobuy"],
    )
    files = [
        (
            "full.xlsx",
            "assignments",
            "2024-06-01",
            make_assignments_workbook(*assignments),
        ),
        ("orders.xlsx", "conversions", "2024-06-02", orders(*conversions)),
        ("blank.xlsx", "assignments", "2024-06-03", make_assignments_workbook()),
        ("empty.xlsx", "assignments", "2024-07-01", make_assignments_workbook()),
        ("none.xlsx", "conversions", "2024-07-01", orders()),
        (
            "unlucky.xlsx",
            "assignments",
            "2024-08-01",
            make_assignments_workbook(*assignments),
        ),
        ("damaged.xlsx", "conversions", "2024-08-02", b"PK"),
    ]
    uploads_df = table(
        spark, "workbooks", "file_path kind uploaded_at file_bytes", *files
    )
    return write_pair_reports(
        spark, uploads_df, str(tmp_path_factory.mktemp("pairs")), RUN_TIME
    )


def test_summary_includes_every_assignments_workbook(worked):
    weeks = date(2024, 3, 4), date(2024, 3, 11)
    full_metrics = 6, 4, 400 / 6, *weeks, 100 / 3, 200 / 3, -1.0, "negative", 2.0
    empty_metrics = None, None, None, 0.0, 0.0, 0.0, "none", None
    expected = [
        ("full.xlsx", "orders.xlsx", "ok", *full_metrics),
        ("blank.xlsx", "orders.xlsx", "ok", 0, 4, *empty_metrics),
        ("empty.xlsx", "none.xlsx", "ok", 0, 0, *empty_metrics),
        ("unlucky.xlsx", "damaged.xlsx", "rejected", *[None] * 10),
    ]
    assert_rows(worked.table("summary"), expected)
    rejected_df = worked.table("rejected").select("file_path", "status")
    assert_rows(rejected_df, [("damaged.xlsx", "unreadable")])


def test_report_lines_are_in_display_order(worked):
    lines = records(worked.of_pair("full.xlsx"))
    headers = {line.section: line.texts for line in lines if line.line_no == 0}
    assert headers["weekly"] == ["assignments", "conversions", "conversion_pct"]
    assert headers["order_matrix"] == ["04/03", "11/03", "total"]
    assert [
        (line.section, line.label, *line.texts) for line in lines if line.line_no
    ] == [
        ("overview", "04/03 - 11/03", "6", "4", "66.7", "2", "2"),
        ("weekly", "04/03", "4", "1", "25.0"),
        ("weekly", "11/03", "2", "1", "50.0"),
        ("campaigns", "x NoBuy", "3", "1", "33.3", "50.0", "25.0"),
        ("campaigns", "y isbuy", "3", "2", "66.7", "50.0", "50.0"),
        ("mix_matrix", "y isbuy", "25.0", "100.0", "62.5"),
        ("mix_matrix", "x NoBuy", "75.0", "-", "37.5"),
        ("rate_matrix", "y isbuy", "-", "50.0"),
        ("rate_matrix", "x NoBuy", "33.3", "-"),
        ("order_matrix", "x NoBuy", "1", "-", "1"),
        ("order_matrix", "y isbuy", "-", "1", "1"),
        ("segments", "nobuy", "3", "1", "33.3", "50.0", "25.0"),
        ("segments", "isbuy", "3", "2", "66.7", "50.0", "50.0"),
        ("findings", "negative", "2", "-1.000", "2.0"),
    ]
    assert worked.of_pair("unlucky.xlsx").isEmpty()


def test_pairs_nearest_conversions_upload_across_partitions(spark, tiny_tasks):
    kinds = "conversions", "assignments", "assignments", "audience", "assignments"
    rows = [
        (f"{i * 7 % 60}", kinds[i % 5], f"2024-03-10 {i * i % 23:02}:00")
        for i in range(60)
    ]
    uploads_df = table(spark, "workbooks", "file_path kind uploaded_at", *rows)
    undated = SimpleNamespace(
        file_path="undated", kind="assignments", uploaded_at=at("1970-01-01")
    )
    uploads = [*records(uploads_df), undated]
    assignment_uploads = [file for file in uploads if file.kind == "assignments"]
    uploads_df = uploads_df.union(
        table(spark, "workbooks", "file_path kind", ("undated", "assignments"))
    )
    uploads_df = uploads_df.selectExpr("*", "'ok' AS status")
    expected = [
        (file.file_path, find_nearest_upload(file, uploads).file_path, "ok")
        for file in assignment_uploads
    ]
    assert_rows(pair_uploads(uploads_df), expected)
    unpaired_df = pair_uploads(uploads_df.where("kind <> 'conversions'"))
    assert_rows(
        unpaired_df, [(file.file_path, None, "unpaired") for file in assignment_uploads]
    )


def compute_expected_findings(assignments, conversions) -> tuple:
    def compute_conversion_pct(keyword):
        campaigns = {
            r.campaign_name
            for r in assignments
            if keyword in (r.campaign_name or "").lower()
        }
        assigned, converted = (
            sum(r.campaign_name in campaigns for r in rows)
            for rows in (assignments, conversions)
        )
        return converted / assigned * 100 if assigned else 0.0

    assigned = Counter(row.week for row in assignments)
    converted = Counter(row.week for row in conversions)
    non_buyers = Counter(
        row.week for row in assignments if "nobuy" in (row.campaign_name or "").lower()
    )
    series = [
        [counts[week] / assigned[week] for week in assigned]
        for counts in (non_buyers, converted)
    ]
    has_variance = all(len(set(values)) > 1 for values in series)
    correlation = (
        0.0
        if len(assigned) < 2
        else statistics.correlation(*series) if has_variance else None
    )
    overall_pct = len(conversions) / len(assignments) * 100 if assignments else None
    period = min(assigned, default=None), max(assigned, default=None)
    rates = compute_conversion_pct("nobuy"), compute_conversion_pct("isbuy")
    lift = rates[1] / rates[0] if rates[0] else None
    return (
        len(assignments),
        len(conversions),
        overall_pct,
        *period,
        *rates,
        correlation,
        lift,
    )


def test_cli_reports_on_explicit_file_pair(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        make_assignments_workbook([FIRST, "x"], [FIRST, "x"])
    )
    (tmp_path / "b.xlsx").write_bytes(orders([FIRST, "x"]))
    pair_args = ["--pair", f"{tmp_path}/a.xlsx", f"{tmp_path}/b.xlsx"]
    output_args = ["--output", f"{tmp_path}/out", "--run-time", "2025-01-02"]
    assert cli.main(["report-pairs", *pair_args, *output_args]) == 0
    summary_df = PairReports(
        spark, f"{tmp_path}/out/pair_reports_20250102_000000"
    ).table("summary")
    assert_rows(summary_df.select("status", "conversion_pct"), [("ok", 50.0)])
