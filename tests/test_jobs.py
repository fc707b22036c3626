"""Tests for job outputs, reporting and failure handling."""

import csv
import logging

import pytest

from leadloom import cli
from leadloom.jobs import daily, report, shipments
from leadloom.settings import RUN_TIME
from leadloom.sources.schemas import SCHEMAS
from leadloom.sources.tables import MissingColumnsError
from leadloom.sql_text import render_sql
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    collect_sorted_rows,
    run_sql,
    table,
)

RUN_TIMESTAMP = "20250701_060000"
REPORT_TABLES = (
    "campaigns cells findings mix_matrix order_matrix overview printed rate_matrix segments weekly"
).split()


def list_visible_names(folder):
    return sorted(path.name for path in folder.iterdir() if path.name[0] not in "._")


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_campaign_without_shipments_is_skipped_and_logged(odd, tmp_path, caplog):
    export = shipments.export_campaign(
        odd, "Partner Demo", "none", str(tmp_path), RUN_TIME
    )
    assert (export.path, export.row_count, get_file_mtimes(tmp_path)) == (None, 0, {})
    assert "nothing was written" in caplog.text


def test_creates_folders_only_for_non_empty_campaigns(spark, odd, tmp_path):
    sources = odd.replace(shipments=odd.shipments.where("campaign_id < 9"))
    summary_df = shipments.export_all_campaigns(sources, str(tmp_path), RUN_TIME)
    run_dir = tmp_path / f"campaign_extracts_{RUN_TIMESTAMP}"
    index_df = spark.read.parquet(str(run_dir / "index")).join(
        summary_df, ["level2", "campaign_name"]
    )
    written_df = index_df.where("written").selectExpr("'folder=' || folder")
    assert [
        (name,) for name in list_visible_names(run_dir / "extracts")
    ] == collect_sorted_rows(written_df)
    assert 0 < written_df.count() < summary_df.count()


def test_attribution_preserves_all_shipment_columns(spark, odd, tmp_path):
    attribution_df = shipments.export_attribution(odd, str(tmp_path), RUN_TIME).read(
        spark
    )
    shipments_df = attribution_df.select(*SCHEMAS["shipments"].names).distinct()
    assert_rows(
        shipments_df,
        collect_sorted_rows(odd.shipments.where("freeze_price > 0").distinct()),
    )


def test_daily_run_validates_all_inputs_before_writing(odd, tmp_path):
    invalid_sources = odd.replace(report_rows=odd.report_rows.drop("sheet"))
    with pytest.raises(MissingColumnsError, match="report_rows lacks sheet"):
        daily.DailyRun(invalid_sources, str(tmp_path), RUN_TIME).run()
    assert not get_file_mtimes(tmp_path)


@pytest.mark.parametrize(
    "command, made",
    [
        (
            "route --list {data}/audience.parquet --format csv {time}",
            f"audience_result_{RUN_TIMESTAMP}",
        ),
        ("shipments {time}", f"Data_Campaign_{RUN_TIMESTAMP}"),
        ("roster {time}", f"lead_roster_{RUN_TIMESTAMP}"),
        ("call-outcomes {time}", f"call_outcomes_{RUN_TIMESTAMP}"),
        ("load-workbooks", "rows"),
        ("suggest-products --cutoff 2025-03-01", "hit_rates.json"),
        ("cluster-buyers", "centres"),
        ("stream conversion --inbox {data}/report_rows*", "current"),
        ("query weekly_conversion", "_SUCCESS"),
    ],
)
def test_cli_command_writes_expected_output(spark, odd_folder, tmp_path, command, made):
    args = command.format(data=odd_folder, time="--run-time 2025-07-01T06:00").split()
    assert (
        cli.main([*args, "--data", str(odd_folder), "--output", f"{tmp_path}/out"]) == 0
    )
    assert (tmp_path / "out" / made).exists()


def test_cli_loads_and_exports_table(spark, odd_folder, tmp_path):
    for command in (
        f"load milestones --rows {odd_folder}/stage_history.parquet --output {tmp_path}/table",
        f"read milestones --path {tmp_path}/table --output {tmp_path} --run-time 2025-07-01T06:00",
    ):
        assert cli.main([*command.split(), "--data", str(odd_folder)]) == 0
    expected = run_sql(render_sql("incremental_deal_milestones"), odd_folder)
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/milestones_{RUN_TIMESTAMP}"), expected
    )
