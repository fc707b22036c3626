"""Tests that only complete exports are readable, with and without atomic directory renames."""

import pytest

from leadloom import cli
from leadloom.jobs import daily
from leadloom.settings import RUN_TIME
from leadloom.sinks.exports import FORMATS, export_table, export_tables, open_export
from leadloom.sinks.files import Folder
from leadloom.sinks.publishing import (
    ATOMIC_RENAME_SETTING,
    MANIFEST,
    IncompleteExportError,
    publish,
)
from leadloom.sources.config import load_sources
from tests.support import assert_rows, failing_commit, session_settings

RUN_TIMESTAMP = "20250701_060000"


@pytest.fixture
def object_store(spark, monkeypatch):
    """Simulate an object store on the local disk by disallowing directory renames."""
    original_rename = Folder.rename

    def rename_file(folder, name, new_name):
        assert Folder(spark, folder / name).is_file()
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_file)
    with session_settings(spark, {ATOMIC_RENAME_SETTING: ""}):
        yield


@pytest.mark.parametrize("storage, attempt", [("spark", ""), ("object_store", ".3")])
def test_interrupted_export_is_rejected_until_retried(
    spark, tmp_path, request, storage, attempt
):
    request.getfixturevalue(storage)
    path = f"{tmp_path}/numbers_{RUN_TIMESTAMP}"

    def run_export(second_df):
        return export_tables(
            {"a": spark.range(3), "b": second_df}, str(tmp_path), "numbers", RUN_TIME
        )

    with pytest.raises(Exception, match="made-up outage"):
        run_export(
            spark.range(8).selectExpr(
                "if(id = 7, raise_error('made-up outage'), id) AS id"
            )
        )
    with failing_commit(MANIFEST), pytest.raises(ConnectionError):
        run_export(spark.range(8))
    with pytest.raises(IncompleteExportError):
        open_export(spark, path, "a")
    assert cli.main(["verify", path]) == 1

    export = run_export(spark.range(2))["b"]
    assert (
        export == open_export(spark, path, "b") and export.path == f"{path}{attempt}/b"
    )
    assert_rows(spark.read.parquet(export.path), [(0,), (1,)])
    assert cli.main(["verify", path]) == 0
    with pytest.raises(FileExistsError):
        run_export(spark.range(2))


@pytest.mark.parametrize("is_cut_short", [False, True])
def test_copy_with_missing_or_truncated_file_is_rejected(spark, tmp_path, is_cut_short):
    export_table(spark.range(100), str(tmp_path), "numbers", RUN_TIME)
    (tmp_path / "copy").mkdir()
    *intact_files, last_file = sorted((tmp_path / f"numbers_{RUN_TIMESTAMP}").iterdir())
    for file in intact_files:
        (tmp_path / "copy" / file.name).write_bytes(file.read_bytes())
    if is_cut_short:
        (tmp_path / "copy" / last_file.name).write_bytes(last_file.read_bytes()[:-1])
    with pytest.raises(IncompleteExportError, match="lacks files"):
        open_export(spark, f"{tmp_path}/copy")


def test_publish_does_not_overwrite_unrelated_directory(spark, tmp_path, object_store):
    (tmp_path / "own").mkdir()
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path), "own", pytest.fail)


def test_concurrent_publish_commits_only_first_to_finish(spark, tmp_path, object_store):
    def publish_competing_run(path):
        publish(spark, str(tmp_path), "result", lambda other_path: "second to start")

    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path), "result", publish_competing_run)
    assert [file.parent.name for file in tmp_path.glob(f"*/{MANIFEST}")] == ["result.2"]


def test_csv_export_preserves_schema_when_loaded_as_source(spark, tmp_path):
    df = spark.sql("SELECT 1L AS row_id, '0900000001' AS phone, '1.0' AS tier")
    export = export_table(df, str(tmp_path), "list", RUN_TIME, "csv")
    (tmp_path / "sources.toml").write_text(f'tables.audience.export = "{export.path}"')
    assert_rows(
        load_sources(spark, tmp_path / "sources.toml").audience,
        [(1, "0900000001", "1.0")],
    )


def test_daily_run_rejects_resume_with_different_settings(odd, tmp_path):
    with failing_commit("_RUN.json", after_commit=True), pytest.raises(ConnectionError):
        daily.DailyRun(odd, str(tmp_path), RUN_TIME).run()
    with pytest.raises(FileExistsError, match="differs in: family"):
        daily.DailyRun(odd, str(tmp_path), RUN_TIME, family="Other").run()


@pytest.mark.parametrize("file_format", FORMATS)
def test_detects_part_file_written_after_commit(spark, tmp_path, file_format):
    export = export_table(
        spark.range(100), str(tmp_path), "numbers", RUN_TIME, file_format
    )
    export_dir = tmp_path / f"numbers_{RUN_TIMESTAMP}"
    (export_dir / "_NOTE.txt").write_text("Readers pass over this file.")
    assert open_export(spark, export.path) == export
    (export_dir / f"part-late.{file_format}").write_bytes(
        max(export_dir.glob("part-*")).read_bytes()
    )
    with pytest.raises(IncompleteExportError, match="rows, not 100"):
        open_export(spark, export.path)


def test_verify_contents_detects_bit_flip(spark, tmp_path):
    df = spark.range(2000, numPartitions=1).selectExpr("xxhash64(id) AS lot")
    export = export_table(df, str(tmp_path), "lots", RUN_TIME)
    assert cli.main(["verify", "--contents", export.path]) == 0
    (tmp_path / "copy").mkdir()
    for file in (tmp_path / f"lots_{RUN_TIMESTAMP}").glob("[!.]*"):
        content = bytearray(file.read_bytes())
        if file.suffix == ".parquet":
            # Deliberately corrupt a byte in the middle of a Parquet data page.
            content[8000] ^= 1
        (tmp_path / "copy" / file.name).write_bytes(content)
    assert cli.main(["verify", f"{tmp_path}/copy"]) == 0
    assert cli.main(["verify", "--contents", f"{tmp_path}/copy"]) == 1
