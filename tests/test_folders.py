"""Tests for listing and reading files, in executor tasks and with Spark's built-in reader."""

import pytest

from leadloom.sinks.files import Folder
from leadloom.sources import folders
from leadloom.sources.folders import TASK_LISTING_SETTING, list_files, read_files
from tests.support import (
    assert_rows,
    get_physical_plan,
    records,
    collect_sorted_rows,
    session_settings,
)

FILES = {
    "a 50%+b/c/d/deep.gz": b"1",
    "a 50%+b/empty": b"",
    "é #?.ods": b"2",
    "x_.y": b"3",
}
HIDDEN_PATHS = [
    "_top",
    "a 50%+b/c/.lock",
    "half.xlsx._COPYING_",
    "_old/inner/file",
    "_old/other",
]
EXPECTED_LISTING = [
    *FILES.items(),
    *[(path, None) for path in [*HIDDEN_PATHS[:3], "_old"]],
]


def write_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return folder


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "up loads", FILES | dict.fromkeys(HIDDEN_PATHS, b"unread")
    )


def test_task_listing_matches_spark_reader(spark, folder):
    task_listed_df = read_files(spark, str(folder))
    assert_rows(task_listed_df.drop("modified_at"), EXPECTED_LISTING)
    assert all(
        bool(file.modified_at) == bool(file.file_bytes)
        for file in records(task_listed_df)
    )
    with session_settings(spark, {TASK_LISTING_SETTING: ""}):
        assert_rows(read_files(spark, str(folder)), collect_sorted_rows(task_listed_df))
        assert_rows(
            read_files(spark, f"{folder}/x_.y").drop("modified_at"), [("x_.y", b"3")]
        )


def test_unsupported_filesystem_falls_back_to_spark_reader(spark, folder, monkeypatch):
    monkeypatch.setattr(
        folders, "_uri_for_tasks", lambda spark, folder: "unknown://store/uploads"
    )
    assert_rows(read_files(spark, str(folder)).drop("modified_at"), EXPECTED_LISTING)


def test_listing_and_reading_run_in_parallel_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "file_uris", pytest.fail)
    monkeypatch.setattr(folders, "BYTES_PER_TASK", 1 << 20)
    files = {f"{day}/{desk}/list.ods": b"x" for day in range(20) for desk in "abcde"}
    write_files(tmp_path, files)
    files_df = read_files(spark, str(tmp_path))
    assert not files_df.inputFiles()
    assert_rows(files_df.drop("modified_at"), files.items())
    for df in (list_files(spark, tmp_path.as_uri()), files_df):
        assert len(set(collect_sorted_rows(df.selectExpr("spark_partition_id()")))) > 4
    assert "Python" not in get_physical_plan(
        files_df.select("file_path", "modified_at")
    )


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_files(spark, f"{tmp_path}/nowhere")
