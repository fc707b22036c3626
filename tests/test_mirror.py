"""Tests for mirroring tables from an embedded database. All data is synthetic."""

from dataclasses import replace

import pytest

from leadloom.sources import mirror
from leadloom.sources.config import load_sources
from leadloom.sources.locations import DatabaseTable
from leadloom.sources.mirror import MirroredTable, RefreshStats
from tests.support import assert_rows, failing_commit, collect_sorted_rows


def execute_statements(spark, table: DatabaseTable, *statements: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(table.options["url"])
    for statement in statements:
        connection.createStatement().execute(statement.format(table.table))
    connection.close()


def assert_mirrored(spark, replica: MirroredTable) -> None:
    assert_rows(
        replica.scan(spark),
        collect_sorted_rows(replace(replica.source, slices=1).scan(spark)),
    )


def test_log_refresh_reads_only_new_rows_and_changed_stripes(spark, stored, tmp_path):
    source = stored(
        spark.range(0, 2000, 2).selectExpr("id", "id % 7 AS deal_id"), "ID", slices=2
    )
    replica = MirroredTable(source, str(tmp_path), stripe_ids=100)
    assert replica.refresh(spark) == RefreshStats(1000, 0)
    snapshot_df = replica.scan(spark)
    assert replica.refresh(spark) == RefreshStats(0, 0)
    late_insert_sql = "INSERT INTO {} VALUES (2000, 1), (2001, 1), (555, 1)"
    execute_statements(
        spark,
        source,
        late_insert_sql,
        "DELETE FROM {} WHERE ID = 550 OR ID BETWEEN 900 AND 999",
    )
    assert replica.refresh(spark) == RefreshStats(2, 50)
    assert_mirrored(spark, replica)
    assert snapshot_df.count() == 1000


def test_refresh_handles_null_duplicate_negative_and_extreme_ids(
    spark, stored, tmp_path
):
    # The blocks containing IDs 15, 10255 and -10235 map to the same stripe.
    ids = [None, None, -(2**63), -10235, -15, -5, 5, 5, 15, 25, 10255, 2**63 - 1]
    df = spark.createDataFrame(
        [(id_, n) for n, id_ in enumerate(ids)], "id long, n long"
    )
    replica = MirroredTable(stored(df, "ID", slices=1), str(tmp_path), stripe_ids=10)
    replica.refresh(spark)
    assert replica.refresh(spark) == RefreshStats(0, 0)
    insert_sql = "INSERT INTO {} VALUES (NULL, 20), (16, 21), (-14, 22)"
    execute_statements(
        spark, replica.source, insert_sql, "DELETE FROM {} WHERE N IN (2, 6)"
    )
    assert replica.refresh(spark) == RefreshStats(0, 11)
    assert_mirrored(spark, replica)


def test_refresh_reads_only_changed_rows_for_sparse_updates(spark, stored, tmp_path):
    timestamp_sql = "TIMESTAMP_NTZ '2024-03-09 02:30:00'"
    columns = (
        "id",
        "nullif(id % 3, 1) AS stage",
        f"if(id > 0, {timestamp_sql}, NULL) AS changed",
    )
    df = spark.range(500).selectExpr(*columns)
    replica = MirroredTable(
        stored(df, "ID", slices=1), str(tmp_path), "CHANGED", stripe_ids=50
    )
    replica.refresh(spark)
    update_sql = "UPDATE {} SET STAGE = 1, CHANGED = '2024-03-09 02:30:00.000001' WHERE MOD(ID, 25) = 0"
    execute_statements(
        spark, replica.source, update_sql, "INSERT INTO {} VALUES (500, NULL, NULL)"
    )
    assert replica.refresh(spark) == RefreshStats(21, 0)
    assert_mirrored(spark, replica)
    execute_statements(spark, replica.source, "DELETE FROM {} WHERE ID = 75")
    assert replica.refresh(spark) == RefreshStats(0, 49)
    assert_mirrored(spark, replica)
    execute_statements(spark, replica.source, "UPDATE {} SET STAGE = NULL WHERE ID = 3")
    assert replica.refresh(spark, whole=True) == RefreshStats(500, 0)
    assert_mirrored(spark, replica)


def test_interrupted_refresh_resumes_with_remaining_stripes(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(mirror, "STRIPES_PER_LOAD", 1)
    source = stored(spark.range(0), "ID", slices=1)
    assert MirroredTable(source, str(tmp_path), stripe_ids=10).scan(spark).isEmpty()
    execute_statements(spark, source, "INSERT INTO {} VALUES 1, 11, 21")
    with failing_commit("0000000003.json"), pytest.raises(ConnectionError):
        MirroredTable(source, str(tmp_path), stripe_ids=10).refresh(spark)
    replica = MirroredTable(source, str(tmp_path), stripe_ids=10)
    assert replica.refresh(spark) == RefreshStats(0, 2)
    assert_mirrored(spark, replica)
    execute_statements(spark, source, "ALTER TABLE {} ADD COLUMN EXTRA INT")
    with pytest.raises(FileExistsError, match="columns, stripes"):
        MirroredTable(source, str(tmp_path), stripe_ids=20).refresh(spark)


def test_configured_mirrors_refresh_once_per_run(spark, stored, tmp_path):
    log = stored(spark.range(3).selectExpr("id", "7L AS deal_id"), "ID")
    (tmp_path / "sources.toml").write_text(f"""
        databases.crm.url = "{log.options["url"]}"
        [tables.stage_history]
        database = "crm"
        table = "{log.table}"
        id_column = "ID"
        rename.ID = "history_id"
        mirror.path = "{tmp_path}/mirror"
    """)
    first_run_sources = load_sources(spark, tmp_path / "sources.toml")
    assert first_run_sources.stage_history.count() == 3
    execute_statements(spark, log, "INSERT INTO {} VALUES (3, 7)")
    assert first_run_sources.read_once("stage_history").count() == 3
    second_run_df = load_sources(spark, tmp_path / "sources.toml").stage_history
    assert_rows(
        second_run_df.select("history_id", "deal_id"), [(i, 7) for i in range(4)]
    )
