"""Test that incremental tables match batch results for split, replayed or interrupted loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from leadloom.incremental.backfill import backfill
from leadloom.incremental.deals import MilestoneTable, StayHistory
from leadloom.incremental.shipments import ShipmentHistory
from leadloom.incremental.weekly_counts import WeeklyCounts
from leadloom.operators.key_filter import MAX_BLOOM_SETTING, MAX_BROADCAST_SETTING
from leadloom.operators.skew import ROWS_PER_TASK_SETTING
from leadloom.plans.funnel import moves
from leadloom.plans.funnel.moves import IS_VALID_ENTRY
from leadloom.sinks.stored_table import FEW_PARTITIONS, StoredTable, id_stripe_partition
from leadloom.sql_text import render_sql
from tests.support import (
    assert_rows,
    assert_same_table,
    failing_commit,
    collect_sorted_rows,
    run_sql,
    capture_scanned_rows,
    session_settings,
    capture_shuffled_rows,
    table,
)

# Reference SQL name -> (source table, table factory, path of a load's final commit).
TABLES = {
    "incremental_deal_milestones": (
        "stage_history",
        lambda sources, path: MilestoneTable(path, sources.deals, sources.stages),
        "table/commits",
    ),
    "stage_intervals_upsert": (
        "stage_history",
        lambda sources, path: StayHistory(sources.spark, path),
        "stays/commits",
    ),
    "weekly_counts_backfill": (
        "report_rows",
        lambda sources, path: WeeklyCounts(sources.spark, path),
        "counts/commits",
    ),
    "freeze_shipments_merge": (
        "shipments",
        lambda sources, path: ShipmentHistory(sources.spark, path),
        "current/commits",
    ),
}


@pytest.mark.parametrize("name", TABLES)
def test_loads_are_atomic_and_idempotent(odd, odd_folder, tmp_path, name):
    source, open_table, last_commit = TABLES[name]
    df = getattr(odd, source)
    path = f"{tmp_path}/table"
    first_df, second_df = (
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == n) for n in (0, 1)
    )
    target = open_table(odd, path)
    target.apply(first_df, "first")
    before = collect_sorted_rows(target.read())

    with failing_commit(last_commit), pytest.raises(ConnectionError):
        target.apply(second_df, "second")
    assert_rows(target.read(), before)

    resumed = open_table(odd, path)
    for load_df, load_name in (
        (first_df, "first"),
        (second_df, "second"),
        (second_df, "second"),
    ):
        resumed.apply(load_df, load_name)
    expected = run_sql(render_sql(name), odd_folder)
    assert_same_table(resumed.read().select(*expected.column_names), expected)


def test_invalid_rows_are_quarantined_once(spark, odd, tmp_path):
    stays = StayHistory(spark, f"{tmp_path}/stays")
    for _ in range(2):
        backfill(stays, odd.stage_history, "history_id", loads=2)
    assert stays.stays.loads() == ["history_id 0 to 449", "history_id 450 to 899"]
    assert_rows(
        stays.quarantine.read(),
        collect_sorted_rows(odd.stage_history.where(f"NOT ({IS_VALID_ENTRY})")),
    )

    history = ShipmentHistory(spark, f"{tmp_path}/shipments")
    history.apply(odd.shipments, "all")
    assert_rows(
        history.quarantine.read(),
        collect_sorted_rows(odd.shipments.where("shipment_id IS NULL")),
    )


def test_shipment_history_keeps_rows_intact_and_ignores_replays(spark, odd, tmp_path):
    history = ShipmentHistory(spark, str(tmp_path))
    history.apply(odd.shipments, "monday")
    stored_rows = collect_sorted_rows(history.read())
    assert set(stored_rows) <= set(collect_sorted_rows(odd.shipments))
    history.apply(odd.shipments.where("ship_code = 'x'"), "tuesday")
    assert_rows(history.read(), stored_rows)


def test_load_overwrites_only_affected_week_partitions(spark, tmp_path):
    def make_load(*rows):
        assignments = [("assignments", *row) for row in rows]
        return table(spark, "report_rows", "sheet happened_at phone", *assignments)

    weekly = WeeklyCounts(spark, str(tmp_path))
    weekly.apply(make_load(("2024-01-02", "a"), ("2024-01-09", "a")), "first")
    before = weekly.counts.folders()
    weekly.apply(
        make_load(("2024-01-07", "a"), ("2024-01-07", "b"), (None, "c")), "late"
    )
    after = weekly.counts.folders()
    assert after["2024-01-08"] == before["2024-01-08"]
    assert after["2024-01-01"] != before["2024-01-01"]
    assert_rows(
        weekly.read().select("week", "row_count", "phones"),
        [(date(2024, 1, 1), 3, 2), (date(2024, 1, 8), 1, 1)],
    )


@pytest.mark.parametrize("name", list(TABLES)[:3])
def test_backfill_resumes_after_source_grows(odd, odd_folder, tmp_path, name):
    source, open_table, last_commit = TABLES[name]
    df = getattr(odd, source)
    path = f"{tmp_path}/table"
    key = df.columns[0]
    with failing_commit(f"{last_commit}/0000000002"), pytest.raises(ConnectionError):
        backfill(
            open_table(odd, path), df.where(f"{key} BETWEEN 10 AND 600"), key, loads=2
        )
    result_df = backfill(open_table(odd, path), df, key, loads=1)
    assert_same_table(result_df, run_sql(render_sql(name), odd_folder))


def test_append_writes_only_incoming_keys_and_compacts_loads(
    spark, tmp_path, monkeypatch
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.expr("sum(n) AS n"))

    def open_table():
        return StoredTable(
            spark, str(tmp_path), id_stripe_partition("id", width=500), sum_by_id
        )

    monkeypatch.setattr("leadloom.sinks.stored_table.FAN_IN", 2)
    with pytest.raises(FileNotFoundError):
        open_table().read()
    open_table().append(spark.range(1000).selectExpr("id", "1L AS n"), "0")
    folder_counts = []
    for load_name in "12345":
        open_table().append(
            spark.range(0, 1000, 900).selectExpr("id", "1L AS n"), load_name
        )
        assert_rows(open_table().last_written(), [(0, 1), (900, 1)])
        folder_counts.append(len(open_table().folders()["0"]))
    assert folder_counts == [1, 2, 1, 2, 2]
    assert open_table().loads() == list("012345")
    assert_rows(
        open_table().read(), [(key, 1 if key % 900 else 6) for key in range(1000)]
    )


def test_late_entry_recomputes_only_affected_and_subsequent_stays(spark, tmp_path):
    columns = "history_id deal_id stage_id entered_at"
    entries = [(day, 1, "AB"[day % 2], f"2024-01-{day:02}") for day in range(1, 31)]
    history = StayHistory(spark, str(tmp_path))
    history.apply(
        table(spark, "stage_history", columns, *entries, (0, 2, "A", "2024-01-01")), "1"
    )
    history.apply(
        table(spark, "stage_history", columns, (31, 1, "C", "2024-01-29 12:00")), "2"
    )
    written_df = history.stays.last_written().select("stay_no", "stage_id")
    assert_rows(written_df, [(29, "B"), (30, "C"), (31, "A")])
    assert history.read().count() == 32


def test_new_deals_shuffle_entries_once_without_shuffling_stays(spark, tmp_path):
    log_df = spark.range(0, 10_000, numPartitions=2).selectExpr(
        "id AS history_id",
        "(id + 50) div 100 AS deal_id",
        "string(id % 2) AS stage_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS entered_at",
    )
    history = StayHistory(spark, f"{tmp_path}/stays")
    history.apply(log_df.where("history_id < 5000"), "1")
    with capture_shuffled_rows(spark, tmp_path / "load") as load_shuffle_counts:
        history.apply(log_df.where("history_id >= 5000"), "2")
    with capture_shuffled_rows(spark, tmp_path / "read") as read_shuffle_counts:
        assert len(collect_sorted_rows(history.read())) == 10_000
    assert sum(load_shuffle_counts) < 6000
    assert sum(read_shuffle_counts) < 500


def write_stage_log(spark, path, ids, deal_id_expr):
    """Write a Parquet stage log with one entry per ID in alternating stages, and read it back."""
    spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
        "id AS history_id",
        f"bigint({deal_id_expr}) AS deal_id",
        "string(id % 2) AS stage_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS entered_at",
    ).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_stored_tables_are_scanned_once_per_load_and_twice_per_read(spark, tmp_path):
    # The first load has even deal IDs. The second has odd IDs, plus one entry for an existing deal.
    first_df = write_stage_log(
        spark, tmp_path / "first", range(10_000), "id div 100 * 2"
    )
    deal_id_expr = "if(id = 10000, 100, (id - 10000) div 10 * 2 + 1)"
    second_df = write_stage_log(
        spark, tmp_path / "second", range(10_000, 11_000), deal_id_expr
    )
    history = StayHistory(spark, f"{tmp_path}/stays")
    history.apply(first_df, "1")
    with capture_scanned_rows(spark, tmp_path / "load") as load_scan_counts:
        history.apply(second_df, "2")
    with capture_scanned_rows(spark, tmp_path / "read") as read_scan_counts:
        assert len(collect_sorted_rows(history.read())) == 11_000
    # The input is scanned five times: summary, entries, quarantine, new deals and existing deals.
    assert sum(load_scan_counts) <= 2 * 10_000 + 5 * 1000
    assert sum(read_scan_counts) <= 2 * 11_001


def test_skewed_deal_does_not_rescan_log_for_each_step(spark, tmp_path):
    log_df = write_stage_log(
        spark, tmp_path / "log", range(2000), "if(id < 1000, 0, id)"
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "100"}):
        with capture_scanned_rows(spark, tmp_path / "events") as scan_counts:
            stay_numbers = [row[1] for row in collect_sorted_rows(moves.stays(log_df))]
    assert stay_numbers == [*range(1, 1001), *[1] * 1000]
    assert sum(scan_counts) <= 3 * 2000


@pytest.mark.parametrize(
    "limits", [{}, {MAX_BROADCAST_SETTING: "0"}], ids=["broadcast", "bloom"]
)
def test_stays_count_duplicates_and_handle_empty_or_invalid_loads(
    spark, tmp_path, limits
):
    duplicate_rows = [(1, 1, "A", "2024-01-01"), (2, 1, "B", "2024-01-03")] * 2
    invalid_rows = [
        (3, None, "A", "2024-01-01"),
        (4, 1, None, "2024-01-02"),
        (5, 2, "A", None),
    ] * 2
    late_rows = [(6, 1, "", "2024-01-02"), (2, 1, "B", "2024-01-03")]
    history = StayHistory(spark, str(tmp_path))
    with session_settings(spark, limits):
        for name, rows in zip("1234", [[], duplicate_rows, invalid_rows, late_rows]):
            columns = "history_id deal_id stage_id entered_at"
            history.apply(table(spark, "stage_history", columns, *rows), name)
        result_df = history.read().selectExpr(
            "stay_no", "stage_id", "day(valid_to)", "entries"
        )
        assert_rows(result_df, [(1, "A", 2, 2), (2, "", 3, 1), (3, "B", None, 3)])
    assert history.quarantine.read().count() == len(invalid_rows)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {MAX_BROADCAST_SETTING: "0"},
        {MAX_BROADCAST_SETTING: "0", MAX_BLOOM_SETTING: "0"},
    ],
    ids=["broadcast", "bloom", "join"],
)
def test_stays_match_sql_for_each_key_filter_strategy(
    spark, odd, odd_folder, tmp_path, tiny_tasks, limits
):
    with session_settings(spark, limits):
        result_df = backfill(
            StayHistory(spark, str(tmp_path)), odd.stage_history, "history_id"
        )
        assert_same_table(
            result_df, run_sql(render_sql("stage_intervals_upsert"), odd_folder)
        )


def test_superseded_and_compacted_stays_do_not_corrupt_later_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("leadloom.sinks.stored_table.FAN_IN", 3)
    loads = [[("A", 2), ("B", 6)], [("B", 4)], [("B", 8)], [("C", 1), ("C", 9)]]
    history = StayHistory(spark, str(tmp_path))
    for name, load in zip("1234", loads):
        rows = [(day, 1, stage, f"2024-01-0{day}") for stage, day in load]
        columns = "history_id deal_id stage_id entered_at"
        history.apply(table(spark, "stage_history", columns, *rows), name)
    result_df = history.read().selectExpr(
        "stay_no", "stage_id", "day(valid_to)", "entries"
    )
    assert_rows(
        result_df, [(1, "C", 2, 1), (2, "A", 4, 1), (3, "B", 9, 3), (4, "C", None, 1)]
    )


def test_load_spanning_many_partitions_writes_one_file_per_partition(spark, tmp_path):
    num_partitions = FEW_PARTITIONS + 1
    log_df = spark.range(0, 4 * num_partitions, numPartitions=4).selectExpr(
        "id AS history_id",
        f"shiftleft(id % {num_partitions}, 22) AS deal_id",
        "'A' AS stage_id",
        "TIMESTAMP_NTZ '2024-01-01' AS entered_at",
    )
    StayHistory(spark, str(tmp_path)).apply(log_df, "1")
    assert len(list((tmp_path / "entries").rglob("*.parquet"))) == num_partitions
