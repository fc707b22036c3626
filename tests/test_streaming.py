"""Tests that streaming results match batch results despite out-of-order input and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadloom.cli import STREAMS
from leadloom.sinks.stored_table import FEW_PARTITIONS
from leadloom.sources.locations import ParquetTable
from leadloom.sql_text import render_sql
from leadloom.streaming.aggregates import COUNT_STATE_ROWS_SETTING, DealStageStream
from leadloom.streaming.base import LatestRecordsTable, TableReplay, read_file_stream
from leadloom.streaming.timelines import OrderMatchStream, StageBurstStream
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    failing_commit,
    run_sql,
    session_settings,
    capture_shuffled_rows,
    table,
)

SQL_NAME_BY_STREAM = {
    "conversion": "stream_weekly_conversion",
    "purchase-status": "stream_purchase_status",
    "deal-stage": "stream_deal_stage",
    "stage-bursts": "stream_stage_bursts",
    "order-matches": "stream_assignment_orders",
    "routing": "stream_route_audience",
    "paid-shipments": "stream_paid_shipments",
}


def run_with_restart(stream_name, sources, base_dir, after_commit):
    """Stream a job's source table in three hash buckets, failing a commit during the second."""
    table_name, job_factory = STREAMS[stream_name]
    source_df = getattr(sources, table_name)
    input_dir = f"{base_dir}/inbox"
    job_dir = f"{base_dir}/job"

    def process_bucket(bucket):
        batch_df = source_df.where(
            F.pmod(F.xxhash64(*source_df.columns), F.lit(3)) == bucket
        )
        batch_df.write.mode("append").parquet(input_dir)
        job = job_factory(job_dir, sources)
        job.catch_up(read_file_stream(sources.spark, table_name, input_dir))
        return job

    process_bucket(0)
    with failing_commit("0002.json", after_commit), pytest.raises(
        StreamingQueryException
    ):
        process_bucket(1)
    return process_bucket(2)


@pytest.mark.parametrize("name", SQL_NAME_BY_STREAM)
def test_batch_committed_but_not_checkpointed_is_not_duplicated(
    odd, odd_folder, tmp_path, name
):
    job = run_with_restart(name, odd, tmp_path, after_commit=True)
    assert_same_table(
        job.read(), run_sql(render_sql(SQL_NAME_BY_STREAM[name]), odd_folder)
    )


@pytest.mark.parametrize("name", ["conversion", "paid-shipments"])
def test_batch_written_but_not_committed_is_not_lost(odd, odd_folder, tmp_path, name):
    job = run_with_restart(name, odd, tmp_path, after_commit=False)
    assert_same_table(
        job.read(), run_sql(render_sql(SQL_NAME_BY_STREAM[name]), odd_folder)
    )


def feed_stream(job, table_name, columns, *rows):
    input_dir = f"{job.path}/inbox"
    table(job.spark, table_name, columns, *rows).write.mode("append").parquet(input_dir)
    return job.catch_up(read_file_stream(job.spark, table_name, input_dir))


def test_deal_state_row_count_is_opt_in_and_state_survives_toggle(spark, tmp_path):
    deals = table(
        spark, "deals", "deal_id category_id", (1, 11), (2, 11), (3, 12), (None, 11)
    )
    stage_rows = [(11, "DEAL_STAGE_11", "a", 20), (11, "DEAL_STAGE_11", "b", 30)]
    stages = table(
        spark, "stages", "category_id entity_id status_id stage_sort", *stage_rows
    )
    job = DealStageStream(f"{tmp_path}/job", deals, stages)
    input_dir = f"{tmp_path}/inbox"
    day1, day2 = at("2024-01-01"), at("2024-01-02")

    def run_and_get_state_metrics(*rows):
        history = table(
            spark, "stage_history", "history_id deal_id stage_id entered_at", *rows
        )
        history.write.mode("append").parquet(input_dir)
        query = job.start(read_file_stream(spark, "stage_history", input_dir))
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    with session_settings(spark, {COUNT_STATE_ROWS_SETTING: "true"}):
        assert (
            run_and_get_state_metrics((1, 1, "b", day1), (2, 3, "a", day1)).numRowsTotal
            == 2
        )
    duplicate_id_rows = [
        (3, 1, "a", day2),
        (3, 1, "a", day2),
        (4, 2, "a", day1),
        (4, 2, "b", day1),
    ]
    invalid_rows = [(5, None, "a", day1), (6, 1, None, day2), (7, 2, "a", None)]
    metrics = run_and_get_state_metrics(*duplicate_id_rows, *invalid_rows)
    assert (metrics.numRowsUpdated, metrics.numRowsTotal) == (2, 0)
    assert_rows(job.read(), [(1, "a", day2, 30, True, 3), (2, "b", day1, 30, False, 2)])


def test_late_event_merges_two_sessions_into_burst(spark, tmp_path):
    job = StageBurstStream(spark, str(tmp_path))
    columns = "deal_id stage_id entered_at"
    start = at("2024-01-01 10:00")
    middle = at("2024-01-01 10:30")
    end = at("2024-01-01 11:00")
    assert_rows(
        feed_stream(job, "stage_history", columns, (1, "a", start), (1, "b", end)), []
    )
    assert_rows(
        feed_stream(job, "stage_history", columns, (1, "a", middle)),
        [(1, start, end, 3, 2)],
    )


def test_batch_is_shuffled_once_with_hot_key_preaggregated(spark, tmp_path):
    job = StageBurstStream(spark, f"{tmp_path}/job")
    columns = "deal_id stage_id entered_at"
    event_time = at("2024-01-01 10:00")
    rows = [(deal_id, "a", event_time) for deal_id in range(1, 1001)] + [
        (0, "a", event_time)
    ] * 5000
    with capture_shuffled_rows(spark, tmp_path / "events") as shuffled_row_counts:
        bursts = feed_stream(job, "stage_history", columns, *rows)
    assert sum(shuffled_row_counts) < 1500
    assert_rows(bursts, [(0, event_time, event_time, 5000, 1)])


def test_bursts_are_complete_after_single_batch_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("leadloom.sinks.stored_table.FAN_IN", 2)
    job = StageBurstStream(spark, str(tmp_path))
    columns = "deal_id stage_id entered_at"
    start = at("2024-01-01 10:20")
    middle = at("2024-01-01 10:40")
    end = at("2024-01-01 11:10")
    invalid_rows = [(None, "a", start), (1, None, middle), (1, "c", None)] * 3
    batches = [
        (
            [(1, "a", start), (1, "", middle), (1, "", middle), *invalid_rows],
            (1, start, middle, 3, 2),
        ),
        ([(1, "b", end), (1, "b", at("2024-01-01 11:40:01"))], (1, start, end, 4, 3)),
        (invalid_rows, (1, start, end, 4, 3)),
    ]
    for rows, expected_burst in batches:
        assert_rows(feed_stream(job, "stage_history", columns, *rows), [expected_burst])


def test_batch_spanning_many_partitions_writes_one_file_per_partition(spark, tmp_path):
    job = StageBurstStream(spark, str(tmp_path))
    columns = "deal_id stage_id entered_at"
    deal_ids = [partition << 22 for partition in range(FEW_PARTITIONS + 1)]
    rows = [
        (deal_id, "a", f"2024-01-0{day}") for day in range(1, 9) for deal_id in deal_ids
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        feed_stream(job, "stage_history", columns, *rows)
    assert len(list((tmp_path / "runs").rglob("*.parquet"))) == len(deal_ids)


def test_matches_earliest_order_regardless_of_arrival_order(spark, tmp_path):
    job = OrderMatchStream(spark, str(tmp_path))
    columns = "row_id sheet happened_at phone"
    arrivals = [
        ((1, "conversions", "2024-02-08", "a"), []),
        ((2, "assignments", "2024-01-25", "a"), [(2, 1)]),
        ((3, "conversions", "2024-02-01", "a"), [(2, 3)]),
    ]
    for row, expected_matches in arrivals:
        result = feed_stream(job, "report_rows", columns, row)
        assert_rows(result.select("row_id", "conversion_row_id"), expected_matches)


def test_compaction_preserves_latest_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("leadloom.sinks.stored_table.FAN_IN", 2)
    latest_records = LatestRecordsTable(spark, str(tmp_path), ["key"])
    for batch_id in range(4):
        updates_df = spark.range(4 - batch_id).selectExpr("nullif(id, 0) AS key")
        latest_records.update(
            updates_df.withColumn("value", F.nullif(F.lit(batch_id), F.lit(2))),
            batch_id,
        )
    assert_rows(latest_records.read(), [(None, 3), (1, None), (2, 1), (3, 0)])


def test_multi_file_table_is_replayed_in_multiple_batches(odd, odd_folder, tmp_path):
    odd.report_rows.repartition(6).write.parquet(f"{tmp_path}/rows")
    replay = TableReplay(
        odd.replace(report_rows=ParquetTable(f"{tmp_path}/rows")), "report_rows"
    )
    job = STREAMS["conversion"][1](f"{tmp_path}/job", odd)
    query = job.start(replay.stream())
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_same_table(
        job.read(), run_sql(render_sql("stream_weekly_conversion"), odd_folder)
    )


def test_per_phone_state_uses_rocksdb_state_store(odd, tmp_path):
    STREAMS["purchase-status"][1](str(tmp_path), odd).catch_up(
        TableReplay(odd, "purchases").stream()
    )
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))
    assert (
        odd.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
