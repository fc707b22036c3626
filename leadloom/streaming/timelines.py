"""Streaming jobs that depend on the event-time order of each key's rows.

Without a watermark, Spark's session windows and stream-stream joins would keep every row in the
state store, with all rows of a hot key in one task. These jobs keep their state in partitioned
tables instead, and each batch reads only the partitions it can affect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadloom.functions.dates import hours_interval, month_start
from leadloom.operators.joins import lookup_join
from leadloom.plans.attribution.matching import ordered_within_window, with_next_order
from leadloom.plans.conversion.counts import filter_dated_rows
from leadloom.plans.funnel.moves import IS_VALID_ENTRY
from leadloom.session import run_concurrently
from leadloom.settings import ORDER_WINDOW_HOURS
from leadloom.sinks.stored_table import FEW_PARTITIONS, StoredTable, id_stripe_partition
from leadloom.streaming.base import LatestRecordsTable, StreamJob, batch_name
from leadloom.workspace import materialize


class StageBurstStream(StreamJob):
    """Sessionizes stage history by deal to find bursts of at least `min_entries` changes.

    Shorter sessions are stored too, because a late event may extend one or merge two. A deal's
    sessions are more than `gap_minutes` apart, so their number is bounded by elapsed time
    regardless of event count. A session stores only its start, end, count and distinct stages.

    Each batch writes partial sessions, one per deal and time bucket. Reads and compaction must
    merge sessions across batches anyway, so they merge the partial sessions in the same step.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_minutes: int = 30,
        min_entries: int = 3,
    ):
        super().__init__(spark, path)
        self.runs = StoredTable(
            spark, f"{path}/runs", id_stripe_partition("deal_id"), self._join_runs
        )
        # Read through this raw view: with only one batch, `runs` leaves partial sessions unmerged.
        self._pieces = StoredTable(spark, f"{path}/runs")
        self._gap = f"INTERVAL {gap_minutes:d} MINUTES"
        self._min_entries = min_entries

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.where(IS_VALID_ENTRY).writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        bursts = self._join_runs(self._pieces.read()).where(
            F.col("entries") >= self._min_entries
        )
        return bursts.withColumn("stages", F.expr("bigint(size(stages))"))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Buckets are as wide as the session gap, so a deal's events in one bucket share a session.
        time_bucket = F.expr(
            f"(entered_at - TIMESTAMP_NTZ '0001-01-01') div {self._gap} AS slot"
        )
        partial_sessions = batch_df.groupBy("deal_id", time_bucket).agg(
            F.expr("min(entered_at) AS started_at"),
            F.expr("max(entered_at) AS ended_at"),
            F.expr("count(*) AS entries"),
            F.expr("collect_set(stage_id) AS stages"),
        )
        needs_rebalance = len(self.runs.partitions_of(batch_df)) > FEW_PARTITIONS
        commit = self.runs.prepare(
            partial_sessions.drop("slot"),
            batch_name(batch_id),
            rebalance=needs_rebalance,
        )
        commit()

    def _join_runs(self, sessions: DataFrame) -> DataFrame:
        deal_window = Window.partitionBy("deal_id").orderBy("started_at")
        max_prev_end = F.max("ended_at").over(
            deal_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "after_gap", F.col("started_at") > max_prev_end + F.expr(self._gap)
            )
            .withColumn("run_no", F.count_if("after_gap").over(deal_window))
            .groupBy("deal_id", "run_no")
            .agg(
                F.expr("min(started_at) AS started_at"),
                F.expr("max(ended_at) AS ended_at"),
                F.expr("sum(entries) AS entries"),
                F.expr("array_distinct(flatten(collect_set(stages))) AS stages"),
            )
            .drop("run_no")
        )


class OrderMatchStream(StreamJob):
    """Matches each assignment in the report rows to its first order within `window_hours`.

    Union the two sheets' streams with `combine_sheets`. Either side of a match may arrive first.
    Each batch rematches the stored assignments for its phones within the affected time range.
    """

    def __init__(
        self, spark: SparkSession, path: str, window_hours: int = ORDER_WINDOW_HOURS
    ):
        super().__init__(spark, path)
        self.events = StoredTable(spark, f"{path}/events", month_start("happened_at"))
        self.matches = LatestRecordsTable(spark, f"{path}/matches", ["row_id"])
        self._window_hours = window_hours

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            filter_dated_rows(stream)
            .where("phone IS NOT NULL")
            .writeStream.foreachBatch(self._apply)
        )

    def read(self) -> DataFrame:
        return self.matches.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        window = hours_interval(self._window_hours)
        event_time = F.col("happened_at")
        time_ranges = batch_df.groupBy("phone").agg(
            F.min(event_time - window).alias("since"),
            F.max(event_time + window).alias("until"),
        )
        _, time_ranges = run_concurrently(
            self.spark,
            partial(self.events.append, batch_df, batch_name(batch_id)),
            partial(materialize, time_ranges),
        )
        months = F.sequence(
            month_start("since"), month_start("until"), F.expr("INTERVAL 1 MONTH")
        )
        affected_months = time_ranges.select(
            "phone", F.explode(months).alias("happened_at")
        )
        partitions, phones = self.events.footprint(affected_months, "phone")
        stored_df = lookup_join(
            self.events.read(partitions, phones), time_ranges, "phone", "inner"
        )
        affected_df = stored_df.where("happened_at BETWEEN since AND until").drop(
            "since", "until"
        )

        matched_df = with_next_order(materialize(affected_df))
        self.matches.update(
            matched_df.where(ordered_within_window(self._window_hours)).selectExpr(
                "row_id",
                "campaign_name",
                "happened_at AS assigned_at",
                "next_order.row_id AS conversion_row_id",
                "next_order.ordered_at",
            ),
            batch_id,
        )
