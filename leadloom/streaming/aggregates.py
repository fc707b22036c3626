"""Streaming jobs that consist of a single stateful aggregation.

Each micro-batch is partially aggregated before the shuffle to the state store, so a hot key
sends one row per task to its state partition rather than all of its rows.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadloom.functions.rules import buyer_type
from leadloom.operators.key_filter import KeyFilter
from leadloom.plans.conversion.counts import campaign_week_counts, conversion_rate
from leadloom.plans.funnel.milestones import filter_funnel_deals, stage_sort_orders
from leadloom.plans.orders.status import summarize_buyers, qualifying_orders
from leadloom.session import default_settings
from leadloom.settings import EXCLUDED_PACKAGE_TEXT, SALES_FUNNEL, Funnel
from leadloom.streaming.base import LatestRecordsTable, StreamJob
from leadloom.workspace import materialize

# For state that grows with the number of phones or deals: RocksDB keeps it off-heap, and
# changelog checkpointing writes only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Reporting total state rows in query progress costs an extra RocksDB lookup per key written.
COUNT_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


class AggregateStream(StreamJob):
    """Base job that upserts a streaming aggregation into the `current` table by `keys`."""

    state_settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        super().__init__(spark, path)
        self.current = LatestRecordsTable(spark, f"{path}/current", keys)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        with default_settings(self.spark, self.state_settings):
            return super().start(stream, trigger_interval)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        update_writer = self.aggregate(stream).writeStream.outputMode("update")
        return update_writer.foreachBatch(self.record)

    def record(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows updated by a micro-batch."""
        self.current.update(updates_df, batch_id)

    def read(self) -> DataFrame:
        return self.current.read()


class WeeklyConversionStream(AggregateStream):
    """Aggregates report rows into assignments, orders and conversion rate per week and campaign."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["week", "campaign_name"])

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return campaign_week_counts(stream).select("*", conversion_rate())


class PurchaseStatusStream(AggregateStream):
    """Aggregates purchases into each phone's latest order, product rank and buyer type."""

    state_settings = ROCKSDB_STATE_STORE_CONF

    def __init__(
        self, path: str, packages: DataFrame, excluded_text: str = EXCLUDED_PACKAGE_TEXT
    ):
        super().__init__(packages.sparkSession, path, ["phone"])
        self._packages = packages
        self._excluded_text = excluded_text

    def aggregate(self, stream: DataFrame) -> DataFrame:
        buyers = summarize_buyers(
            qualifying_orders(stream, self._packages, self._excluded_text)
        )
        type_col = buyer_type().alias("buyer_type")
        return buyers.select(
            "phone", "order_id", "product_group", "product_rank", type_col, "orders"
        )


class DealStageStream(AggregateStream):
    """Aggregates stage history into each deal's latest and furthest stage, flagging regressions."""

    state_settings = ROCKSDB_STATE_STORE_CONF | {COUNT_STATE_ROWS_SETTING: "false"}

    def __init__(
        self,
        path: str,
        deals: DataFrame,
        stages: DataFrame,
        funnel: Funnel = SALES_FUNNEL,
    ):
        super().__init__(deals.sparkSession, path, ["deal_id"])
        self._deals = filter_funnel_deals(deals, funnel).select("deal_id")
        self._sorts = stage_sort_orders(stages, funnel)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where("deal_id IS NOT NULL AND entered_at IS NOT NULL")
            .join(self._sorts, "stage_id")
            .groupBy("deal_id")
            .agg(
                F.expr(
                    "max(struct(entered_at, history_id, stage_id, stage_sort)) AS latest"
                ),
                F.expr("max(stage_sort) AS furthest_sort"),
                F.expr("count(*) AS entries"),
            )
            .selectExpr(
                "deal_id",
                "latest.stage_id",
                "latest.entered_at",
                "furthest_sort",
                "latest.stage_sort < furthest_sort AS fell_back",
                "entries",
            )
        )

    def record(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert only funnel deals. A stream-static join would shuffle all deals in every batch."""
        updates_df = materialize(updates_df)
        deals = KeyFilter(updates_df, "deal_id").filter_input(self._deals)
        super().record(updates_df.join(deals, "deal_id"), batch_id)
