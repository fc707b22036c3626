"""Streaming jobs with append-only output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from leadloom.operators.key_filter import KeyFilter
from leadloom.plans.routing.routes import (
    CLASS_COLUMNS,
    phone_standing,
    route_by_standing,
)
from leadloom.plans.shipments.versions import IS_PAID
from leadloom.session import run_concurrently
from leadloom.settings import CAMPAIGN_FAMILY, ROUTING_RULES, RoutingRules
from leadloom.sinks.exports import store
from leadloom.sinks.stored_table import StoredTable, id_stripe_partition
from leadloom.sources.tables import Sources
from leadloom.streaming.base import StreamJob, batch_name
from leadloom.workbooks.uploads import Uploads, report_workbooks
from leadloom.workspace import materialize, new_scratch_path

# Deduplication key: rows that match on these columns are the same shipment version.
VERSION_COLUMNS = (
    "shipment_id",
    "shipment_modified_date",
    "campaign_id",
    "phone",
    "freeze_price",
    "current_order_date",
)


class RoutingStream(StreamJob):
    """Routes each audience row to a campaign and writes it exactly once.

    At startup, the CRM is aggregated into a snapshot with one row per phone, which serves as
    the lookup table for every batch.
    """

    def __init__(self, path: str, crm: Sources, rules: RoutingRules = ROUTING_RULES):
        super().__init__(crm.spark, path)
        self.routed = StoredTable(crm.spark, f"{path}/routed")
        self._crm, self._rules = crm, rules

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        phone_status_df = phone_standing(self._crm, self._rules)
        snapshot_df = store(
            phone_status_df, new_scratch_path(self.spark, "phone-standing")
        )

        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            lookup_df = KeyFilter(batch_df, "phone").filter_input(snapshot_df)
            routed_df = route_by_standing(batch_df, lookup_df, self._rules).drop(
                *CLASS_COLUMNS
            )
            self.routed.append(routed_df, batch_name(batch_id))

        return stream.writeStream.foreachBatch(route_batch)

    def read(self) -> DataFrame:
        return self.routed.read()


class PaidShipmentStream(StreamJob):
    """Writes deduplicated versions of a campaign family's paid shipments.

    The output table serves as the deduplication state. Each batch is deduplicated, starting
    map-side, then anti-joined against the stored versions in its shipment ID ranges.
    """

    def __init__(self, path: str, campaigns: DataFrame, family: str = CAMPAIGN_FAMILY):
        super().__init__(campaigns.sparkSession, path)
        self.versions = StoredTable(
            self.spark, f"{path}/versions", id_stripe_partition("shipment_id")
        )
        self._campaigns = campaigns.where(F.col("level2") == family)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        paid_df = stream.where(f"shipment_id IS NOT NULL AND {IS_PAID}").select(
            *VERSION_COLUMNS
        )
        enriched_df = paid_df.join(self._campaigns, "campaign_id").select(
            *VERSION_COLUMNS, "campaign_name"
        )
        return enriched_df.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self.versions.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.distinct()
        if self.versions.loads():
            deduped_df = materialize(deduped_df)
            existing_df = self.versions.read(
                *self.versions.footprint(deduped_df, "shipment_id")
            )
            version_key = F.struct(*VERSION_COLUMNS)
            existing_keys = existing_df.select(version_key.alias("seen"))
            deduped_df = deduped_df.join(
                existing_keys, version_key == F.col("seen"), "left_anti"
            )
        self.versions.append(deduped_df, batch_name(batch_id))


class UploadStream(StreamJob):
    """Ingests uploaded report workbooks, loading accepted sheets into `rows`.

    Every report file is recorded in `log`. Invalid files are also listed in `rejected` and never
    fail the stream.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.rows = StoredTable(spark, f"{path}/rows")
        self.rejected = StoredTable(spark, f"{path}/rejected")
        self.log = StoredTable(spark, f"{path}/log")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return report_workbooks(stream).writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self.log.read()

    def _apply(self, workbooks: DataFrame, batch_id: int) -> None:
        uploads = Uploads(workbooks)
        load_name = batch_name(batch_id)
        run_concurrently(
            self.spark,
            lambda: self.rows.append(uploads.report_rows(), load_name),
            lambda: self.rejected.append(uploads.rejected(), load_name),
        )
        rows_by_file = self.rows.last_written().groupBy("file_path")
        file_stats = rows_by_file.agg(
            F.expr("count(*) AS loaded_rows"),
            F.expr("min(happened_at) AS first_at"),
            F.expr("max(happened_at) AS last_at"),
        )
        log_df = uploads.statuses.select("file_path", "status").join(
            file_stats, "file_path", "left"
        )
        self.log.append(log_df.fillna({"loaded_rows": 0}), load_name)
