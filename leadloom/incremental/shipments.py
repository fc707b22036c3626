"""Incrementally maintained shipment history."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.shipments.versions import current_versions
from leadloom.session import run_concurrently
from leadloom.sinks.stored_table import StoredTable, id_stripe_partition


class ShipmentHistory:
    """Stores the latest version of each shipment, with all its columns.

    New shipments are inserted, newer versions replace older ones, and stale or duplicate records
    are ignored. Rows with a null shipment ID are written to `quarantine`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        partition_expr = id_stripe_partition("shipment_id")
        self.table = StoredTable(
            spark, f"{path}/current", partition_expr, current_versions
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def apply(self, shipments: DataFrame, load_id: str) -> None:
        """Upsert shipment rows into the history."""
        run_concurrently(
            shipments.sparkSession,
            lambda: self.quarantine.append(
                shipments.where("shipment_id IS NULL"), load_id
            ),
            lambda: self.table.append(current_versions(shipments), load_id),
        )

    def read(self) -> DataFrame:
        """Return the latest version of each shipment across all applied loads."""
        return self.table.read()
