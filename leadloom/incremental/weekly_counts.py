"""Incrementally maintained weekly counts of report sheet rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.dates import month_start, week_start
from leadloom.plans.conversion.counts import filter_dated_rows
from leadloom.session import run_concurrently
from leadloom.sinks.stored_table import StoredTable
from leadloom.workspace import materialize

_GROUP_KEYS = ("week", "sheet", "campaign_name")


class WeeklyCounts:
    """Row and distinct phone counts per week, sheet and campaign, partitioned by week.

    Distinct counts are not additive across loads, so each load's per-phone row counts are also
    stored. These are used to recompute and overwrite the weeks affected by a load. All other
    partitions are left untouched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.phones = StoredTable(spark, f"{path}/phones", month_start("week"))
        self.counts = StoredTable(spark, f"{path}/counts", F.col("week"))

    def apply(self, report_rows: DataFrame, load_id: str) -> None:
        """Update the counts with sheet rows from any weeks, skipping loads already applied."""
        if load_id in self.counts.loads():
            return
        new_phone_counts = materialize(
            filter_dated_rows(report_rows)
            .withColumn("week", week_start("happened_at"))
            .groupBy(*_GROUP_KEYS, "phone")
            .count()
        )
        _, affected_months, affected_weeks = run_concurrently(
            new_phone_counts.sparkSession,
            lambda: self.phones.append(new_phone_counts, load_id),
            lambda: self.phones.partitions_of(new_phone_counts),
            lambda: self.counts.partitions_of(new_phone_counts),
        )
        counts = (
            self.phones.read(affected_months)
            .where(F.col("week").cast("string").isin(sorted(affected_weeks)))
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.expr("sum(count) AS row_count"),
                F.expr("count(DISTINCT phone) AS phones"),
            )
        )
        self.counts.replace(counts, load_id, affected_weeks)

    def read(self) -> DataFrame:
        """Return the weekly counts across all applied loads."""
        return self.counts.read()
