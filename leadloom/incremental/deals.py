"""Deal tables maintained incrementally from the stage history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.operators.key_filter import KeyFilter
from leadloom.operators.skew import rows_per_task
from leadloom.plans.funnel.milestones import deal_milestones
from leadloom.plans.funnel.moves import ENTRY_ORDER, IS_VALID_ENTRY, stays
from leadloom.session import run_concurrently
from leadloom.settings import SALES_FUNNEL, Funnel
from leadloom.sinks.stored_table import FEW_PARTITIONS, StoredTable, id_stripe_partition
from leadloom.workspace import materialize


class MilestoneTable:
    """Per-deal milestones, furthest stage sort order and funnel entry count.

    Minima, maxima and counts merge exactly across loads, so earlier stage history is never
    reread, even when a load contains late-arriving data.
    """

    def __init__(
        self,
        path: str,
        deals: DataFrame,
        stages: DataFrame,
        funnel: Funnel = SALES_FUNNEL,
    ):
        self.path = path
        self.table = StoredTable(
            deals.sparkSession, path, id_stripe_partition("deal_id"), self._combine
        )
        self._deals = deals
        self._stages = stages
        self._funnel = funnel

    def apply(self, stage_history: DataFrame, load_id: str) -> None:
        """Upsert milestones from new stage history rows."""
        milestones_df = deal_milestones(
            self._deals, stage_history, self._stages, self._funnel
        )
        changes_df = milestones_df.select(
            "deal_id", *self._funnel.milestones, "furthest_sort", "entries"
        )
        self.table.append(changes_df, load_id)

    def read(self) -> DataFrame:
        """Return the milestones aggregated over all applied loads."""
        return self.table.read()

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("deal_id").agg(
            *[F.expr(f"min({name}) AS {name}") for name in self._funnel.milestones],
            F.expr("max(furthest_sort) AS furthest_sort"),
            F.expr("sum(entries) AS entries"),
        )


class StayHistory:
    """The intervals that deals spent in each stage (stays), corrected for late-arriving entries.

    A late entry can split a stay, and counting the entries on each side requires the raw entries.
    These are therefore stored alongside the stays, and each load recomputes a deal's stays from the
    last one that began before its earliest new entry. Adding entries never reduces the stay count,
    so recomputed stays supersede those with the same `stay_no`. Deals with no stored stays are
    computed directly from the load. Rows missing a deal, stage or timestamp go to `quarantine`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.entries = StoredTable(
            spark, f"{path}/entries", id_stripe_partition("deal_id")
        )
        self.stays = StoredTable(
            spark, f"{path}/stays", id_stripe_partition("deal_id"), _get_latest_stays
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine")
        # Used only to read all versions of the stays, including superseded ones.
        self._versions = StoredTable(spark, f"{path}/stays")

    def apply(self, stage_history: DataFrame, load_id: str) -> None:
        """Upsert stays from new stage history rows."""
        applied_loads = self.stays.loads()
        if load_id in applied_loads:
            return
        valid_df = stage_history.where(IS_VALID_ENTRY)
        # A single pass finds the affected partitions, earliest timestamps and potential hot keys.
        deals = materialize(
            valid_df.groupBy("deal_id").agg(
                F.expr("min(entered_at) AS earliest"), F.expr("count(*) AS entries")
            )
        )
        affected_partitions = self.entries.partitions_of(deals)
        needs_rebalance = len(affected_partitions) > FEW_PARTITIONS

        def compute_changes() -> DataFrame:
            if applied_loads:
                changes_df = self._changed(
                    valid_df, deals, affected_partitions, load_id
                )
            else:
                changes_df = stays(
                    valid_df, may_be_hot=not _find_large_deals(deals).isEmpty()
                )
            return changes_df.withColumn("load_no", F.lit(len(applied_loads)))

        commits = run_concurrently(
            valid_df.sparkSession,
            lambda: self.entries.prepare(valid_df, load_id, rebalance=needs_rebalance),
            lambda: self.quarantine.prepare(
                stage_history.where(f"NOT ({IS_VALID_ENTRY})"), load_id
            ),
            lambda: self.stays.prepare(
                compute_changes(), load_id, rebalance=needs_rebalance
            ),
        )
        # Commit the stays last, because that commit marks the whole load as applied.
        for commit in commits:
            commit()

    def read(self) -> DataFrame:
        """Return the current stays across all applied loads."""
        return self.stays.read().drop("first_entry", "load_no")

    def _starts(self, deals: DataFrame, affected_partitions: set[str]) -> DataFrame:
        """Return `deals` with stored stays, each with the last stay begun before its new entries.

        Versions need no deduplication here. A load rewrites a deal's stays through to the end, so
        the latest load that wrote any stay before that time also wrote the last such stay.
        """
        columns = ["load_no", "stay_no", "valid_from", "first_entry"]
        stored_df = self._versions.read(
            affected_partitions, KeyFilter(deals, "deal_id")
        )
        # The lookup join reads its input twice; materialize to avoid rescanning whole partitions.
        versions = materialize(stored_df.select("deal_id", *columns))
        stay_struct = f"struct({', '.join(columns)})"
        return materialize(
            lookup_join(
                versions, deals.select("deal_id", "earliest"), "deal_id", "inner"
            )
            .groupBy("deal_id")
            .agg(
                F.expr(f"max(if(valid_from < earliest, {stay_struct}, NULL)) AS start")
            )
            .selectExpr(
                "deal_id",
                "coalesce(start.stay_no - 1, 0) AS kept",
                "start.valid_from AS since",
                "start.first_entry AS since_id",
            )
        )

    def _changed(
        self,
        batch_df: DataFrame,
        deals: DataFrame,
        affected_partitions: set[str],
        load_id: str,
    ) -> DataFrame:
        """Return the stays that the new entries in `batch_df` add or may have changed."""
        starts_df = self._starts(deals, affected_partitions)
        partitions, existing_keys = self.entries.footprint(starts_df, "deal_id")
        entries_df = self.entries.read(partitions, existing_keys).select(
            "deal_id", "stage_id", *ENTRY_ORDER
        )
        if load_id not in self.entries.loads():
            entries_df = entries_df.union(
                existing_keys.filter_input(batch_df).select(*entries_df.columns)
            )
        needs_recompute = "if(entered_at = since, history_id < since_id, entered_at < since) IS NOT TRUE"

        def compute_initial_stays() -> DataFrame:
            may_be_skewed = not existing_keys.exclude(
                _find_large_deals(deals)
            ).isEmpty()
            return stays(existing_keys.exclude(batch_df), may_be_hot=may_be_skewed)

        def recompute_stays() -> DataFrame:
            if existing_keys.is_small:
                joined_df = entries_df.join(F.broadcast(starts_df), "deal_id")
            else:
                joined_df = lookup_join(entries_df, starts_df, "deal_id", "inner")
            return stays(
                materialize(joined_df.where(needs_recompute).drop("since", "since_id")),
                earlier="kept",
            )

        initial_df, recomputed_df = run_concurrently(
            batch_df.sparkSession, compute_initial_stays, recompute_stays
        )
        return initial_df.unionByName(recomputed_df)


def _find_large_deals(deals: DataFrame) -> DataFrame:
    """Return the deals with enough entries to be split across two or more tasks."""
    return deals.where(F.col("entries") >= 2 * rows_per_task(deals.sparkSession))


def _get_latest_stays(versions: DataFrame) -> DataFrame:
    """Return the latest version of each stay, without shuffling deals written by only one load.

    Each load writes a deal's stays from some `stay_no` onward. Its rows are therefore superseded
    starting at the lowest `stay_no` written by any later load.
    """
    deal_window = Window.partitionBy("deal_id").orderBy(F.desc("load_no"))
    later_loads = deal_window.rowsBetween(Window.unboundedPreceding, -1)
    cutoffs_df = materialize(
        versions.groupBy("deal_id", "load_no")
        .agg(F.expr("min(stay_no) AS first_stay"))
        .select(
            "deal_id", "load_no", F.min("first_stay").over(later_loads).alias("cut")
        )
        .where("cut IS NOT NULL")
    )
    rewritten_keys = KeyFilter(cutoffs_df, "deal_id")
    if rewritten_keys.is_small:
        joined_df = versions.join(
            F.broadcast(cutoffs_df), ["deal_id", "load_no"], "left"
        )
        return joined_df.where("cut IS NULL OR stay_no < cut").select(*versions.columns)
    # Partition by stay instead of joining by load, so a skewed deal is spread across all tasks.
    multi_load_df, single_load_df = rewritten_keys.split(versions)
    last_load = F.max("load_no").over(Window.partitionBy("deal_id", "stay_no"))
    latest_df = multi_load_df.withColumn("last_load", last_load).where(
        "load_no = last_load"
    )
    return single_load_df.unionByName(latest_df.drop("last_load"))
