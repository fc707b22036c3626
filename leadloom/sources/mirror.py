"""Incrementally replicate a database table to a Parquet mirror.

A refresh first fetches rows above the mirror's high-water marks for id and modification time.
This misses deletes and late commits, so the database and Spark then compute the same aggregates
for each id stripe, and mismatched stripes are reloaded. Reconciliation always uses the mirror's
actual contents, so a refresh that was interrupted or raced with a write is repaired by the next
one.
"""

import logging
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.sinks.publishing import require_same_run
from leadloom.sinks.stored_table import (
    StoredTable,
    id_stripe_partition,
    latest_versions,
)
from leadloom.sources.key_requests import parts_of
from leadloom.sources.locations import DatabaseTable, Location
from leadloom.workspace import materialize

log = logging.getLogger(__name__)

# Maximum stripes reloaded per load, which bounds the work lost to an interruption.
STRIPES_PER_LOAD = 64
_NUM_BUCKETS = 1024
_LOAD_NUMBER_COLUMN = "_load_no"
_NULL_ID_SENTINEL = -1


@dataclass(frozen=True)
class RefreshStats:
    """Row counts for a refresh: new or modified rows, and rows reloaded during reconciliation."""

    newer_rows: int
    repaired_rows: int


class MirroredTable(Location):
    """A database table that jobs read from its mirror at `path`, which is refreshed on first use.

    Without `modified_column`, rows may be inserted and deleted but never updated, as in the stage
    log, and ids may be duplicated or null. With it, the first id column must be the primary key,
    and every change must set `modified_column` to the current time or an increasing number.

    Stripes are reconciled by row count, id sum and latest modification. Changes that affect none of
    these go undetected, such as an update committed after a later one in its stripe was copied;
    `refresh(whole=True)` picks those up. A mirror supports only one writer at a time.
    """

    def __init__(
        self,
        source: DatabaseTable,
        path: str,
        modified_column: str | None = None,
        stripe_ids: int = 1 << 20,
    ):
        self.source = source
        self.path = path
        self._width = stripe_ids
        self._id = source.id_columns[0]
        self._modified = modified_column
        self._current: DataFrame | None = None
        self._opening = Lock()

    @property
    def is_files(self) -> bool:
        return self._modified is None

    def columns(self, spark: SparkSession) -> list[str]:
        return self.source.columns(spark)

    def scan(self, spark: SparkSession) -> DataFrame:
        with self._opening:
            if self._current is None:
                self.refresh(spark)
            return self._current

    def refresh(self, spark: SparkSession, whole: bool = False) -> RefreshStats:
        """Refresh the mirror. Fail if it was built with a different table, schema or striping."""
        require_same_run(spark, self.path, self._description(spark))
        copy = StoredTable(spark, self.path, self._stripe(self._id), self._latest)
        if whole or not copy.loads():
            stats = RefreshStats(
                self._load(copy, self.source.scan(spark), list(copy.folders())), 0
            )
        else:
            stats = RefreshStats(
                self._fetch_newer(spark, copy), self._repair(spark, copy)
            )
        log.info("Refreshed %s: %s", self.path, stats)
        self._current = copy.read().drop(_LOAD_NUMBER_COLUMN)
        return stats

    def _fetch_newer(self, spark: SparkSession, copy: StoredTable) -> int:
        watermark_columns = [self._id, *filter(None, [self._modified])]
        mirror_df = copy.read().select(watermark_columns)
        # Collect timestamps as strings so they return to the JVM without time zone conversion.
        max_id, *max_modified = mirror_df.select(
            [F.max(c).cast("string") for c in watermark_columns]
        ).first()
        if max_id is None:
            return 0
        rows = self._part(f"{self._id} > {max_id}").scan(spark)
        if self._modified:
            watermark = F.lit(max_modified[0]).cast(mirror_df.schema[1].dataType)
            modified = F.col(self._modified)
            is_newer = modified > watermark if max_modified[0] else modified.isNotNull()
            rows = rows.union(
                self._part(f"{self._id} <= {max_id}").scan(spark).where(is_newer)
            )
        rows = materialize(rows)
        return 0 if rows.isEmpty() else self._load(copy, rows, [])

    def _repair(self, spark: SparkSession, copy: StoredTable) -> int:
        row_count = 0
        for stripes in parts_of(self._differing(spark, copy), STRIPES_PER_LOAD):
            rows = self._part(" OR ".join(self._stripe_sql(*s) for s in stripes)).scan(
                spark
            )
            row_count += self._load(
                copy, rows, [str(stripe) for stripe, _, _ in stripes]
            )
        return row_count

    def _differing(self, spark: SparkSession, copy: StoredTable) -> list[tuple]:
        """Return `(stripe, min id, max id)` for each stripe with a mismatched id block."""
        agg_names = "first_id", "last_id", "row_count", "id_sum", "latest"
        agg_exprs = (
            "MIN(id_value)",
            "MAX(id_value)",
            "COUNT(*)",
            "SUM(id_number)",
            "MAX(modified)",
        )
        agg_exprs = [f"{expr} AS {name}" for expr, name in zip(agg_exprs, agg_names)]
        select_exprs = [
            f"{self._id} AS id_value",
            f"CAST({self._id} AS DECIMAL(31, 0)) AS id_number",
            f"{self._modified or 0} AS modified",
        ]
        blocks = (
            copy.read()
            .selectExpr(*select_exprs)
            .groupBy(F.expr(f"id_value div {self._width}"))
        )
        mirror_stats_df = blocks.agg(*map(F.expr, agg_exprs)).select(*agg_names)
        block_sql = _truncated_division_sql(self._id, self._width)
        subquery = f"SELECT {', '.join(select_exprs)}, {block_sql} AS block_no FROM {self.source.table}"
        stats_query = (
            f"SELECT {', '.join(agg_exprs)} FROM ({subquery}) blocks GROUP BY block_no"
        )
        source_stats_df = self.source.answer(spark, stats_query)
        source_stats_df = source_stats_df.select(
            [F.col(c.name).cast(c.dataType) for c in mirror_stats_df.schema]
        )
        return (
            mirror_stats_df.union(source_stats_df)
            .groupBy(*agg_names)
            .count()
            .groupBy(self._stripe("first_id"))
            .agg(
                F.min("first_id").cast("long"),
                F.max("last_id").cast("long"),
                F.min("count").alias("sides"),
            )
            .where("sides = 1")
            .drop("sides")
            .collect()
        )

    def _load(self, copy: StoredTable, rows: DataFrame, replaced: list[str]) -> int:
        load_number = len(copy.loads())
        copy.replace(
            rows.withColumn(_LOAD_NUMBER_COLUMN, F.lit(load_number)),
            f"load {load_number}",
            replaced,
        )
        return copy.last_written().count()

    def _part(self, condition: str) -> DatabaseTable:
        """Return the source filtered by `condition`, partitioned at the subset's own quantiles."""
        subquery = f"(SELECT * FROM {self.source.table} WHERE {condition}) chosen"
        return replace(self.source, table=subquery, bounds=None)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return (
            latest_versions(rows, [self._id.lower()], _LOAD_NUMBER_COLUMN)
            if self._modified
            else rows
        )

    def _stripe(self, id_column: str) -> Column:
        return F.coalesce(
            id_stripe_partition(id_column, self._width, _NUM_BUCKETS),
            F.lit(_NULL_ID_SENTINEL),
        )

    def _stripe_sql(self, stripe: int, first: int, last: int) -> str:
        """Build the SQL predicate for a stripe's ids between `first` and `last`.

        A stripe holds every `_NUM_BUCKETS`-th block. Negative blocks have negative remainders.
        """
        if stripe == _NULL_ID_SENTINEL:
            return f"{self._id} IS NULL"
        block_sql, cycle_sql = (
            _truncated_division_sql(self._id, self._width * num_blocks)
            for num_blocks in (1, _NUM_BUCKETS)
        )
        in_stripe = f"{block_sql} - {cycle_sql} * {_NUM_BUCKETS} IN ({stripe}, {stripe - _NUM_BUCKETS})"
        return f"({self._id} BETWEEN {first} AND {last} AND {in_stripe})"

    def _description(self, spark: SparkSession) -> dict:
        empty_df = self.source.answer(
            spark, f"SELECT * FROM {self.source.table} WHERE 1 = 0"
        )
        return {
            "table": self.source.table,
            "columns": empty_df.schema.simpleString(),
            "stripes": [self._id, self._width],
            "modified_column": self._modified,
        }


def _truncated_division_sql(dividend: str, divisor: int) -> str:
    """Build SQL for division truncated toward zero, regardless of the dialect's integer division."""
    if_negative = f"-FLOOR({dividend} / (-{divisor}))"
    if_nonnegative = f"FLOOR({dividend} / {divisor})"
    return f"(CASE WHEN {dividend} < 0 THEN {if_negative} ELSE {if_nonnegative} END)"
