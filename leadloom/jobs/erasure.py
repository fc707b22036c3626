"""Write copies of the CRM tables with the personal data of opted-out customers erased."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.jobs import inputs
from leadloom.plans.customers.erasure import PERSONAL_COLUMNS, Erasure
from leadloom.session import run_concurrently
from leadloom.sinks.exports import (
    Export,
    publish_tables,
    run_stamp,
    store,
    write_tables,
)
from leadloom.sinks.publishing import PublishedResult, publish_once, require_same_run
from leadloom.sources.locations import ParquetTable
from leadloom.sources.tables import Sources, require_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasedTables:
    """Sources pointing to the redacted tables instead of the originals, plus audit counts."""

    sources: Sources
    record: Export


def erase_customers(
    crm: Sources, output_dir: str, run_time: datetime, phones: DataFrame | None = None
) -> ErasedTables:
    """Write a redacted copy of each PII table to `<output_dir>/erased_<stamp>/<table>.parquet`.

    `phones` lists numbers to erase in addition to those of opted-out leads. All rows and columns
    are preserved. The outputs are new files with no version history, so erased values cannot be
    recovered from them. The source tables are not modified. Their owner is responsible for retiring
    them and for clearing the shared directory, which holds the requested phones during the run.

    `record` holds the row, erased value and remaining value counts for each column, measured on
    the written data. Rerunning with the same run time keeps completed tables and writes the rest,
    provided the erasure request has not changed.
    """
    crm.check(inputs.ERASURE, PERSONAL_COLUMNS)
    if phones is not None:
        require_columns(phones, "the list", ["phone"])
    spark = crm.spark
    run_dir = f"{output_dir}/erased_{run_stamp(run_time)}"
    erasure = Erasure.requested(crm.leads, crm.contact_points, phones)
    require_same_run(spark, run_dir, {"request": erasure.signature})

    def write_redacted(table: str, path: str) -> list[dict]:
        source_df = crm.as_stored(table)
        columns = PERSONAL_COLUMNS[table]
        redacted_df = store(erasure.applied_to(source_df, table), path)
        count_exprs = [F.count(name) for name in ("*", *columns)]
        before = source_df.select(count_exprs).first()
        after = redacted_df.select(count_exprs).first()
        return [
            {
                "table_name": table,
                "column_name": column,
                "row_count": after[0],
                "erased_values": count_before - count_after,
                "remaining_values": count_after,
            }
            for column, count_before, count_after in zip(columns, before[1:], after[1:])
        ]

    def publish(table: str) -> PublishedResult:
        return publish_once(
            spark, run_dir, f"{table}.parquet", partial(write_redacted, table)
        )

    tables = run_concurrently(
        spark, *[partial(publish, table) for table in PERSONAL_COLUMNS]
    )
    counts = pa.Table.from_pylist([row for table in tables for row in table.contents])
    write_audit = partial(write_tables, {"": spark.createDataFrame(counts).coalesce(1)})
    audit = publish_tables(spark, run_dir, "record", write_audit, resume=True)[""]
    log.info(
        "Erased %d values; see %s", sum(counts["erased_values"].to_pylist()), audit.path
    )
    locations = {
        name: ParquetTable(table.path) for name, table in zip(PERSONAL_COLUMNS, tables)
    }
    return ErasedTables(crm.replace(**locations), audit)
