"""Test helpers for building small inputs and comparing results."""

import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leadloom.sinks.files import Folder
from leadloom.sources.schemas import SCHEMAS


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Override Spark session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_commit(path_part: str, after_commit: bool = False):
    """Fail a job just before or after it writes a commit file whose path contains `path_part`."""
    write_json = Folder.write_json

    def write_with_failure(folder, name, value):
        if after_commit or path_part not in folder / name:
            write_json(folder, name, value)
        if path_part in folder / name:
            raise ConnectionError("made-up outage")

    with patch.object(Folder, "write_json", write_with_failure):
        yield


def capture_shuffled_rows(spark: SparkSession, folder: Path):
    """Capture shuffle write row counts per stage in a list populated when the `with` block exits."""
    return _capture_stage_metric(
        spark, folder, "internal.metrics.shuffle.write.recordsWritten"
    )


def capture_scanned_rows(spark: SparkSession, folder: Path):
    """Capture input row counts per stage in a list populated when the `with` block exits."""
    return _capture_stage_metric(spark, folder, "internal.metrics.input.recordsRead")


@contextmanager
def _capture_stage_metric(spark: SparkSession, folder: Path, metric: str):
    """Capture `metric` per stage from an event log written to `folder`, which must not exist yet."""
    folder.mkdir()
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    counts = []
    settings = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        settings.set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield counts
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if event["Event"] == "SparkListenerStageCompleted":
            metrics = {
                m["Name"]: m["Value"] for m in event["Stage Info"]["Accumulables"]
            }
            counts.append(metrics.get(metric, 0))


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow input table, coercing timestamps and decimals. Omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[name])

    def coerce_value(column, value):
        if isinstance(value, str) and pa.types.is_timestamp(schema.field(column).type):
            return at(value)
        if value is not None and pa.types.is_decimal(schema.field(column).type):
            return Decimal(str(value))
        return value

    return pa.Table.from_pylist(
        [{c: coerce_value(c, v) for c, v in row.items()} for row in rows], schema
    )


def table(spark: SparkSession, name: str, columns: str = "", *rows: tuple) -> DataFrame:
    """Build an input DataFrame from tuples of values for the space-separated `columns`."""
    row_dicts = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(name, row_dicts), SCHEMAS[name])


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every input table to `folder` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def run_sql(sql: str, folder: Path) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(zip(*[column.to_pylist() for column in _to_arrow(result).columns]))


def records(result: DataFrame | pa.Table) -> list[SimpleNamespace]:
    """Collect rows as objects with one attribute per column."""
    return [SimpleNamespace(**row) for row in _to_arrow(result).to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as `explain` prints it."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values (nulls first), then by their float values."""

    def sort_key(row):
        non_float_key = [
            (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
        ]
        return non_float_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, comparing floats with a small tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} instead of {other}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, then compare the rows."""
    actual_table = _to_arrow(actual)
    assert _columns(actual_table) == _columns(expected)
    assert_rows(actual_table, collect_sorted_rows(expected))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _columns(arrow_table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in arrow_table.schema
    ]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
