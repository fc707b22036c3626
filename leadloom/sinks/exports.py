"""Timestamped exports for users and downstream systems."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.functions.text import clean_text_columns
from leadloom.session import run_concurrently
from leadloom.sinks.publishing import (
    IncompleteExportError,
    PublishedResult,
    open_published,
    publish,
    publish_once,
)

# Spreadsheet row limit minus the header, so every CSV file opens without truncation.
MAX_SHEET_ROWS = 1_048_575

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_WRITE_OPTIONS = _CSV_DIALECT | {
    "emptyValue": "",
    "maxRecordsPerFile": str(MAX_SHEET_ROWS),
}
_WRITE_OPTIONS = {"parquet": {}, "csv": CSV_WRITE_OPTIONS}
_READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT
    | {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"},
}
_STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": "false",
    "parquet.page.verify-checksum.enabled": "true",
}
FORMATS = tuple(_WRITE_OPTIONS)


def run_stamp(run_time: datetime) -> str:
    """Format the run time for use in export names."""
    return run_time.strftime("%Y%m%d_%H%M%S")


@dataclass(frozen=True)
class Export:
    """Metadata for an exported table. `path` is None if there was nothing to write."""

    path: str | None
    row_count: int
    schema: StructType
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exported files into a DataFrame."""
        if self.path is None:
            return empty_dataframe(spark, self.schema)
        return read_table(spark, self.path, self.schema, self.file_format)

    def verify(self, spark: SparkSession) -> None:
        """Decode every value on the executors; raise on unreadable files or a row count mismatch.

        Parquet page checksums are also verified.
        """
        options = _READ_OPTIONS[self.file_format] | _STRICT_READ_OPTIONS
        df = spark.read.load(self.path, self.file_format, self.schema, **options)
        observation = Observation()
        try:
            df.observe(observation, F.expr("count(*) AS rows")).write.save(
                format="noop", mode="append"
            )
        except (Py4JJavaError, PySparkException) as exc:
            if "FAILED_READ_FILE" not in str(exc):
                raise
            raise IncompleteExportError(
                f"{self.path} has a file that cannot be read."
            ) from exc
        if (actual_count := observation.get["rows"]) != self.row_count:
            raise IncompleteExportError(
                f"{self.path} has {actual_count} rows, not {self.row_count}."
            )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> int:
    """Write `df` to a new folder and return the row count observed during the write.

    CSV output is intended for spreadsheets, so control characters they reject are removed.
    """
    if file_format == "csv":
        df = clean_text_columns(df)
    observation = Observation()
    observed_df = df.observe(observation, F.expr("count(*) AS row_count"))
    observed_df.write.save(path, file_format, **_WRITE_OPTIONS[file_format])
    return observation.get["row_count"]


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, Export]:
    """Write each table to `<folder>/<name>` concurrently. A single table may have an empty name."""

    def write(name: str) -> Export:
        df = tables[name]
        path = f"{folder}/{name}".rstrip("/")
        return Export(path, write_table(df, path, file_format), df.schema, file_format)

    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(tables, run_concurrently(spark, *[partial(write, name) for name in tables]))
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table written by `write_table`."""
    df = spark.read.load(path, file_format, schema, **_READ_OPTIONS[file_format])
    # Spark puts partition columns last, so restore the schema's column order.
    return df if df.columns == schema.names else df.select(schema.names)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back."""
    df.write.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def publish_tables(
    spark: SparkSession,
    folder: str,
    name: str,
    write: Callable[[str], Mapping[str, Export]],
    resume: bool = False,
) -> dict[str, Export]:
    """Publish the tables produced by `write` as `<folder>/<name>`.

    The manifest records each table's format, schema and row count. With `resume`, an existing
    complete export is reused instead of raising an error.
    """

    def write_and_describe(path: str) -> dict[str, dict]:
        return {
            table: {
                "format": e.file_format,
                "rows": e.row_count,
                "columns": e.schema.jsonValue(),
            }
            for table, e in write(path).items()
        }

    published = (publish_once if resume else publish)(
        spark, folder, name, write_and_describe
    )
    return _tables(spark, published)


def open_exports(
    spark: SparkSession, path: str, verify: bool = False
) -> dict[str, Export]:
    """Return the tables of the export at `path`, keyed by name. The export must be complete.

    Tables are verified with a full scan if `verify` is set or if the folder has grown since the
    manifest was written, for example when a zombie task commits its file late.
    """
    return _tables(spark, open_published(spark, path), verify)


def open_export(spark: SparkSession, path: str, table: str = "") -> Export:
    """Return one table of the complete export at `path`. Omit `table` if it is unnamed."""
    tables = open_exports(spark, path)
    if table not in tables:
        raise FileNotFoundError(f"{path} has no table '{table}', but {sorted(tables)}.")
    return tables[table]


def export_table(
    df: DataFrame,
    folder: str,
    name: str,
    run_time: datetime,
    file_format: str = "parquet",
) -> Export:
    """Publish `df` as `<folder>/<name>_<timestamp>`."""
    return export_tables({"": df}, folder, name, run_time, file_format)[""]


def export_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    name: str,
    run_time: datetime,
    file_format: str = "parquet",
) -> dict[str, Export]:
    """Publish `tables` atomically, each in a subfolder of `<folder>/<name>_<timestamp>`."""
    spark = next(iter(tables.values())).sparkSession
    write = partial(write_tables, tables, file_format=file_format)
    return publish_tables(spark, folder, f"{name}_{run_stamp(run_time)}", write)


def _tables(
    spark: SparkSession, published: PublishedResult, verify: bool = False
) -> dict[str, Export]:
    tables = {
        table: Export(
            f"{published.path}/{table}".rstrip("/"),
            entry["rows"],
            StructType.fromJson(entry["columns"]),
            entry["format"],
        )
        for table, entry in (published.contents or {}).items()
    }
    if verify or published.has_grown:
        run_concurrently(
            spark, *[partial(table.verify, spark) for table in tables.values()]
        )
    return tables
