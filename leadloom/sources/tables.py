"""Resolve input tables and validate that they have the columns that jobs require."""

from collections.abc import Iterable, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.key_filter import KeyFilter, get_max_broadcast_bytes
from leadloom.session import run_concurrently
from leadloom.sinks.files import Folder
from leadloom.sources.layout import resolve_table_location
from leadloom.sources.locations import Location, ParquetTable
from leadloom.sources.schemas import SCHEMAS
from leadloom.workspace import materialize, new_scratch_path

# Lookup tables joined on a few highly skewed keys. They are broadcast if their files are small
# enough; otherwise a shuffle join is used.
LOOKUP_TABLES = ("stages", "campaigns", "packages")
# Approximate ratio of in-memory size to Parquet file size.
_PARQUET_EXPANSION_FACTOR = 10


class UnknownSourceError(LookupError):
    """A required table has no source, or a source was given for an unknown table."""


class MissingColumnsError(ValueError):
    """An input is missing columns that a job requires."""

    def __init__(self, missing: Mapping[str, Iterable[str]]):
        messages = [
            f"{name} lacks {', '.join(columns)}" for name, columns in missing.items()
        ]
        super().__init__(f"Missing columns: {'; '.join(messages)}.")


def require_columns(df: DataFrame, name: str, columns: Iterable[str]) -> None:
    """Raise unless `df` has all `columns`, in any letter case. `name` labels it in the error."""
    missing = _find_missing_columns(df.columns, columns)
    if missing:
        raise MissingColumnsError({name: missing})


def _find_missing_columns(
    existing: Iterable[str], required: Iterable[str]
) -> list[str]:
    existing_lower = {column.lower() for column in existing}
    return [column for column in required if column not in existing_lower]


def _merged(
    requirements: Iterable[Mapping[str, Iterable[str]]],
) -> dict[str, dict[str, None]]:
    columns_by_table: dict[str, dict[str, None]] = {}
    for requirement in requirements:
        for name, columns in requirement.items():
            columns_by_table.setdefault(name, {}).update(dict.fromkeys(columns))
    return columns_by_table


class Sources:
    """The input tables of a run, as attributes: `sources.deals`, `sources.leads` and so on.

    Tables are resolved in `folder` unless a keyword argument supplies a location or a DataFrame.
    Jobs read some tables more than once, so a live database table is staged in the shared folder
    on first use. This reduces database load and gives the whole run one snapshot of the table.
    Tables with side tables are also staged, so their joins run only once. A job driven by a key
    list stages only the rows related to those keys and the columns it declares; see
    `narrowed` and `needing`.
    """

    stages: DataFrame
    campaigns: DataFrame
    packages: DataFrame
    leads: DataFrame
    deals: DataFrame
    stage_history: DataFrame
    contact_points: DataFrame
    purchases: DataFrame
    shipments: DataFrame
    audience: DataFrame
    report_rows: DataFrame
    workbooks: DataFrame
    control_groups: DataFrame
    call_lists: DataFrame
    call_log: DataFrame

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        **tables: Location | DataFrame,
    ):
        unknown = sorted(set(tables) - set(SCHEMAS))
        if unknown:
            raise UnknownSourceError(f"Unknown tables: {', '.join(unknown)}.")
        self.spark = spark
        self._folder = folder
        self._tables = tables
        self._opened: dict[str, DataFrame] = {}
        self._opening = Lock()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        with self._opening:
            if name not in self._opened:
                self._opened[name] = self._open(name)
            return self._opened[name]

    def read_once(self, name: str) -> DataFrame:
        """Read the table directly from its source, without staging, for a single-pass job."""
        table = self.locate(name)
        return (
            table
            if isinstance(table, DataFrame)
            else table.read(self.spark, SCHEMAS[name])
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with all its source columns, including those that no job requires."""
        table = self.locate(name)
        if isinstance(table, DataFrame):
            return table
        return (
            table.scan(self.spark)
            if table.is_files
            else materialize(table.scan(self.spark))
        )

    def locate(self, name: str) -> Location | DataFrame:
        """Return the location or DataFrame that backs the table `name`."""
        if name in self._tables:
            return self._tables[name]
        if self._folder is None:
            raise UnknownSourceError(f"No source is given for the table {name}.")
        return resolve_table_location(self.spark, self._folder, name)

    def replace(self, **tables: Location | DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        updated = Sources(self.spark, self._folder, **(self._tables | tables))
        updated._opened = {
            name: df for name, df in self._opened.items() if name not in tables
        }
        return updated

    def needs_copy(self, *names: str) -> bool:
        """Return whether any of the tables still needs to be staged from a database or a join."""
        tables = [self.locate(name) for name in names if name not in self._opened]
        return any(
            isinstance(table, Location) and not table.is_files for table in tables
        )

    def narrowed(self, name: str, column: str, key_filter: KeyFilter) -> "Sources":
        """Return these sources with `key_filter` applied to `column` of the table `name`.

        Non-matching rows are dropped before staging or filtered out in the database. Some may
        remain. Plain files are not filtered, since the job can do that just as efficiently.
        """
        if key_filter.key_type != SCHEMAS[name][column].dataType or not self.needs_copy(
            name
        ):
            return self
        if _find_missing_columns(self._columns(name), [column]):
            return self
        filtered = self.locate(name).narrowed(self.spark, column, key_filter)
        return self.replace(**{name: filtered})

    def check(self, *requirements: Mapping[str, Iterable[str]]) -> None:
        """Validate required columns, raising a single error that lists all missing ones.

        A declared schema reads missing columns as nulls, so jobs call this before they write.
        """
        required = _merged(requirements)
        existing = run_concurrently(
            self.spark, *[partial(self._columns, name) for name in required]
        )
        missing = {
            name: _find_missing_columns(columns, required[name])
            for name, columns in zip(required, existing)
        }
        if any(missing.values()):
            raise MissingColumnsError(
                {name: columns for name, columns in missing.items() if columns}
            )

    def needing(self, *requirements: Mapping[str, Iterable[str]]) -> "Sources":
        """Validate the required columns and return sources for a job that reads only those.

        Tables are staged before Spark knows which columns will be read, so the named tables are
        pruned here. Other columns may then be null, and side tables with only those are skipped.
        """
        self.check(*requirements)
        to_stage = {
            name: columns
            for name, columns in _merged(requirements).items()
            if self.needs_copy(name)
        }
        pruned = {
            name: self.locate(name).pruned(self.spark, columns)
            for name, columns in to_stage.items()
        }
        return self.replace(**pruned) if pruned else self

    def _open(self, name: str) -> DataFrame:
        table = self.locate(name)
        if isinstance(table, DataFrame):
            return table
        if not table.is_files:
            staged = ParquetTable(new_scratch_path(self.spark, name))
            self.read_once(name).write.parquet(staged.path)
            table = staged
        df = table.read(self.spark, SCHEMAS[name])
        return (
            F.broadcast(df) if name in LOOKUP_TABLES and self._is_small(table) else df
        )

    def _is_small(self, table: Location) -> bool:
        if not isinstance(table, ParquetTable):
            return False
        estimated_bytes = (
            Folder(self.spark, table.path).size() * _PARQUET_EXPANSION_FACTOR
        )
        return estimated_bytes <= get_max_broadcast_bytes(self.spark)

    def _columns(self, name: str) -> list[str]:
        table = self.locate(name)
        return (
            table.columns if isinstance(table, DataFrame) else table.columns(self.spark)
        )
