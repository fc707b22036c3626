"""Table locations (Parquet, exports, JDBC) and wrappers that rename, join or union them."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.operators.joins import lookup_join
from leadloom.operators.key_filter import KeyFilter
from leadloom.operators.skew import rows_per_task
from leadloom.session import run_concurrently
from leadloom.sinks.exports import open_export
from leadloom.sources.key_requests import (
    KeyPredicate,
    can_push_down,
    key_requests,
    get_max_pushdown_keys,
    parts_of,
)
from leadloom.sources.slicing import even_slices
from leadloom.workspace import new_scratch_path

_JDBC_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


class Location(ABC):
    """The data source for a single table."""

    @property
    def is_files(self) -> bool:
        """Whether re-reading the table is a plain file scan that returns the same rows."""
        return False

    @abstractmethod
    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the table with its source schema."""

    def columns(self, spark: SparkSession) -> list[str]:
        """Return the source column names without reading rows or computing statistics."""
        return self.scan(spark).columns

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table and conform it to `schema`, filling missing columns with nulls."""
        df = self.scan(spark)
        existing = {name.lower() for name in df.columns}
        filled_df = df.withColumns(
            {name: F.lit(None) for name in set(schema.names) - existing}
        )
        return filled_df.select(
            *[F.col(c.name).cast(c.dataType).alias(c.name) for c in schema]
        )

    def narrowed(
        self, spark: SparkSession, column: str, key_filter: KeyFilter
    ) -> "Location":
        """Filter on `column`, keeping all matching rows and dropping others where that is cheap."""
        return _FilteredTable(key_filter.filter_column(self.scan(spark), column))

    def pruned(self, spark: SparkSession, required: Collection[str]) -> "Location":
        """Prune to the lowercase `required` columns that exist. A few others may remain."""
        return _ProjectedTable(
            self, [name for name in self.columns(spark) if name.lower() in required]
        )


@dataclass(frozen=True)
class _ProjectedTable(Location):
    """A column projection of another location."""

    stored: Location
    names: Sequence[str]

    @property
    def is_files(self) -> bool:
        return self.stored.is_files

    def columns(self, spark: SparkSession) -> list[str]:
        return list(self.names)

    def scan(self, spark: SparkSession) -> DataFrame:
        return self.stored.scan(spark).select(*self.names)

    def narrowed(
        self, spark: SparkSession, column: str, key_filter: KeyFilter
    ) -> Location:
        return _ProjectedTable(
            self.stored.narrowed(spark, column, key_filter), self.names
        )


@dataclass(frozen=True)
class _FilteredTable(Location):
    """A filtered subset of another location's rows."""

    rows: DataFrame

    def scan(self, spark: SparkSession) -> DataFrame:
        return self.rows


@dataclass(frozen=True)
class ParquetTable(Location):
    """A Parquet file or folder."""

    path: str

    @property
    def is_files(self) -> bool:
        return True

    def scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path)


@dataclass(frozen=True)
class ExportedTable(Location):
    """An upstream job's export, or one `table` in it. Incomplete exports are rejected."""

    path: str
    table: str = ""

    @property
    def is_files(self) -> bool:
        return True

    def scan(self, spark: SparkSession) -> DataFrame:
        return open_export(spark, self.path, self.table).read(spark)


@dataclass(frozen=True)
class DatabaseTable(Location):
    """A database table, read in parallel over JDBC in up to `slices` evenly sized partitions.

    Partition boundaries are quantiles of the integer `id_column`. If it has many duplicates or
    nulls, pass additional integer columns with it to split the rows that share a value.

    `options` are Spark's JDBC options, such as `url`, `user` and `password`. They come from the
    caller and are never printed. Filters and projections are pushed down to the database.
    """

    options: Mapping[str, str] = field(repr=False)
    table: str
    id_column: str | Sequence[str]
    slices: int = 8
    # Lower and upper bounds for ids known to be uniformly distributed. Setting them skips the
    # quantile queries. The outer partitions are open-ended, so incorrect bounds never drop rows.
    bounds: tuple[int, int] | None = None

    def columns(self, spark: SparkSession) -> list[str]:
        return [
            name.lower()
            for name in self._reader(spark).load(dbtable=self.table).columns
        ]

    def scan(self, spark: SparkSession) -> DataFrame:
        read_jdbc = partial(self._reader(spark).jdbc, self.options["url"], self.table)
        if self.bounds:
            df = read_jdbc(self.id_columns[0], *self.bounds, self.slices)
        else:
            run_queries = partial(self._answers, spark)
            df = read_jdbc(
                predicates=even_slices(
                    run_queries, self.table, self.id_columns, self.slices
                )
            )
        return df.toDF(*[name.lower() for name in df.columns])

    def narrowed(
        self, spark: SparkSession, column: str, key_filter: KeyFilter
    ) -> Location:
        """Push small key sets down to the database; filter on large ones in Spark while reading."""
        schema = self._reader(spark).load(dbtable=self.table).schema
        key_field = {f.name.lower(): f for f in schema}[column.lower()]
        is_comparable = can_push_down(key_field, key_filter.key_type)
        keys = (
            key_filter.values(get_max_pushdown_keys(spark)) if is_comparable else None
        )
        if keys is None:
            return super().narrowed(spark, column, key_filter)
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        predicates = key_requests(dialect.quoteIdentifier(key_field.name), keys)
        df = self._requested(spark, key_field.name, predicates)
        return _FilteredTable(df.toDF(*[name.lower() for name in df.columns]))

    @property
    def id_columns(self) -> list[str]:
        """The columns used to partition the JDBC read."""
        return (
            [self.id_column]
            if isinstance(self.id_column, str)
            else list(self.id_column)
        )

    def answer(self, spark: SparkSession, query: str) -> DataFrame:
        """Run `query` in the database and return the result as a single partition."""
        return self._reader(spark).load(query=query)

    def _requested(
        self, spark: SparkSession, column: str, predicates: list[KeyPredicate]
    ) -> DataFrame:
        """Read the rows that exactly match the predicates' keys, over at most `slices` connections."""
        predicate_ids, conditions = zip(*self._evened(spark, predicates))
        url = self.options["url"]
        predicate_id = F.lit(list(predicate_ids))[F.spark_partition_id()]
        fetched_df = self._reader(spark).jdbc(
            url, self.table, predicates=list(conditions)
        )
        keys = [key for predicate in predicates for key in predicate.keys]
        if not keys:
            return fetched_df
        key_predicate_ids = [
            i for i, predicate in enumerate(predicates) for _ in predicate.keys
        ]
        keys_df = spark.createDataFrame(
            pa.table({"_key": keys, "_owner": key_predicate_ids})
        )
        join_condition = (fetched_df[column] == F.col("_key")) & (
            F.col("_request") == F.col("_owner")
        )
        matched_df = fetched_df.withColumn("_request", predicate_id).join(
            F.broadcast(keys_df), join_condition, "left_semi"
        )
        return matched_df.drop("_request").coalesce(self.slices)

    def _evened(
        self, spark: SparkSession, predicates: list[KeyPredicate]
    ) -> Iterator[tuple[int, str]]:
        """Yield `(predicate index, condition)`, splitting skewed predicates at id quantiles."""
        run_queries = partial(self._answers, spark)
        from_clauses = [
            f"FROM {self.table} WHERE {predicate.condition}" for predicate in predicates
        ]
        results = run_queries(
            [f"SELECT COUNT(*) AS row_count {clause}" for clause in from_clauses]
        )
        row_counts = [int(result[0][0]) for result in results]
        target_rows = max(rows_per_task(spark), sum(row_counts) / self.slices)
        for i, predicate in enumerate(predicates):
            subquery = (
                f"(SELECT {', '.join(self.id_columns)} {from_clauses[i]}) requested"
            )
            for id_range in even_slices(
                run_queries,
                subquery,
                self.id_columns,
                round(row_counts[i] / target_rows),
            ):
                yield i, f"({predicate.condition}) AND {id_range}"

    def _answers(
        self, spark: SparkSession, queries: Sequence[str]
    ) -> list[list[tuple]]:
        def collect_rows(query: str) -> list[tuple]:
            return self.answer(spark, query).collect()

        batches = parts_of(
            [partial(collect_rows, query) for query in queries], self.slices
        )
        return [rows for batch in batches for rows in run_concurrently(spark, *batch)]

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(**{**_JDBC_DEFAULTS, **self.options})


@dataclass(frozen=True)
class RenamedTable(Location):
    """A table with renamed columns; `names` maps source names to target names."""

    stored: Location
    names: Mapping[str, str]

    @property
    def is_files(self) -> bool:
        return self.stored.is_files

    def columns(self, spark: SparkSession) -> list[str]:
        source_to_target = {
            source.lower(): target for source, target in self.names.items()
        }
        return [
            source_to_target.get(name.lower(), name)
            for name in self.stored.columns(spark)
        ]

    def scan(self, spark: SparkSession) -> DataFrame:
        return self.stored.scan(spark).withColumnsRenamed(dict(self.names))

    def narrowed(
        self, spark: SparkSession, column: str, key_filter: KeyFilter
    ) -> Location:
        target_to_source = {
            target.lower(): source for source, target in self.names.items()
        }
        filtered = self.stored.narrowed(
            spark, target_to_source.get(column.lower(), column), key_filter
        )
        return RenamedTable(filtered, self.names)

    def pruned(self, spark: SparkSession, required: Collection[str]) -> Location:
        target_to_source = {
            target.lower(): source.lower() for source, target in self.names.items()
        }
        source_columns = {target_to_source.get(name, name) for name in required}
        return RenamedTable(self.stored.pruned(spark, source_columns), self.names)


@dataclass(frozen=True)
class EnrichedTable(Location):
    """A table left-joined to a side table, such as custom fields, agent logins or categories.

    The side table has at most one row per `key`, and unmatched main rows are kept. A column
    present in both tables is taken from the main table.
    """

    main: Location
    side: Location
    key: str

    def columns(self, spark: SparkSession) -> list[str]:
        all_columns = [*self.main.columns(spark), *self.side.columns(spark)]
        return list(dict.fromkeys(name.lower() for name in all_columns))

    def scan(self, spark: SparkSession) -> DataFrame:
        main_df = self.main.scan(spark)
        non_key_columns = [
            name for name in main_df.columns if name.lower() != self.key.lower()
        ]
        side_df = self.side.scan(spark).drop(*non_key_columns)
        if self.main.is_files:
            return lookup_join(main_df, side_df, self.key)
        # Sampling would rescan the whole table, so leave skew handling to adaptive query execution.
        return main_df.join(side_df, self.key, "left")

    def narrowed(
        self, spark: SparkSession, column: str, key_filter: KeyFilter
    ) -> Location:
        """Filter the table that has `column`, then filter the other by the resulting join keys."""
        is_in_main = column.lower() in map(str.lower, self.main.columns(spark))
        driving, other = (
            (self.main, self.side) if is_in_main else (self.side, self.main)
        )
        staged = ParquetTable(new_scratch_path(spark, "listed"))
        driving.narrowed(spark, column, key_filter).scan(spark).write.parquet(
            staged.path
        )
        matched = other.narrowed(
            spark, self.key, KeyFilter(staged.scan(spark), self.key)
        )
        main, side = (staged, matched) if is_in_main else (matched, staged)
        return _FilteredTable(
            key_filter.filter_column(
                EnrichedTable(main, side, self.key).scan(spark), column
            )
        )

    def pruned(self, spark: SparkSession, required: Collection[str]) -> Location:
        """Prune columns, skipping the side table's scan and join if it supplies none required."""
        missing = set(required) - set(map(str.lower, self.main.columns(spark)))
        side_columns = missing.intersection(map(str.lower, self.side.columns(spark)))
        if not side_columns:
            return self.main.pruned(spark, required)
        main = self.main.pruned(spark, {*required, self.key.lower()})
        return EnrichedTable(
            main, self.side.pruned(spark, {*side_columns, self.key.lower()}), self.key
        )


class UnionTable(Location):
    """A union of several locations, such as frozen and today's shipments. Duplicates are kept."""

    def __init__(self, *parts: Location):
        self.parts = parts

    @property
    def is_files(self) -> bool:
        return all(part.is_files for part in self.parts)

    def columns(self, spark: SparkSession) -> list[str]:
        column_sets = [set(map(str.lower, part.columns(spark))) for part in self.parts]
        return sorted(set.intersection(*column_sets))

    def scan(self, spark: SparkSession) -> DataFrame:
        common_columns = self.columns(spark)
        return reduce(
            DataFrame.union,
            [part.scan(spark).select(*common_columns) for part in self.parts],
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return reduce(
            DataFrame.union, [part.read(spark, schema) for part in self.parts]
        )

    def narrowed(
        self, spark: SparkSession, column: str, key_filter: KeyFilter
    ) -> Location:
        return UnionTable(
            *[part.narrowed(spark, column, key_filter) for part in self.parts]
        )

    def pruned(self, spark: SparkSession, required: Collection[str]) -> Location:
        return UnionTable(*[part.pruned(spark, required) for part in self.parts])
