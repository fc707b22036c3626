"""Helpers for selecting columns from an input DataFrame without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.joins import lookup_join
from leadloom.sources.tables import require_columns
from leadloom.workspace import materialize

# Word separator characters, and a regex matching any other character.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def select_and_cast(table: DataFrame, **column_types: str) -> DataFrame:
    """Select and cast the named columns, replacing a null `text` with an empty string."""
    return _rename_by_position(table).select(*_resolve_columns(table, column_types))


class Documents:
    """A DataFrame with `doc_id` and `text`, wrapped so that operators preserve all its columns.

    `rows` holds the input columns renamed by position, plus `doc_id`, a non-null `text`, and the
    `KEY` columns used to join results back. Only rows with the same id and text share a join key.
    """

    KEY = ["id_key", "text_key"]

    def __init__(self, docs: DataFrame):
        self._names = docs.columns
        required_cols = _resolve_columns(docs, {"doc_id": "long", "text": "string"})
        key_cols = [id_key(F.col("doc_id")), F.xxhash64("text")]
        self.rows = (
            _rename_by_position(docs)
            .select("*", *required_cols)
            .withColumns(dict(zip(self.KEY, key_cols)))
        )

    def with_results(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input columns from `rows` and add `results`, replacing same-named columns."""
        names = [name.lower() for name in self._names]
        existing_cols = [
            results.get(name, F.col(f"input_{i}")) for i, name in enumerate(names)
        ]
        new_cols = {
            name: column for name, column in results.items() if name not in names
        }
        return rows.select(*existing_cols, *new_cols.values()).toDF(
            *self._names, *new_cols
        )

    def with_text(self, rows: DataFrame, text: Column) -> DataFrame:
        """Restore the input columns from `rows`, replace `text`, and update `n_chars` if present."""
        length_update = (
            {"n_chars": F.length(text).cast("long")} if "n_chars" in self._names else {}
        )
        return self.with_results(rows, text=text, **length_update)


def id_key(doc_id: Column) -> Column:
    """Convert the id to a null-safe join key, mapping null to the minimum long value."""
    return F.coalesce(doc_id, F.lit(-(1 << 63)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def join_aggregate_salted(
    rows: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed on any key, to an aggregate with one row per key.

    The hottest keys are salted. Materializing the aggregate first lets Spark split any remaining
    skewed partitions, which it cannot do while the aggregation and the join share a shuffle.
    """
    return lookup_join(rows, materialize(aggregate_df), key, how)


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Repartition `rows` by all of `keys`, then group by them.

    Otherwise Spark would reuse an existing partitioning on a subset of the keys, leaving every
    subgroup of a split group in the same task.
    """
    return rows.repartition(*keys).groupBy(*keys)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _rename_by_position(table: DataFrame) -> DataFrame:
    return table.toDF(*[f"input_{i}" for i in range(len(table.columns))])


def _resolve_columns(table: DataFrame, column_types: dict[str, str]) -> list[Column]:
    """Resolve and cast columns. For ambiguous names, prefer the first case-sensitive match."""
    require_columns(table, "The input", column_types)
    input_names = table.columns
    columns = []
    for name, dtype in column_types.items():
        names = (
            input_names
            if name in input_names
            else [col_name.lower() for col_name in input_names]
        )
        column = F.col(f"input_{names.index(name)}").cast(dtype)
        columns.append(
            (F.coalesce(column, F.lit("")) if name == "text" else column).alias(name)
        )
    return columns
