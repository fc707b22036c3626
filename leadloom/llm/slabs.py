"""Write-once corpus storage in slabs (chunks of a few megabytes) for multi-pass operators.

Slabs are stored as a bucketed table in the shared directory. Intermediate results are shuffled to
the matching slab, which avoids shuffling the texts. Every row gets a unique id, so null or
duplicate document ids are safe, and a retried task reads the same slabs.
"""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.llm.arrays import SLICE_BYTES, slices
from leadloom.llm.bucketed import default_buckets, read_bucketed, write_bucketed
from leadloom.llm.columns import select_and_cast
from leadloom.workspace import new_scratch_path

Columns = dict[str, Any]

_ROW_SCHEMA = "slab long, row_id long, doc_id long, text string"
# A row id packs the partition id, the slab index in that partition and the row index in the slab.
_SLAB_BITS = 22
_ROW_BITS = 16


class Slabs:
    """A bucketed table of the `doc_id` and `text` of `docs`, plus `slab`, `row_id` and `n_bytes`."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        path = new_scratch_path(self.spark, "slabs")
        n_buckets = default_buckets(self.spark)
        rows = select_and_cast(docs, doc_id="long", text="string").mapInArrow(
            _assign_row_ids, _ROW_SCHEMA
        )
        write_bucketed(
            rows.withColumn("n_bytes", F.octet_length("text")), path, "slab", n_buckets
        )
        self._rows = read_bucketed(
            self.spark, path, f"{_ROW_SCHEMA}, n_bytes int", "slab", n_buckets
        )

    def total_bytes(self) -> int:
        """Return the total size of all texts in bytes."""
        return self._rows.agg(F.sum("n_bytes")).first()[0] or 0

    def map(self, func: Callable[[pa.Table], Columns], schema: str) -> DataFrame:
        """Apply `func` to each slab, with rows sorted by `row_id` for a deterministic order."""
        build_table = make_table_builder(schema)
        return self._grouped().applyInArrow(
            lambda slab: build_table(func(slab.sort_by("row_id"))), schema
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but also pass the `side_input` rows (possibly none) cogrouped by `slab`."""
        build_table = make_table_builder(schema)
        cogrouped = self._grouped().cogroup(side_input.select("*").groupBy("slab"))
        return cogrouped.applyInArrow(
            lambda slab, side_rows: build_table(
                func(slab.sort_by("row_id"), side_rows)
            ),
            schema,
        )

    def with_text(self, rows: DataFrame) -> DataFrame:
        """Add the `text` column to `rows`, which must be unique by `row_id`."""
        column_names = rows.columns

        def add_text(slab: pa.Table, lookup_rows: pa.Table) -> Columns:
            return {name: lookup_rows[name] for name in column_names} | {
                "text": lookup_texts(slab, lookup_rows)
            }

        return self.map_with(
            with_slab(rows), add_text, f"{rows.schema.toDDL()}, text string"
        )

    def _grouped(self):
        return self._rows.select("slab", "row_id", "doc_id", "text").groupBy("slab")


def with_slab(rows: DataFrame) -> DataFrame:
    """Add the `slab` column, derived from `row_id`."""
    return rows.withColumn("slab", F.shiftright("row_id", _ROW_BITS))


def slab_id(slab: pa.Table) -> int:
    """Return the slab's id, which is the cogroup key for side inputs."""
    return slab["slab"][0].as_py()


def lookup_texts(slab: pa.Table, lookup_rows: pa.Table) -> pa.ChunkedArray:
    """Return the text for each `row_id` in `lookup_rows`. All ids must belong to `slab`."""
    return slab["text"].take(lookup_rows["row_id"].to_numpy() & ((1 << _ROW_BITS) - 1))


def make_table_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table with exactly `schema` from a column dict."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_pydict(columns, arrow_schema)


def _assign_row_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_slab = TaskContext.get().partitionId() << _SLAB_BITS
    for slab, rows in enumerate(slices(batches, SLICE_BYTES), first_slab):
        row_ids = (slab << _ROW_BITS) + np.arange(len(rows))
        columns = [np.full(len(rows), slab), row_ids, *rows.columns]
        yield pa.record_batch(columns, ["slab", "row_id", *rows.column_names])
