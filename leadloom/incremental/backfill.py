"""Backfill a stored table from historical data that is too large for a single load."""

from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.sinks.files import Folder


class IncrementalTable(Protocol):
    """A stored table updated through incremental loads, each identified by a load id."""

    path: str

    def apply(self, df: DataFrame, load_id: str, /) -> None:
        """Load `df` into the table, unless `load_id` has already been applied."""

    def read(self) -> DataFrame:
        """Return the current state of the table."""


def backfill(
    table: IncrementalTable, df: DataFrame, id_col: str, loads: int = 3
) -> DataFrame:
    """Load `df` in `loads` equal-width, ascending ranges of non-null ids and return the table.

    The ranges are persisted with the table before they are applied, so an interrupted backfill
    reuses them and resumes where it stopped. Ids added outside those ranges become additional
    loads; rows added within an already applied range are not picked up.
    """
    folder = Folder(df.sparkSession, table.path)
    plan_files = [
        name for name in folder.names(f"backfill/{id_col}") if name.endswith(".json")
    ]
    ranges = [
        bounds
        for name in plan_files
        for bounds in folder.read_json(f"backfill/{id_col}/{name}")
    ]
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        table.apply(df.limit(0), "no rows")
    elif new_ranges := _plan_new_ranges(ranges, min_id, max_id, loads):
        folder.write_json(f"backfill/{id_col}/{len(plan_files):010d}.json", new_ranges)
        ranges += new_ranges
    for start_id, end_id in ranges:
        batch_df = df.where(f"{id_col} BETWEEN {start_id} AND {end_id}")
        table.apply(batch_df, f"{id_col} {start_id} to {end_id}")
    return table.read()


def _plan_new_ranges(
    existing_ranges: list[list[int]], min_id: int, max_id: int, loads: int
) -> list[list[int]]:
    """Return inclusive ranges covering the ids below or above all `existing_ranges`."""
    uncovered_spans = [(min_id, max_id)]
    if existing_ranges:
        uncovered_spans = [
            (min_id, min(existing_ranges)[0] - 1),
            (max(existing_ranges)[1] + 1, max_id),
        ]
    ranges = []
    for start, end in uncovered_spans:
        boundaries = [start + (end - start + 1) * i // loads for i in range(loads + 1)]
        ranges += [
            [lower, upper - 1] for lower, upper in pairwise(boundaries) if lower < upper
        ]
    return ranges
