"""Find maximal repeats of any length across full texts, with all their occurrences.

A repeat is maximal if its occurrences share neither a common preceding byte nor a common following
byte. It can only start at a left-diverse window (one whose occurrences differ in the preceding
byte), and only extends as far as consecutive windows are duplicated. The suffix array therefore
holds only those few suffixes, truncated at that point and deduplicated. Spark sorts them, and tasks
scan blocks of the array with a stack. Intervals still open after a block is scanned are collapsed
and passed to a scan over many blocks, so no task needs all suffixes of a passage, however frequent.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import TextBuffer
from leadloom.llm.columns import repartition_and_group, join_aggregate_salted
from leadloom.llm.repeats import WINDOW_SCHEMA, map_occurrences, make_window_extractor
from leadloom.llm.slabs import Columns, Slabs, make_table_builder, with_slab
from leadloom.operators.joins import lookup_join, repeat_rows
from leadloom.operators.ordered import (
    with_window_measures,
    next_row,
    previous_row,
    row_number,
)
from leadloom.workspace import materialize

# Entries per block in the first scan, and the number of blocks merged in each later pass.
BLOCK_ENTRIES = 4096
_FAN_IN = 16
# Sentinel for the preceding byte when it varies across occurrences or one of them starts a text.
_LEFT_DIVERSE = -1

_ENTRY_SCHEMA = (
    "window string, first long, last long, shared_before long, shared_after long, before long,"
    " n_occurrences long, first_doc_id long, length long"
)


class _SuffixInterval(NamedTuple):
    """A window's suffixes `first` to `last`, with the prefix lengths shared with its neighbours."""

    window: str
    first: int
    last: int
    shared_before: int
    shared_after: int
    before: int
    n_occurrences: int
    first_doc_id: int | None
    # Set if the interval covers all occurrences of a maximal repeat.
    length: int | None


def repeat_groups(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Return one row per occurrence of each maximal repeat of at least `min_length` UTF-8 bytes.

    Each row has the `repeat`, its `doc_id` and `start` byte offset, and its group's size
    `n_occurrences` and minimum id `first_doc_id`. Repeats within a text are included, even if they
    overlap, but never cross text boundaries. The output can be far larger than the input: every two
    edits among near-duplicates enclose a repeat, and periodic text has one of every length.

    Null texts, empty texts and an empty table yield no repeats. Rows with null or duplicate ids are
    included. Other columns are ignored.
    """
    slabs = Slabs(docs)
    suffixes = materialize(_extract_candidate_suffixes(slabs, min_length))
    entries = materialize(_build_suffix_array(suffixes))
    repeats = _find_maximal_intervals(entries).withColumn(
        "size", F.expr("last - first + 1")
    )
    members = repeat_rows(repeats, "size").selectExpr(
        "window || (first + copy_no) AS entry",
        "length",
        "n_occurrences",
        "first_doc_id",
    )
    entry_suffixes = entries.selectExpr("window || first AS entry", "digest", "suffix")
    repeat = F.expr("substring(suffix, 1, int(length))")
    prefixes = members.join(entry_suffixes, "entry").withColumn("repeat", repeat)
    occurrences = suffixes.select("digest", "doc_id", "start")
    return lookup_join(occurrences, prefixes.drop("suffix"), "digest", "inner").select(
        "repeat", "doc_id", "start", "n_occurrences", "first_doc_id"
    )


def _extract_candidate_suffixes(slabs: Slabs, min_length: int) -> DataFrame:
    """Extract the suffixes that can start a maximal repeat, truncated to its maximum extent."""
    raw_windows = map_occurrences(
        slabs, min_length, make_window_extractor(min_length), WINDOW_SCHEMA
    )
    windows = materialize(raw_windows.withColumn("window", F.md5("window")))
    left_diverse = (
        windows.groupBy("window")
        .agg(_aggregate_preceding_byte())
        .where(F.col("before") == _LEFT_DIVERSE)
    )
    candidates = join_aggregate_salted(windows, left_diverse.select("window"), "window")

    def slice_suffixes(slab: pa.Table, spans: pa.Table) -> Columns:
        texts = TextBuffer(slab["text"])
        rows = np.searchsorted(slab["row_id"].to_numpy(), spans["row_id"].to_numpy())
        starts, ends = (
            texts.bounds[rows] + spans[bound].to_numpy() for bound in ("start", "end")
        )
        passthrough = {name: spans[name] for name in ("window", "before", "start")}
        return passthrough | {
            "doc_id": slab["doc_id"].take(rows),
            "suffix": texts.take(starts, ends),
        }

    schema = "window string, before long, start long, doc_id long, suffix binary"
    return slabs.map_with(with_slab(candidates), slice_suffixes, schema).withColumn(
        "digest", F.md5("suffix")
    )


def _aggregate_preceding_byte() -> Column:
    return F.expr(
        f"if(min(before) = max(before), min(before), {_LEFT_DIVERSE}) AS before"
    )


def _build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Rank the distinct suffixes of each window and add longest common prefix (LCP) lengths."""

    @F.arrow_udf("long")
    def lcp_length(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_common_prefix_length(a, b or b"") for a, b in pairs], pa.int64()
        )

    aggregates = F.expr("count(*) AS n_occurrences"), F.expr(
        "min(doc_id) AS first_doc_id"
    )
    grouped = suffixes.groupBy("window", "digest", "suffix")
    distinct = materialize(grouped.agg(_aggregate_preceding_byte(), *aggregates))
    neighbours = {
        "shared_before": previous_row("suffix"),
        "shared_after": next_row("suffix"),
    }
    ranked = with_window_measures(
        distinct, ["window"], ["suffix"], first=row_number(), **neighbours
    )
    lcp_cols = {name: lcp_length("suffix", f"{name}.suffix") for name in neighbours}
    return ranked.withColumns(
        lcp_cols | {"last": F.col("first"), "length": F.length("suffix")}
    )


def _find_maximal_intervals(entries: DataFrame) -> DataFrame:
    """Find the left-diverse LCP intervals. Identical suffixes can form an interval on their own."""
    build_table = make_table_builder(_ENTRY_SCHEMA)

    def scan_block(block: pa.Table) -> pa.Table:
        rows = block.select(_SuffixInterval._fields).sort_by("first").to_pylist()
        results = _scan_intervals(
            [_SuffixInterval(**row | {"length": None}) for row in rows]
        )
        return build_table(
            {
                name: [getattr(e, name) for e in results]
                for name in _SuffixInterval._fields
            }
        )

    max_lcp = F.greatest("shared_before", "shared_after")
    is_repeat = (F.col("before") == _LEFT_DIVERSE) & (F.col("n_occurrences") > 1)
    pending = entries.select(*_SuffixInterval._fields)
    block_size = BLOCK_ENTRIES
    repeat_dfs = [pending.where(is_repeat & (F.col("length") > max_lcp))]
    while not (pending := pending.where(max_lcp > 0)).isEmpty():
        blocks = pending.withColumn("block", F.expr(f"first div {block_size}"))
        scanned = materialize(
            repartition_and_group(blocks, "window", "block").applyInArrow(
                scan_block, _ENTRY_SCHEMA
            )
        )
        repeat_dfs.append(scanned.where("length IS NOT NULL"))
        pending = scanned.where("length IS NULL")
        block_size = block_size * _FAN_IN
    return reduce(DataFrame.union, repeat_dfs)


def _scan_intervals(entries: list[_SuffixInterval]) -> list[_SuffixInterval]:
    """Return the maximal repeats within consecutive `entries`, followed by the remaining stack.

    Two adjacent entries are merged once their LCP is at least as long as their LCPs with the
    entries on either side. If it is strictly longer, they form a complete interval.
    """
    repeats, stack = [], []
    for entry in entries:
        while (
            stack
            and stack[-1].shared_before <= entry.shared_before >= entry.shared_after
        ):
            left, lcp = stack.pop(), entry.shared_before
            entry = entry._replace(
                first=left.first,
                shared_before=left.shared_before,
                before=entry.before if entry.before == left.before else _LEFT_DIVERSE,
                n_occurrences=left.n_occurrences + entry.n_occurrences,
                first_doc_id=min(
                    {left.first_doc_id, entry.first_doc_id} - {None}, default=None
                ),
            )
            if (
                entry.before == _LEFT_DIVERSE
                and entry.shared_before < lcp > entry.shared_after
            ):
                repeats.append(entry._replace(length=lcp))
        stack.append(entry)
    return repeats + stack


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    return int(np.append(mismatches, True).argmax())
