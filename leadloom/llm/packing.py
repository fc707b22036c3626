"""Bin-pack tokenized documents into fixed-capacity sequences.

Pieces of equal length are interchangeable, so the packing is planned on the histogram of lengths.
The plan is as good as one computed over all pieces, and its size depends only on the capacity.
Each piece is then assigned a position from its rank among the pieces of the same length.
"""

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    expand_group_indices,
    list_array,
    counts_to_offsets,
    slices,
)
from leadloom.llm.columns import select_and_cast, shuffle_partitions
from leadloom.llm.slabs import make_table_builder
from leadloom.llm.tokenizer import SharedTokenizer
from leadloom.workspace import new_scratch_path

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Placement(NamedTuple):
    """The assignment of `count` pieces of one length to sequences, starting at rank `first_rank`.

    They fill consecutive sequences with `per_sequence` pieces each, beginning at `first_offset`.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document piece, with its `sequence_id` and `offset` in that sequence.

    Each full `text` is tokenized and `end_id` is appended. Only documents longer than `capacity`
    are split, into full pieces and a remainder. A row has `doc_id`, a zero-based `piece`, `start`
    and `length` in tokens, `ids_crc32` (over the ids as little-endian 32-bit integers) and, if
    `with_ids` is set, `ids`. Sequences are numbered from 0, and their pieces are contiguous.

    A null or empty text yields one piece containing only `end_id`. Every row is packed, even if its
    id is null or duplicated; the order of equal-length pieces depends only on their content and the
    number of shuffle partitions. Other columns are ignored, and empty input returns no rows.
    A very long text is encoded by a single task, using memory proportional to its length.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    path = new_scratch_path(spark, "pieces")
    split_docs = _split_into_pieces(
        docs, SharedTokenizer(spark, tokenizer_path), capacity, end_id, with_ids
    )
    split_docs.write.parquet(path, compression="zstd")
    pieces = spark.read.schema(split_docs.schema).parquet(path)
    plan = plan_packing(dict(pieces.groupBy("length").count().collect()), capacity)
    relative_rank = "(rank - first_rank)"
    return _with_placements(_rank_within_length(pieces), plan).selectExpr(
        *pieces.columns,
        f"first_sequence + {relative_rank} div per_sequence AS sequence_id",
        f"first_offset + {relative_rank} % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into `ids`, `doc_ids` and `offsets` for each sequence.

    Null and duplicate document ids are preserved. Empty input returns no rows.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a packing plan from a histogram of piece lengths.

    No three pieces above a third of the capacity fit together, so packing them is a matching
    problem: pairing the longest remaining piece with the longest one that fits maximizes the number
    of pairs. The shorter pieces are then packed with best-fit decreasing.

    Sequences with the same layout are handled as a range. Each length adds at most four ranges,
    and filling a range at least halves its gap, so there are O(capacity * log capacity) placements.
    """
    sequences = _SequencePool(capacity)
    remaining = {length: count for length, count in histogram.items() if count}
    large_lengths = sorted(length for length in remaining if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        num_fitting = bisect_right(large_lengths, capacity - longest)
        if num_fitting == len(large_lengths) and remaining[longest] == 1:
            num_fitting -= 1
        layout = Counter(
            [longest, large_lengths[num_fitting - 1]] if num_fitting else [longest]
        )
        count = min(
            remaining[length] // per_sequence for length, per_sequence in layout.items()
        )
        sequences.open(count, layout)
        for length, per_sequence in layout.items():
            remaining[length] -= count * per_sequence
            if not remaining[length]:
                large_lengths.remove(length)
    for length in sorted(remaining, reverse=True):
        sequences.best_fit(length, remaining[length])
    return sequences.placements


class _SequencePool:
    """Tracks planned sequences as `(first_sequence, count)` ranges, sorted by gap (free space)."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity, self._opened = capacity, 0
        self._placed = Counter()
        self._by_gap: list[tuple[int, int, int]] = []

    def open(self, count: int, layout: Mapping[int, int]) -> None:
        """Open `count` sequences, where `layout` maps each length to its pieces per sequence."""
        self._fill(self._capacity, self._opened, count, layout)
        self._opened += count

    def best_fit(self, length: int, num_pieces: int) -> None:
        """Place pieces in bulk, since a sequence remains the best fit until no more pieces fit."""
        while num_pieces:
            index = bisect_left(self._by_gap, (length,))
            if index == len(self._by_gap):
                per_sequence = min(self._capacity // length, num_pieces)
                self.open(num_pieces // per_sequence, {length: per_sequence})
                num_pieces %= per_sequence
                continue
            gap, first_sequence, count = self._by_gap.pop(index)
            per_sequence = min(gap // length, num_pieces)
            num_used = min(count, num_pieces // per_sequence)
            self._fill(gap, first_sequence, num_used, {length: per_sequence})
            if num_used < count:
                insort(self._by_gap, (gap, first_sequence + num_used, count - num_used))
            num_pieces -= num_used * per_sequence

    def _fill(
        self, gap: int, first_sequence: int, count: int, layout: Mapping[int, int]
    ) -> None:
        for length, per_sequence in layout.items():
            rank = self._placed[length]
            offset = self._capacity - gap
            self.placements.append(
                Placement(
                    length,
                    rank,
                    count * per_sequence,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            self._placed[length] += count * per_sequence
            gap -= per_sequence * length
        if gap:
            insort(self._by_gap, (gap, first_sequence, count))


def _split_into_pieces(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> DataFrame:
    schema = _PIECE_SCHEMA + ", ids array<int>" * with_ids
    as_table = make_table_builder(schema)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            encoded = tokenizer.codec().encode(batch["text"])
            doc_offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], end_id).astype(
                "<i4"
            )
            doc_lengths = np.diff(doc_offsets) + 1
            row_indices, piece_indices = expand_group_indices(
                -(-doc_lengths // capacity)
            )
            lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            offsets = counts_to_offsets(lengths)
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece_ids) for piece_ids in np.split(ids, offsets[1:-1])
                ],
                "ids": list_array(offsets, ids),
            }
            yield from as_table(columns).to_batches()

    return select_and_cast(docs, doc_id="long", text="string").mapInArrow(
        tokenize_and_split, schema
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add each piece's zero-based `rank` within its length, salting to avoid skew on common lengths."""
    key_columns = ["doc_id", "piece", "ids_crc32"]
    salt = F.pmod(
        F.xxhash64(*key_columns), F.lit(shuffle_partitions(pieces.sparkSession))
    )
    salted = pieces.withColumn("salt", salt)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    rank_offsets = counts.select(
        "length", "salt", (running_total - F.col("count")).alias("ahead")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(*key_columns)
    )
    return salted.join(rank_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("ahead") + local_rank - 1
    )


def _with_placements(ranked: DataFrame, plan: list[Placement]) -> DataFrame:
    """Add the fields of the placement that matches each piece's `length` and `rank`.

    A common short length can have thousands of placements, so each piece is joined to a single row
    holding all placements for its length, and the match is found by an unrolled binary search.
    """
    fields = "first_rank", "first_sequence", "per_sequence", "first_offset"
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    by_length = (
        ranked.sparkSession.createDataFrame(
            pa.table(dict(zip(Placement._fields, columns)))
        )
        .groupBy("length")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("placements"))
    )
    joined = ranked.join(F.broadcast(by_length), "length").withColumn("place", F.lit(0))
    max_placements = max(
        Counter(placement.length for placement in plan).values(), default=1
    )
    for step in [
        1 << bit for bit in reversed(range((max_placements - 1).bit_length()))
    ]:
        can_advance = f"get(placements, place + {step}).first_rank <= rank"
        joined = joined.withColumn(
            "place", F.expr(f"place + if({can_advance}, {step}, 0)")
        )
    return joined.withColumns(
        {name: F.expr(f"placements[place].{name}") for name in fields}
    )
