"""Find and remove duplicate substrings in a corpus using a partitioned suffix array.

Every window of `min_length` bytes has an anchor (minimizer): the minimum hash of its byte n-grams.
Equal windows have equal anchors, so partitioning by anchor co-locates all suffixes that share a
window. A run of windows with the same anchor is a segment, typically tens of bytes long.

1. Slabs shuffle their anchors to hash buckets, which report the duplicated ones.
2. Slabs shuffle only the segments with a duplicated anchor. Each bucket builds the enhanced suffix
   array of its segments and returns the maximal repeats.
3. Slabs map those repeats back to offsets in their texts.

Each slab deduplicates its anchors and pre-aggregates its segments with counts, so a passage found
in a third of all documents reaches its bucket only once per slab. Repeats here are maximal only
within their segments, and a longer passage is a chain of overlapping repeats. That is sufficient
for removal; `repeat_groups` builds on it to find the maximal repeats of full texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from leadloom.llm.arrays import (
    TextBuffer,
    blocks,
    expand_group_indices,
    list_array,
    mix,
    counts_to_offsets,
    ranges,
)
from leadloom.llm.parcels import PACKET_SCHEMA, Exchange, bucket_count, choose_exchange
from leadloom.llm.slabs import Columns, Slabs
from leadloom.llm.suffix_array import PADDING, as_sort_keys, find_maximal_repeats
from leadloom.workspace import materialize

# A 32-bit tag identifies an anchor in its bucket. A collision only shuffles a segment needlessly.
_TAG_DTYPE = np.dtype("<u4")
_REPEAT_DTYPE = np.dtype(
    [
        ("segment", "<i4"),
        ("offset", "<u2"),
        ("length", "<u2"),
        ("first_doc", "<i8"),
        ("n", "<i8"),
    ]
)
_ID_LIMITS = np.iinfo(np.int64)

# Number of windows, segments and occurrences that a task processes at a time.
_WINDOW_BATCH_SIZE = 1 << 15
_SEGMENT_BATCH_SIZE = 10_000
_OCCURRENCE_BATCH_SIZE = 500_000

WINDOW_SCHEMA = "row_id long, start long, end long, window binary, before long"


def make_window_extractor(
    length: int,
) -> Callable[[pa.Table, TextBuffer, Iterator], Columns]:
    """Build a `map_occurrences` callback that extracts the first `window` of each occurrence.

    Rows follow `WINDOW_SCHEMA`. `before` is the preceding byte, or -1 at the start of a text, and
    `end` is the end offset of the run of duplicated windows that starts at this one.
    """

    def extract_windows(
        slab: pa.Table, texts: TextBuffer, occurrences: Iterator
    ) -> Columns:
        is_start = np.zeros(len(texts.data), bool)
        deltas = np.zeros(len(texts.data) + 1, np.int32)
        for starts, repeats in occurrences:
            is_start[starts] = True
            np.add.at(deltas, starts, np.int32(1))
            np.add.at(deltas, starts + repeats["length"] - length + 1, np.int32(-1))
        starts = np.flatnonzero(is_start)
        _, run_ends = texts.runs(np.cumsum(deltas[:-1], dtype=np.int32) > 0)
        rows = texts.owners(starts)
        ends = run_ends[np.searchsorted(run_ends, starts, "right")]
        doc_starts = texts.bounds[rows]
        return {
            "row_id": slab["row_id"].take(rows),
            "start": starts - doc_starts,
            "end": ends + length - 1 - doc_starts,
            "window": texts.take(starts, starts + length),
            "before": np.where(
                starts > doc_starts, texts.data[starts - 1].astype(np.int64), -1
            ),
        }

    return extract_windows


def remove_repeats(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes found in a document with a smaller id.

    This removes each repeat's occurrences outside the first document of its group. Each output row
    has `doc_id`, `n_bytes`, the maximal `removed` spans as `start` and `end` byte offsets, and the
    `kept` bytes. A span may end mid-character; use `make_valid_utf8` to convert `kept` to text.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and a row with a null id is left intact and causes no removals. Other columns are ignored, and
    an empty table yields no rows. Even a very long text is processed by a single task, using memory
    proportional to its length.
    """

    def remove_spans(
        slab: pa.Table, texts: TextBuffer, occurrences: Iterator
    ) -> Columns:
        doc_ids = slab["doc_id"].fill_null(_ID_LIMITS.min).to_numpy()
        deltas = np.zeros(len(texts.data) + 1, np.int32)
        for starts, repeats in occurrences:
            in_later_doc = repeats["first_doc"] < doc_ids[texts.owners(starts)]
            np.add.at(deltas, starts[in_later_doc], np.int32(1))
            np.add.at(
                deltas,
                starts[in_later_doc] + repeats["length"][in_later_doc],
                np.int32(-1),
            )
        is_removed = np.cumsum(deltas[:-1], dtype=np.int32) > 0
        starts, ends = texts.runs(is_removed)
        doc_starts = texts.bounds[texts.owners(starts)]
        list_offsets = np.searchsorted(starts, texts.bounds)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        kept_bounds = texts.bounds - counts_to_offsets(ends - starts)[list_offsets]
        kept_bytes = np.split(texts.data[~is_removed], kept_bounds[1:-1])
        return {
            "doc_id": slab["doc_id"],
            "n_bytes": np.diff(texts.bounds),
            "removed": list_array(list_offsets, spans),
            "kept": [doc_bytes.tobytes() for doc_bytes in kept_bytes],
        }

    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_occurrences(Slabs(docs), min_length, remove_spans, schema)


def map_occurrences(slabs: Slabs, min_length: int, func, schema: str) -> DataFrame:
    """Call `func` with each slab, its texts, and its occurrences as `(starts, repeats)` batches."""
    if not 8 <= min_length <= 1000:
        raise ValueError("The shortest repeat must have between 8 and 1000 bytes.")
    estimated_segments = (
        2 * slabs.total_bytes() // (min_length - _anchor_bytes(min_length) + 2)
    )
    exchange = choose_exchange(bucket_count(slabs.spark, estimated_segments))
    search = _RepeatSearch(min_length, exchange)
    anchors = slabs.map(search.send_anchors, PACKET_SCHEMA)
    duplicate_tags = materialize(
        exchange.exchange(anchors, _TAG_DTYPE, _find_duplicate_tags, _TAG_DTYPE)
    )
    segments = slabs.map_with(duplicate_tags, search.send_segments, PACKET_SCHEMA)
    repeats = exchange.exchange(
        segments, search.record_type, search.find_repeats, _REPEAT_DTYPE
    )

    def process_slab(slab: pa.Table, packets: pa.Table) -> Columns:
        texts = TextBuffer(slab["text"])
        has_tags = packets["has_tags"].to_numpy()
        shared = search.shared_segments(texts, packets.filter(has_tags))
        slab_repeats, _ = exchange.receive(packets.filter(~has_tags), _REPEAT_DTYPE)
        return func(slab, texts, _iter_occurrences(shared, slab_repeats))

    combined = duplicate_tags.selectExpr("*", "true AS has_tags").union(
        repeats.selectExpr("*", "false")
    )
    return slabs.map_with(combined, process_slab, schema)


def _anchor_bytes(min_length: int) -> int:
    """Return the anchor length, about half a window.

    Longer anchors produce more segments, while shorter ones match by chance.
    """
    return 8 * max(1, min_length // 16)


class _SharedSegments(NamedTuple):
    """A slab's segments with a duplicated anchor, as start offsets and distinct-segment indices."""

    starts: np.ndarray
    distinct: np.ndarray
    # One element per distinct segment:
    content: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class _RepeatSearch:
    """The per-slab and per-bucket stages of the repeat search."""

    min_length: int
    post: Exchange

    @property
    def windows(self) -> int:
        """Maximum windows per segment, equal to the number of anchor positions in a window."""
        return self.min_length - _anchor_bytes(self.min_length) + 1

    @property
    def width(self) -> int:
        return self.min_length + self.windows - 1

    @property
    def record_type(self) -> np.dtype:
        int_fields = [
            ("segment", "<i4"),
            ("first_doc", "<i8"),
            ("n", "<i4"),
            ("length", "<u2"),
        ]
        return np.dtype([("content", f"V{self.width}"), ("lane", "u1"), *int_fields])

    def send_anchors(self, slab: pa.Table) -> Columns:
        keys = np.sort(self._segments(TextBuffer(slab["text"]))[2])
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return self.post.send(slab, keys.astype(_TAG_DTYPE), keys >> 32)

    def shared_segments(
        self, texts: TextBuffer, duplicate_tags: pa.Table
    ) -> _SharedSegments:
        starts, lengths, keys = self._segments(texts)
        tags, buckets = self.post.receive(duplicate_tags, _TAG_DTYPE)
        cross_slab_keys = buckets << 32 | tags
        is_shared = _is_duplicated(np.append(keys, cross_slab_keys))[: len(keys)]
        starts = starts[is_shared]
        lengths = lengths[is_shared]
        keys = keys[is_shared]
        rows = sliding_window_view(np.pad(texts.data, (0, self.width)), self.width)[
            starts
        ]
        rows[np.arange(self.width) >= lengths[:, None]] = PADDING
        content, first_idx, inverse = np.unique(
            as_sort_keys(rows), return_index=True, return_inverse=True
        )
        return _SharedSegments(
            starts, inverse, content, lengths[first_idx], keys[first_idx]
        )

    def send_segments(self, slab: pa.Table, duplicate_tags: pa.Table) -> Columns:
        texts = TextBuffer(slab["text"])
        shared = self.shared_segments(texts, duplicate_tags)
        doc_ids = (
            slab["doc_id"]
            .fill_null(_ID_LIMITS.max)
            .to_numpy()[texts.owners(shared.starts)]
        )
        records = np.empty(len(shared.content), self.record_type)
        records["segment"] = np.arange(len(records))
        records["content"], records["length"] = shared.content, shared.lengths
        records["lane"] = shared.keys & 0xFF
        records["first_doc"], records["n"] = _aggregate_groups(
            shared.distinct, doc_ids, 1, len(records)
        )
        return self.post.send(slab, records, shared.keys >> 32)

    def find_repeats(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find a bucket's repeats, subpartitioning its segments by anchor to bound memory use."""
        partition_ids = records["lane"].astype(np.int32) % (
            len(records) // _SEGMENT_BATCH_SIZE + 1
        )
        responses, source_indices = [], []
        for partition_id in np.unique(partition_ids):
            indices = np.flatnonzero(partition_ids == partition_id)
            repeats, record_idx = self._repeats_among(records[indices])
            responses.append(repeats)
            source_indices.append(indices[record_idx])
        return np.concatenate(responses), np.concatenate(source_indices)

    def _repeats_among(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        content, first_idx, inverse = np.unique(
            records["content"], return_index=True, return_inverse=True
        )
        first_docs, counts = _aggregate_groups(
            inverse, records["first_doc"], records["n"], len(content)
        )
        strings = content.view(np.uint8).reshape(-1, self.width)
        lengths = records["length"][first_idx]
        matches = find_maximal_repeats(
            strings, lengths.astype(np.int64), counts > 1, self.min_length
        )
        group_idx, _ = expand_group_indices(np.diff(matches.bounds))
        aggregates = _aggregate_groups(
            group_idx,
            first_docs[matches.string],
            counts[matches.string],
            len(matches.bounds),
        )
        repeats = np.empty(len(group_idx), _REPEAT_DTYPE)
        repeats["offset"], repeats["length"] = matches.offset, matches.length
        repeats["first_doc"], repeats["n"] = (
            aggregate[group_idx] for aggregate in aggregates
        )

        order = np.argsort(matches.string)
        offsets = counts_to_offsets(np.bincount(matches.string, minlength=len(content)))
        record_idx, repeat_idx = expand_group_indices(np.diff(offsets)[inverse])
        responses = repeats[order[offsets[inverse[record_idx]] + repeat_idx]]
        responses["segment"] = records["segment"][record_idx]
        return responses, record_idx

    def _segments(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, length and key (high 32 bits: bucket, low 32 bits: tag)."""
        starts, counts, anchors = self._anchor_runs(texts)
        # Split runs that are too long for one segment, which only occur in periodic text.
        run_idx, chunk_idx = expand_group_indices(-(-counts // self.windows))
        counts = np.minimum(counts[run_idx] - chunk_idx * self.windows, self.windows)
        hashes = (mix(anchors[run_idx]) >> np.uint64(1)).view(np.int64)
        keys = (hashes >> 32) % self.post.buckets << 32 | hashes & 0xFFFFFFFF
        return (
            starts[run_idx] + chunk_idx * self.windows,
            counts + self.min_length - 1,
            keys,
        )

    def _anchor_runs(
        self, texts: TextBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows sharing an anchor."""
        end = len(texts.data) - self.min_length + 1
        ngram_size = _anchor_bytes(self.min_length)
        overrun_starts = np.maximum(
            texts.bounds[1:] - self.min_length + 1, texts.bounds[:-1]
        )
        is_overrun = np.zeros(len(texts.data), bool)
        is_overrun[ranges(overrun_starts, texts.bounds[1:])] = True
        # Anchors are odd, so 0 is a safe sentinel for windows that run past the end of their text.
        starts = [np.empty(0, int)]
        anchors = [np.empty(0, np.uint64)]
        prev_anchor = np.uint64(0)
        for batch_start in range(0, end, _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, end)
            hashes = texts.rolling_hashes(
                batch_start, batch_end + self.windows - 1, ngram_size
            )
            min_hashes = _sliding_minimum(hashes | np.uint64(1), self.windows)
            min_hashes[is_overrun[batch_start:batch_end]] = 0
            changes = np.flatnonzero(
                min_hashes != np.append(prev_anchor, min_hashes[:-1])
            )
            starts.append(batch_start + changes)
            anchors.append(min_hashes[changes])
            prev_anchor = min_hashes[-1]
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        is_valid = anchors != 0
        return (
            starts[is_valid],
            np.diff(starts, append=end)[is_valid],
            anchors[is_valid],
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _find_duplicate_tags(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    duplicate_idx = np.flatnonzero(_is_duplicated(tags))
    return tags[duplicate_idx], duplicate_idx


def _aggregate_groups(
    groups: np.ndarray, ids: np.ndarray, counts, n_groups: int
) -> tuple[np.ndarray, ...]:
    """Return the minimum id and total count of each group."""
    min_ids = np.full(n_groups, _ID_LIMITS.max)
    totals = np.zeros(n_groups, np.int64)
    np.minimum.at(min_ids, groups, np.ascontiguousarray(ids))
    np.add.at(totals, groups, np.asarray(counts, np.int64))
    return min_ids, totals


def _iter_occurrences(
    shared: _SharedSegments, repeats: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand each distinct segment's repeats to all its copies in the slab, yielding batches."""
    repeats = repeats[np.argsort(repeats["segment"])]
    offsets = counts_to_offsets(
        np.bincount(repeats["segment"], minlength=len(shared.content))
    )
    counts = np.diff(offsets)[shared.distinct]
    for batch in blocks(counts, _OCCURRENCE_BATCH_SIZE):
        segment_idx, repeat_idx = expand_group_indices(counts[batch])
        batch_repeats = repeats[
            offsets[shared.distinct[batch][segment_idx]] + repeat_idx
        ]
        yield shared.starts[batch][segment_idx] + batch_repeats["offset"], batch_repeats
