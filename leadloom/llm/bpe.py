"""BPE encoding and decoding. Text shared between documents is encoded only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from the immediately
preceding bytes, so a passage yields the same chunks wherever it appears. A repeated chunk is
encoded in one slab, and its token ids are sent to the others. Boundaries can fall inside words,
where the tokens on either side cannot simply be concatenated, so the text around each boundary is
re-encoded until the tokens match exactly.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    blocks,
    expand_group_indices,
    list_array,
    counts_to_offsets,
    to_single_array,
    ranges,
)
from leadloom.llm.columns import select_and_cast
from leadloom.llm.slabs import Columns, Slabs, slab_id
from leadloom.llm.tokenizer import Codec, SharedTokenizer
from leadloom.operators.joins import lookup_join
from leadloom.workspace import materialize

# Rolling hash window size in bytes, and the number of positions hashed per batch.
_WINDOW = 16
_STEP = 1 << 16


def encode_documents(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 1024, decoded: bool = False
) -> DataFrame:
    """Return `(doc_id, ids)` for each full `text`, exactly as the `tokenizers` library encodes it.

    No special tokens are added, and the tokenizer file's truncation and padding are ignored.
    `chunk_bytes` sets the average chunk size and does not affect the result. If `decoded` is true,
    a `decoded` column holds the round-tripped text, avoiding a second pass with `decode_documents`.

    Null and empty texts yield no tokens. Every input row produces an output row, even if its id is
    null or duplicated. Other columns are ignored, and empty input returns no rows. A very long text
    is processed by a single task, using memory proportional to its length.
    """
    slabs = Slabs(docs)
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def encode_slab(slab: pa.Table, shared_chunks: pa.Table) -> Columns:
        texts = TextBuffer(slab["text"])
        codec = tokenizer.codec()
        ids = _splice_pieces(texts, _pieces(texts, shared_chunks, codec), codec)
        columns = {"doc_id": slab["doc_id"], "ids": ids}
        return columns | {"decoded": codec.decode(ids)} if decoded else columns

    schema = "doc_id long, ids array<int>" + ", decoded string" * decoded
    return slabs.map_with(
        encode_shared_chunks(slabs, tokenizer, chunk_bytes), encode_slab, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` with `tokenizers`, keeping special tokens.

    Returns `(doc_id, decoded)`. A null or empty list decodes to an empty string, and null or
    unknown ids are skipped.
    """
    tokenizer = SharedTokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for block in blocks(token_counts, SLICE_BYTES // 4):
                texts = tokenizer.codec().decode(batch["ids"][block])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][block], "decoded": texts}
                )

    input_df = select_and_cast(encoded_df, doc_id="long", ids="array<int>")
    return input_df.mapInArrow(decode_batches, "doc_id long, decoded string")


def encode_shared_chunks(
    slabs: Slabs, tokenizer: SharedTokenizer, chunk_bytes: int
) -> DataFrame:
    """Return `(slab, starts, length, ids)` for each repeated chunk, once per slab containing it."""
    chunk_schema = "slab long, chunk binary, length int, starts array<int>"
    chunks_df = materialize(
        slabs.map(lambda slab: _hash_distinct_chunks(slab, chunk_bytes), chunk_schema)
    )
    # Any slab containing a chunk can encode it; assigning by hash balances the load across slabs.
    assignment_hash = F.xxhash64("chunk", "slab")
    assignments_df = (
        chunks_df.groupBy("chunk", "length")
        .agg(
            F.sum(F.size("starts")).alias("uses"),
            F.min_by("slab", assignment_hash).alias("slab"),
            F.min_by(F.col("starts")[0], assignment_hash).alias("start"),
        )
        .where("uses > 1")
    )

    def encode_assigned_chunks(slab: pa.Table, assignments: pa.Table) -> Columns:
        starts = assignments["start"].to_numpy()
        chunk_texts = TextBuffer(slab["text"]).take(
            starts, starts + assignments["length"].to_numpy()
        )
        return {
            "chunk": assignments["chunk"],
            "ids": tokenizer.codec().encode(chunk_texts),
        }

    encoded_df = slabs.map_with(
        assignments_df, encode_assigned_chunks, "chunk binary, ids array<int>"
    )
    return lookup_join(chunks_df, encoded_df, "chunk", "inner").drop("chunk")


def _hash_distinct_chunks(slab: pa.Table, chunk_bytes: int) -> Columns:
    """List the slab's distinct chunks by 128-bit hash, skipping any too short to be worth reusing."""
    texts = TextBuffer(slab["text"])
    boundaries = [texts.bounds]
    scan_end = len(texts.data) - _WINDOW
    for offset in range(0, scan_end, _STEP):
        hashes = texts.rolling_hashes(offset, min(offset + _STEP, scan_end), _WINDOW)
        candidates = (
            offset
            + _WINDOW
            + np.flatnonzero(hashes < np.uint64((2**64 - 1) // chunk_bytes))
        )
        is_char_boundary = texts.data[candidates] & 0xC0 != 0x80
        in_same_text = texts.owners(candidates - _WINDOW) == texts.owners(candidates)
        boundaries.append(candidates[is_char_boundary & in_same_text])
    boundaries = np.unique(np.concatenate(boundaries)).tolist()
    starts_by_chunk = {}
    for start, end in zip(boundaries, boundaries[1:]):
        if 8 * (end - start) >= chunk_bytes:
            digest = hashlib.sha256(texts.data[start:end]).digest()[:16]
            starts_by_chunk.setdefault((digest, end - start), []).append(start)
    return {
        "slab": [slab_id(slab)] * len(starts_by_chunk),
        "chunk": [digest for digest, _ in starts_by_chunk],
        "length": [length for _, length in starts_by_chunk],
        "starts": list(starts_by_chunk.values()),
    }


@dataclass(frozen=True)
class _Encoded:
    """Byte spans `start:end` of a slab, each mapped to its token ids `ids[first:last]`."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, start: np.ndarray, end: np.ndarray, ids: pa.ListArray) -> "_Encoded":
        offsets = ids.offsets.to_numpy().astype(np.int64)
        return cls(start, end, offsets[:-1], offsets[1:], ids.values.to_numpy())

    def __getitem__(self, index) -> "_Encoded":
        spans = self.start[index], self.end[index], self.first[index], self.last[index]
        return _Encoded(*spans, self.ids)

    @property
    def count(self) -> np.ndarray:
        return self.last - self.first

    def agrees(
        self, other: "_Encoded", count: np.ndarray | int, at_end: bool
    ) -> np.ndarray:
        """Check per span whether the first `count` ids (the last, if `at_end`) match `other`."""
        matches = (count > 0) & (self.count >= count) & (other.count >= count)
        span_idx, offset = expand_group_indices(np.where(matches, count, 0))
        self_ids, other_ids = (
            spans.ids[
                (
                    spans.last[span_idx] - 1 - offset
                    if at_end
                    else spans.first[span_idx] + offset
                )
            ]
            for spans in (self, other)
        )
        matches[span_idx[self_ids != other_ids]] = False
        return matches


def _find_uncovered_spans(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of each text not covered by the given non-overlapping spans."""
    boundaries = np.unique(np.concatenate([texts.bounds, starts, ends]))
    is_gap = ~np.isin(boundaries[:-1], starts)
    return boundaries[:-1][is_gap], boundaries[1:][is_gap]


def _pieces(texts: TextBuffer, shared_chunks: pa.Table, codec: Codec) -> _Encoded:
    """Encode the gaps between the pre-encoded shared chunks and return both sets of spans."""
    start_lists = to_single_array(shared_chunks["starts"])
    chunk_idx = start_lists.value_parent_indices().to_numpy()
    starts = start_lists.flatten().to_numpy()
    ends = starts + shared_chunks["length"].to_numpy()[chunk_idx]
    gap_starts, gap_ends = _find_uncovered_spans(texts, starts, ends)
    gap_ids = codec.encode(texts.take(gap_starts, gap_ends))
    ids = pa.concat_arrays(
        [
            to_single_array(shared_chunks["ids"]).take(chunk_idx).cast(gap_ids.type),
            gap_ids,
        ]
    )
    return _Encoded.of(np.append(starts, gap_starts), np.append(ends, gap_ends), ids)


def _splice_pieces(texts: TextBuffer, pieces: _Encoded, codec: Codec) -> pa.ListArray:
    """Assemble each text's token ids from the independently encoded pieces that cover it.

    At each boundary, a margin of words is trimmed from the adjacent pieces, and the margins are
    re-encoded together as a bridge span. The rest of each piece, its core, keeps its ids. The
    result is exact if the margin alone encodes to the same ids it had in the piece, and the bridge
    leaves the token next to the core unchanged. If either check fails, the margin is doubled. A
    piece with no core left is dropped and its text becomes part of a bridge.
    """
    word_bounds = codec.word_cuts(texts)
    margin_words = np.ones(len(pieces.start), np.int64)
    while True:
        is_first = np.isin(pieces.start, texts.bounds)
        is_last = np.isin(pieces.end, texts.bounds)
        core_start_idx = (
            np.searchsorted(word_bounds, pieces.start, "right")
            - 1
            + margin_words * ~is_first
        )
        core_end_idx = (
            np.searchsorted(word_bounds, pieces.end) - margin_words * ~is_last
        )
        has_core = core_start_idx < core_end_idx
        if not has_core.all():
            pieces = pieces[has_core]
            margin_words = margin_words[has_core]
            continue
        core = word_bounds[core_start_idx], word_bounds[core_end_idx]
        heads, tails, bridges = _encode_spans(
            texts,
            codec,
            (pieces.start, core[0]),
            (core[1], pieces.end),
            _find_uncovered_spans(texts, *core),
        )
        is_valid = heads.count + tails.count <= pieces.count
        left_bridges = bridges[np.searchsorted(bridges.end, core[0][~is_first])]
        is_valid[~is_first] &= _margins_match(
            pieces[~is_first], heads[~is_first], left_bridges, at_end=False
        )
        right_bridges = bridges[np.searchsorted(bridges.start, core[1][~is_last])]
        is_valid[~is_last] &= _margins_match(
            pieces[~is_last], tails[~is_last], right_bridges, at_end=True
        )
        if is_valid.all():
            core_token_bounds = pieces.first + heads.count, pieces.last - tails.count
            return _concatenate_token_ids(
                texts, _Encoded(*core, *core_token_bounds, pieces.ids), bridges
            )
        margin_words[~is_valid] *= 2


def _margins_match(
    pieces: _Encoded, margins: _Encoded, bridges: _Encoded, at_end: bool
):
    return pieces.agrees(margins, margins.count, at_end) & bridges.agrees(
        margins, 1, not at_end
    )


def _encode_spans(
    texts: TextBuffer, codec: Codec, *span_groups: tuple
) -> list[_Encoded]:
    """Encode groups of `(starts, ends)` spans in a single codec call."""
    starts, ends = map(np.concatenate, zip(*span_groups))
    encoded = _Encoded.of(starts, ends, codec.encode(texts.take(starts, ends)))
    offsets = counts_to_offsets([len(group[0]) for group in span_groups])
    return [encoded[start:end] for start, end in zip(offsets, offsets[1:])]


def _concatenate_token_ids(
    texts: TextBuffer, cores: _Encoded, bridges: _Encoded
) -> pa.ListArray:
    byte_starts = np.append(cores.start, bridges.start)
    order = np.argsort(byte_starts)
    token_starts = np.append(cores.first, bridges.first + len(cores.ids))[order]
    counts = np.append(cores.count, bridges.count)[order]
    ids = np.append(cores.ids, bridges.ids)[ranges(token_starts, token_starts + counts)]
    return list_array(
        counts_to_offsets(counts)[np.searchsorted(byte_starts[order], texts.bounds)],
        ids,
    )
