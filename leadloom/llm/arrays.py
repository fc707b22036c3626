"""NumPy views of Arrow texts, and the hashes and index arithmetic that tasks use on them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How much text a task works on at a time. A longer text is still taken whole.
SLICE_BYTES = 4 << 20
# What a row counts beyond its text, so that a slice holds no more than 65,536 rows.
ROW_BYTES = 64

# The constants of the SplitMix64 generator: its increment and the two factors of its output mix.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_FACTORS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_FACTORS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of groups of these sizes: its group, and its number within the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions of all the half-open ranges, one range after the other."""
    offsets = counts_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def blocks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive blocks, each lighter than `limit` without its last item."""
    firsts = np.flatnonzero(
        np.diff(counts_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(weights)])


def label_connected_components(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` nodes, the least one that the edges `(a, b)` connect it to."""
    roots = np.arange(size)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[a] != roots[b]
        a, b = roots[a[apart]], roots[b[apart]]
    return roots


def slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces with about `limit` bytes in their column `text`."""
    for batch in batches:
        weights = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        yield from (batch[block] for block in blocks(weights, limit))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The lists `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a batch or of a table as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


class TextBuffer:
    """Texts without nulls as one array of UTF-8 bytes: text i is `data[bounds[i]:bounds[i+1]]`."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        array = to_single_array(column).cast(pa.large_binary())
        self.bounds = counts_to_offsets(pc.binary_length(array).to_numpy())
        size = int(self.bounds[-1])
        padded = np.zeros(size + 8, np.uint8)
        if size:
            _, offsets, content = array.buffers()
            first = np.frombuffer(offsets, np.int64, 1, 8 * array.offset)[0]
            padded[:size] = np.frombuffer(content, np.uint8, size, first)
        self.data = padded[:size]
        # The eight bytes from every position on, as one number.
        self._lanes = np.ndarray((size + 1,), "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def runs(self, is_marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends of the longest runs of marked bytes within each text."""
        inside = np.concatenate([[False], is_marked, [False]])
        edges = inside[1:] != inside[:-1]
        edges[self.bounds] = True
        return np.flatnonzero(edges & inside[1:]), np.flatnonzero(edges & inside[:-1])

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of each span."""
        spans = [
            self.data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())
        ]
        return pa.array(spans, pa.binary())

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; spans must not be empty."""
        lengths = ends - starts
        span, lane = expand_group_indices((lengths + 7) >> 3)
        surplus = np.maximum(8 * lane + 8 - lengths[span], 0)
        values = self._lanes[starts[span] + 8 * lane] << (8 * surplus).view(np.uint64)
        values += (8 * lane + surplus + 1).view(np.uint64) * GOLDEN_RATIO
        return np.add.reduceat(mix(values), np.flatnonzero(lane == 0))

    def rolling_hashes(self, first: int, last: int, width: int) -> np.ndarray:
        """A polynomial hash of the `width` bytes, a multiple of 8, from each of `first:last` on."""
        lanes = mix(self._lanes[first : last + width - 8] + GOLDEN_RATIO)
        hashes = lanes[: last - first].copy()
        for shift in range(8, width, 8):
            hashes *= GOLDEN_RATIO
            hashes += lanes[shift : shift + len(hashes)]
        return hashes
