"""Task-local operations on word shingle sets: min-max hashing and exact Jaccard similarity."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leadloom.llm.arrays import (
    GOLDEN_RATIO,
    TextBuffer,
    blocks,
    expand_group_indices,
    list_array,
    mix,
    counts_to_offsets,
)
from leadloom.llm.columns import WHITESPACE

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE.encode()))
_SHINGLE_BATCH_SIZE = 1 << 15
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings for linking texts whose shingle Jaccard similarity is at least `threshold`.

    Each band holds the minima and maxima of `permutations_per_band` permutations. The band count is
    chosen so that a pair at the threshold shares no band with at most `miss_probability`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations_per_band: int = 3
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, for exact comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold ** (2 * self.permutations_per_band)
        return (
            math.ceil(math.log(self.miss_probability) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )


class ShingleSets:
    """The sorted 64-bit hashes of each text's distinct shingles: `hashes[bounds[i]:bounds[i+1]]`.

    Texts are ASCII-lowercased and tokenized on ASCII whitespace. A text with fewer than `width`
    words has one shingle, and a text without words has none.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, width: int):
        texts = TextBuffer(pc.ascii_lower(column))
        starts, ends = texts.runs(_IS_WORD_BYTE[texts.data])
        n_words = np.diff(np.searchsorted(starts, texts.bounds))
        # Zero-pad each text so that a short text still produces one full-width shingle.
        offsets = counts_to_offsets(n_words + width)
        word_hashes = np.zeros(offsets[-1] + width, np.uint64)
        text_idx, word_idx = expand_group_indices(n_words)
        word_hashes[offsets[text_idx] + word_idx] = texts.span_hashes(starts, ends)
        shingles = word_hashes[:-width].copy()
        for shift in range(1, width):
            shingles *= GOLDEN_RATIO
            shingles += word_hashes[shift : shift - width]
        counts = np.maximum(n_words - width + 1, n_words > 0)
        sorted_shingles = [
            np.sort(shingles[start : start + n])
            for start, n in zip(offsets.tolist(), counts.tolist())
        ]
        hashes = np.concatenate([shingles[:0], *sorted_shingles])
        set_idx = expand_group_indices(counts)[0]
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (set_idx[1:] != set_idx[:-1])
        self.hashes = hashes[is_first]
        self.owners = set_idx[is_first]
        self.sizes = np.bincount(self.owners, minlength=len(texts))
        self.bounds = counts_to_offsets(self.sizes)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each shingle set."""
        sets = np.split(self.hashes, self.bounds[1:-1])
        return [hashlib.sha256(members).digest()[:16] for members in sets]

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return the minimum and maximum hash per set and permutation, or zeros for an empty set.

        Two sets match on either value with probability equal to their similarity, which halves the
        permutations needed (Ji et al., "Min-max hash for Jaccard similarity", 2013).
        """
        seeds = mix(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO)
        factors = (seeds >> np.uint64(32)).astype(np.uint32) | 1
        shifts = seeds.astype(np.uint32)
        values = mix(self.hashes).astype(np.uint32)
        non_empty_idx = np.flatnonzero(self.sizes)
        min_max_hashes = np.zeros((len(self.sizes), n_permutations, 2), np.uint32)
        for block in blocks(self.sizes[non_empty_idx], _SHINGLE_BATCH_SIZE):
            set_idx = non_empty_idx[block]
            offsets = self.bounds[set_idx] - self.bounds[set_idx[0]]
            members = values[self.bounds[set_idx[0]] : self.bounds[set_idx[-1] + 1]]
            for perm_idx, (factor, shift) in enumerate(zip(factors, shifts)):
                permuted = members * factor
                permuted += shift
                min_max_hashes[set_idx, perm_idx, 0] = np.minimum.reduceat(
                    permuted, offsets
                )
                min_max_hashes[set_idx, perm_idx, 1] = np.maximum.reduceat(
                    permuted, offsets
                )
        return min_max_hashes

    def band_keys(self, config: SimilarityConfig) -> np.ndarray:
        """Return each set's LSH keys: a 64-bit hash of each signature band and its index."""
        n_bands = config.bands
        band_size = config.permutations_per_band
        min_max_pairs = (
            self.signatures(n_bands * band_size)
            .view(np.uint64)
            .reshape(-1, n_bands, band_size)
        )
        keys = mix(np.arange(n_bands, dtype=np.uint64))
        for perm_idx in range(band_size):
            keys = mix(keys + min_max_pairs[:, :, perm_idx])
        return keys.view(np.int64)

    def clusters(self, threshold: Fraction) -> np.ndarray:
        """Label each set with the lowest index in its connected component at `threshold`."""
        intersection_sizes = self._intersections()
        union_sizes = self.sizes[:, None] + self.sizes - intersection_sizes
        adjacency = (intersection_sizes > 0) & (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        roots = np.arange(len(adjacency))
        unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
        while unvisited.any():
            root = unvisited.argmax()
            frontier = np.array([root])
            while len(frontier):
                roots[frontier], unvisited[frontier] = root, False
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        return roots

    def differences(self, is_reference: np.ndarray) -> pa.ListArray:
        """Return each set's symmetric difference with the shingles found in most reference sets.

        This delta encoding preserves the symmetric difference between any two sets, and is much
        smaller than the full sets for pages that share a template.
        """
        shingles, doc_freq = np.unique(
            self.hashes[is_reference[self.owners]], return_counts=True
        )
        majority_shingles = shingles[2 * doc_freq > is_reference.sum()]
        deltas = [
            np.setxor1d(members, majority_shingles, True)
            for members in np.split(self.hashes, self.bounds[1:-1])
        ]
        return list_array(
            counts_to_offsets(list(map(len, deltas))),
            np.concatenate(deltas).view(np.int64),
        )

    def _intersections(self) -> np.ndarray:
        """Compute pairwise intersection sizes from the incidence matrix of shared shingles."""
        _, shingle_idx, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq > 1
        row_idx = self.owners[is_shared[shingle_idx]]
        col_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
        intersection_sizes = np.zeros((len(self.sizes),) * 2, np.int64)
        n_shared = int(is_shared.sum())
        for start in range(0, n_shared, _COLUMN_BATCH_SIZE):
            in_batch = (col_idx >= start) & (col_idx < start + _COLUMN_BATCH_SIZE)
            incidence = np.zeros(
                (len(intersection_sizes), min(_COLUMN_BATCH_SIZE, n_shared - start)),
                np.float32,
            )
            incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return intersection_sizes


def find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the left and right row indices of pairs with Jaccard similarity >= `threshold`.

    Both tables must have `n_shingles` and `differences` columns.
    """
    deltas = [table["differences"].combine_chunks() for table in (left, right)]
    values = [delta.flatten().to_numpy() for delta in deltas]
    row_indices = [
        expand_group_indices(delta.value_lengths().to_numpy())[0] for delta in deltas
    ]
    if left is right:
        shared_hashes = pd.unique(values[0][pd.Index(values[0]).duplicated()])
    else:
        shared_hashes = np.intersect1d(*map(pd.unique, values))
    col_indices = [pd.Index(shared_hashes).get_indexer(hashes) for hashes in values]
    sym_diff_sizes = np.add.outer(
        *[delta.value_lengths().to_numpy() for delta in deltas]
    ).astype(np.int64)
    for start in range(0, len(shared_hashes), _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, len(shared_hashes) - start)
        incidence = [np.zeros((len(delta), width), np.float32) for delta in deltas]
        for matrix, row_idx, col_idx in zip(incidence, row_indices, col_indices):
            in_batch = (col_idx >= start) & (col_idx < start + width)
            matrix[row_idx[in_batch], col_idx[in_batch] - start] = 1
        sym_diff_sizes -= 2 * (incidence[0] @ incidence[1].T).astype(np.int32)
    total_sizes = np.add.outer(
        left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    return np.nonzero(
        sym_diff_sizes * (denominator + numerator)
        <= total_sizes * (denominator - numerator)
    )
