"""Bag-of-words features built from hashed words, prefixes and suffixes."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leadloom.llm.arrays import TextBuffer, expand_group_indices, counts_to_offsets

# Byte lengths of the prefix and suffix features, which a word shares with its inflections and
# compounds. Each feature type is hashed separately.
_PREFIX_LENGTHS = (3, 4, 5, 6)
_SUFFIX_LENGTHS = (4, 5)

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
# Texts are split evenly into passages of at most this many words. Counts are divided by the square
# root of the passage length plus a smoothing prior, which stabilizes short passages.
_PASSAGE_WORDS = 1000
_PRIOR_WORDS = 20


def word_weight(passage_length: np.ndarray | float) -> np.ndarray:
    """Return the length-normalized weight of one word in a passage of `passage_length` words."""
    return 1 / np.sqrt(passage_length + _PRIOR_WORDS)


class BagOfWords:
    """A bag-of-words representation of a batch of texts, ignoring case and punctuation.

    `features` has a row of 64-bit hashes for each distinct word. `scale` holds, for each text, the
    weight of one word in the mean over that text's passages.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        texts = TextBuffer(
            pc.utf8_lower(pc.replace_substring_regex(column, _NON_ASCII_SEPARATOR, " "))
        )
        starts, ends = texts.runs(_IS_WORD_BYTE[texts.data])
        word_counts = np.diff(np.searchsorted(starts, texts.bounds))
        self._text, position = expand_group_indices(word_counts)
        self._passages = np.maximum(-(-word_counts // _PASSAGE_WORDS), 1)
        self._passage = position * self._passages[self._text] // word_counts[self._text]
        self.scale = word_weight(word_counts / self._passages) / self._passages
        self._word, hashes = pd.factorize(texts.span_hashes(starts, ends))
        occurrence_idx = np.empty(len(hashes), np.int64)
        occurrence_idx[self._word] = np.arange(len(starts))
        starts, ends = starts[occurrence_idx], ends[occurrence_idx]
        spans = [(starts, np.minimum(starts + size, ends)) for size in _PREFIX_LENGTHS]
        spans += [(np.maximum(ends - size, starts), ends) for size in _SUFFIX_LENGTHS]
        self.features = np.stack(
            [hashes, *(texts.span_hashes(*span) for span in spans)], axis=1
        )
        self.features += np.arange(len(spans) + 1, dtype=np.uint64)

    def heaviest_passages(
        self, vocabulary: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each text's maximum passage score, a length-normalized sum of feature weights."""
        word_scores = np.append(weights, 0)[self._places(vocabulary)].sum(axis=1)
        offsets = counts_to_offsets(self._passages)
        passage_sums = np.bincount(
            offsets[self._text] + self._passage, word_scores[self._word], offsets[-1]
        )
        return (
            np.maximum.reduceat(passage_sums, offsets[:-1])
            * self.scale
            * self._passages
        )

    def counts(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature counts as `(text index, vocabulary index, count)` arrays."""
        flat_indices = [np.empty(0, np.int64)]
        for vocab_indices in self._places(vocabulary).T:
            feature_idx = vocab_indices[self._word]
            flat_indices.append(
                (self._text * len(vocabulary) + feature_idx)[feature_idx >= 0]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return *np.divmod(flat_indices, max(len(vocabulary), 1)), counts

    def _places(self, vocabulary: np.ndarray) -> np.ndarray:
        """Map `features` to indices in `vocabulary`, using -1 for out-of-vocabulary features."""
        indices = pd.Index(vocabulary).get_indexer(self.features.ravel())
        return indices.reshape(self.features.shape)
