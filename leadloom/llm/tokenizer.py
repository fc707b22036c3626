"""Tokenize text columns using a `tokenizers` vocabulary file."""

import os
import re
import string
from collections import deque
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from leadloom.llm.arrays import (
    ROW_BYTES,
    TextBuffer,
    blocks,
    list_array,
    counts_to_offsets,
    to_single_array,
)

# Size limits for the per-worker cache of encoded words and for the input to each `tokenizers`
# call. The library uses on the order of a hundred bytes of memory per input byte.
CACHE_BYTES = 64 << 20
_CALL_BYTES = 256 << 10

# ASCII whitespace and control bytes, plus the UTF-8 lead bytes of all non-ASCII whitespace.
_MAY_BEGIN_SPACE = [*range(33), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = "It's one,  two.\n\nThree, four. 45 6 .\n- six \n\tÉté\n/ end "


class SharedTokenizer:
    """A tokenizer definition that is read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def codec(self) -> "Codec":
        """Return this worker's codec, cached in the broadcast value for reuse by later tasks."""
        state = self._shared.value
        if "codec" not in state:
            state["codec"] = Codec(state["definition"])
        return state["codec"]


class Codec:
    """Encode and decode like `tokenizers`, without adding special tokens, truncating or padding.

    Most tokenizers never merge across a space. For those, each distinct word is encoded once.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        added_lead_bytes = [token.content.encode()[0] for token in self._added]
        self._begins_word = ~np.isin(
            np.arange(256), _MAY_BEGIN_SPACE + added_lead_bytes
        )
        self._words_are_independent = self._splits_at_words()
        self._cache: deque[pa.RecordBatch] = deque()
        self._cached_bytes = 0

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        """Return the token ids of each text. Inputs must be non-null strings or UTF-8 bytes."""
        if not self._words_are_independent:
            return self._ask_library(to_single_array(texts).cast(pa.string()))
        words, word_offsets = self._words(TextBuffer(texts))
        dict_encoded = words.dictionary_encode()
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(ids.offsets.to_numpy()[word_offsets], ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        in_vocab[in_vocab] = self._tokens.is_valid().to_numpy(zero_copy_only=False)[
            flat_ids[in_vocab]
        ]
        offsets = counts_to_offsets(in_vocab)[
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                list_array(offsets, self._tokens.take(flat_ids[in_vocab])), " "
            )
        id_lists = list_array(offsets, flat_ids[in_vocab]).to_pylist()
        return pa.array(
            self._tokenizer.decode_batch(id_lists, skip_special_tokens=False),
            pa.string(),
        )

    def word_cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return the offsets of text boundaries and of spaces or newlines known to precede a word.

        A comma or period between an ASCII letter and such a separator is treated as its own word.
        """
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        spaces = spaces[self._begins_word[data[spaces + 1]]]
        punctuation = spaces[spaces > 1] - 1
        punctuation = punctuation[
            (data[punctuation] == ord(",")) | (data[punctuation] == ord("."))
        ]
        is_boundary[spaces] = is_boundary[
            punctuation[_IS_ASCII_LETTER[data[punctuation - 1]]]
        ] = True
        is_boundary[texts.bounds - 1] = False
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _words(self, texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
        """Split at `word_cuts` and return the word array and each text's offset into it."""
        boundaries = self.word_cuts(texts)
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(texts.data),
        ]
        words = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
        return words, np.searchsorted(boundaries, texts.bounds)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        indices, ids = [], []
        if self._cache:
            cache = pa.Table.from_batches(self._cache)
            hit_indices = pc.index_in(cache["word"], words)
            indices.append(hit_indices.drop_null().to_numpy())
            ids.extend(cache["ids"].filter(hit_indices.is_valid()).chunks)
        indices.append(np.delete(np.arange(len(words)), indices[0] if indices else []))
        uncached_words = words.take(indices[-1])
        ids.append(self._ask_library(uncached_words))
        self._remember(pa.record_batch({"word": uncached_words, "ids": ids[-1]}))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(indices)))

    def _remember(self, entries: pa.RecordBatch) -> None:
        if len(entries):
            self._cache.append(entries)
            self._cached_bytes += entries.nbytes
        while self._cached_bytes > CACHE_BYTES:
            self._cached_bytes -= self._cache.popleft().nbytes

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        counts, ids = [], [np.empty(0, np.int32)]
        for block in blocks(
            pc.binary_length(texts).to_numpy() + ROW_BYTES, _CALL_BYTES
        ):
            strings = texts[block].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            counts.extend(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
        return list_array(counts_to_offsets(counts), np.concatenate(ids))

    def _splits_at_words(self) -> bool:
        """Check whether splitting a text into words first leaves its pre-tokenization unchanged."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(
            token.lstrip or token.rstrip or re.search(r"\s|[.,]$", token.content)
            for token in self._added
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        words, _ = self._words(TextBuffer(pa.array([_PROBE_TEXT])))
        return pre_tokenize(_PROBE_TEXT) == [
            piece for word in words.to_pylist() for piece in pre_tokenize(word)
        ]
