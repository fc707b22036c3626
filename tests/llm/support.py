"""Synthetic corpora and shared test assertions."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import records, sort_rows

# Synthetic edge cases for a text column.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "İstanbul ΣΑΣ straße 😀🎉 中文 \u017fecret \u212a",
    "J\u030c e\u0301 \u0301 no\u00a0break\u2003em \u00a0 \u2028",
    "nul\x00byte \x1c\x1f\x85 it's <|endoftext|>x <|startoftext|> 'll 12345",
]


def documents(
    spark: SparkSession, docs: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` tuples."""
    ids, texts = zip(*docs) if docs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns for the space-separated `names` and edge-case names, each holding its name."""
    extra_cols = [*names.split(), "input_0", "id_key", "a.b", "twice", "twice"]
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in extra_cols])


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text that mixes synthetic words with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ré vo zu pi dä go".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def get_vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_with_reference_tokenizer(
    path: str, texts: list[str | None]
) -> list[list[int]]:
    """Return token IDs from the `tokenizers` library, encoding each text without chunking."""
    inputs = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(inputs, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def assert_packed(result: DataFrame, docs: list[tuple], capacity: int) -> int:
    """Assert that all pieces are packed contiguously into sequences; return the sequence count."""
    expected = []
    for (doc_id, _), ids in zip(
        docs,
        encode_with_reference_tokenizer(
            get_vocabulary_path(), [text for _, text in docs]
        ),
    ):
        for piece, start in enumerate(range(0, len(ids) + 1, capacity)):
            piece_tokens = np.array([*ids, 1][start : start + capacity], "<u4")
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    rows = records(result)
    actual = [
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(size <= capacity for size in sequence_lengths.values())
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)
