"""Counts and digests for validating formatted conversations against their source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_PATH_KEYS = ("conv_id", "branch")
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "branch": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def summarize_paths(parts_df: DataFrame) -> DataFrame:
    """Aggregate the parts returned by `parse_formatted_chats` into one row per conversation path.

    `turns_sha256` hashes every role and text, each followed by a newline. `loss_sha256` hashes the
    texts selected by the loss mask. Single-part paths are hashed before the shuffle. SHA-256 is
    sequential, so multi-part paths are hashed incrementally in order and never fully held in memory.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _summarize_path(path_key, parts)
            for path_key, parts in groupby(rows, itemgetter(*_PATH_KEYS))
        )
        for summary_batch in batched(summaries, 10_000):
            yield pa.record_batch(list(zip(*summary_batch)), _SUMMARY_SCHEMA)

    partitioned_df = _hash_complete_paths(parts_df).repartition(*_PATH_KEYS)
    sorted_df = partitioned_df.sortWithinPartitions(*_PATH_KEYS, "turns_before")
    return sorted_df.mapInArrow(summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA))


def _hash_complete_paths(parts_df: DataFrame) -> DataFrame:
    """Return each part's `lines` and `loss` text, or their digests if it is a complete path."""
    lines = F.expr(
        "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"
    )
    loss_text = F.array_join("loss_texts", "")
    is_complete = F.size("turns") == F.col("n_turns")
    return parts_df.select(
        *_PATH_KEYS,
        "n_turns",
        "turns_before",
        "n_chars",
        F.length(loss_text).alias("loss_chars"),
        is_complete.alias("is_whole"),
        F.when(is_complete, F.sha2(lines, 256)).otherwise(lines).alias("lines"),
        F.when(is_complete, F.sha2(loss_text, 256)).otherwise(loss_text).alias("loss"),
    )


def _summarize_path(path_key: tuple, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    loss_chars = n_chars = 0
    for part in parts:
        if part["is_whole"]:
            return *path_key, *itemgetter(
                "n_turns", "lines", "loss_chars", "loss", "n_chars"
            )(part)
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss"].encode())
        loss_chars += part["loss_chars"]
        n_chars += part["n_chars"]
    return (
        *path_key,
        part["n_turns"],
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
    )
