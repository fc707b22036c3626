"""A blocked Bloom filter that is built on the executors and applied map-side.

Each key sets a few bits within one 64-bit word, so a membership test is one lookup and one
comparison (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
The words are aggregated from the keys and stored as a table of pages. Filtering is a broadcast
semi-join with that table, which runs in generated code and avoids a shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from leadloom.workspace import materialize

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 16
# Below this, the false positive rate exceeds 40% and the filter is not worth broadcasting.
MIN_BITS_PER_KEY = 2
_PAGE_WORDS = 1024


def get_hash_input_type(key_type: DataType) -> str | None:
    """Return the type to cast keys to so that equal keys hash equally, or None if unsupported."""
    if isinstance(key_type, IntegralType):
        return "long"
    return "string" if key_type == StringType() else None


class BloomFilter:
    """A Bloom filter over the string or integer column `key` of `keys_df`, capped at `max_bytes`.

    `distinct_keys` sizes the filter. An inaccurate estimate affects only the false positive rate.
    """

    def __init__(
        self, keys_df: DataFrame, key: str, distinct_keys: int, max_bytes: int
    ):
        self._key = key
        self._type = get_hash_input_type(keys_df.select(key).schema[0].dataType)
        self._words = max(
            1, min(distinct_keys * BITS_PER_KEY // 64 + 1, max_bytes // 8)
        )
        optimal_num_hashes = round(
            math.log(2) * 64 * self._words / max(distinct_keys, 1)
        )
        self._bits_set = min(max(optimal_num_hashes, 1), 6)
        self.size_bytes = 8 * self._words

        zero_words = keys_df.sparkSession.range(self._words).selectExpr(
            "id AS word", "0L AS bits"
        )
        self._pages = materialize(
            zero_words.union(
                keys_df.where(F.col(key).isNotNull()).select(self._word(), self._bits())
            )
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy(F.expr(f"word div {_PAGE_WORDS} AS _page"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(word, bits))).bits AS _page_words"
                )
            )
        )

    def filter(self, df: DataFrame, keep: bool = True) -> DataFrame:
        """Return matching rows, including false positives, or their complement if `keep` is False."""
        if get_hash_input_type(df.select(self._key).schema[0].dataType) != self._type:
            return df if keep else df.limit(0)
        word_index, mask = self._word(), self._bits()
        stored_word = F.get("_page_words", (word_index % _PAGE_WORDS).cast("int"))
        page_matches = F.col("_page") == F.call_function(
            "div", word_index, F.lit(_PAGE_WORDS)
        )
        might_contain = (
            page_matches
            & F.col(self._key).isNotNull()
            & (stored_word.bitwiseAND(mask) == mask)
        )
        return df.join(
            F.broadcast(self._pages),
            might_contain,
            "left_semi" if keep else "left_anti",
        )

    def _word(self) -> Column:
        return F.expr(
            f"pmod(xxhash64(CAST({self._key} AS {self._type})), {self._words}L)"
        )

    def _bits(self) -> Column:
        hash_expr = f"xxhash64(1, CAST({self._key} AS {self._type}))"
        bit_positions = [
            f"int(shiftright({hash_expr}, {6 * i}) & 63)" for i in range(self._bits_set)
        ]
        return F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )
