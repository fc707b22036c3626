"""Predicate pushdown for key lists, so the database can use an index and skip unrelated rows.

Keys come from uploads and are untrusted. To prevent SQL injection, predicates contain only
characters that are safe in every dialect; a key with other characters is matched by a LIKE pattern
with wildcards in their place. A predicate may therefore return false positives, as it also can when
the database ignores case or trailing spaces. The reader filters each result to its exact keys.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

MAX_PUSHDOWN_KEYS_SETTING = "spark.leadloom.maxRequestedKeys"
DEFAULT_MAX_PUSHDOWN_KEYS = 200_000

# The longest IN list that all common databases accept.
KEYS_PER_REQUEST = 1000
PATTERNS_PER_REQUEST = 50

_UNSAFE_CHARS = re.compile(r"[^0-9A-Za-z +.@()-]+")
_MAX_LITERAL_LENGTH = 64

Key = str | int | Decimal


@dataclass(frozen=True)
class KeyPredicate:
    """A SQL predicate that matches all rows for `keys`, and possibly others."""

    condition: str
    keys: Sequence[Key]


def get_max_pushdown_keys(spark: SparkSession) -> int:
    """Return the maximum number of distinct keys to push down to a database."""
    return int(
        spark.conf.get(MAX_PUSHDOWN_KEYS_SETTING, str(DEFAULT_MAX_PUSHDOWN_KEYS))
    )


def can_push_down(column: StructField, key_type: DataType) -> bool:
    """Return whether a database can compare `column` with keys of `key_type` without a cast."""
    if key_type == column.dataType == StringType():
        return "LOB" not in column.metadata.get("jdbcClientType", "").upper()
    return all(
        isinstance(dtype, IntegralType | DecimalType)
        for dtype in (column.dataType, key_type)
    )


def key_requests(column: str, keys: Sequence[Key]) -> list[KeyPredicate]:
    """Build predicates on the quoted `column`, assigning each of the distinct `keys` to one."""
    safe_keys = [key for key in keys if _is_safe_literal(key)]
    unsafe_keys = [key for key in keys if not _is_safe_literal(key)]
    in_predicates = [
        KeyPredicate(f"{column} IN ({', '.join(map(_to_sql_literal, batch))})", batch)
        for batch in parts_of(safe_keys, KEYS_PER_REQUEST)
    ]
    like_predicates = [
        KeyPredicate(
            " OR ".join(f"{column} LIKE '{_to_like_pattern(key)}'" for key in batch),
            batch,
        )
        for batch in parts_of(unsafe_keys, PATTERNS_PER_REQUEST)
    ]
    return in_predicates + like_predicates or [KeyPredicate("1 = 0", [])]


def parts_of(items: Sequence, size: int) -> list[Sequence]:
    """Split `items` into consecutive batches of at most `size`."""
    return [items[start : start + size] for start in range(0, len(items), size)]


def _is_safe_literal(key: Key) -> bool:
    return not isinstance(key, str) or (
        len(key) <= _MAX_LITERAL_LENGTH and not _UNSAFE_CHARS.search(key)
    )


def _to_sql_literal(key: Key) -> str:
    return f"'{key}'" if isinstance(key, str) else f"{Decimal(key):f}"


def _to_like_pattern(key: str) -> str:
    return _UNSAFE_CHARS.sub(
        "%", key if len(key) <= _MAX_LITERAL_LENGTH else f"{key[:_MAX_LITERAL_LENGTH]}%"
    )
