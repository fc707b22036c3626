"""Helpers for cleaning, matching and truncating text."""

from collections.abc import Collection, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code points invalid in spreadsheet files: all below 32 except tab, line feed and carriage return.
CONTROL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
WHITE_SPACE = r"\p{IsWhite_Space}"


def remove_control_characters(text: Column | str) -> Column:
    """Remove the control characters that spreadsheets reject."""
    return F.regexp_replace(text, CONTROL_CHARACTERS, "")


def clean_text_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Remove control characters from all string columns except those in `keep`."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    ]
    return df.withColumns(
        {name: remove_control_characters(name) for name in string_cols}
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or only whitespace; null input returns null."""
    return text.rlike(rf"\A{WHITE_SPACE}*\z")


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains `substring`, ignoring case; null input returns false."""
    return F.coalesce(F.lower(text).contains(substring.lower()), F.lit(False))


def find_keywords(text: Column | str, keywords: Sequence[str]) -> Column:
    """Return an array of the `keywords` found in `text`, ignoring case."""
    return F.array_compact(
        F.array(*[F.when(contains_ignore_case(text, word), word) for word in keywords])
    )


def shorten_label(
    text: Column | str, fragments: Sequence[str], max_length: int = 40
) -> Column:
    """Remove `fragments` in order, then truncate with an ellipsis if longer than `max_length`."""
    label = F.col(text) if isinstance(text, str) else text
    for fragment in fragments:
        label = F.replace(label, F.lit(fragment), F.lit(""))
    truncated = F.concat(F.substring(label, 1, max_length - 3), F.lit("..."))
    return F.when(F.length(label) > max_length, truncated).otherwise(label)


def name_key(name: Column | str) -> Column:
    """Lowercase a person's name, strip accents and control characters, and normalize whitespace."""
    decomposed = _normalize_nfd(F.lower(remove_control_characters(name)))
    return normalize_whitespace(
        F.translate(F.regexp_replace(decomposed, r"\p{M}", ""), "đ", "d")
    )


def _normalize_nfd(text: Column) -> Column:
    """Apply Unicode NFD normalization, which Spark lacks, with one Arrow kernel call per batch."""

    @F.arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    return decompose(text)
