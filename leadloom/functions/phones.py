"""Phone number validation and normalization. Jobs compare exact strings unless noted otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.settings import PLACEHOLDER_PHONE

PHONE_DIGITS = 10


def is_valid_phone(phone_col: str = "phone") -> Column:
    """Return a predicate that filters out null and placeholder phone numbers."""
    return F.col(phone_col) != PLACEHOLDER_PHONE


def normal_phone(phone: Column | str) -> Column:
    """Normalize a phone number to the ten-digit national format, or null if it is invalid.

    Handles manual-entry and spreadsheet artifacts: separators, the country code 84, a missing
    leading zero and a trailing `.0`.
    """
    digits = F.regexp_replace(phone, r"\.0\z|[^0-9]", "")
    subscriber = F.regexp_extract(digits, r"\A(?:0|84|(?!0))(?!0{9})(\d{9})\z", 1)
    return F.concat(F.lit("0"), F.nullif(subscriber, F.lit("")))
