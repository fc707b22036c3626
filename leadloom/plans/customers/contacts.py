"""Phone number lookups and matching for leads and contacts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.phones import PHONE_DIGITS
from leadloom.operators.joins import salted_join
from leadloom.operators.skew import hot_keys

# Entity type for each owner ID column. Contact and lead ID ranges overlap.
OWNER_ENTITIES = {"contact_id": "CONTACT", "lead_id": "LEAD"}


def phone_entries(contact_points: DataFrame, owner_col: str) -> DataFrame:
    """Return `(owner_col, phone)` rows for `contact_id` or `lead_id`, including duplicates."""
    entries = contact_points.where(
        f"entity_id = '{OWNER_ENTITIES[owner_col]}' AND type_id = 'PHONE'"
    )
    return entries.where("element_id IS NOT NULL").selectExpr(
        f"element_id AS {owner_col}", "contact_value AS phone"
    )


def join_owner_phones(
    owners: DataFrame, contact_points: DataFrame, owner_col: str
) -> DataFrame:
    """Join `owners`, which must be unique on `owner_col`, to their distinct non-null phones."""
    entries = phone_entries(contact_points, owner_col).where("phone IS NOT NULL")
    return salted_join(
        owners, entries.distinct(), owner_col, right_hot=hot_keys(entries, owner_col)
    )


def find_similar_phone_sets(df: DataFrame, name_col: str, detail_col: str) -> DataFrame:
    """Find sets of two or more `phones` that share a name and differ only at `digit_no`.

    `df` has one row per name and ten-digit `phone`. Each set is a sorted array of `(phone,
    detail_col)` structs with at most ten elements, one per value of that digit.

    Uses blocking instead of pairwise comparison. Phones that differ in one digit share the other
    half of the number, so each phone is shuffled once per half, into blocks of at most 100,000
    rows (five free digits). The few in non-singleton blocks are grouped by their remaining digits.
    """
    half_len = PHONE_DIGITS // 2
    halves_expr = f"array(right(phone, {half_len}), left(phone, {half_len}))"
    blocking_keys = [name_col, "side", "other_half"]
    return (
        df.selectExpr("*", f"posexplode({halves_expr}) AS (side, other_half)")
        .withColumn("block_size", F.count("*").over(Window.partitionBy(*blocking_keys)))
        .where("block_size > 1")
        .selectExpr(
            "*",
            f"explode(sequence(side * {half_len} + 1, (side + 1) * {half_len})) AS digit_no",
        )
        .groupBy(*blocking_keys, "digit_no", F.expr("overlay(phone, '', digit_no, 1)"))
        .agg(F.expr(f"sort_array(collect_list(struct(phone, {detail_col}))) AS phones"))
        .where("size(phones) > 1")
        .select(name_col, "digit_no", "phones")
    )
