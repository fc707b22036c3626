"""Data quality checks for report inputs: foreign keys, frequent phones and malformed phones."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import normal_phone
from leadloom.operators.joins import salted_join
from leadloom.operators.skew import find_hot_keys_per_table
from leadloom.workspace import materialize

# Maps each foreign key (`table.column`) to the referenced table, which uses the same column name.
FOREIGN_KEYS = {
    "stage_history.deal_id": "deals",
    "leads.deal_id": "deals",
    "deals.shipment_id": "shipments",
    "shipments.order_id": "purchases",
    "purchases.package_id": "packages",
    "deals.campaign_id": "campaigns",
    "leads.campaign_id": "campaigns",
    "shipments.campaign_id": "campaigns",
    "deals.contact_id": "contact_phones",
}


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """Count source rows per foreign key with a null key or zero, one or multiple target matches.

    Both sides are counted per key rather than joined, so fan-out is measured without being
    materialized, and all foreign keys share one shuffle.
    """
    key_dfs = []
    for index, (foreign_key, target) in enumerate(foreign_keys.items()):
        source, column = foreign_key.split(".")
        for table, is_source in ((source, "true"), (target, "false")):
            key_dfs.append(
                tables[table].selectExpr(
                    f"{index} AS link_no",
                    f"{column} AS key",
                    f"{is_source} AS is_source",
                )
            )
    conditions = {
        "total_rows": "true",
        "null_rows": "key IS NULL",
        "orphan_rows": "key IS NOT NULL AND targets = 0",
        "single_rows": "key IS NOT NULL AND targets = 1",
        "fanout_rows": "key IS NOT NULL AND targets > 1",
    }
    counts = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("link_no", "key")
        .agg(
            F.expr("count_if(is_source) AS sources"),
            F.expr("count_if(NOT is_source) AS targets"),
        )
        .groupBy("link_no")
        .agg(
            *[
                F.expr(f"sum(if({condition}, sources, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )
    key_names = counts.sparkSession.tvf.posexplode(F.lit(list(foreign_keys))).toDF(
        "link_no", "link"
    )
    return key_names.join(counts, "link_no", "left").drop("link_no").fillna(0)


def find_frequent_values(dfs: Sequence[DataFrame], one_in: int = 2000) -> DataFrame:
    """Find values that make up at least 1/`one_in` of the non-null rows in single-column `dfs`.

    Counts are exact and computed in one pass, with partial aggregation before the shuffle.
    """
    all_values = reduce(DataFrame.union, dfs).toDF("value").where("value IS NOT NULL")
    counts = materialize(all_values.groupBy("value").count())
    total = counts.agg(F.sum("count")).scalar()
    return counts.withColumn("total_rows", total).where(
        f"count * {one_in:d} >= total_rows"
    )


def match_phones(audience: DataFrame, known_phones: DataFrame) -> DataFrame:
    """Classify each audience phone's match as `invalid`, `exact`, `normalized` or `unknown`."""
    audience_phones = audience.select(
        "row_id", "phone", normal_phone("phone").alias("normal_phone")
    )
    raw_phones = materialize(known_phones.where("phone IS NOT NULL").distinct())
    normalized_phones = raw_phones.select(
        normal_phone("phone").alias("normal_phone")
    ).distinct()
    lookups = {"phone": raw_phones, "normal_phone": normalized_phones}
    matched = audience_phones
    for key, skewed_keys in zip(
        lookups, find_hot_keys_per_table(*[(audience_phones, key) for key in lookups])
    ):
        lookup = lookups[key].withColumn(f"known_{key}", F.lit(True))
        matched = salted_join(matched, lookup, key, "left", skewed_keys)
    match_kind_expr = """CASE
        WHEN normal_phone IS NULL THEN 'invalid'
        WHEN known_phone THEN 'exact'
        WHEN known_normal_phone THEN 'normalized'
        ELSE 'unknown'
    END AS match_kind"""
    return matched.selectExpr(*audience_phones.columns, match_kind_expr)
