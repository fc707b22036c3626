"""Business rules for routing customers to campaigns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import WHITE_SPACE, contains_ignore_case
from leadloom.settings import BUYERS, NON_BUYERS, ROUTING_RULES, RoutingRules

STAGE_CLASSES = ("Lead", "Deal")
BUYER_TYPES = ("nobuy", "isbuy", "isbuy_2sp")


def stage_class(stage_name_col: str = "stage_name") -> Column:
    """Classify stages L5 to L8 as `Deal`, ignoring leading padding; others and null as `Lead`."""
    is_deal_stage = F.col(stage_name_col).rlike(rf"\A[{WHITE_SPACE}\x1C-\x1F]*L[5-8]")
    return F.when(is_deal_stage, "Deal").otherwise("Lead")


def buyer_type(product_count_col: str = "product_rank") -> Column:
    """Return `isbuy_2sp` for two or more products, `isbuy` for one, otherwise `nobuy`."""
    count = F.col(product_count_col)
    return F.when(count >= 2, "isbuy_2sp").when(count == 1, "isbuy").otherwise("nobuy")


def product_key(product_group: Column | str, keys: Sequence[str]) -> Column:
    """Return the first of `keys` found in the product group name, ignoring case, or null."""
    matches = [F.when(contains_ignore_case(product_group, key), key) for key in keys]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def target_campaign(rules: RoutingRules = ROUTING_RULES) -> Column:
    """Derive the campaign name from `stage_name`, `product_rank`, `product_group` and `tier`.

    Buyers of a single product with no dedicated campaign fall back to the non-buyer campaign. The
    result is null when `tier` is null.
    """
    stage, rank = stage_class(), F.col("product_rank")
    key = product_key("product_group", rules.product_keys)
    multi_product = F.concat(
        F.lit(f"{rules.general_prefix}isbuy_"), stage, F.lit("_2sp")
    )
    single_product = F.concat(
        F.lit(f"{rules.product_prefix}isbuy_"), key, F.lit("_"), F.lower(stage)
    )
    non_buyer = F.concat(F.lit(f"{rules.general_prefix}nobuy_"), stage)
    base_name = F.coalesce(
        F.when(rank >= 2, multi_product).when(rank == 1, single_product), non_buyer
    )
    return F.concat(base_name, F.lit("_c"), "tier")


def is_campaign_mismatch(campaign_col: str, has_bought: Column) -> Column:
    """Flag buyers in campaigns only for non-buyers, and non-buyers in campaigns only for buyers."""
    targets_buyers = contains_ignore_case(campaign_col, BUYERS)
    return (targets_buyers != contains_ignore_case(campaign_col, NON_BUYERS)) & (
        targets_buyers != has_bought
    )


def classify_correlation(
    correlation_col: str = "correlation", threshold: float = 0.1
) -> Column:
    """Classify a correlation as `undefined`, `none`, `negative` or `positive`."""
    value = F.col(correlation_col)
    return (
        F.when(value.isNull(), "undefined")
        .when(F.abs(value) < threshold, "none")
        .when(value < 0, "negative")
        .otherwise("positive")
    )
