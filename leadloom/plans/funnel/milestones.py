"""Funnel progress and milestone timestamps for deals.

Stage history is by far the largest table. It is always aggregated to one row per deal, starting
map-side, before it is joined to any other large table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.recency import id_of_recency, recency
from leadloom.operators.joins import lookup_join, salted_join
from leadloom.operators.key_filter import KeyFilter
from leadloom.operators.skew import hot_keys, find_hot_keys_per_table
from leadloom.plans.customers.contacts import phone_entries
from leadloom.settings import SALES_FUNNEL, Funnel
from leadloom.workspace import materialize

# A broadcastable phone list prefilters deals only if they outnumber it by more than this factor.
SELECTIVE_LIST_RATIO = 20
# A larger list prefilters deals unless it matches more than this fraction of contact phone entries.
MAX_PREFILTER_FRACTION = 0.75


def filter_funnel_stages(stages: DataFrame, funnel: Funnel = SALES_FUNNEL) -> DataFrame:
    """Filter the status lists to the stages of `funnel`."""
    return stages.where(
        (F.col("category_id") == funnel.category_id)
        & F.col("entity_id").like(funnel.list_pattern)
        & F.col("stage_sort").between(funnel.min_sort, funnel.max_sort)
    )


def filter_funnel_deals(deals: DataFrame, funnel: Funnel = SALES_FUNNEL) -> DataFrame:
    """Return the deals currently in `funnel`."""
    return deals.where(F.col("category_id") == funnel.category_id)


def stage_sort_orders(stages: DataFrame, funnel: Funnel = SALES_FUNNEL) -> DataFrame:
    """Return `(stage_id, stage_sort)` rows, keeping the highest sort order for duplicate stages."""
    by_id = filter_funnel_stages(stages, funnel).groupBy(
        F.expr("status_id AS stage_id")
    )
    return by_id.agg(F.expr("max(stage_sort) AS stage_sort"))


def milestone_aggregates(funnel: Funnel = SALES_FUNNEL) -> list[Column]:
    """Build aggregates for when each level was first reached or, if skipped, first exceeded."""
    return [
        F.expr(f"min(if(stage_sort >= {sort_order}, entered_at, NULL)) AS {name}")
        for name, sort_order in funnel.milestones.items()
    ]


def deal_milestones(
    deals: DataFrame,
    stage_history: DataFrame,
    stages: DataFrame,
    funnel: Funnel = SALES_FUNNEL,
) -> DataFrame:
    """Return deals that entered a funnel stage, with milestones, `furthest_sort` and `entries`."""
    progress = (
        stage_history.join(stage_sort_orders(stages, funnel), "stage_id")
        .groupBy("deal_id")
        .agg(
            *milestone_aggregates(funnel),
            F.expr("max(stage_sort) AS furthest_sort"),
            F.expr("count(*) AS entries"),
        )
    )
    return filter_funnel_deals(deals, funnel).join(progress, "deal_id")


def with_family(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add each row's campaign family as `level2`."""
    return df.join(campaigns.select("campaign_id", "level2"), "campaign_id", "left")


def milestones_by_phone(
    deals: DataFrame,
    stage_history: DataFrame,
    stages: DataFrame,
    contact_points: DataFrame,
    campaigns: DataFrame,
    funnel: Funnel = SALES_FUNNEL,
) -> DataFrame:
    """Return milestones per deal and contact phone, with a null phone if there is none."""
    entries = phone_entries(contact_points, "contact_id")
    deal_hot_keys, phone_hot_keys = find_hot_keys_per_table(
        (filter_funnel_deals(deals, funnel), "contact_id"), (entries, "contact_id")
    )
    phones = entries.distinct()
    if phone_hot_keys:
        # Recheck skew after deduplication so duplicates alone don't replicate a contact's deals.
        phones = materialize(phones)
        phone_hot_keys = hot_keys(phones, "contact_id")
    milestones = with_family(
        deal_milestones(deals, stage_history, stages, funnel), campaigns
    )
    return salted_join(
        milestones, phones, "contact_id", "left", deal_hot_keys, phone_hot_keys
    ).selectExpr(
        "deal_id",
        "phone",
        "stage_id",
        "level2",
        "date(created_at) AS created_day",
        *funnel.milestones,
        "furthest_sort",
    )


def stage_by_phone(
    deals: DataFrame,
    stage_history: DataFrame,
    stages: DataFrame,
    contact_points: DataFrame,
    funnel: Funnel = SALES_FUNNEL,
    phones: KeyFilter | DataFrame | None = None,
) -> DataFrame:
    """Return the furthest stage of each phone's latest deal, optionally limited to `phones`.

    This can differ from the deal's current stage and from the furthest across all of the phone's
    deals. An undated deal counts as the latest. Deals are reduced to one per contact before the
    phone join, so a contact with many deals and phones yields no more rows than it has phones.
    """
    phone_filter = KeyFilter.of(phones, "phone")
    entries, deals, stage_history = _prefilter_by_phones(
        phone_filter,
        phone_entries(contact_points, "contact_id").dropna(),
        filter_funnel_deals(deals, funnel).select(
            "deal_id", "contact_id", "category_id", "created_at"
        ),
        stage_history,
    )
    latest_deal_aggs = [
        F.expr("max(recency) AS recency"),
        F.expr("max_by(furthest_sort, recency) AS furthest_sort"),
    ]
    per_contact = (
        deal_milestones(deals, stage_history, stages, funnel)
        .withColumn("recency", recency("created_at", "deal_id"))
        .groupBy("contact_id")
        .agg(*latest_deal_aggs)
    )
    per_phone = (
        lookup_join(entries, per_contact, "contact_id", "inner")
        .groupBy("phone")
        .agg(*latest_deal_aggs)
        .withColumns(
            {"deal_id": id_of_recency("recency"), "stage_sort": F.col("furthest_sort")}
        )
    )
    stages_by_sort = filter_funnel_stages(stages, funnel).groupBy("stage_sort")
    return (
        phone_filter.filter_result(per_phone)
        .join(
            stages_by_sort.agg(F.expr("min(stage_name) AS stage_name")),
            "stage_sort",
            "left",
        )
        .select("phone", "deal_id", "stage_sort", "stage_name")
    )


def _prefilter_by_phones(
    phone_filter: KeyFilter,
    entries: DataFrame,
    deals: DataFrame,
    stage_history: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Push the phone filter down to phone entries and, if selective, to deals and stage history."""
    if (
        phone_filter.is_small
        and phone_filter.row_count * SELECTIVE_LIST_RATIO >= deals.count()
    ):
        return phone_filter.filter_input(entries), deals, stage_history
    filtered_entries, contact_filter = phone_filter.follow(entries, "contact_id")
    if (
        phone_filter.bloom
        and contact_filter.row_count > MAX_PREFILTER_FRACTION * entries.count()
    ):
        return filtered_entries, deals, stage_history
    filtered_deals, deal_filter = contact_filter.follow(deals, "deal_id")
    return filtered_entries, filtered_deals, deal_filter.filter_input(stage_history)
