"""Routing validation: order forecasts, control group assignment and misrouting detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import is_valid_phone
from leadloom.functions.rules import is_campaign_mismatch
from leadloom.functions.text import find_keywords
from leadloom.operators.asof import with_event_measures
from leadloom.operators.ordered import (
    with_window_measures,
    last_seen,
    row_number,
    running_sum,
)
from leadloom.plans.attribution.matching import (
    is_outcome_known,
    ordered_within_window,
    with_next_order,
)
from leadloom.plans.conversion.counts import filter_dated_rows
from leadloom.settings import SEED, SEGMENTS
from leadloom.workspace import materialize


def forecast_orders(
    routed: DataFrame, campaigns: DataFrame, report_rows: DataFrame
) -> DataFrame:
    """Return row counts, an existence flag and expected orders for each routed campaign.

    Campaign names are built from raw tier values, so a tier like `1.0` yields an unknown campaign.
    The forecast uses the share of past assignments that converted within the order window.
    Placeholder phones and assignments too recent to have a known outcome are excluded.
    """
    historical_counts = (
        with_next_order(report_rows.where(is_valid_phone()))
        .where(is_outcome_known(report_rows))
        .groupBy("campaign_name")
        .agg(
            F.expr("count(*) AS handouts"),
            F.count_if(ordered_within_window()).alias("ordered"),
        )
    )
    known_campaigns = campaigns.selectExpr(
        "campaign_name", "true AS is_known"
    ).distinct()
    return (
        routed.groupBy(F.expr("campaign_mapped AS campaign_name"))
        .agg(
            F.expr("count(*) AS list_rows"),
            F.count_if(is_valid_phone()).alias("callable_rows"),
        )
        .join(historical_counts, "campaign_name", "left")
        .join(known_campaigns, "campaign_name", "left")
        .selectExpr(
            "campaign_name AS campaign_mapped",
            "is_known IS TRUE AS campaign_exists",
            "list_rows",
            "callable_rows",
            "coalesce(handouts, 0) AS past_handouts",
            "ordered / handouts * callable_rows AS expected_orders",
        )
    )


def assign_control_group(
    routed: DataFrame, holdout_interval: int = 10, seed: int = SEED
) -> DataFrame:
    """Return each routed phone with its first row's campaign and a `held_back` control flag.

    Each campaign's phones are sorted by a seeded hash and every `holdout_interval`-th is held out.
    This selects exactly `n // holdout_interval` with equal probability, regardless of partitioning.
    """
    phones = materialize(
        routed.where("phone IS NOT NULL AND tier IS NOT NULL")
        .groupBy("phone")
        .agg(F.expr("min_by(campaign_mapped, row_id) AS campaign_mapped"))
    )
    sort_keys = [F.xxhash64(F.lit(seed), "phone"), "phone"]
    ranked = with_window_measures(
        phones, ["campaign_mapped"], sort_keys, draw=row_number()
    )
    return ranked.select(
        *phones.columns, (F.col("draw") % holdout_interval == 0).alias("held_back")
    )


def find_misrouted_assignments(report_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Find buyers assigned to non-buyer campaigns and vice versa, as of the assignment time."""
    assignments = (
        filter_dated_rows(report_rows, "assignments")
        .where("phone IS NOT NULL")
        .where(F.size(find_keywords("campaign_name", SEGMENTS)) == 1)
        .drop("sheet")
    )
    history = with_event_measures(
        assignments,
        orders.selectExpr("phone", "order_date AS happened_at", "order_id").dropna(),
        "phone",
        "happened_at",
        earlier_orders=running_sum(F.expr("int(order_id IS NOT NULL)")),
        last_order_date=last_seen(F.expr("if(order_id IS NULL, NULL, happened_at)")),
    )
    has_prior_order = F.col("earlier_orders") > 0
    finding = (
        F.when(has_prior_order, "buyer_in_nobuy")
        .otherwise("non_buyer_in_isbuy")
        .alias("finding")
    )
    return history.where(is_campaign_mismatch("campaign_name", has_prior_order)).select(
        "row_id", "phone", "campaign_name", finding, "earlier_orders", "last_order_date"
    )
