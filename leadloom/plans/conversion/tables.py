"""Main report tables, built from `campaign_week_counts`.

The report lists weeks and campaigns with at least one assignment. Orders outside them get no
row of their own, but count toward the totals and the other dimension. As a result, no table is
rolled up from another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import week_label
from leadloom.functions.rates import percent
from leadloom.functions.text import shorten_label
from leadloom.operators.ordered import with_window_measures, row_number
from leadloom.plans.conversion.counts import (
    SHEETS,
    conversion_rate,
    report_key_columns,
    count_aggregates,
    with_report_totals,
)
from leadloom.settings import LABEL_FRAGMENTS

_SHARE_COLUMNS = ("assignment_share_pct", "conversion_share_pct")


def overview(counts: DataFrame) -> DataFrame:
    """Return one row per report with its totals, conversion rate and assignment period."""
    active_week = "if(assignments > 0, week, NULL)"
    coverage_aggs = [
        F.expr(f"min({active_week}) AS first_week"),
        F.expr(f"max({active_week}) AS last_week"),
        F.expr(f"count(DISTINCT {active_week}) AS weeks"),
        F.expr("count(DISTINCT if(assignments > 0, campaign_name, NULL)) AS campaigns"),
    ]
    report_keys = report_key_columns(counts)
    totals = counts.groupBy(*report_keys).agg(*count_aggregates(), *coverage_aggs)
    return totals.select(
        *report_keys,
        *SHEETS,
        conversion_rate(percent),
        "first_week",
        "last_week",
        "weeks",
        "campaigns",
    )


def summarize_by_week(counts: DataFrame) -> DataFrame:
    """Return counts and conversion rate for each week with assignments."""
    group_keys = [*report_key_columns(counts), "week"]
    weekly_totals = (
        counts.groupBy(*group_keys).agg(*count_aggregates()).where("assignments > 0")
    )
    return weekly_totals.select(
        *group_keys, week_label("week").alias("week_label"), *SHEETS, conversion_rate()
    )


def campaign_totals(counts: DataFrame) -> DataFrame:
    """Sum counts across all weeks for each named campaign with assignments."""
    grouped = counts.where("campaign_name IS NOT NULL").groupBy(
        *report_key_columns(counts), "campaign_name"
    )
    return grouped.agg(*count_aggregates()).where("assignments > 0")


def with_rate_and_shares(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each row's conversion rate and its share of the report's assignments and conversions."""
    totals = {f"all_{sheet}": F.sum(sheet) for sheet in SHEETS}
    shares = [
        percent(sheet, f"all_{sheet}").alias(name)
        for sheet, name in zip(SHEETS, _SHARE_COLUMNS)
    ]
    return with_report_totals(df, counts, **totals).select(
        *df.columns, conversion_rate(), *shares
    )


def rank_campaigns(
    campaigns: DataFrame, score: Column, is_small: bool = False
) -> DataFrame:
    """Add each campaign's `position` in its report, ordered by `score` descending, then name.

    Set `is_small` when the campaigns are known to fit in one task, to skip skew detection.
    """
    report_keys = report_key_columns(campaigns)
    order_by = [-score, "campaign_name"]
    if not is_small:
        return with_window_measures(
            campaigns, report_keys, order_by, position=row_number()
        )
    position = F.row_number().over(Window.partitionBy(*report_keys).orderBy(*order_by))
    return campaigns.withColumn("position", position.cast("long"))


def by_campaign(
    counts: DataFrame,
    fragments: Sequence[str] = LABEL_FRAGMENTS,
    is_small: bool = False,
) -> DataFrame:
    """Return counts, conversion rate and shares per campaign, ranked by assignments descending."""
    campaigns = rank_campaigns(campaign_totals(counts), F.col("assignments"), is_small)
    return with_rate_and_shares(campaigns, counts).select(
        *report_key_columns(counts),
        "campaign_name",
        shorten_label("campaign_name", fragments).alias("short_name"),
        *SHEETS,
        "conversion_pct",
        *_SHARE_COLUMNS,
        "position",
    )


def build_campaign_week_grid(counts: DataFrame) -> DataFrame:
    """Build all campaign-week pairs per report. The date range bounds the collected week array."""
    assigned = counts.where("assignments > 0")
    campaign_keys = [*report_key_columns(counts), "campaign_name"]
    campaigns = (
        assigned.select(*campaign_keys).where("campaign_name IS NOT NULL").distinct()
    )
    campaign_weeks = with_report_totals(
        campaigns, assigned, weeks=F.collect_set("week")
    )
    return campaign_weeks.selectExpr(*campaign_keys, "explode(weeks) AS week")


def summarize_by_campaign_and_week(counts: DataFrame) -> DataFrame:
    """Return counts and conversion rate per campaign and week, filling missing counts with zero."""
    cells = build_campaign_week_grid(counts).join(
        counts, [*report_key_columns(counts), "campaign_name", "week"], "left"
    )
    return cells.fillna(0, list(SHEETS)).select("*", conversion_rate())
