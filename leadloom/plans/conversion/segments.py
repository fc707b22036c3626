"""Comparison of the non-buyer and buyer campaign segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.rates import percent, snap_to_zero
from leadloom.functions.rules import classify_correlation
from leadloom.functions.text import contains_ignore_case
from leadloom.operators.ordered import with_window_measures, previous_row
from leadloom.plans.conversion.counts import (
    SHEETS,
    conversion_rate,
    report_key_columns,
    count_aggregates,
    with_report_totals,
)
from leadloom.plans.conversion.tables import with_rate_and_shares
from leadloom.settings import BUYERS, NON_BUYERS, SEGMENTS
from leadloom.workspace import materialize


def by_segment(counts: DataFrame) -> DataFrame:
    """Return counts, conversion rate and shares for both segments, even if one is empty.

    Campaigns are matched by a keyword in their name, so one may be in both segments or neither.
    """
    segments = [
        F.struct(
            F.lit(segment).alias("segment"),
            *[_sum_for_segment(segment, s).alias(s) for s in SHEETS],
        )
        for segment in SEGMENTS
    ]
    report_keys = report_key_columns(counts)
    totals = (
        _campaigns(counts)
        .groupBy(*report_keys)
        .agg(F.array(*segments).alias("segments"))
    )
    return with_rate_and_shares(
        totals.select(*report_keys, F.inline("segments")), counts
    )


def weekly_non_buyer_share(counts: DataFrame) -> DataFrame:
    """Return each week's non-buyer share of assignments and overall conversion rate."""
    return (
        _weekly_non_buyer_counts(counts)
        .where("assignments > 0")
        .select(
            "week",
            "assignments",
            "nobuy_assignments",
            percent("nobuy_assignments", "assignments").alias("nobuy_share_pct"),
            conversion_rate(),
        )
    )


def findings(counts: DataFrame) -> DataFrame:
    """Return buyer lift and the correlation between non-buyer share and conversion rate."""
    # The built-in `corr` raises on a constant series in ANSI mode.
    correlation = F.expr("""CASE
            WHEN count(x) < 2 THEN 0d
            WHEN min(x) < max(x) AND min(y) < max(y)
            THEN try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        END AS correlation""")
    rates = {
        segment: percent(
            _sum_for_segment(segment, "conversions"),
            _sum_for_segment(segment, "assignments"),
        )
        for segment in SEGMENTS
    }
    lift = F.try_divide(F.coalesce(rates[BUYERS], F.lit(0.0)), rates[NON_BUYERS])
    correlation_df = (
        _weekly_non_buyer_counts(counts)
        .withColumn("x", percent("nobuy_assignments", "assignments"))
        .withColumn("y", percent("conversions", "assignments"))
        .groupBy(*report_key_columns(counts))
        .agg(F.expr("count(x) AS weeks"), correlation)
        .withColumn("verdict", classify_correlation())
    )
    return with_report_totals(correlation_df, _campaigns(counts), lift=lift)


def decompose_rate_change(counts: DataFrame) -> DataFrame:
    """Decompose each weekly change in conversion rate into a mix effect and a rate effect.

    The mix effect is the change in non-buyer share times the mean rate gap between non-buyers
    and everyone else (the Kitagawa decomposition). Weeks missing either group are skipped.
    """
    other_rate = percent(
        F.expr("conversions - nobuy_conversions"),
        F.expr("assignments - nobuy_assignments"),
    )
    weekly_rates = materialize(
        _weekly_non_buyer_counts(counts)
        .where("nobuy_assignments > 0 AND nobuy_assignments < assignments")
        .select(
            "week",
            conversion_rate(),
            F.expr("nobuy_assignments / assignments AS share"),
            (percent("nobuy_conversions", "nobuy_assignments") - other_rate).alias(
                "gap"
            ),
        )
    )
    rate_change = F.expr("conversion_pct - before.conversion_pct")
    mix_effect = F.expr("(share - before.share) * (gap + before.gap) / 2")
    return (
        with_window_measures(
            weekly_rates, [], ["week"], before=previous_row(*weekly_rates.columns)
        )
        .where("before IS NOT NULL")
        .select(
            "week",
            F.expr("before.week AS previous_week"),
            "conversion_pct",
            snap_to_zero(rate_change).alias("change_pts"),
            snap_to_zero(mix_effect).alias("mix_effect_pts"),
            snap_to_zero(rate_change - mix_effect).alias("rate_effect_pts"),
        )
    )


def _sum_for_segment(segment: str, count_col: str) -> Column:
    return F.coalesce(
        F.sum(F.when(contains_ignore_case("campaign_name", segment), F.col(count_col))),
        F.lit(0),
    )


def _campaigns(counts: DataFrame) -> DataFrame:
    """Sum counts per campaign. Those without assignments get a null name to match no segment."""
    totals = counts.groupBy(*report_key_columns(counts), "campaign_name").agg(
        *count_aggregates()
    )
    return totals.withColumn(
        "campaign_name", F.expr("if(assignments > 0, campaign_name, NULL)")
    )


def _weekly_non_buyer_counts(counts: DataFrame) -> DataFrame:
    non_buyer_aggs = [
        _sum_for_segment(NON_BUYERS, sheet).alias(f"nobuy_{sheet}") for sheet in SHEETS
    ]
    return counts.groupBy(*report_key_columns(counts), "week").agg(
        *count_aggregates(), *non_buyer_aggs
    )
