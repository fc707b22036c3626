"""Conversion report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.conversion import crm, display, intervals, lags, segments, tables
from leadloom.plans.conversion.counts import campaign_week_counts
from leadloom.plans.conversion.matrices import Matrices, matrix_cells
from leadloom.sinks.exports import store
from leadloom.sources.tables import Sources
from leadloom.workspace import materialize, new_scratch_path


def _load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_week_counts(Sources(spark, data_dir).report_rows)


def _load_shared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the counts for queries that read them more than once."""
    return materialize(_load_counts(spark, data_dir))


def conversion_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's total assignments, orders, conversion rate and period."""
    return tables.overview(_load_counts(spark, data_dir))


def weekly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assignments, orders and conversion rate per week."""
    return tables.summarize_by_week(_load_counts(spark, data_dir))


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by assignments, with their conversion rates and shares of the totals."""
    return tables.by_campaign(_load_shared_counts(spark, data_dir))


def campaign_week_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and conversion rate per campaign and week, including inactive pairs."""
    return tables.summarize_by_campaign_and_week(_load_shared_counts(spark, data_dir))


def campaign_mix_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly distribution of assignments across campaigns, as counts and shares."""
    matrices = Matrices(_load_shared_counts(spark, data_dir))
    output_dir = new_scratch_path(spark, "mix-matrices")
    counts = store(matrices.assignments(), f"{output_dir}/assignment_matrix")
    shares = store(matrices.mix(), f"{output_dir}/mix_matrix")
    join_keys = ["campaign_name", "week_column"]
    return (
        matrix_cells(counts.drop("position"), "assignments", "bigint")
        .join(matrix_cells(shares, "share_pct", "double"), join_keys)
        .select(*join_keys, "assignments", "share_pct", "mean_share_pct", "position")
    )


def conversion_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write conversion rates by campaign and week, with the top-performing campaigns first."""
    matrix = Matrices(_load_shared_counts(spark, data_dir)).rates()
    stored_matrix = store(matrix, new_scratch_path(spark, "rate-matrix"))
    cells = matrix_cells(stored_matrix, "conversion_pct", "double")
    return cells.select("campaign_name", "week_column", "conversion_pct", "position")


def order_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order counts by campaign and week, with a total per campaign."""
    matrix = Matrices(_load_shared_counts(spark, data_dir)).orders()
    stored_matrix = store(matrix, new_scratch_path(spark, "order-matrix"))
    cells = matrix_cells(stored_matrix, "conversions", "bigint")
    return cells.select(
        "campaign_name", "week_column", "conversions", "total", "position"
    )


def report_display_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the mix, rate and order matrices for display."""
    return display.format_matrices(_load_shared_counts(spark, data_dir))


def report_display_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the overview, weekly, campaign, segment and findings tables for display."""
    return display.format_tables(_load_shared_counts(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and conversion rate for the non-buyer and buyer campaign segments."""
    return segments.by_segment(_load_shared_counts(spark, data_dir))


def weekly_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's non-buyer share of assignments and overall conversion rate."""
    return segments.weekly_non_buyer_share(_load_counts(spark, data_dir))


def segment_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer lift and the correlation between non-buyer share and conversion rate."""
    return segments.findings(_load_shared_counts(spark, data_dir))


def segment_mix_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each weekly conversion rate change the non-buyer share explains."""
    return segments.decompose_rate_change(_load_counts(spark, data_dir))


def segment_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% bootstrap confidence intervals for segment conversion rates and buyer lift."""
    return intervals.bootstrap_segment_intervals(Sources(spark, data_dir).report_rows)


def rolling_campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's conversion rate over a rolling four-week window."""
    return lags.rolling_rates(_load_shared_counts(spark, data_dir))


def order_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's assignment-to-order lag and the orders still expected."""
    return lags.lag_regression(_load_shared_counts(spark, data_dir))


def crm_weekly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly conversion rates per campaign family from stage history and shipments."""
    sources = Sources(spark, data_dir)
    return crm.weekly_by_family(
        sources.deals,
        sources.stage_history,
        sources.stages,
        sources.shipments,
        sources.campaigns,
    )
