"""Attribution and reach queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.attribution import journeys, matching, reach
from leadloom.sinks.exports import store
from leadloom.sources.tables import Sources
from leadloom.workspace import new_scratch_path


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's last-touch assignment and the lag in days."""
    return matching.attribute_last_touch(Sources(spark, data_dir).report_rows)


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's assignments converted by the end of that week and each of the next two."""
    return matching.weekly_cohorts(Sources(spark, data_dir).report_rows)


def time_to_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of converted assignments by segment and days elapsed."""
    return matching.time_to_order(Sources(spark, data_dir).report_rows)


def handout_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rate per contact attempt, to measure the value of repeat calls."""
    return matching.contact_fatigue(Sources(spark, data_dir).report_rows)


def campaign_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to each campaign by its removal effect (the orders lost without it)."""
    return journeys.compute_removal_effects(Sources(spark, data_dir).report_rows)


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a phone sketch per campaign and month, then merge the sketches to estimate reach."""
    summaries = reach.reach_summaries(Sources(spark, data_dir).report_rows)
    return reach.estimate_reach(
        store(summaries, new_scratch_path(spark, "reach-summaries"))
    )


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of phones shared by each pair of campaigns."""
    return reach.estimate_overlaps(Sources(spark, data_dir).report_rows)
