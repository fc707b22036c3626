"""Lead queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.leads import performance, roster
from leadloom.sources.tables import Sources


def lead_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead details for one campaign family, ranked by recency per phone."""
    sources = Sources(spark, data_dir)
    return roster.build_family_roster(
        sources.leads, sources.campaigns, sources.contact_points
    )


def repeat_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads to exclude from calls because their phone had a lead in the prior 30 days."""
    sources = Sources(spark, data_dir)
    return roster.repeats(sources.leads, sources.contact_points)


def mistyped_lead_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely typos: phones that differ by one digit on leads with the same name."""
    sources = Sources(spark, data_dir)
    return roster.find_similar_phone_pairs(sources.leads, sources.contact_points)


def lead_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five lead failure reasons for each campaign."""
    sources = Sources(spark, data_dir)
    return performance.top_failure_reasons(sources.leads, sources.campaigns)


def lead_handout_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead counts and conversion rates by desk and assignment speed."""
    return performance.assignment_speed(Sources(spark, data_dir).leads)


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents each month by the number of leads that resulted in a paid shipment."""
    sources = Sources(spark, data_dir)
    return performance.monthly_agent_performance(
        sources.leads, sources.deals, sources.shipments
    )
