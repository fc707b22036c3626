"""Run the models on a directory of input tables, saving artifacts to the shared scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadloom.models import runs
from leadloom.settings import RUN_TIME
from leadloom.sources.tables import Sources
from leadloom.workspace import new_scratch_path

# Train/test split: models are trained on data available at this time and evaluated on later data.
CUTOFF = datetime(2025, 3, 1)


def lead_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent lead's conversion probability and actual outcome."""
    output_dir = new_scratch_path(spark, "lead-scores")
    return runs.score_leads(Sources(spark, data_dir), CUTOFF, output_dir)


def order_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent assignment's two-week order probability and actual outcome."""
    output_dir = new_scratch_path(spark, "order-propensity")
    return runs.score_handouts(Sources(spark, data_dir), CUTOFF, output_dir)


def best_campaign_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign with the highest expected order uplift for each phone in the audience."""
    output_dir = new_scratch_path(spark, "campaign-choice")
    return runs.choose_campaigns(Sources(spark, data_dir), RUN_TIME, output_dir)


def buyer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five clusters by recency, frequency and spend, and write the centroids."""
    return runs.cluster_buyers(
        Sources(spark, data_dir), new_scratch_path(spark, "buyer-clusters")
    )


def next_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products per buyer, then write and log the hit rate."""
    output_dir = new_scratch_path(spark, "suggestions")
    return runs.suggest_products(Sources(spark, data_dir), CUTOFF, output_dir)


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge leads, contacts and orders into one golden record per customer, tolerating typos."""
    return runs.merge_customers(
        Sources(spark, data_dir), new_scratch_path(spark, "customers")
    )
