"""Entry points for the model jobs. Each writes to a new directory and returns its main result."""

from datetime import datetime

from pyspark.sql import DataFrame

from leadloom.models import (
    buyer_segments,
    campaign_choice,
    golden_records,
    lead_scores,
    propensity,
    suggestions,
)
from leadloom.plans.orders.status import qualifying_orders
from leadloom.sinks.exports import store, write_tables
from leadloom.sources.tables import Sources


def score_leads(sources: Sources, cutoff: datetime, output: str) -> DataFrame:
    """Predict the conversion probability of leads created at or after the cutoff."""
    return lead_scores.score_leads(sources.leads, sources.campaigns, cutoff, output)


def score_handouts(sources: Sources, cutoff: datetime, output: str) -> DataFrame:
    """Predict the order probability of assignments made at or after the cutoff."""
    return propensity.score_assignments(
        sources.report_rows, _load_qualifying_orders(sources), cutoff, output
    )


def suggest_products(sources: Sources, cutoff: datetime, output: str) -> DataFrame:
    """Recommend products to every buyer with a purchase before the cutoff."""
    return suggestions.suggest_and_evaluate(
        _load_qualifying_orders(sources), cutoff, output
    )


def choose_campaigns(sources: Sources, cutoff: datetime, output: str) -> DataFrame:
    """Select the best campaign by expected uplift for each audience row, as of the cutoff."""
    best_campaigns = campaign_choice.select_best_campaigns(
        sources.audience,
        sources.report_rows,
        _load_qualifying_orders(sources),
        cutoff,
        output,
    )
    return store(best_campaigns, f"{output}/choices")


def cluster_buyers(sources: Sources, output: str) -> DataFrame:
    """Write each buyer's cluster to `buyers`, and the cluster centroids and sizes to `centres`."""
    buyers = store(
        buyer_segments.cluster_buyers(_load_qualifying_orders(sources)),
        f"{output}/buyers",
    )
    buyer_segments.compute_cluster_centroids(buyers).write.parquet(f"{output}/centres")
    return buyers


def merge_customers(sources: Sources, output: str) -> DataFrame:
    """Write the golden records to `customers` and the source record mapping to `crosswalk`."""
    customers, crosswalk = golden_records.merge_customers(
        sources.leads, sources.contact_points, sources.purchases
    )
    written_tables = write_tables(
        {"customers": customers, "crosswalk": crosswalk}, output
    )
    return written_tables["customers"].read(sources.spark)


def _load_qualifying_orders(sources: Sources) -> DataFrame:
    return qualifying_orders(sources.purchases, sources.packages)
