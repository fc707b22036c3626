"""Predict lead conversion probability from the features available at assignment time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import timestamp_literal, seconds_between
from leadloom.models.scorer import Scorer, log2_bucket, write_scores

FEATURES = ("campaign_id", "level2", "agent_id", "distributor", "school_year", "wait")


def build_lead_features(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return leads with their `FEATURES` and the `converted` label, which is null for open leads."""
    wait_half_hours = seconds_between("created_at", "distributed_at") / 1800
    return leads.join(campaigns, "campaign_id", "left").withColumns(
        {
            "converted": F.expr("map('CONVERTED', true, 'JUNK', false)[status_id]"),
            "school_year": F.regexp_extract("student_class", r"\d+", 0),
            "wait": log2_bucket(wait_half_hours),
        }
    )


def score_leads(
    leads: DataFrame, campaigns: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on labeled leads created before `cutoff` and score all leads created at or after it."""
    features_df = build_lead_features(leads, campaigns)
    before_cutoff = F.col("created_at") < timestamp_literal(cutoff)
    train_df = features_df.where(before_cutoff).where("converted IS NOT NULL")
    scorer = Scorer.fit(train_df, FEATURES, "converted", f"{output_dir}/model")
    return write_scores(
        scorer, features_df.where(~before_cutoff), "lead_id", "converted", output_dir
    )
