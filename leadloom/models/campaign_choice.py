"""Select the campaign with the highest expected uplift for each phone in the audience.

Campaigns target different phones, so raw conversion rates suffer from selection bias. A baseline
model first predicts the outcome of each past assignment from the phone's history alone. A
campaign's uplift for a buyer profile is the margin by which its assignments beat that baseline.

This adjusts only for confounders observed in the history. Validate changes with a control group.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import timestamp_literal
from leadloom.functions.phones import is_valid_phone
from leadloom.functions.rules import is_campaign_mismatch
from leadloom.models.propensity import HISTORY_FEATURES, handouts, with_history_features
from leadloom.models.scorer import Scorer
from leadloom.operators.joins import lookup_join
from leadloom.settings import ORDER_WINDOW_HOURS
from leadloom.sinks.exports import store
from leadloom.workspace import materialize

# Buyer profile: the bucketed count of prior purchases and the last product group purchased.
_PROFILE_EXPR = "concat_ws(' ', least(earlier_purchases, 2), last_group)"


def select_best_campaigns(
    audience: DataFrame,
    report_rows: DataFrame,
    orders: DataFrame,
    run_time: datetime,
    output_dir: str,
    min_z: float = 2.5,
) -> DataFrame:
    """Return the `best_campaign` and its expected uplift for each audience row with a valid phone.

    A campaign whose name targets buyers, non-buyers or a tier (`_c1`) is limited to that segment.
    If no significant uplift is found, `best_campaign` is null and the routing rules should apply.

    With many campaigns, some look good by chance. To guard against this, half of the phones are
    used to select the best campaign and the other half to estimate its `uplift`, which must exceed
    `min_z` standard errors. The `baseline` model and all `uplifts` are written under `output_dir`.
    """
    has_outcome = F.col("happened_at") < timestamp_literal(
        run_time - timedelta(hours=ORDER_WINDOW_HOURS)
    )
    valid_audience = audience.where(is_valid_phone()).withColumn(
        "happened_at", timestamp_literal(run_time)
    )
    observations = (
        handouts(report_rows)
        .where(has_outcome)
        .unionByName(valid_audience, allowMissingColumns=True)
    )
    features_df = materialize(with_history_features(observations, report_rows, orders))

    baseline = Scorer.fit(
        features_df.where(has_outcome),
        HISTORY_FEATURES,
        "ordered",
        f"{output_dir}/baseline",
    )
    scored = baseline.score(features_df).withColumn("profile", F.expr(_PROFILE_EXPR))
    # Mismatched assignments rely on information missing from the history and would bias the uplift.
    is_mismatch = is_campaign_mismatch("campaign_name", F.col("earlier_purchases") > 0)
    past_assignments = scored.where(has_outcome & ~is_mismatch)
    uplifts = store(_estimate_uplifts(past_assignments), f"{output_dir}/uplifts")
    return (
        lookup_join(
            scored.where(~has_outcome),
            _select_campaigns_by_tier(uplifts, min_z),
            "profile",
        )
        .withColumn("level", F.regexp_extract("tier", r"\d+", 0))
        .withColumn("best", F.expr("greatest(options[level], options[''])"))
        .selectExpr(
            "row_id",
            "phone",
            "tier",
            "best.campaign_name AS best_campaign",
            "score AS baseline_chance",
            "least(coalesce(best.uplift, 0), 1 - score) AS uplift",
            "coalesce(best.handouts, 0) AS similar_handouts",
        )
    )


def _estimate_uplifts(past_assignments: DataFrame) -> DataFrame:
    """Estimate each campaign's effect per profile on the selection and holdout splits.

    `promise` is the selection estimate and `uplift` the holdout estimate. Both are relative to the
    profile's average assignment. `promise` is shrunk by the fraction of between-campaign variance
    that sampling noise explains, reaching zero if noise explains all of it.
    """
    campaign_stats = materialize(
        past_assignments.where("campaign_name IS NOT NULL")
        .groupBy("profile", "campaign_name", F.expr("xxhash64(phone) < 0 AS chooses"))
        .agg(
            F.expr("count(*) AS handouts"),
            F.expr("avg(int(ordered) - score) AS excess"),
            F.expr("greatest(avg(score * (1 - score)), 1e-9) / count(*) AS noise"),
        )
    )
    split_keys = ["profile", "chooses"]
    profile_means = campaign_stats.groupBy(*split_keys).agg(
        F.expr("sum(excess * handouts) / sum(handouts) AS usual")
    )
    effects = campaign_stats.join(profile_means, split_keys).withColumn(
        "effect", F.expr("excess - usual")
    )
    true_variance = (
        "greatest((sum(effect * effect / noise) - count(*)) / sum(1 / noise), 0)"
    )
    variances = (
        effects.where("chooses")
        .groupBy(*split_keys)
        .agg(F.expr(f"{true_variance} AS spread"))
    )
    shrunk_effects = effects.join(variances, split_keys).selectExpr(
        "profile", "campaign_name", "effect * spread / (spread + noise) AS promise"
    )
    holdout_effects = effects.where("NOT chooses").selectExpr(
        "profile",
        "campaign_name",
        "handouts",
        "effect AS uplift",
        "sqrt(noise) AS standard_error",
    )
    return shrunk_effects.join(holdout_effects, ["profile", "campaign_name"])


def _select_campaigns_by_tier(uplifts: DataFrame, min_z: float) -> DataFrame:
    """For each profile, map each tier ('' if unrestricted) to its best campaign, if significant."""
    return (
        uplifts.where("promise > 0")
        .groupBy(
            "profile",
            F.regexp_extract("campaign_name", r"(?i)_c(\d+)\s*$", 1).alias("level"),
        )
        .agg(
            F.expr(
                "max(struct(promise, campaign_name, handouts, uplift, standard_error)) best"
            )
        )
        .where(F.col("best.uplift") > min_z * F.col("best.standard_error"))
        .groupBy("profile")
        .agg(F.expr("map_from_entries(collect_list(struct(level, best))) AS options"))
    )
