"""Predict the probability that an assignment leads to an order from the phone's prior history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between, timestamp_literal
from leadloom.functions.phones import is_valid_phone, normal_phone
from leadloom.functions.text import find_keywords
from leadloom.models.scorer import Scorer, log2_bucket, write_scores
from leadloom.operators.asof import with_event_measures
from leadloom.operators.ordered import last_seen, next_non_null, running_sum
from leadloom.plans.conversion.counts import filter_dated_rows
from leadloom.settings import ORDER_WINDOW_HOURS, SEGMENTS
from leadloom.workspace import materialize

_EVENT_TYPES = ("purchases", "assignments", "conversions")

# Frequency (`earlier_*`) and recency (`since_*`) of each event type for the phone.
HISTORY_FEATURES = (
    *[f"earlier_{event}" for event in _EVENT_TYPES],
    *[f"since_{event}" for event in _EVENT_TYPES],
    "last_group",
    "last_campaign",
    "well_formed",
)
FEATURES = (*HISTORY_FEATURES, "campaign_name", "segment_fit")


def with_history_features(
    observations: DataFrame, report_rows: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add `HISTORY_FEATURES` and the `ordered` label to rows with `phone` and `happened_at`.

    Features use only events strictly before `happened_at`. Features and label are computed in one
    pass over each phone's timeline. The placeholder phone identifies no customer and has no history.
    """
    report_events = filter_dated_rows(report_rows).selectExpr(
        "phone",
        "happened_at",
        "row_id AS event_id",
        "sheet AS kind",
        "campaign_name AS called_for",
    )
    purchase_events = orders.selectExpr(
        "phone",
        "order_date AS happened_at",
        "order_id AS event_id",
        "'purchases' AS kind",
        "product_group",
    )
    events = (
        report_events.unionByName(purchase_events, allowMissingColumns=True)
        .where(is_valid_phone() & F.col("happened_at").isNotNull())
        .withColumns(
            {
                event: F.expr(f"if(kind = '{event}', happened_at, NULL)")
                for event in _EVENT_TYPES
            }
        )
        .drop("kind")
    )
    history = with_event_measures(
        observations,
        events,
        "phone",
        "happened_at",
        **{
            f"earlier_{event}": running_sum(F.expr(f"int({event} IS NOT NULL)"))
            for event in _EVENT_TYPES
        },
        **{f"last_{event}": last_seen(F.col(event)) for event in _EVENT_TYPES},
        last_group=last_seen(F.col("product_group")),
        last_campaign=last_seen(F.col("called_for")),
        ordered_at=next_non_null("conversions"),
    )
    deadline = f"happened_at + INTERVAL {ORDER_WINDOW_HOURS} HOURS"
    return history.select(
        *observations.columns,
        *[
            log2_bucket(f"earlier_{event}").alias(f"earlier_{event}")
            for event in _EVENT_TYPES
        ],
        *[
            log2_bucket(days_between(f"last_{event}", "happened_at")).alias(
                f"since_{event}"
            )
            for event in _EVENT_TYPES
        ],
        "last_group",
        "last_campaign",
        normal_phone("phone").eqNullSafe(F.col("phone")).alias("well_formed"),
        F.expr(f"(ordered_at <= {deadline}) IS TRUE AS ordered"),
    )


def handouts(report_rows: DataFrame) -> DataFrame:
    """Return the assignments that have a date and a valid phone."""
    return (
        filter_dated_rows(report_rows, "assignments")
        .where(is_valid_phone())
        .drop("sheet")
    )


def build_assignment_features(report_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Return assignments with `FEATURES` and `ordered`, which flags an order within the window."""
    segments = find_keywords("campaign_name", SEGMENTS)
    segment_fit = F.concat_ws(" ", segments, F.expr("string(earlier_purchases > 0)"))
    return with_history_features(handouts(report_rows), report_rows, orders).withColumn(
        "segment_fit", segment_fit
    )


def score_assignments(
    report_rows: DataFrame, orders: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on assignments whose outcome was known by `cutoff` and score those at or after it."""
    features_df = materialize(build_assignment_features(report_rows, orders))
    assigned_at = F.col("happened_at")
    train_df = features_df.where(
        assigned_at < timestamp_literal(cutoff - timedelta(hours=ORDER_WINDOW_HOURS))
    )
    scorer = Scorer.fit(train_df, FEATURES, "ordered", f"{output_dir}/model")
    return write_scores(
        scorer,
        features_df.where(assigned_at >= timestamp_literal(cutoff)),
        "row_id",
        "ordered",
        output_dir,
    )
