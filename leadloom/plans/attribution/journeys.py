"""Markov chain attribution of orders to campaigns using removal effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.rates import percent, snap_to_zero
from leadloom.operators.markov import solve_chains
from leadloom.operators.ordered import (
    with_window_measures,
    next_row,
    row_number,
    running_sum,
)
from leadloom.plans.conversion.counts import filter_dated_rows
from leadloom.workspace import materialize


def build_journey_steps(report_df: DataFrame) -> DataFrame:
    """Return one row per assignment of a phone to a named campaign, up to its first order.

    `next_state` is the next campaign, or null at the end of the journey. `won` is true if the
    next event is an order.
    """
    events = (
        filter_dated_rows(report_df)
        .withColumn("is_order", F.expr("sheet = 'conversions'"))
        .where("phone IS NOT NULL AND (is_order OR campaign_name IS NOT NULL)")
        .drop("sheet")
    )
    timeline = with_window_measures(
        events,
        ["phone"],
        ["happened_at", "is_order", "row_id"],
        step=row_number(),
        orders=running_sum(F.expr("int(is_order)")),
        after=next_row("is_order", "campaign_name"),
    )
    return timeline.where("orders = 0").selectExpr(
        "phone",
        "step",
        "campaign_name AS state",
        "if(after.is_order, NULL, after.campaign_name) AS next_state",
        "after.is_order IS TRUE AS won",
    )


def compute_removal_effects(report_df: DataFrame) -> DataFrame:
    """Compute, per campaign, the share of orders lost if every journey reaching it ended there.

    Journeys are modeled as a Markov chain. An order is lost if its path visits the campaign, so
    the loss probability is the visit probability times the conversion probability from that
    state. Solving the chain once therefore gives every campaign's removal effect.
    """
    counts = materialize(
        build_journey_steps(report_df)
        .groupingSets([["state", "next_state"], ["state"]], "state", "next_state")
        .agg(
            F.expr("grouping(next_state) = 1 AS is_total"),
            F.expr("count(*) AS moves"),
            F.expr("count_if(won) AS wins"),
            F.expr("count_if(step = 1) AS starts"),
            F.expr("count(DISTINCT phone) AS phones"),
        )
    )
    totals = counts.where("is_total").select("state", "starts", "phones")
    campaigns = materialize(
        solve_chains(counts.where("NOT is_total")).join(totals, "state")
    )
    conversion_prob = campaigns.selectExpr(
        "try_divide(sum(starts * win_probability), sum(starts))"
    )
    loss_prob = F.expr("visit_probability * win_probability")
    effects = campaigns.select(
        F.expr("state AS campaign_name"),
        "phones",
        snap_to_zero(F.try_divide(loss_prob, conversion_prob.scalar())).alias(
            "removal_effect"
        ),
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn("credit_pct", percent("removal_effect", total_effect))
