"""Time-based matching of assignments to orders by phone number."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import days_between, hours_interval, week_start
from leadloom.functions.phones import is_valid_phone
from leadloom.functions.rates import percent
from leadloom.functions.text import find_keywords
from leadloom.operators.asof import asof_backward, asof_forward
from leadloom.operators.ordered import with_window_measures, next_non_null, running_sum
from leadloom.plans.conversion.counts import filter_dated_rows
from leadloom.settings import ORDER_WINDOW_HOURS, SEGMENTS


def with_next_order(report_rows: DataFrame) -> DataFrame:
    """Return assignments with the phone's `next_order`, a struct of `row_id` and `ordered_at`."""
    order = F.expr(
        "if(sheet = 'conversions', struct(row_id, happened_at AS ordered_at), NULL)"
    )
    timeline = (
        filter_dated_rows(report_rows).withColumn("next_order", order).drop("sheet")
    )
    return asof_forward(timeline, "phone", "happened_at", "next_order")


def ordered_within_window(window_hours: int = ORDER_WINDOW_HOURS) -> Column:
    """Check whether an assignment's `next_order` falls within the attribution window."""
    deadline = F.col("happened_at") + hours_interval(window_hours)
    return F.coalesce(F.col("next_order.ordered_at") <= deadline, F.lit(False))


def is_outcome_known(
    report_rows: DataFrame, window_hours: int = ORDER_WINDOW_HOURS
) -> Column:
    """Check whether an assignment's attribution window closed by the report's latest timestamp."""
    max_timestamp = filter_dated_rows(report_rows).agg(F.max("happened_at")).scalar()
    return F.col("happened_at") + hours_interval(window_hours) <= max_timestamp


def attribute_last_touch(report_rows: DataFrame) -> DataFrame:
    """Attribute each order to its phone's latest assignment as of the order time, if any."""
    touch = F.expr(
        "if(sheet = 'assignments', struct(row_id, campaign_name, happened_at), NULL)"
    )
    timeline = filter_dated_rows(report_rows).withColumn("touch", touch).drop("sheet")
    return asof_backward(timeline, "phone", "happened_at", "touch").select(
        "row_id",
        F.expr("touch.row_id AS assignment_row_id"),
        F.expr("touch.campaign_name AS credited_campaign"),
        days_between("touch.happened_at", "happened_at").alias("lag_days"),
        F.expr("(touch.campaign_name = campaign_name) IS TRUE AS same_campaign"),
    )


def weekly_cohorts(report_rows: DataFrame) -> DataFrame:
    """Count assignments converted by the end of weeks 0, 1 and 2, per cohort week and campaign."""
    converted_counts = [
        F.expr(
            f"count_if(date(next_order.ordered_at) < week + {7 * (n + 1)}) AS converted_w{n}"
        )
        for n in range(3)
    ]
    return (
        with_next_order(report_rows)
        .withColumn("week", week_start("happened_at"))
        .groupBy("week", "campaign_name")
        .agg(F.expr("count(*) AS assignments"), *converted_counts)
        .withColumn("cohort_pct", percent("converted_w2", "assignments"))
    )


def contact_fatigue(report_rows: DataFrame, attempt_cap: int = 10) -> DataFrame:
    """Compute the order rate within the attribution window by contact attempt.

    `attempt` numbers each valid phone's assignments from 1, with attempts from `attempt_cap` on
    sharing one bucket. Phones with prior orders are grouped separately, as they convert more often.
    """
    is_order = F.expr("sheet = 'conversions'")
    timeline = with_window_measures(
        filter_dated_rows(report_rows)
        .where(is_valid_phone())
        .withColumn(
            "next_order", F.when(is_order, F.expr("struct(happened_at AS ordered_at)"))
        ),
        ["phone"],
        ["happened_at", is_order, "row_id"],
        handouts=running_sum((~is_order).cast("int")),
        orders=running_sum(is_order.cast("int")),
        next_order=next_non_null("next_order"),
    )
    return (
        timeline.where(~is_order & is_outcome_known(report_rows))
        .withColumn("attempt", F.least("handouts", F.lit(attempt_cap)))
        .groupBy("attempt", F.expr("orders > 0 AS had_ordered"))
        .agg(
            F.expr("count(*) AS assignments"),
            F.count_if(ordered_within_window()).alias("ordered"),
        )
        .withColumn("ordered_pct", percent("ordered", "assignments"))
    )


def time_to_order(report_rows: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from assignment to order for non-buyers and buyers.

    Assignments without an order are right-censored at the report's last day, so recent ones do not
    bias the curve downward.
    """
    segmented_rows = (
        report_rows.withColumn("segments", find_keywords("campaign_name", SEGMENTS))
        .where("phone IS NOT NULL AND (sheet = 'conversions' OR size(segments) > 0)")
        .drop("campaign_name")
    )
    max_timestamp = filter_dated_rows(report_rows).agg(F.max("happened_at")).scalar()
    end_time = F.coalesce("next_order.ordered_at", max_timestamp)
    durations = (
        with_next_order(segmented_rows)
        .withColumn("lag_days", days_between("happened_at", end_time))
        .selectExpr("explode(segments) AS segment", "lag_days", "next_order")
        .groupBy("segment", "lag_days")
        .agg(F.expr("count(*) AS ended"), F.expr("count(next_order) AS ordered"))
    )
    # Window partitions stay small: each segment has at most one row per calendar day.
    window = Window.partitionBy("segment")
    survival_prob = F.product(F.expr("1 - ordered / at_risk")).over(
        window.orderBy("lag_days")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("ended").over(window.orderBy(F.desc("lag_days")))
        )
        .where("ordered > 0")
        .withColumn("ordered_share", 1 - survival_prob)
        .select("segment", "lag_days", "at_risk", "ordered", "ordered_share")
    )
