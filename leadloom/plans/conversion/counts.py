"""Aggregation of the two report sheets into the base counts for all report tables.

Counts with a `report` column cover multiple independent reports. Every derived table keeps that
column, and each report's results are the same as if it had been computed on its own.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import week_start
from leadloom.functions.rates import percent_or_zero

SHEETS = ("assignments", "conversions")
REPORT = "report"


def combine_sheets(assignments: DataFrame, conversions: DataFrame) -> DataFrame:
    """Union assignments and conversions, tagging each row with its source `sheet`."""
    return assignments.withColumn("sheet", F.lit("assignments")).unionByName(
        conversions.withColumn("sheet", F.lit("conversions")), allowMissingColumns=True
    )


def filter_dated_rows(report_rows: DataFrame, *sheets: str) -> DataFrame:
    """Return rows with a non-null `happened_at` from the given sheets (both by default)."""
    return report_rows.where(F.col("sheet").isin(*sheets or SHEETS)).where(
        "happened_at IS NOT NULL"
    )


def campaign_week_counts(
    report_rows: DataFrame, campaign: str = "campaign_name", per: Sequence[str] = ()
) -> DataFrame:
    """Count `assignments` and `conversions` by `week`, campaign and the `per` columns in one pass.

    Rows with a null campaign and groups with only conversions are kept because the totals include
    them. This is the only report step whose cost scales with the number of input rows.
    """
    return (
        filter_dated_rows(report_rows)
        .groupBy(*per, week_start("happened_at").alias("week"), campaign)
        .agg(*[F.expr(f"count_if(sheet = '{sheet}') AS {sheet}") for sheet in SHEETS])
    )


def report_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a report in `df`, or an empty list for a single report."""
    return [REPORT] if REPORT in df.columns else []


def with_report_totals(
    rows: DataFrame, whole: DataFrame, **totals: Column
) -> DataFrame:
    """Compute the `totals` aggregates over `whole` per report and add them to `rows`."""
    if report_keys := report_key_columns(whole):
        summary = whole.groupBy(*report_keys).agg(
            *[total.alias(name) for name, total in totals.items()]
        )
        return rows.join(summary, report_keys, "left")
    return rows.withColumns(
        {name: whole.agg(total).scalar() for name, total in totals.items()}
    )


def count_aggregates() -> list[Column]:
    """Return sum expressions for both count columns, defaulting to 0 on empty input."""
    return [F.expr(f"coalesce(sum({sheet}), 0) AS {sheet}") for sheet in SHEETS]


def conversion_rate(rate_fn: Callable[[str, str], Column] = percent_or_zero) -> Column:
    """Compute `conversion_pct` from `conversions` and `assignments`."""
    return rate_fn("conversions", "assignments").alias("conversion_pct")
