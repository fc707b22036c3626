"""Formatting of report labels and metrics. Numbers are rounded and names truncated only here."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import week_label
from leadloom.functions.rates import format_decimal
from leadloom.functions.text import shorten_label
from leadloom.plans.conversion import segments, tables
from leadloom.plans.conversion.matrices import cells_with_shares
from leadloom.settings import LABEL_FRAGMENTS

MATRIX_LABEL_WIDTH = 35
TABLE_LABEL_WIDTH = 42
MISSING = "-"

# Value column and data type for each matrix.
MATRIX_VALUES = {
    "mix": ("share_pct", "double"),
    "rate": ("conversion_pct", "double"),
    "orders": ("conversions", "bigint"),
}


def format_metric(value: Column, name: str, dtype: str) -> Column:
    """Format counts as integers, correlations with three decimals and other metrics with one."""
    decimals = 3 if name == "correlation" else 1
    text = (
        format_decimal(value, decimals) if dtype == "double" else value.cast("string")
    )
    return F.coalesce(text, F.lit(MISSING))


def format_metrics(df: DataFrame) -> dict[str, Column]:
    """Return a `format_metric` expression for each bigint or double column in `df`."""
    metrics = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("bigint", "double")
    ]
    return {name: format_metric(F.col(name), name, dtype) for name, dtype in metrics}


def cell_text(matrix: str, value: Column) -> Column:
    """Format a matrix cell, treating non-positive values as missing."""
    return format_metric(F.when(value > 0, value), *MATRIX_VALUES[matrix])


def matrix_label(fragments: Sequence[str]) -> Column:
    """Return the shortened campaign name used as a matrix row label."""
    return F.substring(shorten_label("campaign_name", fragments), 1, MATRIX_LABEL_WIDTH)


def row_label(table_name: str) -> Column:
    """Return the row label for a non-matrix table."""
    if table_name == "overview":
        label = F.concat(
            week_label("first_week"), F.lit(" - "), week_label("last_week")
        )
    elif table_name == "campaigns":
        label = F.substring("short_name", 1, TABLE_LABEL_WIDTH)
    else:
        label = F.col(
            {"weekly": "week_label", "segments": "segment", "findings": "verdict"}[
                table_name
            ]
        )
    return F.coalesce(label, F.lit(MISSING))


def format_matrices(
    counts: DataFrame, fragments: Sequence[str] = LABEL_FRAGMENTS
) -> DataFrame:
    """Return labels and formatted text for each cell of the `mix`, `rate` and `orders` matrices."""
    labels = {"row_label": matrix_label(fragments), "week_label": week_label("week")}
    texts = {
        name: cell_text(name, F.col(value_col))
        for name, (value_col, _) in MATRIX_VALUES.items()
    }
    id_cols = ["campaign_name", "week", *labels]
    cells = cells_with_shares(counts)
    long_df = cells.withColumns(labels | texts).unpivot(
        id_cols, list(texts), "matrix", "cell_text"
    )
    return long_df.select("matrix", *id_cols, "cell_text")


def format_tables(
    counts: DataFrame, fragments: Sequence[str] = LABEL_FRAGMENTS
) -> DataFrame:
    """Return formatted metrics for the non-matrix tables, keyed by `report_table` and `row_key`."""
    metric_dfs = [
        _unpivot_metrics("overview", tables.overview(counts), F.lit("all")),
        _unpivot_metrics("weekly", tables.summarize_by_week(counts), F.col("week")),
        _unpivot_metrics(
            "campaigns", tables.by_campaign(counts, fragments), F.col("campaign_name")
        ),
        _unpivot_metrics("segments", segments.by_segment(counts), F.col("segment")),
        _unpivot_metrics("findings", segments.findings(counts), F.lit("all")),
    ]
    return reduce(DataFrame.union, metric_dfs)


def _unpivot_metrics(name: str, df: DataFrame, key: Column) -> DataFrame:
    texts = format_metrics(df)
    id_cols = {
        "report_table": F.lit(name),
        "row_key": key.cast("string"),
        "row_label": row_label(name),
    }
    return df.withColumns(texts | id_cols).unpivot(
        list(id_cols), list(texts), "figure", "cell_text"
    )
