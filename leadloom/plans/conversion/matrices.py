"""Campaign-by-week report matrices, computed per cell and pivoted as the final step."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.plans.conversion.counts import (
    SHEETS,
    report_key_columns,
    with_report_totals,
)
from leadloom.plans.conversion.tables import rank_campaigns
from leadloom.session import run_concurrently
from leadloom.workspace import materialize

WEEK_PREFIX = "w_"


def campaign_rows(counts: DataFrame) -> DataFrame:
    """Return one row per campaign, with a `cells` array holding one entry per week in date order.

    `share_pct` is the cell's share of the week's assignments with a non-null campaign, or null if
    there are none. Missing cells are filled after the shuffle, from a list of weeks whose size is
    bounded by the date range.
    """
    report_keys = report_key_columns(counts)
    has_campaign = "campaign_name IS NOT NULL"
    by_week = counts.where("assignments > 0").groupBy(*report_keys, "week")
    weekly_totals = by_week.agg(
        F.expr(f"sum(if({has_campaign}, assignments, 0)) AS named")
    )
    campaigns = (
        counts.where(has_campaign)
        .groupBy(*report_keys, "campaign_name")
        .agg(
            F.expr(
                "collect_list(struct(week, struct(assignments, conversions) AS n)) AS own"
            )
        )
        .where("array_max(own.n.assignments) > 0")
    )
    totals_map = F.expr(
        "map_from_entries(sort_array(collect_list(struct(week, named))))"
    )
    assignments, conversions = (f"coalesce(n.{sheet}, 0)" for sheet in SHEETS)
    cell_expr = f"""if(named IS NULL, NULL, named_struct(
        'week', week, 'assignments', {assignments}, 'conversions', {conversions},
        'share_pct', try_divide({assignments}, named) * 100,
        'conversion_pct', coalesce(try_divide({conversions}, {assignments}) * 100, 0d)
    ))"""
    cells_expr = f"map_values(map_zip_with(calendar, map_from_entries(own), (week, named, n) -> {cell_expr}))"
    return with_report_totals(campaigns, weekly_totals, calendar=totals_map).selectExpr(
        *report_keys,
        "campaign_name",
        f"sort_array(array_compact({cells_expr})) AS cells",
    )


def cells_with_shares(counts: DataFrame) -> DataFrame:
    """Explode `campaign_rows` into one row per campaign and week."""
    return campaign_rows(counts).selectExpr("* EXCEPT (cells)", "inline(cells)")


class Matrices:
    """Matrices with one row per campaign and one `w_yyyyMMdd` column per week, in date order.

    Each matrix starts with `position`, the row display order. All matrices share one shuffle of
    the cells. Only the list of weeks is collected to the driver, and the date range bounds both
    that list and the row size.

    Multiple reports do not share a common set of weeks, so their rows have two arrays instead of
    week columns: `weeks` and the corresponding values.
    """

    def __init__(self, counts: DataFrame, is_small: bool = False):
        self._key = report_key_columns(counts)
        self._is_small = is_small
        sum_expr = (
            "aggregate(cells.{}, {}, (so_far, x) -> so_far + coalesce(x, 0))".format
        )
        campaigns = campaign_rows(counts).selectExpr(
            "*",
            f"{sum_expr('share_pct', '0d')} / size(array_compact(cells.share_pct)) AS mean_share_pct",
            f"{sum_expr('conversion_pct', '0d')} AS rate_sum",
            f"{sum_expr('conversions', '0L')} AS total",
        )
        self._campaigns, self._columns = run_concurrently(
            counts.sparkSession,
            lambda: materialize(campaigns),
            lambda: [] if self._key else _week_columns(counts),
        )

    def cells(self) -> DataFrame:
        """Return the rows of `summarize_by_campaign_and_week` without recomputing them."""
        cells = self._campaigns.select(*self._key, "campaign_name", F.inline("cells"))
        return cells.select(
            *self._key, "campaign_name", "week", *SHEETS, "conversion_pct"
        )

    def assignments(self) -> DataFrame:
        """Return assignment counts, in the same row order as `mix`."""
        return self._pivot("assignments", F.round("mean_share_pct", 6))

    def mix(self) -> DataFrame:
        """Return weekly assignment shares with each row's unweighted mean, ranked by that mean."""
        return self._pivot("share_pct", F.round("mean_share_pct", 6), "mean_share_pct")

    def rates(self) -> DataFrame:
        """Return conversion rates, ranked by row sum."""
        return self._pivot("conversion_pct", F.round("rate_sum", 6))

    def orders(self) -> DataFrame:
        """Return order counts with each row's total, ranked by that total."""
        return self._pivot("conversions", F.col("total"), "total")

    def _pivot(self, value_col: str, score: Column, *extra_cols: str) -> DataFrame:
        if self._key:
            week_exprs = ["cells.week AS weeks", f"cells.{value_col} AS {value_col}"]
        else:
            week_exprs = [
                f"cells[{i}].{value_col} AS {name}"
                for i, name in enumerate(self._columns)
            ]
        ranked = rank_campaigns(self._campaigns, score, self._is_small)
        return ranked.selectExpr(
            *self._key, "position", "campaign_name", *week_exprs, *extra_cols
        )


def _week_columns(counts: DataFrame) -> list[str]:
    weeks = counts.where("assignments > 0").select("week").distinct().collect()
    return sorted(WEEK_PREFIX + row.week.isoformat().replace("-", "") for row in weeks)


def with_week_arrays(matrix: DataFrame, value_col: str, value_type: str) -> DataFrame:
    """Convert a single-report matrix to the multi-report layout: `weeks` and `value_col` arrays."""
    if report_key_columns(matrix):
        return matrix
    week_cols = [name for name in matrix.columns if name.startswith(WEEK_PREFIX)]
    dates = [
        f"DATE '{date.fromisoformat(name.removeprefix(WEEK_PREFIX))}'"
        for name in week_cols
    ]
    return matrix.selectExpr(
        *[name for name in matrix.columns if name not in week_cols],
        f"CAST(array({', '.join(dates)}) AS array<date>) AS weeks",
        f"CAST(array({', '.join(week_cols)}) AS array<{value_type}>) AS {value_col}",
    )


def matrix_cells(matrix: DataFrame, value_col: str, value_type: str) -> DataFrame:
    """Unpivot the week columns into `week_column` and `value_col`, keeping all other columns."""
    week_cols = [name for name in matrix.columns if name.startswith(WEEK_PREFIX)]
    id_cols = [name for name in matrix.columns if name not in week_cols]
    entries = ", ".join(f"'{name}', {name}" for name in week_cols)
    cells_expr = f"explode(CAST(map({entries}) AS map<string, {value_type}>))"
    return matrix.selectExpr(*id_cols, f"{cells_expr} AS (week_column, {value_col})")
