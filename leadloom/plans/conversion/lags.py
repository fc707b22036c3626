"""Conversion rates that account for the lag in weeks between assignment and order."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.rates import snap_to_zero
from leadloom.plans.conversion.counts import SHEETS, conversion_rate, count_aggregates
from leadloom.plans.conversion.tables import build_campaign_week_grid


def rolling_rates(counts: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Compute counts and rates over a trailing window of calendar weeks, per campaign and week."""
    sums = (
        counts.selectExpr("*", f"explode(sequence(0, {window_weeks - 1})) AS lag")
        .groupBy("campaign_name", F.expr("week + 7 * lag AS week"))
        .agg(*count_aggregates())
    )
    cells = (
        build_campaign_week_grid(counts)
        .join(sums, ["campaign_name", "week"], "left")
        .fillna(0, list(SHEETS))
    )
    return cells.select("*", conversion_rate()).withColumnsRenamed(
        {name: f"{name}_{window_weeks}w" for name in (*SHEETS, "conversion_pct")}
    )


def lag_regression(counts: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Estimate orders per assignment at lags of 0, 1 and 2 weeks for each campaign.

    Fits a ridge regression of weekly orders on assignments from that week and the previous two,
    up to the report's last week. `pending_orders` is the number of orders still expected from the
    last two weeks' assignments. All campaigns are fitted at once by aggregating and solving their
    normal equations.
    """
    last_week = counts.where("assignments > 0").agg(F.max("week")).scalar()
    lags = range(3)
    lagged_counts = (
        counts.where("campaign_name IS NOT NULL")
        .withColumn("age", F.datediff(last_week, "week") / 7)
        .selectExpr("*", "explode(array(0, 1, 2)) AS lag")
        .groupBy("campaign_name", F.expr("int(age) - lag AS weeks_ago"))
        .agg(
            *[
                F.expr(f"double(sum(if(lag = {i}, assignments, 0))) AS a{i}")
                for i in lags
            ],
            F.expr("double(sum(if(lag = 0, conversions, 0))) AS orders"),
        )
        .where("weeks_ago >= 0")
    )
    equations = (
        lagged_counts.groupBy("campaign_name")
        .agg(
            *[
                (F.sum(F.expr(f"a{i} * a{j}")) + (l2_penalty if i == j else 0)).alias(
                    f"g{i}{j}"
                )
                for i, j in combinations_with_replacement(lags, 2)
            ],
            *[F.expr(f"sum(a{i} * orders) AS y{i}") for i in lags],
            *[F.expr(f"sum(if(weeks_ago = 0, a{i}, 0)) AS recent{i}") for i in (0, 1)],
            F.expr("sum(a0) AS assignments"),
        )
        .where("assignments > 0")
    )
    return _solve_linear_systems(equations, len(lags)).select(
        "campaign_name",
        *[snap_to_zero(F.col(f"b{i}")).alias(f"rate_w{i}") for i in lags],
        snap_to_zero(F.expr("(b1 + b2) * recent0 + b2 * recent1")).alias(
            "pending_orders"
        ),
    )


def _solve_linear_systems(equations: DataFrame, size: int) -> DataFrame:
    """Solve each row's system `g<i><j> b = y<i>` by Gaussian elimination, adding columns `b<i>`.

    The matrix is symmetric positive definite, so the upper triangle suffices, without pivoting.
    """
    for k in range(size - 1):
        reduced = {}
        for i in range(k + 1, size):
            factor = f"g{k}{i} / g{k}{k}"
            reduced[f"y{i}"] = F.expr(f"y{i} - {factor} * y{k}")
            for j in range(i, size):
                reduced[f"g{i}{j}"] = F.expr(f"g{i}{j} - {factor} * g{k}{j}")
        equations = equations.withColumns(reduced)
    for i in reversed(range(size)):
        solved_terms = "".join(f" - g{i}{j} * b{j}" for j in range(i + 1, size))
        equations = equations.withColumn(
            f"b{i}", F.expr(f"(y{i}{solved_terms}) / g{i}{i}")
        )
    return equations
