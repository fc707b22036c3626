"""Approximate campaign reach (distinct phone counts) using fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.dates import month_start
from leadloom.operators.skew import MAX_PARTS
from leadloom.plans.conversion.counts import filter_dated_rows
from leadloom.workspace import materialize

_CAMPAIGNS_PER_TILE_SIDE = 20


def _valid_assignments(report_rows: DataFrame) -> DataFrame:
    assignments = filter_dated_rows(report_rows, "assignments")
    return assignments.where("campaign_name IS NOT NULL AND phone IS NOT NULL")


def reach_summaries(report_rows: DataFrame, precision: int = 14) -> DataFrame:
    """Return the assignment count and a HyperLogLog sketch of phones per campaign and month.

    Summaries from separate loads can be appended incrementally. The standard error is
    about `1.04 / sqrt(2 ** precision)`, or 0.8% by default.
    """
    return (
        _valid_assignments(report_rows)
        .groupBy("campaign_name", month_start("happened_at").alias("month"))
        .agg(
            F.expr("count(*) AS assignments"),
            F.hll_sketch_agg("phone", precision).alias("phones"),
        )
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Sum assignments and estimate distinct phones over a cube of campaign and month."""
    scope = "array('campaign_month', 'campaign', 'month', 'all')[int(grouping_id())] AS scope"
    return (
        summaries.cube("campaign_name", "month")
        .agg(
            F.expr(scope),
            F.expr("sum(assignments) AS assignments"),
            F.expr("hll_sketch_estimate(hll_union_agg(phones)) AS approx_phones"),
        )
        .select("scope", "campaign_name", "month", "assignments", "approx_phones")
    )


def estimate_overlaps(report_rows: DataFrame, precision: int = 16) -> DataFrame:
    """Estimate the distinct phones in the intersection and union of each pair of campaigns.

    To avoid a self-join on phone, each campaign is aggregated into one theta sketch of about
    `2 ** precision` hashes, and each pair of sketches yields one output row. By default the
    standard error of both estimates is at most about 0.4% of the union.
    """
    sketch = F.theta_sketch_agg("phone", precision).alias("phones")
    sketches = materialize(
        _valid_assignments(report_rows).groupBy("campaign_name").agg(sketch)
    )
    # Tile the self-join so each sketch is shuffled once per tile rather than once per output row.
    grid_size = math.ceil(max(sketches.count(), 1) / _CAMPAIGNS_PER_TILE_SIDE)
    tiled = sketches.selectExpr(
        "campaign_name",
        "phones",
        "theta_sketch_estimate(phones)",
        f"pmod(hash(campaign_name), {grid_size})",
        f"explode(sequence(0, {grid_size - 1}))",
    )
    join_keys = ["tile_a", "tile_b"]
    num_partitions = min(grid_size * grid_size, MAX_PARTS)
    left = tiled.toDF("campaign_a", "a", "size_a", "tile_a", "tile_b").repartition(
        num_partitions, *join_keys
    )
    right = tiled.toDF("campaign_b", "b", "size_b", "tile_b", "tile_a").repartition(
        num_partitions, *join_keys
    )
    overlap_expr = (
        "least(theta_sketch_estimate(theta_intersection(a, b)), size_a, size_b)"
    )
    return (
        left.join(right, join_keys)
        .where("campaign_a < campaign_b")
        .withColumn("approx_shared", F.expr(overlap_expr))
        .withColumn("approx_union", F.expr("size_a + size_b - approx_shared"))
        .select("campaign_a", "campaign_b", "approx_shared", "approx_union")
    )
