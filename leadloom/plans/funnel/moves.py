"""Stage history analyses: transitions, dwell times, stage intervals and weekly snapshots."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import month_start, seconds_between, week_start
from leadloom.functions.rates import percent
from leadloom.operators.markov import solve_chains
from leadloom.operators.ordered import (
    KeyOrder,
    with_window_measures,
    key_sum,
    next_row,
    previous_row,
    row_number,
    running_sum,
)
from leadloom.plans.funnel.milestones import filter_funnel_deals
from leadloom.settings import SALES_FUNNEL, Funnel
from leadloom.workspace import materialize

IS_VALID_ENTRY = (
    "deal_id IS NOT NULL AND stage_id IS NOT NULL AND entered_at IS NOT NULL"
)
ENTRY_ORDER = ["entered_at", "history_id"]


def build_stage_transitions(stage_history: DataFrame) -> DataFrame:
    """Add the next stage (`to_stage`) and `seconds` until it, dropping each deal's last entry."""
    entries = stage_history.where(IS_VALID_ENTRY)
    return (
        with_window_measures(
            entries, ["deal_id"], ENTRY_ORDER, after=next_row("stage_id", "entered_at")
        )
        .where("after IS NOT NULL")
        .select(
            *entries.columns,
            F.expr("after.stage_id AS to_stage"),
            seconds_between("entered_at", "after.entered_at").alias("seconds"),
        )
    )


def summarize_transitions(stage_history: DataFrame) -> DataFrame:
    """Return the frequency, distinct deal count and mean duration of each stage transition."""
    transition_stats = (
        build_stage_transitions(stage_history)
        .groupBy(F.expr("stage_id AS from_stage"), "to_stage")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT deal_id) AS deals"),
            F.expr("avg(seconds) AS mean_seconds"),
        )
    )
    # After aggregation, each window partition has only one row per destination stage.
    share = percent("moves", F.sum("moves").over(Window.partitionBy("from_stage")))
    return transition_stats.select(
        "from_stage",
        "to_stage",
        "moves",
        "deals",
        share.alias("share_pct"),
        "mean_seconds",
    )


def dwell_quantiles(stage_history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate dwell time quantiles per stage and month, with rank error `1 / accuracy`."""
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        build_stage_transitions(stage_history)
        .groupBy("stage_id", month_start("entered_at").alias("month"))
        .agg(F.expr("count(*) AS dwells"), quantiles.alias("q"))
        .selectExpr(
            "*", "q[0] AS p50_seconds", "q[1] AS p90_seconds", "q[2] AS p99_seconds"
        )
        .drop("q")
    )


def stays(
    stage_history: DataFrame, earlier: str = "0", may_be_hot: bool = True
) -> DataFrame:
    """Collapse each deal's consecutive entries in the same stage into one interval (a stay).

    `earlier` is a SQL expression for the number of intervals a deal had before these entries.
    Set `may_be_hot` to False to skip hot key detection, which finds deals too large for one task.
    """
    entries = stage_history.where(IS_VALID_ENTRY)
    skew_check_input = entries if may_be_hot else entries.limit(0)
    splits = KeyOrder(skew_check_input, ["deal_id"], ENTRY_ORDER).apart(entries)
    return reduce(
        DataFrame.union,
        [_build_stage_intervals(df, key_order, earlier) for df, key_order in splits],
    )


def _build_stage_intervals(
    entries: DataFrame, key_order: KeyOrder, earlier: str
) -> DataFrame:
    numbered = key_order.measure(
        entries,
        before=previous_row("stage_id"),
        entry_no=row_number(),
        total=key_sum(F.lit(1)),
    )
    interval_starts = numbered.where("before.stage_id IS DISTINCT FROM stage_id").drop(
        "before"
    )
    return key_order.measure(
        interval_starts, stay_no=row_number(), after=next_row("entered_at", "entry_no")
    ).selectExpr(
        "deal_id",
        f"stay_no + ({earlier}) AS stay_no",
        "stage_id",
        "entered_at AS valid_from",
        "after.entered_at AS valid_to",
        "after IS NULL AS is_current",
        "coalesce(after.entry_no, total + 1) - entry_no AS entries",
        "history_id AS first_entry",
    )


def weekly_snapshot(stage_history: DataFrame) -> DataFrame:
    """Count the total and newly arrived deals in each stage at the end of every week.

    To avoid forward-filling every deal across weeks, each stage change emits +1 for the new stage
    and -1 for the old one. The running sum of these deltas gives the deal count. Both windows
    have at most one row per calendar week in each partition.
    """
    week_end_stages = (
        stage_history.where(IS_VALID_ENTRY)
        .groupBy("deal_id", week_start("entered_at").alias("week"))
        .agg(F.max_by("stage_id", F.struct(*ENTRY_ORDER)).alias("stage"))
        .withColumn(
            "before", F.lag("stage").over(Window.partitionBy("deal_id").orderBy("week"))
        )
        .withColumn("moved", F.expr("int(stage IS DISTINCT FROM before)"))
    )
    deltas = materialize(
        week_end_stages.selectExpr(
            "week", "stack(2, stage, moved, before, -moved) AS (stage_id, step)"
        )
        .where("stage_id IS NOT NULL")
        .groupBy("stage_id", F.expr("week AS since"))
        .agg(F.expr("sum(step) AS net"), F.expr("count_if(step > 0) AS arrivals"))
    )
    stage_window = Window.partitionBy("stage_id").orderBy("since")
    return (
        deltas.withColumn("last_week", deltas.agg(F.max("since")).scalar())
        .withColumn("deals", F.sum("net").over(stage_window))
        .withColumn(
            "through", F.coalesce(F.lead("since").over(stage_window) - 7, "last_week")
        )
        .where("deals > 0")
        .selectExpr("*", "explode(sequence(0, datediff(through, since), 7)) AS days")
        .selectExpr(
            "since + days AS week",
            "stage_id",
            "deals",
            "if(days = 0, arrivals, 0) AS arrived",
        )
    )


def find_stage_mismatches(deals: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Return deals whose current stage differs from their latest stage history entry.

    Routing and funnel analyses rely on the history, so they may be wrong for these deals.
    `finding` is `no_log` (no history), `never_logged` (stage not in the history) or `moved_on`.
    """
    history_summary = (
        stage_history.where(IS_VALID_ENTRY)
        .groupBy("deal_id")
        .agg(
            F.max(F.struct(*ENTRY_ORDER, "stage_id")).alias("latest"),
            F.expr("collect_set(stage_id) AS visited"),
        )
    )
    finding_expr = """CASE
        WHEN latest IS NULL THEN 'no_log'
        WHEN array_contains(visited, stage_id) THEN 'moved_on'
        ELSE 'never_logged'
    END AS finding"""
    return (
        deals.join(history_summary, "deal_id", "left")
        .where("stage_id IS DISTINCT FROM latest.stage_id")
        .selectExpr(
            "deal_id",
            "stage_id",
            "latest.stage_id AS logged_stage_id",
            "latest.entered_at AS logged_at",
            finding_expr,
        )
    )


def win_probabilities(
    deals: DataFrame, stage_history: DataFrame, funnel: Funnel = SALES_FUNNEL
) -> DataFrame:
    """Estimate the probability that a deal is eventually won, per campaign and stage.

    Each campaign's transitions up to a deal's first win are modeled as a Markov chain. A deal
    whose history ends without a win is treated as lost.
    """
    entries = stage_history.where(IS_VALID_ENTRY)
    won_flag = (F.col("stage_id") == funnel.won_stage).cast("int")
    transitions = with_window_measures(
        entries,
        ["deal_id"],
        ENTRY_ORDER,
        wins=running_sum(won_flag),
        after=next_row("stage_id"),
    )
    deal_transitions = (
        transitions.where(F.col("wins") == won_flag)
        .selectExpr(
            "deal_id",
            "stage_id AS state",
            "if(wins = 0, after.stage_id, NULL) next_state",
            "wins",
        )
        .groupBy("deal_id", "state", "next_state")
        .agg(F.expr("count(*) AS moves"), F.expr("sum(wins) AS wins"))
    )
    campaign_transitions = (
        deal_transitions.join(
            filter_funnel_deals(deals, funnel).select("deal_id", "campaign_id"),
            "deal_id",
        )
        .groupBy("campaign_id", "state", "next_state")
        .agg(
            F.expr("sum(moves) AS moves"),
            F.expr("sum(wins) AS wins"),
            F.expr("0 AS starts"),
        )
    )
    return solve_chains(campaign_transitions, ["campaign_id"]).selectExpr(
        "campaign_id", "state AS stage_id", "moves AS entries", "win_probability"
    )
