"""Funnel queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.funnel import levels, milestones, moves
from leadloom.settings import RUN_TIME
from leadloom.sources.tables import Sources


def _family_milestones(sources: Sources) -> DataFrame:
    deal_milestones = milestones.deal_milestones(
        sources.deals, sources.stage_history, sources.stages
    )
    return milestones.with_family(deal_milestones, sources.campaigns)


def deal_stage_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel stage reached by each phone's latest deal."""
    sources = Sources(spark, data_dir)
    return milestones.stage_by_phone(
        sources.deals, sources.stage_history, sources.stages, sources.contact_points
    )


def funnel_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each funnel level was reached, per deal and phone."""
    sources = Sources(spark, data_dir)
    return milestones.milestones_by_phone(
        sources.deals,
        sources.stage_history,
        sources.stages,
        sources.contact_points,
        sources.campaigns,
    )


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal retention and drop-off between funnel levels, per campaign family."""
    return levels.compute_dropoff(_family_milestones(Sources(spark, data_dir)))


def funnel_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and p90 time between funnel levels, per campaign family."""
    return levels.compute_velocity(_family_milestones(Sources(spark, data_dir)))


def stalled_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open deals that need follow-up after two weeks of inactivity."""
    sources = Sources(spark, data_dir)
    return levels.find_stalled_deals(
        sources.deals, sources.stage_history, sources.stages, RUN_TIME.date()
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each stage transition, including backward and self-transitions."""
    return moves.summarize_transitions(Sources(spark, data_dir).stage_history)


def approx_stage_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 dwell times per stage and month."""
    return moves.dwell_quantiles(Sources(spark, data_dir).stage_history)


def weekly_stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of deals in each stage at the end of every week."""
    return moves.weekly_snapshot(Sources(spark, data_dir).stage_history)


def deal_stage_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deals whose current CRM stage differs from their latest stage history entry."""
    sources = Sources(spark, data_dir)
    return moves.find_stage_mismatches(sources.deals, sources.stage_history)


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of winning a deal from each stage, per campaign."""
    sources = Sources(spark, data_dir)
    return moves.win_probabilities(sources.deals, sources.stage_history)
