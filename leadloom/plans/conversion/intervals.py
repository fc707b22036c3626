"""Confidence intervals for segment conversion rates, from a Poisson bootstrap over phones."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import is_valid_phone
from leadloom.functions.rates import percent
from leadloom.functions.text import contains_ignore_case
from leadloom.operators.joins import lookup_join
from leadloom.plans.conversion.counts import SHEETS, filter_dated_rows
from leadloom.settings import SEED, SEGMENTS

_COUNT_COLUMNS = [f"{segment}_{sheet}" for segment in SEGMENTS for sheet in SHEETS]
_METRICS = ("nobuy_pct", "isbuy_pct", "lift")


def bootstrap_segment_intervals(
    report_rows: DataFrame,
    num_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Estimate segment conversion rates and their ratio (lift) with percentile bootstrap intervals.

    Rows for the same phone are correlated, so phones are resampled rather than rows. Each gets a
    Poisson(1) weight per resample. The weights of `n` phones with identical counts sum to one
    Poisson(n) draw, so resampling cost scales with the few distinct profiles, not the phone count.
    """
    sums = (
        _resample(_phone_profiles(report_rows), num_resamples, seed)
        .groupBy("resample")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
    rates = {
        f"{s}_pct": percent(f"{s}_conversions", f"{s}_assignments") for s in SEGMENTS
    }
    metrics = sums.withColumns(rates).withColumn(
        "lift", F.try_divide("isbuy_pct", "nobuy_pct")
    )
    tail_prob = (1 - confidence) / 2
    structs = [f"""struct(
            '{metric}' AS metric,
            max({metric}) FILTER (WHERE resample = 0) AS estimate,
            percentile({metric}, {tail_prob}) FILTER (WHERE resample > 0) AS lower_bound,
            percentile({metric}, {1 - tail_prob}) FILTER (WHERE resample > 0) AS upper_bound
        )""" for metric in _METRICS]
    return metrics.selectExpr(f"array({', '.join(structs)}) AS metrics").select(
        F.inline("metrics")
    )


def _phone_profiles(report_rows: DataFrame) -> DataFrame:
    """Count `phones` per profile, a distinct combination of the four count columns."""
    campaigns = (
        filter_dated_rows(report_rows, "assignments")
        .select("campaign_name")
        .distinct()
        .withColumns(
            {
                keyword: contains_ignore_case("campaign_name", keyword)
                for keyword in SEGMENTS
            }
        )
        .where(" OR ".join(SEGMENTS))
    )
    valid_rows = (
        filter_dated_rows(report_rows).where(is_valid_phone()).drop("happened_at")
    )
    counts = [
        F.expr(f"count_if({segment} AND sheet = '{sheet}') AS {segment}_{sheet}")
        for segment in SEGMENTS
        for sheet in SHEETS
    ]
    phones = (
        lookup_join(valid_rows, campaigns, "campaign_name", "inner")
        .groupBy("phone")
        .agg(*counts)
    )
    return phones.groupBy(*_COUNT_COLUMNS).agg(F.expr("count(*) AS phones"))


def _resample(profiles: DataFrame, num_resamples: int, seed: int) -> DataFrame:
    """Return per-partition weighted counts for each `resample`; resample 0 is the observed data."""
    count_cols = list(_COUNT_COLUMNS)

    def resample_partition(batches):
        sums = np.zeros((num_resamples + 1, len(count_cols)), dtype=np.int64)
        for batch in batches:
            for counts, num_phones in zip(
                batch[count_cols].to_numpy(), batch["phones"]
            ):
                # Seed by profile so the weights are deterministic regardless of partitioning.
                weights = np.random.default_rng([seed, *counts]).poisson(
                    num_phones, num_resamples + 1
                )
                weights[0] = num_phones
                sums += np.outer(weights, counts)
        yield pd.DataFrame(sums, columns=count_cols).reset_index(names="resample")

    return profiles.mapInPandas(
        resample_partition, ", ".join(f"{n} bigint" for n in ["resample", *count_cols])
    )
