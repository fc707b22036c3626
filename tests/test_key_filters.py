"""Tests for filtering tables by key with a broadcast, a Bloom filter or a shuffle join."""

import re

import pytest

from leadloom.operators.bloom import BloomFilter
from leadloom.operators.key_filter import (
    MAX_BLOOM_SETTING,
    MAX_BROADCAST_SETTING,
    KeyFilter,
)
from leadloom.plans.shipments.tracing import build_campaign_extracts
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    capture_shuffled_rows,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
STRATEGY_CONFS = {
    "broadcast": NO_AUTO_BROADCAST_CONF,
    "bloom": NO_AUTO_BROADCAST_CONF | {MAX_BROADCAST_SETTING: "0"},
    "full bloom": NO_AUTO_BROADCAST_CONF
    | {MAX_BROADCAST_SETTING: "0", MAX_BLOOM_SETTING: "64"},
    "neither": NO_AUTO_BROADCAST_CONF
    | {MAX_BROADCAST_SETTING: "0", MAX_BLOOM_SETTING: "0"},
}


@pytest.mark.parametrize("max_bytes, most_others", [(1 << 20, 0.01), (15_000, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, most_others
):
    df = spark.range(300_000).selectExpr("'09' || id AS phone", "id % 10 = 0 AS listed")
    bloom = BloomFilter(df.where("listed"), "phone", 30_000, max_bytes)
    filtered_df = bloom.filter(df)
    assert not re.search(
        r"\) Exchange|Python|NestedLoop", get_physical_plan(filtered_df)
    )
    counts = dict(collect_sorted_rows(filtered_df.groupBy("listed").count()))
    assert counts[True] == 30_000 and counts[False] < most_others * 270_000
    assert bloom.size_bytes <= min(max_bytes, 2.01 * 30_000)


@pytest.mark.parametrize("key_type", ["int", "string", "decimal(10)"])
def test_bloom_filter_matches_keys_across_data_types(spark, key_type):
    bloom = BloomFilter(spark.range(50), "id", 50, 1000)
    assert (
        bloom.filter(spark.range(50).selectExpr(f"CAST(id AS {key_type})")).count()
        == 50
    )


@pytest.mark.parametrize("limits", STRATEGY_CONFS)
def test_filter_and_mark_are_exact_for_each_strategy(spark, limits):
    df = spark.range(2000).selectExpr("id", "nullif(id div 2, 0) AS key")
    keys_df = spark.range(900).selectExpr("nullif(id % 150 * 10, 0) AS key")
    with session_settings(spark, STRATEGY_CONFS[limits]):
        key_filter = KeyFilter(keys_df, "key")
        assert (key_filter.is_small, bool(key_filter.bloom)) == (
            limits == "broadcast",
            "bloom" in limits,
        )
        filtered_df = key_filter.filter_result(key_filter.filter_input(df))
        assert (
            "SortMergeJoin" in get_physical_plan(filtered_df)
        ) != key_filter.is_small
        expected = [
            (i, i // 2 or None, i > 1 and i // 2 % 10 == 0) for i in range(2000)
        ]
        assert_rows(filtered_df.select("id"), [row[:1] for row in expected if row[2]])
        assert_rows(key_filter.mark(df, "is_listed"), expected)


def run_with_shuffle_metrics(spark, tmp_path, build_df, *strategies):
    for name in strategies:
        with session_settings(spark, STRATEGY_CONFS[name]), capture_shuffled_rows(
            spark, tmp_path / name
        ) as counts:
            result = collect_sorted_rows(build_df())
        yield counts, result


def test_large_campaign_filters_deals_and_leads_before_shuffle(spark, tmp_path):
    base_df = spark.range(10_000, numPartitions=2)
    shipment_exprs = "id shipment_id", "id % 100 campaign_id", "1 freeze_price"
    tables = (
        base_df.selectExpr(
            *shipment_exprs, "string(id) phone", "id current_order_date"
        ),
        spark.range(1).toDF("campaign_id").hint("broadcast"),
        base_df.selectExpr("id + 7 AS deal_id", "id AS shipment_id"),
        base_df.union(base_df).selectExpr("id + 7 AS deal_id"),
    )
    (baseline_counts, expected), (bloom_counts, result) = run_with_shuffle_metrics(
        spark, tmp_path, lambda: build_campaign_extracts(*tables), "neither", "bloom"
    )
    assert result == expected and len(result) == 200
    assert max(baseline_counts) >= 10_000 and max(bloom_counts) < 1000


def test_exclude_retains_false_positives_from_saturated_bloom_filter(spark):
    df = spark.range(1000).selectExpr("nullif(id, 999) AS id")
    with session_settings(spark, {MAX_BROADCAST_SETTING: "0", MAX_BLOOM_SETTING: "32"}):
        key_filter = KeyFilter(spark.range(100), "id")
        candidates_df, unmatched_df = key_filter.split(df)
        assert candidates_df.count() > 100 and unmatched_df.count() > 0
        assert_rows(candidates_df.union(unmatched_df), df.collect())
        assert_rows(
            key_filter.exclude(df), [(key,) for key in [None, *range(100, 999)]]
        )
