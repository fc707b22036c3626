"""Tests for pushing down key range predicates so sources skip rows outside those ranges."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.operators.key_filter import MAX_BROADCAST_SETTING, KeyFilter
from leadloom.operators.key_ranges import compute_covering_ranges
from leadloom.plans.leads.roster import build_family_roster
from tests.support import (
    assert_rows,
    collect_sorted_rows,
    capture_scanned_rows,
    session_settings,
    capture_shuffled_rows,
    table,
)

LARGE_TABLE_CONF = {
    MAX_BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
CLUSTERED_KEYS = [*range(2000, 2500, 3), *range(15_000, 15_400, 2)]


@settings(deadline=None, database=None)
@given(st.sets(st.integers(-40, 40), min_size=1), st.integers(1, 5))
def test_ranges_cover_all_keys_with_minimal_total_width(keys, max_ranges):
    ranges = compute_covering_ranges([(key, key) for key in keys], max_ranges)
    sorted_keys = sorted(keys)
    covered = [key for lower, upper in ranges for key in range(lower, upper + 1)]
    gaps = sorted(
        (b - a - 1 for a, b in zip(sorted_keys, sorted_keys[1:])), reverse=True
    )
    assert len(ranges) <= max_ranges and keys <= set(covered)
    assert len(covered) == len(keys) + sum(gaps[max_ranges - 1 :])


@pytest.mark.parametrize(
    "keys", [[], [None], [-(2**63), -5, -1, 0, 1, 2**53 + 1, 2**63 - 1]]
)
def test_extreme_keys_and_empty_lists(spark, keys):
    keys_df = spark.createDataFrame([(key,) for key in keys], "id long")
    filtered_df = KeyFilter(keys_df, "id").filter_input(
        keys_df.union(spark.range(2, 9))
    )
    assert_rows(filtered_df, [(key,) for key in keys if key is not None])


@pytest.mark.parametrize("limits", [{}, LARGE_TABLE_CONF])
def test_parquet_scan_skips_files_between_key_clusters(spark, tmp_path, limits):
    spark.range(20_000, numPartitions=20).write.parquet(f"{tmp_path}/log")
    keys_df = spark.createDataFrame(
        [(key,) for key in [*CLUSTERED_KEYS, 10**15]], "id long"
    )
    with session_settings(spark, limits):
        filtered_df = KeyFilter(keys_df, "id").filter_input(
            spark.read.parquet(f"{tmp_path}/log")
        )
        with capture_scanned_rows(spark, tmp_path / "events") as scan_counts:
            assert {(key,) for key in CLUSTERED_KEYS} <= set(
                collect_sorted_rows(filtered_df)
            )
    assert max(scan_counts) == 2000


@pytest.mark.parametrize("kind", ["int", "long", "decimal(20)"])
def test_large_key_list_is_pushed_down_to_database_as_ranges(
    spark, stored, tmp_path, kind
):
    db_table = stored(spark.range(20_000).selectExpr(f"CAST(id AS {kind})"), "ID")
    keys_df = spark.createDataFrame(
        [(key,) for key in [*CLUSTERED_KEYS, 10**15]], "id long"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        filtered_df = db_table.narrowed(spark, "id", KeyFilter(keys_df, "id")).scan(
            spark
        )
        with capture_scanned_rows(spark, tmp_path / "events") as scan_counts:
            assert {(key,) for key in CLUSTERED_KEYS} <= set(
                collect_sorted_rows(filtered_df)
            )
    assert len(CLUSTERED_KEYS) <= max(scan_counts) < 900


def test_roster_shuffles_only_phones_in_requested_campaign_family(spark, tmp_path):
    base_df = spark.range(10_000, numPartitions=2)
    ids_df = base_df.selectExpr("id AS lead_id", "id % 100 AS campaign_id")
    leads_df = ids_df.unionByName(table(spark, "leads"), allowMissingColumns=True)
    contact_exprs = "'LEAD' entity_id", "id element_id", "'PHONE' type_id"
    contact_points_df = base_df.selectExpr(
        *contact_exprs, "string(id div 200) contact_value"
    )
    campaigns_df = table(spark, "campaigns", "campaign_id level2", (7, "Small")).hint(
        "broadcast"
    )
    with session_settings(spark, LARGE_TABLE_CONF), capture_shuffled_rows(
        spark, tmp_path / "events"
    ) as shuffle_counts:
        roster_df = build_family_roster(
            leads_df, campaigns_df, contact_points_df, "Small"
        )
        result = collect_sorted_rows(
            roster_df.select("lead_id", "phone", "recency_rank")
        )
    assert result == [
        (i, str(i // 200), 2 - i // 100 % 2) for i in range(7, 10_000, 100)
    ]
    assert max(shuffle_counts) < 500
