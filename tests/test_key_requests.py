"""Tests for key filter pushdown to an embedded database. All data is synthetic."""

import sqlite3
from collections import Counter
from contextlib import closing

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from leadloom.jobs.shipments import export_campaign
from leadloom.operators.key_filter import MAX_BROADCAST_SETTING, KeyFilter
from leadloom.plans.shipments.tracing import (
    find_campaign_ids,
    filter_sources_by_campaigns,
)
from leadloom.settings import CAMPAIGN_FAMILY, CAMPAIGN_NAME, SALES_FUNNEL
from leadloom.sources.key_requests import MAX_PUSHDOWN_KEYS_SETTING, key_requests
from leadloom.sources.locations import DatabaseTable
from leadloom.sources.tables import Sources
from tests.support import assert_rows, collect_sorted_rows, session_settings

# Synthetic keys that would alter a SQL statement if interpolated without escaping.
SQL_INJECTION_KEYS = [
    "' OR '1'='1",
    "x'); DROP TABLE T; --",
    "a\\' OR 1=1 --",
    "09%",
    "0_1",
    "?",
    "{fn x}",
]


@pytest.fixture
def no_full_scans(monkeypatch):
    monkeypatch.setattr(
        DatabaseTable, "scan", lambda *_: pytest.fail("A table was read whole.")
    )


def listed(spark, keys, key_type="string") -> KeyFilter:
    return KeyFilter(
        spark.createDataFrame([(key,) for key in keys], f"key {key_type}"), "key"
    )


TEXT_STRATEGY = st.sampled_from(SQL_INJECTION_KEYS) | st.text(
    st.characters(codec="utf-8", min_codepoint=1)
)


@settings(deadline=None, database=None)
@given(st.sets(TEXT_STRATEGY | st.text("0", min_size=60, max_size=70)))
def test_each_key_is_assigned_to_one_request_with_matching_predicate(keys):
    requests = key_requests("phone", sorted(keys))
    assert sorted(key for request in requests for key in request.keys) == sorted(keys)
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute("CREATE TABLE entries (phone text)")
        connection.executemany(
            "INSERT INTO entries VALUES (?)", [(key,) for key in keys]
        )
        for request in requests:
            assert not set(request.condition) & set(";?{\n\\")
            cursor = connection.execute(
                f"SELECT phone FROM entries WHERE {request.condition}"
            )
            assert set(request.keys) <= {phone for (phone,) in cursor}


def test_pushdown_returns_only_matching_rows_exactly_once(
    spark, stored, monkeypatch, no_full_scans
):
    monkeypatch.setattr("leadloom.sources.key_requests.KEYS_PER_REQUEST", 2)
    monkeypatch.setattr("leadloom.sources.key_requests.PATTERNS_PER_REQUEST", 3)
    # Derby ignores trailing spaces, so two different requests return the rows for "091".
    keys = [
        *SQL_INJECTION_KEYS,
        "",
        "091",
        "091 ",
        "09\x011",
        "không có",
        "😀",
        "7" * 100,
    ]
    phones = [*keys, *keys, None, "091  ", "0991", "khong co", "7" * 99]
    df = spark.createDataFrame(list(enumerate(phones)), "id long, phone string")
    table = stored(df, "ID", slices=2)
    filtered_table = table.narrowed(
        spark, "phone", listed(spark, [*keys, "091", None, "unknown"])
    )
    assert filtered_table.scan(spark).rdd.getNumPartitions() == 2
    assert_rows(
        filtered_table.scan(spark), [row for row in enumerate(phones) if row[1] in keys]
    )
    assert (
        table.narrowed(spark, "phone", listed(spark, [None])).scan(spark).count() == 0
    )


def test_hot_key_rows_are_balanced_across_jdbc_partitions(
    spark, stored, tiny_tasks, no_full_scans
):
    df = spark.range(1200).selectExpr(
        "id * id AS id", "decimal(if(id % 3 = 0, 7, -id)) owner_id"
    )
    filtered_table = stored(df, "ID").narrowed(
        spark, "owner_id", listed(spark, [7, -1], "long")
    )
    partition_sizes = Counter(
        collect_sorted_rows(
            filtered_table.scan(spark).selectExpr("spark_partition_id()")
        )
    )
    assert sum(partition_sizes.values()) == 401 and max(partition_sizes.values()) <= 110


@pytest.mark.parametrize(
    "limits, as_varchar",
    [
        ({MAX_PUSHDOWN_KEYS_SETTING: "9"}, True),
        ({MAX_BROADCAST_SETTING: "0"}, True),
        ({}, False),
    ],
)
def test_key_filter_reduces_copied_rows_without_pushdown(
    spark, stored, limits, as_varchar
):
    df = spark.range(1000).selectExpr("id AS order_id", "string(id) AS phone")
    sources = Sources(spark, purchases=stored(df, "ORDER_ID", 1, as_varchar))
    with session_settings(spark, limits):
        phone_filter = KeyFilter(df.where("order_id < 10"), "phone")
        copied_rows = collect_sorted_rows(
            sources.narrowed("purchases", "phone", phone_filter).purchases.select(
                "order_id"
            )
        )
    assert {(i,) for i in range(10)} <= set(copied_rows) and len(copied_rows) < 50
