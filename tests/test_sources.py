"""Tests for reading from directories and an in-process database. All data is synthetic."""

import math
import sqlite3
import uuid
from contextlib import closing
from types import SimpleNamespace

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from leadloom.operators.key_filter import MAX_BROADCAST_SETTING
from leadloom.sinks.exports import write_tables
from leadloom.sources.locations import ParquetTable, UnionTable
from leadloom.sources.tables import MissingColumnsError, Sources
from leadloom.workspace import new_scratch_path, get_shared_dir
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

CLUSTERED_IDS = {
    "one stray id": "if(id = 0, 9000000000000, id)",
    "clusters within clusters": "(id % 3) * 1000000000000000 + (id % 7) * 1000000000 - id",
    "both ends of the type": f"CASE id WHEN 0 THEN {2**63 - 1} WHEN 1 THEN {-(2**63)} ELSE id END",
}


VALUE_STRATEGY = st.none() | st.integers(-3, 3) | st.integers(-(2**62), 2**62)
ROWS_STRATEGY = st.lists(st.tuples(VALUE_STRATEGY, VALUE_STRATEGY), max_size=30)


def test_reads_directory_with_raw_crm_table_layout(spark, odd, tmp_path):
    leads = odd.leads.withColumn("agent_login", F.expr("'agent' || agent_id"))
    crm_tables = {
        "shipments_frozen": odd.shipments,
        "shipments_today": odd.shipments.where("freeze_price > 0"),
        "leads": leads.drop("deal_id", "agent_login"),
        "lead_fields": leads.select("lead_id", "deal_id").dropna(),
        "agents": leads.select("agent_id", "agent_login").distinct(),
        "deals": odd.deals,
        "deal_fields": odd.deals.union(odd.deals),
    }
    write_tables(
        {f"{name}.parquet": df for name, df in crm_tables.items()}, str(tmp_path)
    )
    sources = Sources(spark, str(tmp_path))
    assert_rows(
        sources.shipments,
        collect_sorted_rows(odd.shipments.union(crm_tables["shipments_today"])),
    )
    assert_rows(sources.leads, collect_sorted_rows(leads))
    assert sources.locate("deals") == ParquetTable(f"{tmp_path}/deals.parquet")


def test_reports_all_missing_columns_in_one_error(spark, odd, odd_folder, tmp_path):
    odd.shipments.drop("phone").write.parquet(f"{tmp_path}/today")
    shipment_tables = ParquetTable(f"{odd_folder}/shipments.parquet"), ParquetTable(
        f"{tmp_path}/today"
    )
    invalid_sources = odd.replace(
        shipments=UnionTable(*shipment_tables), deals=odd.deals.select("deal_id")
    )
    with pytest.raises(
        MissingColumnsError, match="shipments lacks phone; deals lacks contact_id"
    ):
        invalid_sources.check(
            {"shipments": ["phone"], "deals": ["deal_id"]}, {"deals": ["contact_id"]}
        )


@pytest.mark.parametrize("limit, is_broadcast", [("1000", False), ("1000000", True)])
def test_lookup_tables_are_broadcast_only_if_small(spark, odd, limit, is_broadcast):
    settings = {
        MAX_BROADCAST_SETTING: limit,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        plan = get_physical_plan(odd.leads.join(odd.campaigns, "campaign_id"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
