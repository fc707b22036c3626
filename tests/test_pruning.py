"""Test column and join pruning: jobs copy only required columns and skip unused lookup tables."""

import pytest
from leadloom.jobs.daily import DailyRun
from leadloom.sources.locations import ParquetTable, RenamedTable, EnrichedTable
from leadloom.sources.tables import MissingColumnsError, Sources
from tests.support import assert_rows, get_physical_plan


class FakeRemoteTable(ParquetTable):
    """A Parquet table that simulates a remote source, which must be copied."""

    is_files = False


@pytest.fixture
def leads_apart(spark, tmp_path) -> Sources:
    def write_table(name, *columns):
        spark.range(3).selectExpr(*columns).write.parquet(f"{tmp_path}/{name}")
        return ParquetTable(f"{tmp_path}/{name}")

    base_table = RenamedTable(
        write_table("leads", "id AS ID", "'NEW' status_id"), {"ID": "lead_id"}
    )
    fields = write_table(
        "fields", "id + 1 lead_id", "id agent_id", "'x' status_id", "'y' sub_status"
    )
    agents = write_table("agents", "id agent_id", "'agent' || id agent_login")
    leads = EnrichedTable(
        EnrichedTable(base_table, fields, "lead_id"), agents, "agent_id"
    )
    return Sources(spark, leads=leads)


def test_unused_lookup_tables_are_not_joined_or_copied(leads_apart):
    sources = leads_apart.needing({"leads": ["lead_id"]}, {"leads": ["status_id"]})
    assert not sources.needs_copy("leads") and "Join" not in get_physical_plan(
        sources.leads
    )
    assert_rows(
        sources.leads.select("lead_id", "status_id"), [(i, "NEW") for i in range(3)]
    )


def test_lookup_table_providing_only_a_join_key_is_still_joined(leads_apart):
    sources = leads_apart.needing({"leads": ["status_id", "agent_login"]})
    expected = [("NEW", login, None) for login in (None, "agent0", "agent1")]
    assert_rows(
        sources.leads.select("status_id", "agent_login", "sub_status"), expected
    )
    assert leads_apart.leads.where("sub_status = 'y'").count() == 2
    with pytest.raises(MissingColumnsError, match="full_name"):
        leads_apart.needing({"leads": ["full_name"]})
