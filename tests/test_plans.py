"""Check the physical plans of the daily outputs for unnecessary shuffles and scans."""

import re

import pytest

from leadloom.jobs.report import write_report
from leadloom.operators.ordered import KeyOrder
from leadloom.plans.conversion.counts import campaign_week_counts
from leadloom.plans.conversion.tables import summarize_by_campaign_and_week
from leadloom.plans.leads.roster import build_family_roster
from leadloom.plans.orders.status import purchase_status
from leadloom.plans.shipments.tracing import attribute_shipments, build_campaign_extract
from leadloom.settings import CAMPAIGN_FAMILY, CAMPAIGN_NAME, RUN_TIME
from tests.odd_tables import PHONES
from tests.support import get_physical_plan, table


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.M)


def test_report_counts_and_purchase_status_shuffle_once_after_partial_aggregation(odd):
    for result_df in (
        campaign_week_counts(odd.report_rows),
        purchase_status(odd.purchases, odd.packages),
    ):
        operators = get_plan_operators(result_df)
        assert operators.count("Exchange") == 1
        assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")


def test_small_phone_filter_is_applied_before_shuffle(odd):
    phones_df = table(odd.spark, "audience", "phone", (PHONES[0],))
    operators = get_plan_operators(
        purchase_status(odd.purchases, odd.packages, phones=phones_df)
    )
    assert operators[: operators.index("Exchange")].count("BroadcastHashJoin") == 2


def with_read_counter(df):
    """Return an instrumented `df` and an accumulator counting the rows read across all scans."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_report_scans_input_once(odd, tmp_path):
    df, rows_read = with_read_counter(odd.report_rows)
    write_report(df, str(tmp_path), RUN_TIME)
    assert rows_read.value == odd.report_rows.count()


def test_hot_keys_and_range_boundaries_are_computed_in_one_scan(odd, tiny_tasks):
    df, rows_read = with_read_counter(odd.stage_history)
    KeyOrder(df, ["deal_id"], ["history_id"])
    assert rows_read.value == odd.stage_history.count()


def test_campaign_extract_filters_leads_before_aggregation(odd, monkeypatch):
    plans = []

    def capture_plan(df, copies):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr("leadloom.plans.shipments.tracing.repeat_rows", capture_plan)
    tables = odd.shipments, odd.campaigns, odd.deals, odd.leads
    build_campaign_extract(*tables, CAMPAIGN_FAMILY, CAMPAIGN_NAME)
    assert re.search(r"HashJoin LeftSemi.*\n(.*Filter.*\n)?.*Scan parquet", plans[0])
    build_campaign_extract(*tables, "a family", "a name")
    assert "leads.parquet" in plans[0] and "leads.parquet" not in plans[1]
