"""Tests for named queries on small synthetic inputs, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from leadloom.catalog import get_named_queries
from leadloom.plans.routing.controls import forecast_orders
from tests.support import assert_rows, at, collect_sorted_rows, table, write_tables

OUT, ORDER = "assignments", "conversions"
REPORT_ROW_COLUMNS = "row_id sheet happened_at campaign_name phone"
STAGE_LOG_COLUMNS = "history_id deal_id stage_id entered_at"
STAGES = (
    "category_id entity_id status_id stage_sort",
    *[(11, "DEAL_STAGE_11", f"S{sort}", sort) for sort in (20, 30, 40, 100)],
)
CONTACT_POINT_COLUMNS = "entity_id element_id type_id contact_value"
PACKAGES = (
    "package_id package_name category_status product_group",
    *[(1, "Start", 1, "Edu"), (2, "Plus", 1, "Tutor"), (3, "Junior", 1, "Babi")],
)
PURCHASES = (
    "order_id phone order_date price package_id campaign_name",
    (1, "a", "2024-01-31 23:00", 100, 1, "A"),
    (2, "a", "2024-02-01 01:00", 50, 2, "A"),
    (3, "a", "2024-02-11", 30, 3, "A"),
    (4, "b", "2024-01-10", 10, 1, "A"),
    (5, "b", "2024-01-15", 20, 1, "unknown"),
    (6, "c", "2024-01-01", 0, 1, "A"),
)
CAMPAIGNS = (
    "campaign_id campaign_name level2 level3",
    (1, "A", "F", "f"),
    (2, "A", "G", None),
)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on tables passed as `(columns, *rows)` tuples."""

    def run_query(name: str, **tables: tuple):
        rows_by_table = {
            table_name: [dict(zip(columns.split(), row, strict=True)) for row in rows]
            for table_name, (columns, *rows) in tables.items()
        }
        return get_named_queries()[name](
            spark, str(write_tables(tmp_path, rows_by_table))
        )

    return run_query


def add_row_ids(columns: str, *rows: tuple) -> tuple:
    return columns, *[(row_id, *row) for row_id, row in enumerate(rows, 1)]


def test_routed_list_forecast(spark):
    routed_rows = [("A", "p"), ("A", "q"), ("A", "r"), ("A", "0000000000"), ("B", "s")]
    history = add_row_ids(
        REPORT_ROW_COLUMNS,
        (OUT, "2024-01-01", "A", "x"),
        (OUT, "2024-01-01", "A", "y"),
        (ORDER, "2024-01-15", None, "x"),
        (ORDER, "2024-01-16", None, "y"),
        (OUT, "2024-03-01", "A", "z"),
    )
    result = forecast_orders(
        spark.createDataFrame(routed_rows, "campaign_mapped string, phone string"),
        table(spark, "campaigns", "campaign_name", ("A",), ("A",)),
        table(spark, "report_rows", *history),
    )
    assert_rows(result, [("A", True, 4, 3, 2, 1.5), ("B", False, 1, 1, 0, None)])


def test_todays_shipment_changes(run):
    frozen_rows = [
        (shipment_id, "FREEZE", "2024-01-02", 100) for shipment_id in (1, 2, 3)
    ]
    today_rows = [(1, "TODAY", "2024-01-03", 70), (2, "TODAY", "2024-01-01", 70)]
    today_rows += [(3, "TODAY", "2024-01-03", 100), (4, "TODAY", None, 50)]
    columns = "shipment_id table_source shipment_modified_date freeze_price"
    assert_rows(
        run("todays_shipment_changes", shipments=(columns, *frozen_rows, *today_rows)),
        [
            (1, "updated", ["freeze_price"], -30),
            (2, "stale", ["freeze_price"], 0),
            (3, "unchanged", [], 0),
            (4, "new", [], 50),
        ],
    )


def test_deal_stage_mismatches(run):
    events = [("A", "2024-01-01"), ("B", "2024-01-02")]
    result = run(
        "deal_stage_mismatches",
        deals=add_row_ids("deal_id stage_id", ("A",), ("B",), ("C",), ("A",)),
        stage_history=add_row_ids(
            STAGE_LOG_COLUMNS,
            *[(deal_id, *event) for deal_id in (1, 2, 3) for event in events],
        ),
    )
    expected = [
        (1, "A", "B", "moved_on"),
        (3, "C", "B", "never_logged"),
        (4, "A", None, "no_log"),
    ]
    assert_rows(result.drop("logged_at"), expected)


def test_assignment_fatigue(run):
    events = [
        (OUT, "01-01"),
        (OUT, "02-01"),
        (ORDER, "02-03"),
        (OUT, "03-01"),
        (OUT, "06-01"),
    ]
    rows = add_row_ids(
        REPORT_ROW_COLUMNS, *[(sheet, f"2024-{day}", "A", "p") for sheet, day in events]
    )
    expected = [(1, False, 1, 0, 0.0), (2, False, 1, 1, 100.0), (3, True, 1, 0, 0.0)]
    assert_rows(run("handout_fatigue", report_rows=rows), expected)


def test_report_display_tables(run):
    rows = [(OUT, "2024-01-03", "A", None)] * 16 + [(ORDER, "2024-01-04", "A", None)]
    display_rows = set(
        collect_sorted_rows(
            run(
                "report_display_tables",
                report_rows=add_row_ids(REPORT_ROW_COLUMNS, *rows),
            )
        )
    )
    assert display_rows >= {
        ("overview", "all", "01/01 - 01/01", "assignments", "16"),
        ("weekly", "2024-01-01", "01/01", "conversion_pct", "6.2"),
        ("campaigns", "A", "A", "conversions", "1"),
        ("findings", "all", "none", "correlation", "0.000"),
        ("findings", "all", "none", "lift", "-"),
    }


def test_segment_mix_effect(run):
    # Non-buyers never convert. Their share rises from 1/2 to 3/4; the rest convert at 50%, then 100%.
    week1 = [(OUT, "NoBuy")] * 2 + [(OUT, None)] * 2 + [(ORDER, "B")]
    week3 = [(OUT, "nobuy")] * 3 + [(OUT, "B"), (ORDER, "B")]
    events_by_week = {
        "2024-01-01": week1,
        "2024-01-08": [(OUT, "B")],
        "2024-01-15": week3,
    }
    rows = [
        (sheet, week, campaign, None)
        for week in events_by_week
        for sheet, campaign in events_by_week[week]
    ]
    expected = [(date(2024, 1, 15), date(2024, 1, 1), 25.0, 0.0, -18.75, 18.75)]
    assert_rows(
        run("segment_mix_effect", report_rows=add_row_ids(REPORT_ROW_COLUMNS, *rows)),
        expected,
    )


def test_weekly_stage_snapshot(run):
    events = [
        (1, "A", "01"),
        (1, "B", "07"),
        (2, "B", "16"),
        (1, "A", "17"),
        (1, "B", "18"),
    ]
    history = add_row_ids(
        STAGE_LOG_COLUMNS,
        *[(deal_id, stage, f"2024-01-{day}") for deal_id, stage, day in events],
    )
    expected = [
        (date(2024, 1, day), "B", *counts)
        for day, *counts in [(1, 1, 1), (8, 1, 0), (15, 2, 1)]
    ]
    assert_rows(run("weekly_stage_snapshot", stage_history=history), expected)


def test_funnel_velocity_dropoff_and_stalled_deals(run):
    tables = {
        "stages": STAGES,
        "deals": add_row_ids(
            "deal_id category_id stage_id", (11, "S40"), (11, "S100"), (11, "S20")
        ),
        "stage_history": add_row_ids(
            STAGE_LOG_COLUMNS,
            (1, "S30", "2025-06-17 23:00"),
            (1, "S40", "2025-06-17 23:01"),
            (2, "S40", "2025-01-01"),
            (3, "S20", "2025-06-18"),
        ),
    }
    assert_rows(run("funnel_velocity", **tables), [(None, 2, 2, 30.0, 0, 60)])
    levels = [(1, 3, 2, 1, 200 / 3), (2, 3, 2, 0, 100.0), (3, 3, 0, 2, 0.0)]
    levels += [(level, 3, 0, 0, 0.0) for level in range(4, 9)]
    assert_rows(run("funnel_dropoff", **tables), [(None, *level) for level in levels])
    assert_rows(
        run("stalled_deals", **tables), [(1, None, "S40", at("2025-06-17 23:01"), 14)]
    )


def test_time_to_order_curve(run):
    # Phone `c` is right-censored after two days, so it is not in the risk set on day three.
    events = [(OUT, 1, "a"), (OUT, 1, "b"), (OUT, 2, "c"), (OUT, 1, "d")]
    events += [(ORDER, 2, "a"), (ORDER, 4, "b")]
    rows = add_row_ids(
        REPORT_ROW_COLUMNS,
        *[(sheet, f"2024-01-0{day}", "nobuy", phone) for sheet, day, phone in events],
    )
    expected = [("nobuy", 1, 4, 1, 0.25), ("nobuy", 3, 2, 1, 0.625)]
    assert_rows(run("time_to_order_curve", report_rows=rows), expected)


def test_last_touch_attribution(run):
    rows = add_row_ids(
        REPORT_ROW_COLUMNS,
        (OUT, "2024-01-01 23:00", "A", "p"),
        (OUT, "2024-01-01 23:00", "B", "p"),
        (ORDER, "2024-01-02 01:00", "B", "p"),
        (ORDER, "2024-01-05", "B", "p"),
        (OUT, "2024-01-05", "C", "p"),
        (ORDER, "2024-01-05", "B", "q"),
    )
    expected = [
        (3, 2, "B", 1, True),
        (4, 5, "C", 0, False),
        (6, None, None, None, False),
    ]
    assert_rows(run("last_touch_attribution", report_rows=rows), expected)


def test_shipment_order_reconciliation(run):
    shipments = add_row_ids(
        "shipment_id order_id freeze_price", (1, 9), (2, 8), (3, 9), (3, 9), (7, 5)
    )
    orders = add_row_ids("order_id price", (9,), (9,), (9,), (9,), (0,))
    assert_rows(
        run(
            "shipment_order_reconciliation",
            shipments=(*shipments, shipments[1]),
            purchases=orders,
        ),
        [
            (1, 9, 1, 9, "ok"),
            (2, 9, 1, 8, "price_differs"),
            (3, 9, 2, 18, "shipped_twice"),
            (4, 9, 0, 0, "not_shipped"),
            (7, None, 1, 5, "no_order"),
        ],
    )


def test_customer_identity_clusters(run):
    contact_points = (
        "entity_id element_id type_id contact_value",
        ("LEAD", 1, "PHONE", "p"),
        ("LEAD", 2, "PHONE", "p"),
        ("LEAD", 2, "EMAIL", " A@example.org"),
        ("CONTACT", 9, "EMAIL", "a@example.org"),
        ("CONTACT", 9, "PHONE", "0000000000"),
        ("CONTACT", 1, "PHONE", "0000000000"),
    )
    cluster_rows = [
        (*entity, "CONTACT", 9, 3)
        for entity in [("LEAD", 1), ("LEAD", 2), ("CONTACT", 9)]
    ]
    result = run("customer_identity_clusters", contact_points=contact_points)
    assert_rows(result, [*cluster_rows, ("CONTACT", 1, "CONTACT", 1, 1)])


def test_agent_scorecard(run):
    leads = add_row_ids(
        "lead_id agent_id agent_login created_at status_id call_count deal_id",
        (1, "b", "2024-01-05", "CONVERTED", 2, 1),
        (1, "a", "2024-01-31", "JUNK", None, None),
        (2, None, "2024-01-09", "CONVERTED", 5, 2),
    )
    result = run(
        "agent_scorecard",
        leads=leads,
        deals=add_row_ids("deal_id shipment_id", (7,), (8,)),
        shipments=("shipment_id freeze_price", (7, 9), (7, 9), (8, 0)),
    )
    month = date(2024, 1, 1)
    expected = [
        (1, month, "a", 2, 1, 2, 1, 50.0, 1),
        (2, month, None, 1, 1, 5, 0, 0.0, 2),
    ]
    assert_rows(result, expected)


def test_rolling_campaign_conversion(run):
    events = [
        (OUT, "01"),
        (ORDER, "08"),
        (OUT, "22"),
        (OUT, "29"),
        (OUT, "29"),
        (OUT, "30"),
    ]
    rows = add_row_ids(
        REPORT_ROW_COLUMNS,
        *[(sheet, f"2024-01-{day}", "A", None) for sheet, day in events],
    )
    weekly_metrics = [(1, 1, 0, 0.0), (22, 2, 1, 50.0), (29, 4, 1, 25.0)]
    expected = [("A", date(2024, 1, day), *metrics) for day, *metrics in weekly_metrics]
    assert_rows(run("rolling_campaign_conversion", report_rows=rows), expected)


def test_control_group_uplift(run):
    # 56/70 vs. 48/80 is the worked example from Newcombe (1998).
    group_assignments = [
        ("2024-01-01", "A", str(phone), phone >= 70) for phone in range(150)
    ]
    orders = [(ORDER, "2024-01-15", None, str(phone)) for phone in range(14, 118)]
    result = run(
        "control_group_uplift",
        control_groups=add_row_ids(
            "row_id drawn_at campaign_name phone held_back", *group_assignments
        ),
        report_rows=add_row_ids(
            REPORT_ROW_COLUMNS, *orders, (OUT, "2024-01-01", None, "149")
        ),
    ).first()
    assert result[1:] == pytest.approx(
        (70, 56, 80, 48, 1, 20, 5.24, 33.39, 14), abs=0.005
    )


def test_frozen_revenue_bridge(run):
    shipments = add_row_ids(
        "shipment_id table_source order_date current_order_date freeze_price current_price",
        ("FREEZE", "2024-01-05", "2024-01-20", 100, 90),
        ("FREEZE", "2024-01-31", "2024-02-01", 40, None),
        ("TODAY", "2024-02-02", None, 7, 9),
        ("FREEZE", "2024-01-05", "2024-01-05", 0, 500),
    )
    expected = [
        (JANUARY, 140, 40, 0, -10, 90),
        (FEBRUARY, 7, 7, 40, 0, 40),
        (None, 0, 0, 7, 2, 9),
    ]
    assert all(
        frozen - outflow + inflow + delta == current
        for _, frozen, outflow, inflow, delta, current in expected
    )
    assert_rows(run("frozen_revenue_bridge", shipments=shipments), expected)


def test_cohort_conversion(run):
    assignments = [
        (OUT, "2024-01-03", "A", phone) for phone in ("a", "b", "c", "d", None)
    ]
    order_dates = {
        "a": "2024-01-03",
        "b": "2024-01-15",
        "c": "2024-01-22",
        "d": "2024-01-02",
    }
    orders = [
        (ORDER, day, "B", phone)
        for phone, day in (order_dates | {None: "2024-01-04"}).items()
    ]
    result = run(
        "cohort_conversion",
        report_rows=add_row_ids(REPORT_ROW_COLUMNS, *assignments, *orders),
    )
    assert_rows(result, [(JANUARY, "A", 5, 1, 1, 2, 40.0)])


def test_crm_weekly_conversion(run):
    events = (
        (1, "S100", "2024-01-02"),
        (2, "S100", "2024-01-07"),
        (3, "S40", "2024-01-02"),
    )
    columns = "shipment_id table_source campaign_id freeze_price current_order_date"
    shipments = (1, "FREEZE", 1, 5, "2024-01-03"), (1, "TODAY", 1, 5, "2024-01-03")
    result = run(
        "crm_weekly_conversion",
        stages=STAGES,
        campaigns=CAMPAIGNS,
        deals=add_row_ids("deal_id category_id campaign_id", *[(11, 1)] * 3),
        stage_history=add_row_ids(STAGE_LOG_COLUMNS, *events),
        shipments=(columns, *shipments),
    )
    assert_rows(result, [(JANUARY, "F", 2, 1, 50.0)])


def test_customer_profile(run):
    contact_points = [("LEAD", 1, "PHONE", "a")] * 2 + [("CONTACT", 1, "PHONE", "z")]
    result = run(
        "customer_profile",
        packages=PACKAGES,
        purchases=PURCHASES[:4],
        contact_points=(CONTACT_POINT_COLUMNS, *contact_points),
        leads=("lead_id created_at", (1, "2023-12-24")),
        deals=add_row_ids("deal_id contact_id", (1,), (1,)),
    )
    buyer = (
        "a",
        1,
        0,
        2,
        150,
        ["Edu", "Tutor"],
        at("2023-12-24"),
        at("2024-02-01 01:00"),
    )
    assert_rows(result, [buyer, ("z", 0, 2, 0, 0, [], None, None)])


def test_match_audience_phones(run):
    expected = [
        (1, "0911111111", "0911111111", "exact"),
        (2, "911111111.0", "0911111111", "normalized"),
        (3, "0922222222", "0922222222", "normalized"),
        (4, "0933333333", "0933333333", "unknown"),
        (5, "0000000000", None, "invalid"),
    ]
    contact_points = ("CONTACT", 1, "PHONE", "+84 922 222 222"), (
        "LEAD",
        1,
        "PHONE",
        "0933333333",
    )
    result = run(
        "match_audience_phones",
        audience=("row_id phone", *[row[:2] for row in expected]),
        purchases=("phone", ("0911111111",), ("0000000000",)),
        contact_points=(CONTACT_POINT_COLUMNS, *contact_points),
    )
    assert_rows(result, expected)


def test_stage_transitions(run):
    events = [
        (1, "A", 0),
        (1, "B", 1),
        (1, "A", 3),
        (1, "B", 6),
        (2, "A", 0),
        (2, "A", 0),
    ]
    history = add_row_ids(
        STAGE_LOG_COLUMNS,
        *[
            (deal_id, stage, f"2024-01-01 00:{minute:02}")
            for deal_id, stage, minute in events
        ],
    )
    expected = [("A", "B", 2, 1, 200 / 3, 120.0), ("A", "A", 1, 1, 100 / 3, 0.0)]
    expected += [("B", "A", 1, 1, 100.0, 120.0)]
    assert_rows(run("stage_transitions", stage_history=history), expected)


def test_lead_failure_reasons(run):
    reasons = [
        (1, reason)
        for reason in (" Too\tDEAR", "too dear\x0b", *"edcba", "a", " ", None)
    ]
    leads = add_row_ids(
        "lead_id campaign_id failure_reason", *reasons, (9, "no such campaign")
    )
    top_reasons = [
        ("a", 2, 25.0),
        ("too dear", 2, 25.0),
        *[(reason, 1, 12.5) for reason in "bcd"],
    ]
    result = run("lead_failure_reasons", leads=leads, campaigns=CAMPAIGNS)
    assert_rows(
        result, [(1, "A", rank, *row) for rank, row in enumerate(top_reasons, 1)]
    )


def test_lead_assignment_speed(run):
    assignment_times = [
        "2024-01-03",
        "2024-01-02",
        "2024-01-03 00:00:01",
        "2024-01-01",
        None,
    ]
    rows = [
        ("desk", "2024-01-02", *row)
        for row in zip(assignment_times, ["CONVERTED", *["NEW"] * 4])
    ]
    leads = add_row_ids(
        "lead_id distributor created_at distributed_at status_id", *rows
    )
    other_buckets = [
        ("desk", speed, 1, 0, 0.0, 20.0)
        for speed in ("later", "unknown", "not_handed_out")
    ]
    expected = [("desk", "within_24h", 2, 1, 50.0, 40.0), *other_buckets]
    assert_rows(run("lead_handout_speed", leads=leads), expected)


def test_mistyped_lead_phones(run):
    names = ["Đỗ An", "DO  AN", "do an", "do an", "Le Ha"]
    phones = ["0911111111", "0911111111", "0911111711", "0911111177", "0911111112"]
    contact_points = [
        ("LEAD", lead_id, "PHONE", phone) for lead_id, phone in enumerate(phones)
    ]
    leads = "lead_id full_name", *enumerate(names)
    result = run(
        "mistyped_lead_phones",
        leads=leads,
        contact_points=(CONTACT_POINT_COLUMNS, *contact_points),
    )
    assert_rows(result, [("do an", "0911111111", "0911111711", 8, 2, 1)])


def test_repeat_leads(run):
    creation_times = [
        "2024-01-01",
        "2024-01-01",
        "2024-01-31",
        "2024-03-01 00:00:01",
        None,
    ]
    leads = add_row_ids(
        "lead_id created_at campaign_id", *zip(creation_times, [1, 1, None, None, 1])
    )
    contact_points = CONTACT_POINT_COLUMNS, *[
        ("LEAD", lead_id, "PHONE", "a") for lead_id in (1, 2, 2, 3, 4, 5)
    ]
    expected = [("a", 2, 1, 0, True), ("a", 3, 2, 720 * 3600, False)]
    assert_rows(
        run("repeat_leads", leads=leads, contact_points=contact_points), expected
    )


def test_cross_sell_paths(run):
    result = run("cross_sell_paths", purchases=PURCHASES, packages=PACKAGES)
    assert_rows(
        result, [("Edu", "Tutor", 1, 1, 50.0, 1.0), ("Edu", "Edu", 1, 1, 50.0, 5.0)]
    )


def test_monthly_orders_by_family(run):
    tables = {"purchases": PURCHASES, "packages": PACKAGES, "campaigns": CAMPAIGNS}
    expected = [(JANUARY, "F", "Edu", 2, 2, 110), (JANUARY, None, "Edu", 1, 1, 20)]
    expected += [(FEBRUARY, "F", "Tutor", 1, 1, 50)]
    assert_rows(run("monthly_orders_by_family", **tables), expected)


def test_repeat_purchase_cohorts(run):
    result = run("repeat_purchase_cohorts", purchases=PURCHASES, packages=PACKAGES)
    assert_rows(
        result, [(JANUARY, 0, 2, 2, 100.0, 130, 130), (JANUARY, 1, 2, 1, 50.0, 50, 180)]
    )


def test_misrouted_assignments(run):
    assignments = add_row_ids(
        REPORT_ROW_COLUMNS,
        (OUT, "2024-01-15", "NoBuy", "b"),
        (OUT, "2024-01-10", "isbuy", "b"),
        (OUT, "2024-01-11", "isbuy", "b"),
        (OUT, "2024-03-01", "nobuy", "c"),
        (OUT, "2024-03-01", "nobuy isbuy", "b"),
    )
    tables = {"report_rows": assignments, "purchases": PURCHASES, "packages": PACKAGES}
    expected = [(1, "b", "NoBuy", "buyer_in_nobuy", 1, at("2024-01-10"))]
    expected += [(2, "b", "isbuy", "non_buyer_in_isbuy", 0, None)]
    assert_rows(run("misrouted_assignments", **tables), expected)


def test_revenue_by_campaign_and_utm_content(run):
    shipments = (
        "shipment_id table_source campaign_id phone freeze_price",
        *[
            (1, "FREEZE", 1, "a", 90),
            (1, "TODAY", 1, "a", 90),
            (2, "FREEZE", 2, "a", 10),
        ],
        (3, "FREEZE", 2, "b", 0),
    )
    family_f_groups = [(3, "F", "f", "A"), (2, "F", "f", None), (1, "F", None, None)]
    family_g_groups = [(3, "G", None, "A"), (2, "G", None, None), (1, "G", None, None)]
    expected = [(*group, 1, 1, 90) for group in family_f_groups] + [
        (*group, 1, 1, 10) for group in family_g_groups
    ]
    rollup = run("campaign_revenue_rollup", shipments=shipments, campaigns=CAMPAIGNS)
    assert_rows(rollup, [(0, None, None, None, 2, 1, 100), *expected])

    deals = add_row_ids(
        "deal_id shipment_id utm_content", (1, "x"), (1, "x"), (1, None), (3, None)
    )
    utm_revenue = run("utm_content_revenue", shipments=shipments, deals=deals)
    assert_rows(utm_revenue, [("x", 2, 2, 100.0, 60.0), (None, 2, 1, 50.0, 30.0)])
