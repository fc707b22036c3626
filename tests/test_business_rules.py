"""Hand-computed cases for rules that a naive implementation would get wrong. All data is synthetic."""

from datetime import date

import pytest

from leadloom.functions.rules import buyer_type, target_campaign
from leadloom.operators.key_filter import MAX_BROADCAST_SETTING
from leadloom.plans.conversion import segments, tables
from leadloom.plans.conversion.counts import campaign_week_counts
from leadloom.plans.conversion.matrices import Matrices
from leadloom.plans.funnel.milestones import deal_milestones, stage_by_phone
from leadloom.plans.leads.roster import build_family_roster
from leadloom.plans.orders.status import purchase_status
from leadloom.plans.shipments import tracing
from leadloom.settings import Funnel, RoutingRules
from tests.odd_tables import HOT_PHONE, PHONES
from tests.support import assert_rows, at, collect_sorted_rows, session_settings, table


@pytest.fixture
def stages(spark):
    rows = [
        (11, "DEAL_STAGE_11", f"S{sort}", f"Sort {sort}", sort)
        for sort in range(10, 120, 10)
    ]
    rows.append((12, "DEAL_STAGE_12", "S30", "Care", 110))
    return table(
        spark, "stages", "category_id entity_id status_id stage_name stage_sort", *rows
    )


def make_stage_history(spark, *rows):
    return table(spark, "stage_history", "deal_id stage_id entered_at", *rows)


def make_phone_contact_points(spark, entity, *rows):
    columns = "entity_id type_id element_id contact_value"
    return table(
        spark, "contact_points", columns, *[(entity, "PHONE", *row) for row in rows]
    )


def test_skipped_milestone_is_backfilled_from_next_milestone_reached(spark, stages):
    jan_1, jan_5 = at("2024-01-01"), at("2024-01-05")
    deals = table(
        spark, "deals", "deal_id category_id", (1, 11), (2, 11), (3, 11), (4, 12)
    )
    stage_history = make_stage_history(
        spark,
        *[
            (1, "S30", jan_1),
            (1, "S70", jan_5),
            (1, "S40", "2024-01-06"),
            (1, "S110", jan_1),
        ],
        *[(2, "S20", jan_1), (3, "S10", jan_1), (4, "S30", jan_1)],
    )
    milestones = deal_milestones(deals, stage_history, stages)
    assert_rows(
        milestones.select("deal_id", *Funnel().milestones, "furthest_sort"),
        [(1, jan_1, *[jan_5] * 4, *[None] * 3, 70), (2, *[None] * 8, 20)],
    )


def test_stage_by_phone_returns_furthest_stage_of_latest_qualifying_deal(spark, stages):
    deals = [
        # contact_id, created_at, stage_id entered
        (1, "2024-01-01", "S50"),
        (1, "2024-02-01", "S10"),
        (2, "2024-01-01", "S100"),
        (2, "2024-02-01", "S30"),
        (3, "2024-01-01 17:00", "S40"),
        (3, "2024-01-01 09:00", "S60"),
        (4, None, "S70"),
        (4, "2024-01-01", "S80"),
    ]
    columns = "deal_id category_id contact_id created_at"
    result = stage_by_phone(
        table(
            spark,
            "deals",
            columns,
            *[(i, 11, *deal[:2]) for i, deal in enumerate(deals)],
        ),
        make_stage_history(
            spark, *[(i, deal[2], None) for i, deal in enumerate(deals)]
        ),
        stages,
        make_phone_contact_points(
            spark,
            "CONTACT",
            (1, "a"),
            (2, "b"),
            (3, "c"),
            (4, "d"),
            (4, "e"),
            (4, None),
        ),
    )
    expected = {
        "a": "Sort 50",
        "b": "Sort 30",
        "c": "Sort 40",
        "d": "Sort 70",
        "e": "Sort 70",
    }
    assert_rows(result.select("phone", "stage_name"), expected.items())


def test_funnel_category_and_sort_range_are_configurable(spark, stages):
    result = stage_by_phone(
        table(spark, "deals", "deal_id category_id contact_id", (1, 12, 1), (2, 11, 1)),
        make_stage_history(spark, (1, "S30", None), (2, "S30", None)),
        stages,
        make_phone_contact_points(spark, "CONTACT", (1, "a")),
        Funnel(category_id=12, max_sort=110),
    )
    assert_rows(result, [("a", 1, 110, "Care")])


@pytest.mark.parametrize("copies, limit", [(1, "1000000"), (40, "1000000"), (1, "0")])
def test_phone_filter_acts_as_semi_join_for_any_list_size(spark, odd, copies, limit):
    phones = [HOT_PHONE, PHONES[0], "unknown", None]
    phones_df = table(
        spark, "audience", "phone", *[(phone,) for phone in phones] * copies
    )
    crm_tables = (odd.deals, odd.stage_history, odd.stages, odd.contact_points)
    for query, inputs in (
        (stage_by_phone, crm_tables),
        (purchase_status, (odd.purchases, odd.packages)),
    ):
        expected = [
            row for row in collect_sorted_rows(query(*inputs)) if row[0] in phones
        ]
        with session_settings(spark, {MAX_BROADCAST_SETTING: limit}):
            assert expected
            assert_rows(query(*inputs, phones=phones_df), expected)


def test_product_rank_is_alphabetical_rank_of_latest_product_group(spark):
    catalogue = {"Edu": "Edu", "Babi": "Babi", "Tutor": "Tutor", "Loose": None}
    catalogue |= {"Junior": "Edu", "Unit": "Edu"}
    packages_by_phone = {
        "thrice": ["Edu", "Edu", "Edu"],
        "upwards": ["Babi", "Tutor"],
        "downwards": ["Tutor", "Babi"],
        "no group": ["Edu", "Loose"],
        "excluded": ["Junior"],
        "other case": ["Unit"],
    }
    packages = table(
        spark,
        "packages",
        "package_id package_name product_group category_status",
        *[(i, name, group, 1) for i, (name, group) in enumerate(catalogue.items())],
    )
    orders = [
        (phone, f"2024-01-0{day}", 10, list(catalogue).index(name))
        for phone, names in packages_by_phone.items()
        for day, name in enumerate(names, start=1)
    ] + [("thrice", "2024-02-01", 0, 2)]
    columns = "order_id phone order_date price package_id"
    purchases = table(
        spark, "purchases", columns, *[(-i, *row) for i, row in enumerate(orders)]
    )
    expected = [
        ("upwards", 2, "Tutor"),
        ("downwards", 1, "Babi"),
        ("no group", 2, None),
    ]
    expected.append(("thrice", 1, "Edu"))
    for excluded_text, retained_phone in (("uni", "other case"), ("Uni", "excluded")):
        status = purchase_status(purchases, packages, excluded_text=excluded_text).drop(
            "order_id"
        )
        assert_rows(status, [*expected, (retained_phone, 1, "Edu")])
    two_group_buyers = purchase_status(purchases, packages, count_groups=True).where(
        "product_rank = 2"
    )
    assert_rows(
        two_group_buyers.select("phone"), [("upwards",), ("downwards",), ("no group",)]
    )


def test_routing_rules_assign_buyer_type_and_target_campaign(spark):
    cases = [
        (None, None, None, "1", "nobuy", "G_nobuy_Lead_c1"),
        ("\x1c\xa0\tL5 demo", None, None, "1.0", "nobuy", "G_nobuy_Deal_c1.0"),
        ("L8", 2, "Tutor", "1", "isbuy_2sp", "G_isbuy_Deal_2sp_c1"),
        ("L4", 1, "Tutor Edu", "1", "isbuy", "P-isbuy_Edu_lead_c1"),
        ("L50", 1, "BABI", "1", "isbuy", "P-isbuy_Babi_deal_c1"),
        ("l5", 1, "Tutor", "1", "isbuy", "P-isbuy_Tutor_lead_c1"),
        ("L9\nL5", 1, "Tutor", "1", "isbuy", "P-isbuy_Tutor_lead_c1"),
        ("L6", 1, "Math", "1", "isbuy", "G_nobuy_Deal_c1"),
        ("L6", 1, None, "1", "isbuy", "G_nobuy_Deal_c1"),
        ("L1", 0, "Edu", "1", "nobuy", "G_nobuy_Lead_c1"),
        ("L8", 3, "Edu", None, "isbuy_2sp", None),
    ]
    schema = "stage_name string, product_rank long, product_group string, tier string"
    df = spark.createDataFrame([case[:4] for case in cases], schema)
    assert_rows(
        df.select("*", buyer_type(), target_campaign(RoutingRules("G_", "P-"))), cases
    )


def test_roster_ranks_within_campaign_family_and_groups_null_phones(spark):
    leads = [
        (lead_id, f"2024-01-0{lead_id}", 2 if lead_id == 3 else 1)
        for lead_id in range(1, 6)
    ]
    roster = build_family_roster(
        table(spark, "leads", "lead_id created_at campaign_id", *leads),
        table(spark, "campaigns", "campaign_id level2", (1, "Fairs"), (2, "Search")),
        make_phone_contact_points(
            spark, "LEAD", (1, "a"), (2, "a"), (2, "a"), (3, "a")
        ),
        "Fairs",
    )
    assert_rows(
        roster.select("phone", "recency_rank", "lead_id"),
        [("a", 1, 2), ("a", 2, 2), ("a", 3, 1), (None, 1, 5), (None, 2, 4)],
    )


def test_shipment_in_both_sources_with_two_leads_fans_out_to_four_rows(spark):
    columns = "shipment_id campaign_id phone freeze_price table_source"
    extract = tracing.build_campaign_extract(
        table(
            spark,
            "shipments",
            columns,
            (1, 1, "a\x0b", 5, "FREEZE"),
            (1, 1, "a", 5, "TODAY"),
        ),
        table(
            spark,
            "campaigns",
            "campaign_id level2 campaign_name",
            (1, "Fairs", "North"),
        ),
        table(spark, "deals", "deal_id shipment_id", (7, 1)),
        table(spark, "leads", "lead_id deal_id", (1, 7), (2, 7)),
        "Fairs",
        "North",
    )
    assert_rows(extract, [("a", None)] * 4)


def make_report_counts(spark, counts_by_campaign):
    """Build weekly counts for January 2024 from `{campaign: [(assignments, conversions), ...]}`."""
    rows = [
        (sheet, f"2024-01-{7 * week + 3:02d}", campaign)
        for campaign, weekly_counts in counts_by_campaign.items()
        for week, counts in enumerate(weekly_counts)
        for sheet, count in zip(("assignments", "conversions"), counts)
        for _ in range(count)
    ]
    columns = "sheet happened_at campaign_name"
    return campaign_week_counts(table(spark, "report_rows", columns, *rows))


def test_orders_outside_campaign_week_matrix_count_in_grand_and_marginal_totals(spark):
    a, b = "nobuy_A", "isbuy_B"
    counts_by_campaign = {
        a: [(3, 0), (2, 1), (0, 1)],
        b: [(1, 2), (0, 1)],
        "isbuy_C": [(0, 1)],
    }
    counts = make_report_counts(spark, counts_by_campaign)
    weeks = (date(2024, 1, 1), date(2024, 1, 8))
    assert_rows(tables.overview(counts), [(6, 6, 100.0, *weeks, 2, 2)])
    assert_rows(
        tables.summarize_by_week(counts),
        [(weeks[0], "01/01", 4, 3, 75.0), (weeks[1], "08/01", 2, 2, 100.0)],
    )
    metrics_a = (5, 2, 40.0, 500 / 6, 100 / 3)
    metrics_b = (1, 3, 300.0, 100 / 6, 50.0)
    assert_rows(
        tables.by_campaign(counts), [(a, a, *metrics_a, 1), (b, b, *metrics_b, 2)]
    )
    assert_rows(
        segments.by_segment(counts), [("nobuy", *metrics_a), ("isbuy", *metrics_b)]
    )
    assert_rows(segments.findings(counts), [(2, 1.0, "positive", 7.5)])

    matrices = Matrices(counts)
    assert matrices.orders().columns[1:] == [
        "campaign_name",
        "w_20240101",
        "w_20240108",
        "total",
    ]
    assert_rows(matrices.orders(), [(1, b, 2, 1, 3), (2, a, 0, 1, 1)])
    assert_rows(matrices.mix(), [(1, a, 75.0, 100.0, 87.5), (2, b, 25.0, 0.0, 12.5)])
    assert_rows(matrices.rates(), [(1, b, 200.0, 0.0), (2, a, 0.0, 50.0)])


def test_findings_handle_constant_and_single_week_series(spark):
    constant_counts = make_report_counts(
        spark, {"nobuy": [(1, 0), (2, 0)], None: [(2, 1), (4, 0)]}
    )
    assert_rows(segments.findings(constant_counts), [(2, None, "undefined", None)])
    single_week_counts = make_report_counts(spark, {"nobuy": [(2, 1)]})
    assert_rows(segments.findings(single_week_counts), [(1, 0.0, "none", 0.0)])
