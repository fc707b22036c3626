"""Evaluate the models on holdout data or on cases with known ground truth."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadloom.models import buyer_segments, lead_scores, propensity, suggestions
from leadloom.models.campaign_choice import select_best_campaigns
from leadloom.models.golden_records import merge_customers
from leadloom.models.queries import CUTOFF
from leadloom.models.scorer import Scorer
from leadloom.plans.orders.status import qualifying_orders
from leadloom.sources.tables import Sources
from tests.support import assert_rows, at, records, collect_sorted_rows, table


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Sources(spark, str(data_root / "sf0.1"))


def get_qualifying_orders(sources):
    return qualifying_orders(sources.purchases, sources.packages)


def check_scores(scores_df, label_col, output_dir, least_area, mean_tolerance):
    scores_pdf = scores_df.toArrow().to_pandas()
    assert scores_pdf["score"].between(0, 1).all()
    scores_pdf = scores_pdf.dropna()
    labels = scores_pdf[label_col].astype(bool)
    positives = labels.sum()
    auc = (
        (scores_pdf["score"].rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )
    assert auc >= least_area
    assert scores_pdf["score"].mean() == pytest.approx(
        labels.mean(), rel=mean_tolerance
    )
    metrics = json.loads((output_dir / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)


def test_lead_model_ranks_holdout_and_handles_unseen_values_after_reload(
    spark, data, tmp_path
):
    scores_df = lead_scores.score_leads(
        data.leads, data.campaigns, CUTOFF, str(tmp_path)
    )
    assert scores_df.count() == data.leads.where("created_at >= '2025-03-01'").count()
    check_scores(scores_df, "converted", tmp_path, least_area=0.68, mean_tolerance=0.05)

    unseen_df = table(
        spark, "leads", "lead_id agent_id distributor", (1, None, None), (2, -9, "?")
    )
    features_df = lead_scores.build_lead_features(unseen_df, data.campaigns)
    predictions_df = Scorer.load(f"{tmp_path}/model").score(features_df)
    assert predictions_df.where("score > 0 AND score < 1").count() == 2


def test_propensity_model_ranks_holdout_assignments(data, tmp_path):
    scores_df = propensity.score_assignments(
        data.report_rows, get_qualifying_orders(data), CUTOFF, str(tmp_path)
    )
    check_scores(scores_df, "ordered", tmp_path, least_area=0.68, mean_tolerance=0.15)


def test_features_are_point_in_time_correct_and_labels_use_two_week_window(
    odd, tiny_tasks
):
    features_df = propensity.build_assignment_features(
        odd.report_rows, get_qualifying_orders(odd)
    )
    rows = records(odd.report_rows.dropna(subset=["happened_at", "phone"]))
    orders = [row for row in rows if row.sheet == "conversions"]

    def has_order_in_window(assignment):
        lags = [
            row.happened_at - assignment.happened_at
            for row in orders
            if row.phone == assignment.phone
        ]
        return any(timedelta(0) <= lag <= timedelta(hours=336) for lag in lags)

    assignments = [
        row for row in rows if row.sheet == "assignments" and row.phone != "0000000000"
    ]
    assert_rows(
        features_df.select("row_id", "ordered"),
        [(row.row_id, has_order_in_window(row)) for row in assignments],
    )

    at_cutoff = "happened_at = '2025-03-01'"
    columns = ["row_id", *propensity.HISTORY_FEATURES]
    point_in_time_df = propensity.with_history_features(
        propensity.handouts(odd.report_rows).where(at_cutoff),
        odd.report_rows.where("happened_at < '2025-03-01'"),
        get_qualifying_orders(odd).where("order_date < '2025-03-01'"),
    )
    expected = collect_sorted_rows(point_in_time_df.select(*columns))
    assert expected
    assert_rows(features_df.where(at_cutoff).select(*columns), expected)


def test_clusters_are_compact_and_converged(data):
    clustered_df = buyer_segments.cluster_buyers(get_qualifying_orders(data))
    clustered_pdf = clustered_df.toArrow().to_pandas()
    points = np.log1p(clustered_pdf[list(buyer_segments.RFM_COLUMNS)].astype(float))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clustered_pdf["cluster_id"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == clustered_pdf["cluster_id"]).mean() > 0.98
    assert (
        distances[clustered_pdf.index, clustered_pdf["cluster_id"]].sum()
        < 0.35 * points.size
    )
    sizes_df = buyer_segments.compute_cluster_centroids(clustered_df).select(
        "cluster_id", "phones"
    )
    assert_rows(sizes_df, Counter(clustered_pdf["cluster_id"]).items())


def test_rfm_matches_reference_and_identical_buyers_share_one_cluster(odd):
    orders_by_phone = defaultdict(list)
    for order in records(
        get_qualifying_orders(odd).where(
            "phone <> '0000000000' AND order_date IS NOT NULL"
        )
    ):
        orders_by_phone[order.phone].append(order)
    latest_dates = {
        phone: max(o.order_date for o in orders).date()
        for phone, orders in orders_by_phone.items()
    }
    expected = [
        (
            phone,
            (max(latest_dates.values()) - latest_dates[phone]).days,
            len(orders),
            sum(o.price for o in orders),
        )
        for phone, orders in orders_by_phone.items()
    ]
    assert_rows(buyer_segments.compute_rfm(get_qualifying_orders(odd)), expected)

    identical_orders = [(phone, "2024-01-01", 7) for phone in "abc"]
    orders = table(odd.spark, "purchases", "phone order_date price", *identical_orders)
    assert_rows(buyer_segments.cluster_buyers(orders).select("cluster_id"), [(0,)] * 3)


def validate_and_count_hits(sources, output_dir):
    """Validate suggestions and reported metrics; return model and best-seller baseline hit rates."""
    suggested = defaultdict(list)
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    for phone, position, product in collect_sorted_rows(
        suggestions.suggest_and_evaluate(
            get_qualifying_orders(sources), CUTOFF, str(output_dir)
        )
    ):
        suggested[phone].append(product)
        assert position == len(suggested[phone])
    for order in records(
        suggestions.filter_product_orders(get_qualifying_orders(sources))
    ):
        (train_products if order.order_date < CUTOFF else holdout_products)[
            order.phone
        ].add(order.product)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = []
    for phone, purchased in train_products.items():
        eligible = [product for product in best_sellers if product not in purchased]
        assert len(suggested[phone]) == len(eligible[:3])
        assert len(suggested[phone]) == len(set(suggested[phone]) & set(eligible))
        if holdout_products[phone] & set(eligible):
            rankings = (suggested[phone], eligible[:3])
            hits.append(
                [bool(holdout_products[phone] & set(ranking)) for ranking in rankings]
            )
    hit_rates = np.mean(hits, axis=0)
    metrics = json.loads((output_dir / "hit_rates.json").read_text())
    assert list(metrics.values()) == pytest.approx([len(hits), *hit_rates])
    return hit_rates


def test_suggestions_outperform_best_seller_baseline_on_holdout(data, odd, tmp_path):
    model_hit_rate, baseline_hit_rate = validate_and_count_hits(
        data, tmp_path / "ordinary"
    )
    assert model_hit_rate > 1.3 * baseline_hit_rate
    validate_and_count_hits(odd, tmp_path / "odd")


def test_campaign_selection_recovers_known_effects_despite_confounding(spark, tmp_path):
    # Synthetic conversion probabilities. `Loyal` has the best raw rate only because it targets buyers.
    cohorts = {
        ("Warm_c1", False): (0.25, 900),
        ("Warm_c1", True): (0.45, 200),
        ("Loyal", False): (0.05, 600),
        ("Loyal", True): (0.45, 2500),
        ("Upsell", False): (0.05, 2500),
        ("Upsell", True): (0.75, 600),
    }
    rng, rows, buyers = random.Random(1), [], [("buyer",)]
    for (campaign, is_buyer), (probability, size) in cohorts.items():
        for index in range(size):
            phone = f"{campaign} {is_buyer} {index}"
            rows.append(("assignments", "2025-01-10", campaign, phone))
            buyers += [(phone,)] * is_buyer
            rows += [("conversions", "2025-01-12", campaign, phone)] * (
                rng.random() < probability
            )
    columns = "row_id sheet happened_at campaign_name phone"
    report_df = table(
        spark, "report_rows", columns, *[(i, *row) for i, row in enumerate(rows)]
    )
    orders_df = table(spark, "purchases", "phone", *buyers).selectExpr(
        "order_id",
        "phone",
        "TIMESTAMP_NTZ '2024-01-01' AS order_date",
        "'Edu' AS product_group",
    )
    audience_rows = [
        (1, "new", "1.0"),
        (2, "new", "2"),
        (3, "buyer", None),
        (4, None, "1"),
    ]
    audience_df = table(spark, "audience", "row_id phone tier", *audience_rows)
    result_df = select_best_campaigns(
        audience_df, report_df, orders_df, at("2025-03-01"), str(tmp_path)
    )
    expected = [(1, "Warm_c1"), (2, None), (3, "Upsell")]
    assert_rows(result_df.select("row_id", "best_campaign"), expected)


def test_golden_records_merge_typos_but_not_relatives(spark, tiny_tasks):
    # All names, phone numbers and email addresses are synthetic.
    leads = [
        (1, "Nguyễn Thị Hoa", "0911111111"),
        (2, "NGUYEN  THI HOA\x08", "0911111112"),
        (3, "Nguyen Thi Hao", "+84911111111"),
        (4, "Trần Văn Minh", "0911111111"),
        (5, "Nguyễn Thị Hoa", "0955555555"),
        (6, "Lê Văn Tâm", "0000000000"),
        (7, "Lê Văn Tâm", "0000000000"),
        (8, None, "0955555555"),
    ]
    contact_points = [("LEAD", lead_id, "PHONE", phone) for lead_id, _, phone in leads]
    contact_points += [
        ("CONTACT", 1, "EMAIL", " Hoa@example.org"),
        ("CONTACT", 2, "PHONE", "0977777777"),
    ]
    contact_points += [
        ("CONTACT", 3, "PHONE", "977777777.0"),
        ("CONTACT", 4, "IM", "hello"),
    ]
    orders = [(1, "Nguyen Thi Hoa", "0911 111 111", 1), (2, "Nguyen Thi Hoa", None, 1)]
    golden_df, crosswalk_df = merge_customers(
        table(spark, "leads", "lead_id full_name", *[lead[:2] for lead in leads]),
        table(
            spark,
            "contact_points",
            "entity_id element_id type_id contact_value",
            *contact_points * 2,
        ),
        table(spark, "purchases", "order_id customer_name phone contact_id", *orders),
    )
    records_by_customer = defaultdict(list)
    for record_id, customer_id in collect_sorted_rows(crosswalk_df):
        records_by_customer[customer_id].append(record_id)
    assert sorted(records_by_customer.values()) == [
        ["contact:1", "lead:1", "lead:2", "lead:3", "order:1", "order:2"],
        ["contact:2", "contact:3"],
        ["contact:4"],
        ["lead:4"],
        ["lead:5", "lead:8"],
        ["lead:6"],
        ["lead:7"],
    ]
    assert_rows(
        golden_df.where("orders > 0").drop("customer_id", "first_seen", "last_seen"),
        [("Nguyễn Thị Hoa", "0911111111", "hoa@example.org", 3, 1, 2)],
    )


def test_each_source_record_maps_to_exactly_one_golden_record(odd):
    golden_df, _ = merge_customers(odd.leads, odd.contact_points, odd.purchases)
    contacts_df = (
        odd.contact_points.where("entity_id = 'CONTACT'").select("element_id").dropna()
    )
    assert_rows(
        golden_df.selectExpr("sum(leads)", "sum(contacts)", "sum(orders)"),
        [(odd.leads.count(), contacts_df.distinct().count(), odd.purchases.count())],
    )


def resolve_lead_identities(spark, leads: list[tuple]) -> list[list[int]]:
    """Run entity resolution on (name, phone, email) leads and return their indices per customer."""
    contact_points = [
        ("LEAD", i, contact_type, value)
        for i, (_, *values) in enumerate(leads)
        for contact_type, value in zip(("PHONE", "EMAIL"), values)
    ]
    _, crosswalk_df = merge_customers(
        table(
            spark, "leads", "lead_id full_name", *enumerate(lead[0] for lead in leads)
        ),
        table(
            spark,
            "contact_points",
            "entity_id element_id type_id contact_value",
            *contact_points,
        ),
        table(spark, "purchases"),
    )
    leads_by_customer = defaultdict(list)
    for record_id, customer_id in collect_sorted_rows(crosswalk_df):
        leads_by_customer[customer_id].append(int(record_id.removeprefix("lead:")))
    return sorted(map(sorted, leads_by_customer.values()))


def test_similarly_named_people_sharing_a_phone_are_not_merged(spark):
    # All names, phone numbers and email addresses are synthetic.
    given_names = ["Hoa", "Hà", "Hân", "Lan", "Vân", "Loan"]
    leads = [
        (f"Nguyễn Thị {name}", "0911111111", f"{name}@example.org")
        for name in given_names
    ]
    leads += [(f"Lê Thị {name}", "0922222222", None) for name in ("Lan", "Vân")]
    leads += [
        (f"Anna {name}", "0933333333", f"{name}@example.org")
        for name in ("Berg", "Borg")
    ]
    leads += [
        (f"Maria {name}", "0944444444", None)
        for name in ("Ross", "Rose", "Rowe", "Lowe")
    ]
    assert resolve_lead_identities(spark, leads) == [[i] for i in range(len(leads))]


def test_typos_are_matched_regardless_of_names_per_phone(spark):
    # Two synthetic offices, padded with random staff names that resemble no other name.
    rng, leads, expected_clusters = random.Random(1), [], []
    for phone, staff_count in (("0911111111", 11), ("0922222222", 1000)):
        expected_clusters += [
            [len(leads), len(leads) + 1],
            [len(leads) + 2, len(leads) + 3, len(leads) + 4],
        ]
        names = [
            "Nguyen Thi Phuong",
            "Nguyen Thi Phuogn",
            "Tom Baker",
            "Tom Baker",
            "Tom Bakr",
        ]
        names += ["Nguyen Thi Lan", "Nguyen Thi Van", "Ann Berg", "Ann Borg"]
        names += [
            "".join(rng.choices("abcdefghik", k=14)) for _ in range(staff_count - 8)
        ]
        leads += [(name, phone, None) for name in names]
    assert [
        cluster for cluster in resolve_lead_identities(spark, leads) if len(cluster) > 1
    ] == expected_clusters


def test_entity_resolution_has_high_precision_and_recall(spark):
    # Synthetic three-person households. Each person has three leads, one with a typo.
    rng, leads = random.Random(2), []
    for household in range(60):
        surname, phone = (
            rng.choice(["Nguyen", "Pham", "Tran"]),
            f"09{household * 1010101:08}",
        )
        for given_name in rng.sample(
            ["Hoa", "Ha", "Han", "Lan", "Van", "Loan", "Linh", "Minh"], 3
        ):
            name = f"{surname} Thi {given_name}"
            typo_index = rng.randrange(len(name))
            misspelled = (
                name[:typo_index] + rng.choice(["", "q"]) + name[typo_index + 1 :]
            )
            leads += [(spelling, phone, None) for spelling in (name, name, misspelled)]
    pairs = [
        pair
        for cluster in resolve_lead_identities(spark, leads)
        for pair in combinations(cluster, 2)
    ]
    true_positives = sum(a // 3 == b // 3 for a, b in pairs)
    assert true_positives >= 0.97 * len(pairs)
    assert true_positives >= 0.85 * len(leads)


def test_campaigns_without_an_effect_are_not_recommended(data, tmp_path):
    random_campaign = F.expr("'campaign ' || pmod(xxhash64(row_id), 40)")
    randomized_df = data.report_rows.withColumn("campaign_name", random_campaign)
    result_df = select_best_campaigns(
        data.audience, randomized_df, get_qualifying_orders(data), CUTOFF, str(tmp_path)
    )
    assert result_df.selectExpr("count(best_campaign) / count(*)").first()[0] <= 0.05


def test_suggestions_match_brute_force_top_k(spark):
    rng = random.Random(5)
    catalogue = [f"p{i:02}" for i in range(40)]
    samples = (
        rng.choices(catalogue, range(1, 41), k=rng.randint(1, 4)) for _ in range(60)
    )
    baskets = [list(dict.fromkeys(products)) for products in samples]
    sales = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for b in baskets for pair in [*pairwise(b), *pairwise(reversed(b))]
    )
    pair_totals = Counter(product for product, _ in pair_counts.elements())

    def score(basket, candidate):
        prior = 20 * sales[candidate] / sales.total()
        return sum(
            (pair_counts[item, candidate] + prior) / (pair_totals[item] + 20)
            for item in basket
        )

    rows = [
        (i, *order) for i, basket in enumerate(baskets) for order in enumerate(basket)
    ]
    history_df = spark.createDataFrame(
        rows, "phone int, order_date int, product string"
    )
    results = records(suggestions.suggest_products(history_df))
    assert len(results) == len(baskets)
    for row in results:
        candidate_scores = [
            score(row.bought, candidate)
            for candidate in sales
            if candidate not in row.bought
        ]
        suggested_scores = [score(row.bought, product) for product in row.suggested]
        assert suggested_scores == pytest.approx(
            sorted(candidate_scores, reverse=True)[:3]
        )
