"""Check results that cannot be expressed in SQL against brute-force Python implementations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from leadloom.plans.attribution import journeys, reach
from leadloom.plans.conversion.counts import campaign_week_counts, filter_dated_rows
from leadloom.plans.conversion.intervals import bootstrap_segment_intervals
from leadloom.plans.conversion.lags import lag_regression
from leadloom.plans.customers.quality import find_frequent_values
from leadloom.plans.funnel import moves
from leadloom.sources.tables import Sources
from tests.support import assert_rows, records, collect_sorted_rows


@pytest.fixture(params=["ordinary", "odd"])
def data(request, spark, data_root):
    if request.param == "ordinary":
        return Sources(spark, str(data_root / "sf0.01"))
    request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue("odd")


def group_entries_by_deal(sources):
    entries_by_deal = defaultdict(list)
    entries = records(sources.stage_history.dropna())
    for entry in sorted(
        entries, key=lambda entry: (entry.entered_at, entry.history_id)
    ):
        entries_by_deal[entry.deal_id].append(entry)
    return entries_by_deal


def compute_hitting_probabilities(goal, transition_counts, removed_state=None):
    """Return each state's probability of reaching `goal`, approximated by 2**24 Markov steps."""
    states = list(
        {goal, *[state for transition in transition_counts for state in transition]}
    )
    index = {state: i for i, state in enumerate(states)}
    matrix = np.zeros((len(states), len(states)))
    for (source, target), count in transition_counts.items():
        matrix[index[source], index[target]] = (
            0 if source in (goal, removed_state) else count
        )
    matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    matrix[index[goal], index[goal]] = 1
    return dict(
        zip(states, np.linalg.matrix_power(matrix, 2**24)[:, index[goal]].tolist())
    )


def test_win_probabilities(data):
    entries_by_deal = group_entries_by_deal(data)
    transitions_by_campaign = defaultdict(Counter)
    for deal in records(data.deals.where("category_id = 11")):
        stages = [entry.stage_id for entry in entries_by_deal[deal.deal_id]]
        if "C11:WON" in stages:
            stages = stages[: stages.index("C11:WON") + 1]
        transitions_by_campaign[deal.campaign_id].update(
            pairwise([*stages, "dead end"])
        )
    expected = []
    for campaign, transition_counts in transitions_by_campaign.items():
        probs = compute_hitting_probabilities("C11:WON", transition_counts)
        entry_counts = Counter(source for source, _ in transition_counts.elements())
        expected += [
            (campaign, stage, count, probs[stage])
            for stage, count in entry_counts.items()
        ]

    result = moves.win_probabilities(data.deals, data.stage_history).toArrow()
    assert_rows(result, expected)
    zero_prob_keys = {row[:2] for row in expected if row[3] == 0}
    assert {
        row[:2] for row in collect_sorted_rows(result) if row[3] == 0
    } == zero_prob_keys
    assert all(
        row[3] == 1 for row in collect_sorted_rows(result) if row[1] == "C11:WON"
    )


def test_removal_effects(data):
    rows_by_phone = defaultdict(list)
    transition_counts = Counter()
    phone_counts = Counter()
    rows = records(filter_dated_rows(data.report_rows).where("phone IS NOT NULL"))
    for row in sorted(rows, key=lambda row: (row.happened_at, row.row_id)):
        rows_by_phone[row.phone].append(row)
    for rows in rows_by_phone.values():
        order_times = [row.happened_at for row in rows if row.sheet == "conversions"]
        path = [
            row.campaign_name
            for row in rows
            if row.sheet == "assignments" and row.campaign_name is not None
            if not order_times or row.happened_at <= order_times[0]
        ]
        if path:
            transition_counts.update(
                pairwise(["START", *path, "ORDER" if order_times else "NONE"])
            )
            phone_counts.update(set(path))
    baseline = compute_hitting_probabilities("ORDER", transition_counts)["START"]
    effects = {
        name: 1
        - compute_hitting_probabilities("ORDER", transition_counts, name)["START"]
        / baseline
        for name in phone_counts
    }
    assert_rows(
        journeys.compute_removal_effects(data.report_rows),
        [
            (
                name,
                phone_counts[name],
                effects[name],
                effects[name] / sum(effects.values()) * 100,
            )
            for name in effects
        ],
    )


def test_removal_effects_are_null_without_orders(odd):
    effects_df = journeys.compute_removal_effects(
        odd.report_rows.where("sheet = 'assignments'")
    )
    assert_rows(
        effects_df.select("removal_effect", "credit_pct").distinct(), [(None, None)]
    )


def test_lag_regression(data):
    counts_df = campaign_week_counts(data.report_rows)
    rows = records(counts_df)
    last_week = max(row.week for row in rows if row.assignments)
    num_weeks = (last_week - min(row.week for row in rows)).days // 7 + 1
    expected = []
    for name in {row.campaign_name for row in rows if row.assignments} - {None}:
        series = np.zeros((num_weeks + 2, 2))
        for row in rows:
            if row.campaign_name == name and row.week <= last_week:
                series[(last_week - row.week).days // 7] = (
                    row.assignments,
                    row.conversions,
                )
        x, y = series.T
        design = np.vstack([np.column_stack([x[:-2], x[1:-1], x[2:]]), np.eye(3)])
        beta = np.linalg.lstsq(design, np.append(y[:-2], [0, 0, 0]))[0].tolist()
        expected.append(
            (name, *beta, float((beta[1] + beta[2]) * x[0] + beta[2] * x[1]))
        )
    assert_rows(lag_regression(counts_df), expected)


def test_dwell_quantiles_are_observed_values_within_rank_tolerance(data):
    dwell_times = defaultdict(list)
    for entries in group_entries_by_deal(data).values():
        for entry, next_entry in pairwise(entries):
            seconds = (next_entry.entered_at - entry.entered_at) // timedelta(seconds=1)
            dwell_times[entry.stage_id, entry.entered_at.date().replace(day=1)].append(
                seconds
            )
    result = collect_sorted_rows(moves.dwell_quantiles(data.stage_history))
    assert {row[:3] for row in result} == {
        (*key, len(times)) for key, times in dwell_times.items()
    }
    for stage, month, count, *estimates in result:
        sorted_times = sorted(dwell_times[stage, month])
        tolerance = 0.005 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_times, estimate) + 1
            max_rank = bisect_right(sorted_times, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def get_call_records(sources):
    return records(filter_dated_rows(sources.report_rows, "assignments").dropna())


def test_reach_merges_summaries_from_separate_loads(data):
    groups = defaultdict(list)
    for call in get_call_records(data):
        name = call.campaign_name
        month = call.happened_at.date().replace(day=1)
        scopes = {"campaign_month": (name, month), "campaign": (name, None)}
        for scope, key in (
            scopes | {"month": (None, month), "all": (None, None)}
        ).items():
            groups[scope, *key].append(call.phone)
    loads = [data.report_rows.where(f"row_id % 2 = {parity}") for parity in (0, 1)]
    summaries_df = reach.reach_summaries(loads[0]).union(
        reach.reach_summaries(loads[1])
    )
    result = collect_sorted_rows(reach.estimate_reach(summaries_df))
    assert {row[:4] for row in result} == {
        (*key, len(phones)) for key, phones in groups.items()
    }
    for *key, _, estimate in result:
        assert estimate == pytest.approx(len(set(groups[*key])), rel=0.05, abs=2)


def test_overlaps_for_all_campaign_pairs(data):
    audiences = defaultdict(set)
    for call in get_call_records(data):
        audiences[call.campaign_name].add(call.phone)
    result = collect_sorted_rows(reach.estimate_overlaps(data.report_rows))
    assert [row[:2] for row in result] == list(combinations(sorted(audiences), 2))
    for a, b, intersection_size, union_size in result:
        assert intersection_size == pytest.approx(
            len(audiences[a] & audiences[b]), abs=2
        )
        assert union_size == pytest.approx(len(audiences[a] | audiences[b]), abs=2)


def test_overlaps_when_audiences_exceed_sketch_size(spark):
    calls_df = spark.range(900_000).selectExpr(
        "'assignments' AS sheet",
        "TIMESTAMP_NTZ '2024-01-01' AS happened_at",
        "string(id div 300000) AS campaign_name",
        "string(id % 300000 + id div 300000 * 150000) AS phone",
    )
    true_sizes = [(150_000, 450_000), (0, 600_000), (150_000, 450_000)]
    for row, (intersection_size, union_size) in zip(
        collect_sorted_rows(reach.estimate_overlaps(calls_df)), true_sizes, strict=True
    ):
        assert row[2:] == pytest.approx(
            (intersection_size, union_size), abs=0.01 * union_size
        )


def test_frequent_values_are_counted_exactly(spark):
    value_expr = "if(id < 10000, -1, if(id < 19999, -2, if(id < 90000, -3, id)))"
    values_df = spark.range(200_000).selectExpr(value_expr)
    assert_rows(
        find_frequent_values([values_df], one_in=20),
        [(-1, 10_000, 200_000), (-3, 70_001, 200_000)],
    )


def test_intervals_match_cluster_bootstrap_by_phone(spark, data_root):
    report_df = Sources(spark, str(data_root / "sf0.01")).report_rows
    rows = records(filter_dated_rows(report_df))
    campaigns = {row.campaign_name for row in rows if row.sheet == "assignments"} - {
        None
    }
    counts_by_phone = defaultdict(lambda: np.zeros(4))
    for row in rows:
        for i, segment in enumerate(("nobuy", "isbuy")):
            if row.campaign_name in campaigns and segment in row.campaign_name.lower():
                if row.phone not in (None, "0000000000"):
                    counts_by_phone[row.phone][
                        2 * i + (row.sheet == "conversions")
                    ] += 1
    counts = np.array(list(counts_by_phone.values()))

    def compute_metrics(sums):
        nobuy = sums[1] / sums[0] * 100
        isbuy = sums[3] / sums[2] * 100
        return {"nobuy_pct": nobuy, "isbuy_pct": isbuy, "lift": isbuy / nobuy}

    num_phones = len(counts)
    weights = np.random.default_rng(0).multinomial(
        num_phones, np.full(num_phones, 1 / num_phones), 4000
    )
    result = collect_sorted_rows(bootstrap_segment_intervals(report_df))
    assert len(result) == 3
    for metric, estimate, *bounds in result:
        lower, upper = np.percentile(
            compute_metrics((weights @ counts).T)[metric], [2.5, 97.5]
        )
        assert estimate == pytest.approx(compute_metrics(counts.sum(axis=0))[metric])
        assert bounds == pytest.approx([lower, upper], abs=0.1 * (upper - lower))
    assert (
        collect_sorted_rows(bootstrap_segment_intervals(report_df.repartition(5)))
        == result
    )


def test_empty_segment_has_null_interval(odd):
    segment_df = odd.report_rows.where("campaign_name LIKE '%nobuy_Lead%'")
    for df, expected_null_count in ((segment_df, 2), (segment_df.limit(0), 3)):
        result = collect_sorted_rows(bootstrap_segment_intervals(df))
        assert [row[1:] for row in result].count(
            (None, None, None)
        ) == expected_null_count
