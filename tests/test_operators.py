"""Test that skew-aware operators match native joins and windows and balance their partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadloom.operators import asof, ordered
from leadloom.operators import markov
from leadloom.operators.components import connected_components
from leadloom.operators.joins import lookup_join, repeat_rows, salted_join
from leadloom.operators.skew import ROWS_PER_TASK_SETTING, hot_keys
from tests.support import assert_rows, collect_sorted_rows, session_settings


def make_skewed_df(spark, num_rows, value_col):
    """Build a DataFrame where a third of the rows have key 1 and a fifth of the rest a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 5 > 0 THEN id END AS key"
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {value_col}")


def largest_task_share(df):
    partition_sizes = Counter(
        df.select(F.spark_partition_id(), "*").toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def wide_cluster(spark):
    """Use many shuffle partitions and disable automatic broadcast joins and AQE skew handling."""
    settings = {
        ROWS_PER_TASK_SETTING: "500",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def test_detects_hot_keys_only_in_large_tables(spark, wide_cluster):
    assert set(hot_keys(make_skewed_df(spark, 60_000, "a"), "key").parts) == {1, None}
    assert not hot_keys(make_skewed_df(spark, 600, "a"), "key")
    assert not hot_keys(make_skewed_df(spark, 0, "a"), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, tiny_tasks, how):
    df = make_skewed_df(spark, 300, "a")
    lookup_df = spark.range(1, 99, 2).selectExpr("id AS key", "id AS b")
    assert_rows(
        lookup_join(df, lookup_df, "key", how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join_when_both_sides_are_skewed(
    spark, tiny_tasks, how
):
    left_df = make_skewed_df(spark, 150, "a")
    right_df = make_skewed_df(spark, 120, "b")
    skewed_keys = hot_keys(left_df, "key"), hot_keys(right_df, "key")
    # The filter leaves so few hot-key rows that most salt buckets are empty.
    for other_df in (right_df, right_df.where("b < 5")):
        expected = collect_sorted_rows(left_df.join(other_df, "key", how))
        assert_rows(salted_join(left_df, other_df, "key", how, *skewed_keys), expected)


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(
            make_skewed_df(spark, 1, "a"), make_skewed_df(spark, 1, "b"), "key", "full"
        )


def test_joins_and_windows_distribute_hot_key_across_partitions(spark, wide_cluster):
    df = make_skewed_df(spark, 60_000, "a")
    lookup_df = spark.range(60_000).toDF("key")
    assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.33
    assert largest_task_share(lookup_join(df, lookup_df, "key")) < 0.08
    joined_df = salted_join(lookup_df, df, "key", "left", right_hot=hot_keys(df, "key"))
    assert largest_task_share(joined_df) < 0.08
    numbered_df = ordered.with_window_measures(
        df, ["key"], ["a"], number=ordered.row_number()
    )
    assert largest_task_share(numbered_df) < 0.08
    assert largest_task_share(ordered.with_position(df, "a")) < 0.08


def test_repeated_rows_are_numbered_and_distributed_across_partitions(
    spark, wide_cluster
):
    repeated_df = repeat_rows(
        spark.range(2).selectExpr("id", "id * 50000 + 1 AS n"), "n"
    )
    assert_rows(
        repeated_df, [(0, 1, 0), *[(1, 50_001, index) for index in range(50_001)]]
    )
    assert largest_task_share(repeated_df) < 0.08


@pytest.mark.parametrize("keys", [["key"], ["key", "parity"], []])
@pytest.mark.parametrize("rows_per_task", ["4", "100", "100000"])
def test_window_measures_match_native_window_functions(spark, keys, rows_per_task):
    df = make_skewed_df(spark, 2000, "id").selectExpr(
        "*",
        "string(nullif(id % 2, 0)) AS parity",
        "nullif(id * 7919 % 13, 3) AS time",
        "if(id % 97 = 0, id % 4, NULL) AS rare",
    )
    window = Window.partitionBy(*keys).orderBy("time", "id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.sum("id").over(window),
        F.sum("id").over(unbounded_window),
        F.lag("rare").over(window),
        F.lead("id").over(window),
        F.last("rare", True).over(window),
        F.first("rare", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.sort_array(F.collect_set("rare").over(unbounded_window)),
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        actual_df = ordered.with_window_measures(
            df,
            keys,
            ["time", "id"],
            number=ordered.row_number(),
            so_far=ordered.running_sum(F.col("id")),
            total=ordered.key_sum(F.col("id")),
            before=ordered.previous_row("rare"),
            after=ordered.next_row("id"),
            last=ordered.last_seen(F.col("rare")),
            coming=ordered.next_non_null("rare"),
            seen=ordered.key_distinct_values(F.col("rare")),
        )
    flattened_cols = {"before": F.col("before.rare"), "after": F.col("after.id")}
    assert_rows(
        actual_df.withColumns(flattened_cols | {"seen": F.sort_array("seen")}),
        collect_sorted_rows(expected_df),
    )


def test_asof_joins_match_brute_force_search(spark, tiny_tasks):
    rng = random.Random(3)
    rows = [
        (row_id, rng.choice(["hot", "hot", "a", "b", None]), rng.randrange(25), event)
        for row_id in range(400)
        for event in [row_id if rng.random() < 0.2 else None]
    ]
    timeline_df = spark.createDataFrame(rows, "id int, key string, time int, event int")

    def find_matches(selector, predicate):
        for row_id, key, time, event in rows:
            candidates = [
                (t, e) for _, k, t, e in rows if key and k == key and e is not None
            ]
            nearest = selector(
                [pair for pair in candidates if predicate(pair[0], time)],
                default=(0, None),
            )
            if event is None:
                yield row_id, key, time, nearest[1]

    assert_rows(
        asof.asof_backward(timeline_df, "key", "time", "event"),
        find_matches(max, int.__le__),
    )
    assert_rows(
        asof.asof_forward(timeline_df, "key", "time", "event"),
        find_matches(min, int.__ge__),
    )


@pytest.mark.parametrize("rows_per_task", ["20", "100000"])
def test_connected_components_handles_long_chain_star_and_degenerate_edges(
    spark, rows_per_task
):
    chain = random.Random(1).sample(range(1000, 1400), 400)
    edges = [*zip(chain, chain[1:]), *[(0, leaf) for leaf in range(1, 200)]]
    edges += [(500, 501), (501, 500), (600, 600), (700, None)]
    with session_settings(spark, {ROWS_PER_TASK_SETTING: rows_per_task}):
        labels = collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(200)),
        [500, 501],
        sorted(chain),
    ]
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


def test_large_markov_chain_matches_analytical_solution(spark):
    # Each state wins with probability 1/4, loses with 1/4, and otherwise transitions to its paired
    # state, so P(win) = 1/2. A walk always visits its start state, and the paired one with P = 1/2.
    transitions_df = spark.range(10_000).selectExpr(
        "string(id) AS state",
        "stack(2, string(id ^ 1), 2L, 0L, 1L, NULL, 2L, 1L, 0L) (next_state, moves, wins, starts)",
    )
    solution_df = markov.solve_chains(transitions_df).drop("state")
    assert_rows(solution_df, [(4, 0.5, 1.5 / 10_000)] * 10_000)
