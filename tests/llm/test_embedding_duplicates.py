import numpy as np
import pytest
from pyspark.sql import functions as F

from leadloom.llm import embedding_duplicates
from leadloom.llm.embedding_duplicates import group_similar_embeddings
from leadloom.llm.spill_trees import ForestConfig
from leadloom.llm.vectors import normalize_rows
from leadloom.operators.key_filter import MAX_BROADCAST_SETTING
from tests.llm import plain
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows, session_settings

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"
SMALL_FOREST = ForestConfig(leaf_rows=16, task_rows=512)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embedding_rows(*matrices: np.ndarray) -> list[tuple]:
    return [(i, 0, vector) for i, vector in enumerate(np.vstack(matrices).tolist())]


@pytest.mark.parametrize("common_share", [0.0, 0.7])
def test_finds_pairs_just_above_threshold_and_none_below(spark, common_share):
    rng = np.random.default_rng(1)
    bases = rotate_vectors(
        rng, np.tile(np.eye(48)[0], (1200, 1)), np.sqrt(common_share)
    )
    rows = make_embedding_rows(
        bases,
        rotate_vectors(rng, bases[:800], 0.9301),
        rotate_vectors(rng, bases[800:], 0.9299),
    )
    actual = collect_sorted_rows(
        group_similar_embeddings(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), SMALL_FOREST
        )
    )
    expected = plain.find_embedding_duplicate_groups(rows, 0.93)
    assert all(
        row[1] <= ref_row[1] and row[2] >= ref_row[2]
        for row, ref_row in zip(actual, expected)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.99 * sum(row[1] for row in expected)
        >= 0.99 * 1600
    )


def test_clusters_chains_and_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.normal(size=(600, 32)))
    dense, boundary, diffuse = (
        rotate_vectors(rng, np.tile(centres[centre], (size, 1)), cosine)
        for centre, size, cosine in ((0, 600, 0.995), (0, 60, 0.94), (1, 300, 0.972))
    )
    angles = np.arange(8)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    rows = make_embedding_rows(
        centres, dense, boundary, diffuse, chain, dense[:40], 3 * centres[5:9]
    )
    rows += [(5000 + i, 1, rows[700][2]) for i in range(3)]
    with session_settings(spark, {MAX_BROADCAST_SETTING: "0"}):
        forest = ForestConfig(miss=1e-9, leaf_rows=16, task_rows=512)
        result = group_similar_embeddings(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), forest
        )
    assert_rows(result, plain.find_embedding_duplicate_groups(rows, 0.93))


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of vectors sent for verification in each run."""
    original_in_tiles = embedding_duplicates.in_tiles
    counts = []

    def in_tiles_spy(members):
        tiles = original_in_tiles(members)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(embedding_duplicates, "in_tiles", in_tiles_spy)
    return counts


def test_pair_found_by_multiple_trees_is_verified_once(spark, sent):
    rng = np.random.default_rng(4)
    bases = normalize_rows(rng.normal(size=(700, 48)))
    df = spark.createDataFrame(
        make_embedding_rows(bases, rotate_vectors(rng, bases, 0.99)), EMBEDDINGS_SCHEMA
    )
    result = group_similar_embeddings(df, SMALL_FOREST)
    assert_rows(result, [(i, 1, i % 700) for i in range(1400)])
    assert SMALL_FOREST.trees_for(1400, 1.0) > 3 and sent == [1400]


@pytest.mark.parametrize("cosine, task_rows", [(0.995, 16_384), (1 - 1e-15, 1024)])
def test_dense_cluster_is_linked_without_pairwise_comparison(
    spark, monkeypatch, sent, cosine, task_rows
):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    unrelated = normalize_rows(rng.normal(size=(4000, 32)))
    rows = make_embedding_rows(
        rotate_vectors(rng, np.tile(np.eye(32)[0], (2000, 1)), cosine), unrelated
    )
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    result = group_similar_embeddings(df, ForestConfig(task_rows=task_rows))
    groups = result.groupBy("n_links").agg(
        F.count("*"), F.countDistinct("component_id")
    )
    assert_rows(groups, [(1999, 2000, 1), (0, 4000, 4000)])
    # Tiling the cluster would take 40,000 rows. Only vectors spilled into small leaves are verified.
    assert sent[0] < 2000


def test_handles_edge_case_rows(spark, tiny_tasks):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [None, 1.0], [nan, 1.0], [inf, 1.0]]
    rows = [(100 + i, 0, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(120, None, [1.0, 0.0]), (121, None, [1.0, 0.0]), (122, 1, [1.0, 0.0])]
    expected = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    similar = [(7, [1.0, 0.0])] * 20 + [
        (8, [1.0, -0.0]),
        (None, [1.0]),
        (5, [1e300, 1e299, 0.0]),
    ]
    rows += [(vec_id, 0, vector) for vec_id, vector in [*similar, (9, [1e-300, 0.0])]]
    expected += [(vec_id, 23, 5) for vec_id, _ in [*similar, (9, None)]]
    rows += [(None, 2, [1.0]), (None, 2, [2.0])]
    expected += [(None, 1, None)] * 2
    df = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "vector key copies n_links leaf"
    )
    assert_rows(group_similar_embeddings(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).count()
        == 0
    )


def test_tree_count_grows_with_root_size_and_density():
    trees_for = ForestConfig().trees_for
    assert (
        1
        == trees_for(256, 1.0)
        < trees_for(10**4, 1.0)
        < trees_for(10**9, 1.0)
        < trees_for(10**9, 0.3)
    )
    with pytest.raises(ValueError, match="threshold"):
        ForestConfig(threshold=1.5)
