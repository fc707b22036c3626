import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import search
from leadloom.llm.search import NormBucket, quantize, find_top_inner_products
from tests.llm import plain
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, get_physical_plan


def make_vectors_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize("dimensions", [3, 24])
def test_results_match_brute_force(spark, monkeypatch, dimensions):
    monkeypatch.setattr(search, "BLOCK_ROWS", 30)
    monkeypatch.setattr(search, "SEED_ROWS", 100)
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(500, dimensions)) * np.exp(rng.normal(3, 0.6, (500, 1)))
    rows = list(enumerate(vectors.astype(int).tolist()))
    rows += [(1000 + i, rows[0][1]) for i in range(250)]
    rows += [(2000, []), (2010, [0] * dimensions), (2020, [5]), rows[10], rows[11]]
    query_rows = [row for row in rows if row[0] % 10 == 0]
    result = find_top_inner_products(
        make_vectors_df(spark, query_rows), make_vectors_df(spark, rows), 5
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Cartesian", "NestedLoop")
    )
    assert_rows(result, plain.top_k_by_dot_product(query_rows, rows, 5))


def test_negative_and_large_inner_products_are_exact(spark):
    large = 2**30
    rows = [
        (1, [large, 1]),
        (2, [large, 2]),
        (3, [large, 3]),
        (4, [-large, 0]),
        (5, [-1, -1]),
    ]
    rows += [(6, [2**32, 0]), (7, [0, 0, 2**62]), (8, [0, 0, 1])]
    vectors_df = make_vectors_df(spark, rows)
    assert_rows(
        find_top_inner_products(vectors_df, vectors_df, 3),
        plain.top_k_by_dot_product(rows, rows, 3),
    )


def test_searches_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1e7, 0.0]),
        (50, [0.0, 1e7]),
        (2, [-3e38, 0.0]),
        (3, [0.5, 1.0]),
    ]
    vectors_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    top_matches = find_top_inner_products(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, 1
    )
    assert_rows(top_matches, [(0, 1, 1, 655_360_000_000), (50, 1, 3, 655_360_000_000)])
    with pytest.raises(Exception, match="does not fit 64 bits"):
        find_top_inner_products(vectors_df.where("vec_id = 0"), vectors_df, 4).collect()


def test_skips_invalid_embeddings_and_handles_fewer_than_k_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, [1.0, 1.0]), (None, [1.0, 1.0]), (3, None)]
    rows += [(4, [None, 1.0]), (5, [nan, 1.0]), (6, [-inf, 1.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = add_conflicting_columns(
        quantize(add_conflicting_columns(embeddings, "vector")), "length class score"
    )
    assert_rows(
        find_top_inner_products(vectors_df, vectors_df, 5),
        [(1, 1, 2, 127 * 256), (2, 1, 1, 127 * 256)],
    )
    assert (
        find_top_inner_products(vectors_df, make_vectors_df(spark, []), 5).count() == 0
    )
    assert (
        find_top_inner_products(make_vectors_df(spark, []), vectors_df, 5).count() == 0
    )


@pytest.mark.parametrize(("shortest", "cosine"), [(1000, 0.97), (10, 0.7)])
def test_coordinate_and_norm_pruning_skips_most_inner_products(shortest, cosine):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(4000, 4))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    matrix = (directions * np.geomspace(1000, shortest, 4000)[:, None]).astype(int)
    norms = np.linalg.norm(matrix, axis=1)
    table = pa.table(
        {"vec_id": range(4000), "vector": matrix.tolist(), "length": norms}
    )
    bucket = NormBucket(table)
    min_score = int(cosine * 1e6)
    query_indices, candidate_ids, _ = bucket.best(
        table[:20], np.full(20, min_score), k=4000
    )
    expected_pairs = [
        (q, c) for q, c in np.argwhere(matrix[:20] @ matrix.T >= min_score) if q != c
    ]
    assert (
        expected_pairs and sorted(zip(query_indices, candidate_ids)) == expected_pairs
    )
    assert bucket.products_computed < 0.1 * 20 * 4000
