import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from leadloom.llm import whitening
from leadloom.llm.whitening import (
    Moments,
    WhitenedVectors,
    load_whitening,
    save_whitening,
)
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<double>"


@pytest.mark.parametrize("count_copies", [False, True])
def test_vectors_with_large_offset_match_numpy_reference(
    spark, tiny_tasks, count_copies
):
    rng = np.random.default_rng(0)
    distinct = np.floor(rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) * 30)
    matrix = np.vstack([distinct, np.tile(distinct[0], (100, 1))])
    vectors_df = spark.createDataFrame(
        list(enumerate((matrix + 1e12).tolist())), VECTORS_SCHEMA
    )
    fitted = WhitenedVectors(vectors_df, 4, count_copies)
    result = fitted.rows(deviation=fitted.moments.scaled_deviation(F.col("vector")))
    ids, whitened, deviations = zip(*collect_sorted_rows(result))

    samples = matrix if count_copies else distinct
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(samples.T, bias=True))
    expected = (
        (matrix - samples.mean(axis=0))
        @ eigenvectors[:, :1:-1]
        / np.sqrt(eigenvalues[:1:-1])
    )
    assert ids == tuple(range(300))
    np.testing.assert_allclose(
        whitened, expected * np.sign(expected[0] * whitened[0]), atol=1e-9
    )
    np.testing.assert_allclose(
        fitted.model.explained, eigenvalues[:1:-1] / eigenvalues.sum()
    )
    assert (
        list(deviations)
        == ((len(samples) * matrix - samples.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert fitted.identity_error() < 1e-9


def test_chunked_tree_aggregation_matches_numpy_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "PIECE_VALUES", 7)
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    matrix = np.random.default_rng(0).normal(size=(30, 4))
    weights = list(range(1, 31))
    vectors_df = spark.createDataFrame(
        zip(matrix.tolist(), weights), "vector array<double>, weight long"
    )
    covariance = Moments.of(vectors_df.repartition(5)).covariance
    np.testing.assert_allclose(
        covariance, np.cov(matrix.T, fweights=weights, bias=True)
    )


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    rows = [
        (1, [1.0, 0.0, 0.0]),
        (1, [1.0, -0.0, 0.0]),
        (None, [5.0]),
        (2, None),
        (3, [None]),
    ]
    rows += [(4, [float("nan")]), (5, [float("-inf")])]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "whitened weight fingerprint"
    )
    fitted = WhitenedVectors(vectors_df, components=3)
    assert_rows(fitted.rows(), [(1, [-1.0]), (1, [-1.0]), (None, [1.0])])
    assert fitted.model.explained.tolist() == [1.0]


def test_deviation_is_null_on_int64_overflow(spark):
    fitted = WhitenedVectors(
        spark.createDataFrame([(1, [-1e30]), (2, [1e30])], VECTORS_SCHEMA)
    )
    result = fitted.rows(deviation=fitted.moments.scaled_deviation(F.col("vector")))
    assert_rows(
        result.selectExpr("whitened[0]", "deviation"), [(-1.0, None), (1.0, None)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0, 3.0]), (2, [2.0, 3.0])], [(1, [])]])
def test_zero_variance_input_has_no_components(spark, rows):
    fitted = WhitenedVectors(spark.createDataFrame(rows, VECTORS_SCHEMA))
    assert_rows(fitted.rows(), [(vec_id, []) for vec_id, _ in rows])
    assert fitted.identity_error() == 0


def test_saved_model_whitens_new_vectors(spark, tmp_path):
    training_rows = [
        (1, [3.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
    ]
    model = WhitenedVectors(spark.createDataFrame(training_rows, VECTORS_SCHEMA)).model
    save_whitening(spark, model, str(tmp_path))
    new_vectors_df = spark.createDataFrame([(9, [3.0, 2.0, 77.0])], VECTORS_SCHEMA)
    result = WhitenedVectors(
        new_vectors_df, model=load_whitening(spark, str(tmp_path))
    ).rows()
    assert_rows(result.selectExpr("whitened[0]", "whitened[1]"), [(2**0.5, 8**0.5)])


def test_model_class_unpickles_on_executor_without_leadloom():
    unpickle_script = "import pickle, sys; sys.modules['leadloom'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(whitening.Whitening)
    subprocess.run([sys.executable, "-c", unpickle_script], input=payload, check=True)
