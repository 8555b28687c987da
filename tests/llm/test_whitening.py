"""Tests for the spectral divide-and-conquer eigensolver and whitening, checked against NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support.tables import assert_rows_equal
from wardlake.llm.qdwh import leading_eigenpairs, polar_factor
from wardlake.llm.whitening import (
    fit_whitening,
    identity_error,
    compute_vector_moments,
    whiten,
)
from wardlake.llm.whitening_files import read_whitening, write_whitening

SPECTRA = {
    "spread": np.linspace(-3, 5, 40),
    "graded": 10.0 ** -np.arange(0, 15, 0.5),
    "repeated": np.repeat([7.0, 2.0, 0.0], 9),
    "all equal": np.ones(12),
    "nearly equal": 1 + 1e-11 * np.arange(20),
    "one outlier": np.append(np.ones(30), 1e6),
    "tiny": 1e-200 * np.arange(1, 9),
    "single": np.array([4.0]),
}


def make_symmetric_matrix(eigenvalues, seed=0):
    orthogonal = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = orthogonal * eigenvalues @ orthogonal.T
    return (matrix + matrix.T) / 2


def create_embeddings_df(spark, vectors, element_type=pa.float64()):
    columns = {"vec_id": pa.array(range(len(vectors)), pa.int64())}
    columns["embedding"] = pa.array(list(vectors), pa.list_(element_type))
    return spark.createDataFrame(pa.table(columns)).repartition(5)


def collect_whitened_vectors(df):
    return df.orderBy("vec_id").toArrow()["whitened"].to_pylist()


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(1).normal(size=(30, 30)) * 10.0 ** -np.linspace(
        0, 4, 30
    )
    left, _, right = np.linalg.svd(matrix)
    assert polar_factor(matrix) == pytest.approx(left @ right, abs=1e-10)


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(3))
def test_eigenpairs_are_accurate_to_rounding_error(name, seed):
    scale = np.abs(SPECTRA[name]).max()
    matrix = make_symmetric_matrix(SPECTRA[name], seed)
    values, vectors = leading_eigenpairs(matrix)
    assert values / scale == pytest.approx(
        np.sort(SPECTRA[name])[::-1] / scale, abs=1e-13
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(len(matrix)), abs=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * scale


def test_eigensolver_handles_shift_equal_to_eigenvalue():
    tridiagonal = np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]])
    assert leading_eigenpairs(tridiagonal)[0] == pytest.approx(
        [2 + 2**0.5, 2, 2 - 2**0.5]
    )
    assert leading_eigenpairs(np.ones((4, 4)), 2)[0] == pytest.approx([4, 0], abs=1e-14)


def test_whitening_matches_numpy_for_vectors_with_large_mean(spark):
    rng = np.random.default_rng(2)
    centred = rng.normal(size=(3000, 12)) @ rng.normal(size=(12, 12))
    vectors = np.vstack([centred, centred[:50]]) + 1e8
    df = create_embeddings_df(spark, vectors)
    model = fit_whitening(df, components=5)

    shifted = vectors - 1e8
    variances, axes = np.linalg.eigh(np.cov(shifted.T, bias=True))
    expected = ((shifted - shifted.mean(axis=0)) @ axes / np.sqrt(variances))[:, :-6:-1]
    actual = np.array(collect_whitened_vectors(whiten(df, model)))
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-6
    )
    assert model.explained == pytest.approx(variances[:-6:-1] / variances.sum())
    assert identity_error(whiten(df, model), model) < 1e-8
    drifted_df = whiten(create_embeddings_df(spark, 2 * shifted + 1e8), model)
    assert identity_error(drifted_df, model) == pytest.approx(3)


def test_moments_merge_across_multiple_levels_with_many_partitions(spark):
    session = spark.newSession()
    vectors = np.random.default_rng(3).normal(size=(200, 3))
    session.conf.set("spark.sql.shuffle.partitions", "200")
    moments = compute_vector_moments(
        create_embeddings_df(session, vectors), "embedding", 3
    )
    assert moments.count == 200 and moments.mean == pytest.approx(vectors.mean(axis=0))
    assert moments.covariance == pytest.approx(np.cov(vectors.T, bias=True))


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2, 3],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, -np.inf],
    ]
    df = create_embeddings_df(spark, [[0.0, 0.1], [4.0, 0.1], *invalid], pa.float32())
    df = df.selectExpr("*", "'mine' AS vector", "'mine' AS count", "'old' AS whitened")
    model = fit_whitening(df)
    assert (model.count, model.variances.tolist()) == (2, [4.0])
    assert collect_whitened_vectors(whiten(df, model)) == [
        [-1.0],
        [1.0],
        *[None] * len(invalid),
    ]
    assert_rows_equal(
        whiten(df, model).select("vector", "count").distinct(), [("mine", "mine")]
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None], [None]), ([[0.1, 0.7]] * 30, [[]] * 30)],
)
def test_zero_variance_yields_no_components(spark, vectors, expected):
    df = create_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert collect_whitened_vectors(whiten(df, model)) == expected
    assert identity_error(whiten(df, model), model) == 0


def test_component_count_equals_rank_with_fewer_vectors_than_dimensions(spark):
    df = create_embeddings_df(spark, np.random.default_rng(4).normal(size=(6, 40)))
    model = fit_whitening(df)
    assert (
        len(model.variances) == 5 and identity_error(whiten(df, model), model) < 1e-10
    )


def test_fit_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="3 dimensions"):
        fit_whitening(create_embeddings_df(spark, [[1.0, 2.0, 3.0]]), max_dimensions=2)


@pytest.mark.parametrize("count", [0, 1, 50])
def test_saved_model_round_trips_exactly(spark, tmp_path, count):
    df = create_embeddings_df(spark, np.random.default_rng(5).normal(size=(count, 7)))
    model = fit_whitening(df, components=4)
    path = str(tmp_path / "model")
    write_whitening(spark, model, path)
    loaded = read_whitening(spark, path)
    for name, value in vars(model).items():
        assert np.array_equal(getattr(loaded, name), value), name
    assert identity_error(whiten(df, loaded), loaded) < 1e-12
