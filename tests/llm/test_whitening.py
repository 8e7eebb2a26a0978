"""Tests for whitening, using LAPACK and exact arithmetic as references."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import collect_by_id, read_sample_rows
from tillstream.llm import whitening
from tillstream.llm.bidiagonal import (
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from tillstream.llm.queries import whitened_embeddings
from tillstream.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    identity_error,
    merge_whitening_models,
    whiten,
)

pytestmark = pytest.mark.side_by_side

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 3.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
]


def make_matrix_with_spectrum(singular_values, seed=0):
    left, right = (
        np.linalg.qr(matrix)[0]
        for matrix in np.random.default_rng(seed).normal(
            size=(2, *[len(singular_values)] * 2)
        )
    )
    return left * singular_values @ right


def make_wilkinson_factor():
    """Return a Cholesky factor of a shifted Wilkinson matrix.

    The matrix is unreduced, yet its largest eigenvalues are equal to machine precision.
    """
    return np.linalg.cholesky(
        np.diag(np.abs(np.arange(-20.0, 21)) + 2) + np.eye(41, k=1) + np.eye(41, k=-1)
    ).T


MATRICES = {
    "random": np.random.default_rng(1).normal(size=(96, 96)),
    "one entry": np.array([[-3.0]]),
    "identity": np.eye(7),
    "all tied": make_matrix_with_spectrum(np.ones(40)),
    "some tied": make_matrix_with_spectrum(np.repeat([5.0, 2.0, 1.0], 9)),
    "nearly tied": make_matrix_with_spectrum(1 + np.cumsum(np.logspace(-16, -4, 30))),
    "low rank": make_matrix_with_spectrum(np.append([3.0, 2.0, 2.0], np.zeros(20))),
    "graded": make_matrix_with_spectrum(np.logspace(0, -11, 24)),
    "zero columns": np.random.default_rng(2).normal(size=(12, 12))
    * (np.arange(12) % 3 > 0),
    "close pairs": make_wilkinson_factor(),
    "glued": np.kron(np.eye(3), make_wilkinson_factor()) + 1e-9 * np.eye(123, k=1),
}


@pytest.mark.parametrize("name", MATRICES)
def test_svd_solver_matches_lapack(name):
    matrix = MATRICES[name]
    diagonal, superdiagonal, basis = bidiagonalize(matrix)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.abs(np.sqrt(eigenvalues) - expected).max() <= 1e-14 * expected[0]
    eigenvalues = eigenvalues[eigenvalues > 1e-24 * eigenvalues[0]]
    vectors = basis @ right_singular_vectors(diagonal, superdiagonal, eigenvalues)
    assert np.abs(vectors.T @ vectors - np.eye(len(eigenvalues))).max() <= 1e-12
    assert (
        np.abs(matrix.T @ (matrix @ vectors) - vectors * eigenvalues).max()
        <= 1e-12 * eigenvalues[0]
    )


def test_small_singular_values_have_high_relative_accuracy():
    rng = np.random.default_rng(3)
    diagonal, superdiagonal = (
        rng.permutation(np.logspace(0, -40, size)) for size in (12, 11)
    )

    def count_eigenvalues_below(bound):
        """Return the Sturm count: the number of negative pivots of B'B - bound * I, in exact rational arithmetic."""
        a = [*map(Fraction, diagonal)]
        b = [*map(Fraction, superdiagonal)]
        pivots = [Fraction(diagonal[0]) ** 2 - bound]
        for i in range(1, len(a)):
            pivots.append(
                a[i] ** 2
                + b[i - 1] ** 2
                - bound
                - (a[i - 1] * b[i - 1]) ** 2 / pivots[-1]
            )
        return sum(pivot < 0 for pivot in pivots)

    for index, value in enumerate(
        squared_singular_values(diagonal, superdiagonal)[::-1]
    ):
        assert (
            count_eigenvalues_below(Fraction(value * (1 - 1e-14)))
            <= index
            < count_eigenvalues_below(Fraction(value * (1 + 1e-14)))
        )


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table(
            {
                "id": range(len(vectors)),
                "embedding": pa.array(vectors, pa.list_(pa.float64())),
            }
        )
    )


def test_preserves_small_components_with_large_mean_and_tree_aggregation(
    spark, monkeypatch
):
    """The variances span a factor of 1e16, so forming a covariance matrix would lose the smallest to rounding."""
    monkeypatch.setattr(whitening, "_FAN_IN", 2)
    data = 1000 + np.random.default_rng(4).normal(
        size=(3000, 9)
    ) @ make_matrix_with_spectrum(np.logspace(2, -6, 9))
    data[::3] = data[0]
    df = create_embeddings_df(spark, data.tolist()).repartition(7)
    model = fit_whitening(df)
    _, singular_values, directions = np.linalg.svd(
        data - data.mean(axis=0), full_matrices=False
    )
    assert model.variances == pytest.approx(
        singular_values**2 / len(data), rel=1e-6, abs=0
    )
    assert np.abs(np.sum(model.directions * directions.T, axis=0)) == pytest.approx(1)
    assert (
        identity_error(whiten(df, model)) < 1e-6 < 1 < identity_error(df, "embedding")
    )


def test_handles_invalid_vectors_duplicates_and_column_name_collisions(spark):
    coplanar_vectors = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ] * 2
    df = create_embeddings_df(
        spark, [*coplanar_vectors, *INVALID_VECTORS, [1.0, 2.0], [0.5] * 50_000]
    ).selectExpr("*", "1 AS whitened", "2 AS vector")
    model = fit_whitening(df)
    assert (model.count, model.sums.tolist()) == (
        8,
        [0, 0, 56],
    ) and model.explained == pytest.approx([0.5, 0.5])
    rows_by_id = collect_by_id(whiten(df, model), "id")
    whitened = np.array([rows_by_id[row_id]["whitened"] for row_id in range(8)])
    assert whitened.T @ whitened / 8 == pytest.approx(np.eye(2))
    assert [
        (rows_by_id[row_id]["whitened"], rows_by_id[row_id]["vector"])
        for row_id in range(8, 15)
    ] == [(None, 2)] * 7


def test_zero_variance_input_has_no_components(spark):
    df = create_embeddings_df(spark, [[0.1, 0.7]] * 7)
    assert collect_sorted_rows(whiten(df, fit_whitening(df)), "whitened") == [([],)] * 7


def test_merged_models_match_fit_on_full_dataset(spark):
    data = np.random.default_rng(6).normal(size=(900, 6)) @ make_matrix_with_spectrum(
        np.logspace(1, -5, 6)
    )
    data[500:] += 3
    splits = [data[:500], data[500:501], data[:0], data[501:]]
    models = [
        fit_whitening(
            create_embeddings_df(spark, split.tolist() + INVALID_VECTORS), components=1
        )
        for split in splits
    ]
    merged = merge_whitening_models(merge_whitening_models(*models[:2]), *models[2:])
    singular_values = np.linalg.svd(data - data.mean(axis=0), compute_uv=False)
    assert merged.count == 900 and merged.variances == pytest.approx(
        singular_values**2 / 900, rel=1e-7, abs=0
    )
    assert (
        identity_error(whiten(create_embeddings_df(spark, data.tolist()), merged))
        < 1e-7
    )
    assert (
        merge_whitening_models().count == merge_whitening_models(models[2]).count == 0
    )
    with pytest.raises(ValueError, match="different lengths"):
        merge_whitening_models(
            merged, fit_whitening(create_embeddings_df(spark, [[1.0, 2.0]]))
        )


@pytest.mark.parametrize("count", [0, 1, 50])
def test_model_save_load_round_trip_is_exact(spark, tmp_path, count):
    model = fit_whitening(
        create_embeddings_df(
            spark, [None, *np.random.default_rng(7).normal(size=(count, 5)).tolist()]
        ),
        3,
    )
    model.save(spark, str(tmp_path / "fit"))
    loaded = WhiteningModel.load(spark, str(tmp_path / "fit"))
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(model).items()
    )


def assert_query_matches_reference(spark, data_dir):
    embeddings = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(data_dir, "embeddings")
    )
    embeddings = [
        (vec_id, vector)
        for vec_id, vector in embeddings
        if vector and all(c is not None and math.isfinite(c) for c in vector)
    ]
    quantized = np.array(
        [[math.floor(1024 * c) + 100_000 for c in vector] for _, vector in embeddings]
    )
    centred = quantized - quantized.mean(axis=0)
    count = len(quantized)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    num_components = min(8, len(eigenvalues))
    top_eigenvalues = eigenvalues[::-1][:num_components]
    result_df = whitened_embeddings(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    rows = collect_sorted_rows(result_df)
    deviations = ((count * quantized - quantized.sum(axis=0)).astype(object) ** 2).sum(
        axis=1
    )
    assert [row[:4] for row in rows] == [
        (vec_id, component + 1, count, deviation)
        for (vec_id, _), deviation in zip(embeddings, deviations, strict=True)
        for component in range(num_components)
    ]
    whitened, explained, error = np.array([row[4:] for row in rows]).T.reshape(
        3, count, num_components
    )
    expected = (
        centred @ eigenvectors[:, ::-1][:, :num_components] / np.sqrt(top_eigenvalues)
    )
    assert whitened == pytest.approx(
        expected * np.sign(np.sum(whitened * expected, axis=0)), abs=1e-9
    )
    assert explained == pytest.approx(
        np.tile(top_eigenvalues / eigenvalues.sum(), (count, 1)), rel=1e-12
    )
    assert error.max() == error.min() < 1e-12


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    assert_query_matches_reference(spark, sample_dir)


def test_query_drops_invalid_rows_and_handles_empty_table(spark, tmp_path):
    def write_embeddings(name, vectors):
        (tmp_path / name).mkdir()
        columns = {
            "vec_id": pa.array(range(len(vectors)), pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
        pq.write_table(pa.table(columns), tmp_path / name / "embeddings.parquet")
        return str(tmp_path / name)

    assert_query_matches_reference(
        spark,
        write_embeddings(
            "odd",
            INVALID_VECTORS
            + np.random.default_rng(5).normal(size=(20, 3)).tolist() * 2,
        ),
    )
    assert whitened_embeddings(spark, write_embeddings("empty", [])).count() == 0
