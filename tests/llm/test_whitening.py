"""Tests for the bidiagonal solver against LAPACK, and whitening against its mathematical definition."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runcast.llm.bidiagonal import (
    bidiagonalise,
    principal_axes,
    squared_singular_values,
)
from runcast.llm.queries import read_table, whitened_embeddings
from runcast.llm.whitening import Whitening, identity_error
from tests.building import collect_sorted
from tests.llm.corpora import INVALID_VECTORS, make_embeddings_df


def matrix_with_spectrum(singular_values, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.standard_normal((len(singular_values), len(singular_values))))[
            0
        ]
        for _ in range(2)
    )
    return left * singular_values @ right


def assert_valid_eigenpairs(matrix, rank):
    eigenvalues, axes = principal_axes(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.sqrt(eigenvalues) == pytest.approx(expected, abs=1e-13 * expected[0])
    assert axes.T @ axes == pytest.approx(np.eye(rank), abs=1e-12)
    assert matrix.T @ matrix @ axes == pytest.approx(
        axes * eigenvalues[:rank], abs=1e-11 * eigenvalues[0]
    )


WILKINSON = (
    np.diag(np.abs(np.arange(-10.0, 11)) + 3) + np.eye(21, k=1) + np.eye(21, k=-1)
)
MATRICES = {
    "random": (np.random.default_rng(1).standard_normal((96, 96)), 96),
    "one entry": (np.array([[-3.0]]), 1),
    "identity": (np.eye(6), 6),
    "orthogonal": (matrix_with_spectrum(np.ones(40)), 40),
    "ties": (
        matrix_with_spectrum([5, 5, 5, 2, 2, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-9]),
        9,
    ),
    "close pairs that do not split": (np.linalg.cholesky(WILKINSON).T, 21),
    "graded": (matrix_with_spectrum(10.0 ** -np.arange(12)), 12),
    "singular": (matrix_with_spectrum([4, 3, 1, 0, 0, 0]), 3),
    "zero diagonal": (np.eye(5, k=1), 4),
    "huge": (matrix_with_spectrum([3e150, 2e150, 1e150]) / 1e10, 3),
    "zero": (np.zeros((3, 3)), 0),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_match_lapack(name):
    assert_valid_eigenpairs(*MATRICES[name])


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(-2, 2), min_size=36, max_size=36))
def test_decomposes_small_integer_triangular_matrices(entries):
    matrix = np.triu(np.reshape(entries, (6, 6))).astype(float)
    assert_valid_eigenpairs(matrix, np.linalg.matrix_rank(matrix))


def test_bidiagonalization_preserves_gram_matrix():
    matrix = np.triu(np.random.default_rng(2).standard_normal((7, 7)))
    diagonal, superdiagonal, rotation = bidiagonalise(matrix)
    rotated = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ rotation.T
    assert rotated.T @ rotated == pytest.approx(matrix.T @ matrix)


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = 10.0 ** (-12 * np.arange(8))
    eigenvalues = squared_singular_values(diagonal, diagonal[:-1] / 3)
    assert np.log(eigenvalues).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-12
    )


def correlated_vectors(count, scales, offset=0.0):
    rng = np.random.default_rng(count)
    return (
        rng.standard_normal((count, len(scales)))
        * scales
        @ matrix_with_spectrum(np.ones(len(scales)))
        + offset
    )


def test_whitening_is_accurate_when_covariance_is_ill_conditioned(spark):
    vectors = correlated_vectors(3000, [1e5, 1, 1e-2, 1e-5], offset=1e3)
    embeddings_df = make_embeddings_df(
        spark, enumerate(vectors.tolist()), "double"
    ).repartition(40)
    whitening = Whitening.fit(embeddings_df, 4)
    expected = np.linalg.svd(
        vectors - vectors.mean(axis=0), compute_uv=False
    ) ** 2 / len(vectors)
    assert whitening.variances == pytest.approx(expected, rel=1e-5)
    assert identity_error(whitening.transform(embeddings_df.coalesce(2))) < 1e-5


def test_drops_invalid_vectors_pads_short_vectors_and_preserves_columns(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (None, [4.0, -1.0]),
        (3, [2.0]),
        (4, []),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(INVALID_VECTORS, 10)]
    )
    whitening = Whitening.fit(embeddings_df, 5)
    covariance = np.cov([[1, 1, 4, 2, 0], [2, 2, -1, 0, 0]], bias=True)
    assert whitening.variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1])
    assert whitening.explained.sum() == pytest.approx(1)
    whitened_df = whitening.transform(embeddings_df)
    assert whitened_df.columns == [*embeddings_df.columns, "whitened"]
    assert collect_sorted(whitened_df.filter("size(whitened) = 2"), "vec_id") == [
        (1,),
        (1,),
        (3,),
        (4,),
        (None,),
    ]


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [
        ([], 0),
        ([[]], 0),
        ([[0.1, 0.7]] * 50, 0),
        ([[0.1 * n + 1000, 0.3 * n - 1000, 7.7] for n in range(50)], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
)
def test_whitening_drops_zero_variance_components(spark, vectors, rank):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors), "double")
    whitened_df = Whitening.fit(embeddings_df, 8).transform(embeddings_df)
    assert [len(row.whitened) for row in whitened_df.collect()] == [rank] * len(vectors)
    assert identity_error(whitened_df) < 1e-12


def test_query_matches_numpy_reference(spark, sample_data, odd_data):
    data_dir = odd_data or sample_data
    vectors = {
        vec_id: [math.floor(1024 * entry) + 100000 for entry in vector]
        for vec_id, vector in read_table(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
        if vector is not None
        and all(entry is not None and math.isfinite(entry) for entry in vector)
    }
    ids = sorted(vectors)
    quantized = np.array([vectors[vec_id] for vec_id in sorted(vectors)])
    centered = quantized - quantized.mean(axis=0)
    eigenvalues, axes = (
        part[..., ::-1]
        for part in np.linalg.eigh(centered.T @ centered / len(quantized))
    )
    expected = centered @ axes[:, :8] / np.sqrt(eigenvalues[:8])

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
    table = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: table[name].to_numpy().reshape(-1, 8) for name in table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 9)
    ).all()
    assert (actual["n"] == len(quantized)).all() and (
        actual["identity_error"] < 1e-10
    ).all()
    assert (
        actual["deviation"].T
        == np.square(len(quantized) * quantized - quantized.sum(axis=0)).sum(axis=1)
    ).all()
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:8] / eigenvalues.sum(), rel=1e-10
    )
    assert actual["whitened"] * np.sign(
        actual["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    ("vectors", "deviations"), [([], []), ([[1e9], [-1e9], [3e38]], [(None,), (None,)])]
)
def test_query_handles_empty_input_and_extreme_values(
    spark, tmp_path, vectors, deviations
):
    make_embeddings_df(spark, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        collect_sorted(whitened_embeddings(spark, str(tmp_path)), "deviation")
        == deviations
    )
