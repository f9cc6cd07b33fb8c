"""Tests for whitening against NumPy's eigendecomposition and exact integer arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fareloom.llm import jacobi, plans, whitening
from tests.builders import values

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
CONFLICTING_COLUMNS = (
    "point",
    "place",
    "pos",
    "col",
    "n",
    "deviation",
    "whitened",
    "component",
    "a.b",
)
INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, None],
]


@pytest.fixture
def embeddings(spark):
    def make_df(vectors, ids=None):
        table = pa.table(
            [ids or list(range(len(vectors))), list(vectors)], schema=SCHEMA
        )
        df = spark.createDataFrame(table).repartition(3)
        return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("other")))

    return make_df


def random_correlated_vectors(n_rows, n_dims, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_rows, n_dims)) @ rng.normal(size=(n_dims, n_dims))


def assert_matches_reference(result_df, ids, vectors):
    rows = [
        (vec_id, tuple(math.floor(256 * entry) for entry in vector))
        for vec_id, vector in zip(ids, vectors)
        if vector is not None
        and all(entry is not None and math.isfinite(entry) for entry in vector)
    ]
    points = sorted({point for _, point in rows})
    n = len(points)
    sums = [sum(column) for column in zip(*points)]

    def centre_and_scale(point):
        return [n * entry - total for entry, total in zip(point, sums)]

    centred = np.array([centre_and_scale(point) for point in points]) / n
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    assert result_df.count() == 4 * len(rows)
    assert values(result_df.select("n").distinct()) == [n]
    (error,) = values(result_df.select("identity_error").distinct())
    assert error < 1e-9
    for rank in range(1, 5):
        axis = components[:, -rank] / math.sqrt(variances[-rank])
        axis *= np.sign(axis[np.argmax(np.abs(axis))])
        expected = [
            (
                sum(diff**2 for diff in centre_and_scale(x)),
                axis @ centre_and_scale(x) / n,
                i,
            )
            for i, x in rows
        ]
        expected.sort(key=lambda row: (row[0], row[2] is not None, row[2]))
        component_df = result_df.filter(col("component") == rank)
        deviations, ids, whitened, explained = zip(
            *values(component_df, "deviation", "vec_id", "whitened", "explained")
        )
        assert list(zip(deviations, ids)) == [(row[0], row[2]) for row in expected]
        assert whitened == pytest.approx([row[1] for row in expected], abs=1e-6)
        assert explained == pytest.approx(
            [variances[-rank] / variances.sum()] * len(rows)
        )


def test_sample_embeddings_match_numpy(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pydict()
    result_df = plans.whitened_embeddings(spark, sample_folder)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,"
        "whitened:double,explained:double,identity_error:double>"
    )
    assert_matches_reference(result_df, table["vec_id"], table["embedding"])


@pytest.mark.parametrize("offset", [0, 1e8])
def test_duplicates_invalid_vectors_and_large_mean_match_numpy(
    embeddings, monkeypatch, offset
):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    vectors = (random_correlated_vectors(60, 7) + offset).tolist()
    vectors += [vectors[0]] * 40 + INVALID_VECTORS
    ids = [None, 5, *range(2, 80), *[5] * (len(vectors) - 80)]
    assert_matches_reference(
        whitening.whiten_on_grid(embeddings(vectors, ids)), ids, vectors
    )


def test_fitted_whitener_preserves_other_columns_and_detects_drift(embeddings):
    input_df = embeddings(
        [*random_correlated_vectors(200, 5).tolist(), *INVALID_VECTORS]
    )
    whitener = whitening.fit_whitener(input_df)
    whitened_df = whitening.whiten(input_df, whitener)
    assert whitened_df.columns == input_df.columns
    matrix = np.array(values(whitened_df, "whitened"))
    assert np.cov(matrix.T, bias=True) == pytest.approx(np.eye(5), abs=1e-9)
    assert whitening.identity_error(
        embeddings(2 * random_correlated_vectors(200, 5)), whitener
    ) == pytest.approx(3)


def test_short_vectors_are_padded_and_zero_variance_components_are_zero(embeddings):
    result_df = whitening.whiten_on_grid(embeddings([[], [1.0, 1.0]]))
    actual = values(
        result_df.withColumn("whitened", F.round("whitened", 9)), *result_df.columns[:5]
    )
    deviation = 2 * 256**2
    assert actual == [
        (0, 1, 2, deviation, -1),
        (0, 2, 2, deviation, 0),
        (1, 1, 2, deviation, 1),
        (1, 2, 2, deviation, 0),
    ]
    assert values(result_df, "explained") == pytest.approx([0, 0, 1, 1])
    assert max(values(result_df, "identity_error")) < 1e-12


@pytest.mark.parametrize("n_rows, n_components", [(40, 3), (2, None), (0, None)])
def test_save_and_load_round_trip_exactly(
    spark, embeddings, tmp_path, n_rows, n_components
):
    path = str(tmp_path / "fit")
    whitener = whitening.fit_whitener(
        embeddings(random_correlated_vectors(n_rows, 5).tolist()), n_components
    )
    whitening.save_whitener(spark, whitener, path)
    assert all(map(np.array_equal, whitening.load_whitener(spark, path), whitener))
    with pytest.raises(Exception, match="already exists"):
        whitening.save_whitener(spark, whitener, path)


def test_single_distinct_vector_has_zero_variance(embeddings):
    result_df = whitening.whiten_on_grid(embeddings([[0.5], [0.501]]))
    assert values(result_df) == [(0, 1, 1, 0, 0, 0, 0), (1, 1, 1, 0, 0, 0, 0)]


def test_deviation_is_null_on_int64_overflow(embeddings):
    result_df = whitening.whiten_on_grid(embeddings([[0.0], [3e38]]))
    assert values(result_df, "deviation") == [None, None]
    assert values(result_df, "whitened") == pytest.approx([-1, 1])


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[]]])
def test_empty_or_invalid_input_returns_no_rows(embeddings, vectors):
    assert whitening.whiten_on_grid(embeddings(vectors)).collect() == []


@pytest.mark.parametrize(
    "n_rows, width", [(300, 64), (50, 9), (5, 12), (20, 64), (9, 1)]
)
def test_pivoted_cholesky_and_jacobi_rotations_give_eigenpairs(n_rows, width):
    scatter = random_correlated_vectors(n_rows, width).T @ random_correlated_vectors(
        n_rows, width
    )
    factor = jacobi.pivoted_cholesky(scatter)
    assert factor @ factor.T == pytest.approx(scatter)
    assert np.count_nonzero(factor, axis=0).tolist() == [*range(width, 0, -1)][:n_rows]

    variances, components = jacobi.compute_eigenpairs(scatter)
    assert variances == pytest.approx(np.linalg.eigvalsh(scatter)[::-1][:n_rows])
    assert components @ components.T == pytest.approx(np.eye(len(variances)), abs=1e-13)
    residuals = components @ scatter - variances[:, None] * components
    assert np.abs(residuals).max() < 1e-13 * variances[0]


def test_repeated_eigenvalues_give_orthogonal_components():
    basis = np.linalg.qr(random_correlated_vectors(6, 6))[0]
    variances, components = jacobi.compute_eigenpairs(
        basis @ np.diag([3.0, 3, 3, 1, 1, 1]) @ basis.T
    )
    assert variances == pytest.approx([3, 3, 3, 1, 1, 1])
    assert components @ components.T == pytest.approx(np.eye(6), abs=1e-13)


def test_small_eigenvalues_stay_accurate_for_ill_conditioned_input():
    vectors = random_correlated_vectors(100, 6) * [1e-12, 1, 1e12, 1e-6, 1e6, 1e3]
    variances, components = jacobi.compute_eigenpairs(vectors.T @ vectors)
    whitened = vectors @ components.T / np.sqrt(variances)
    assert whitened.T @ whitened == pytest.approx(np.eye(6), abs=1e-9)
