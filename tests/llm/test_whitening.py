"""Tests that Lanczos bidiagonalisation yields the same components as a dense decomposition of the centred data."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millwright.llm import queries, whitening

VECTOR_SCHEMA = "vec_id long, vector array<double>, whitened string, entry string"


def vectors(spark, rows):
    return spark.createDataFrame(
        [(n, row, "extra", "extra") for n, row in rows], VECTOR_SCHEMA
    ).repartition(3)


def assert_matches_dense_fit(
    model: whitening.Whitening, matrix: np.ndarray, n_components: int
) -> None:
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    axes = axes[:n_components] * np.sign(
        np.sum(axes[:n_components] * model.components, axis=1, keepdims=True)
    )
    assert model.rows == len(matrix)
    assert model.variance == pytest.approx(matrix.var(axis=0).sum(), rel=1e-12)
    assert model.deviations == pytest.approx(
        singular_values[:n_components] / np.sqrt(len(matrix)), rel=1e-9
    )
    assert model.components == pytest.approx(axes, abs=1e-9)


def run_bidiagonalisation(
    matrix: np.ndarray, n_components: int, block_size: int
) -> tuple[np.ndarray, np.ndarray, int]:
    scans = []

    def compute_products(w):
        scans.append(u := matrix @ w)
        return matrix.T @ u, u.T @ u

    return *whitening._lanczos_svd(
        compute_products, matrix.shape[1], n_components, block_size
    ), len(scans)


def matrix_with_spectrum(values: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(0)
    left, right = (
        np.linalg.qr(rng.normal(size=(n * len(values), len(values))))[0] for n in (2, 1)
    )
    return left * (values / np.linalg.norm(values)) @ right.T


@pytest.mark.parametrize(
    "values, block",
    [
        (np.linspace(1, 0.95, 64), 8),
        (np.linspace(1, 0.95, 61), 1),
        (np.logspace(0, -30, 70), 8),
        (np.append(np.linspace(1, 0.9, 30), np.zeros(34)), 8),
        (np.append([3, 2, 1], np.zeros(40)), 3),
        (np.repeat([2.0, 1.0], [6, 30]), 8),
    ],
    ids=["flat", "one_by_one", "steep", "deficient", "rank_three", "tied"],
)
def test_difficult_spectra_converge_to_double_precision(values, block):
    matrix = matrix_with_spectrum(values)
    variance_ratios, axes, _ = run_bidiagonalisation(matrix, 8, block)
    assert variance_ratios == pytest.approx(
        np.square(values[:8] / np.linalg.norm(values)), rel=1e-10, abs=1e-15
    )
    assert axes @ axes.T == pytest.approx(np.eye(8), abs=1e-13)
    assert axes @ matrix.T @ matrix == pytest.approx(
        variance_ratios[:, None] * axes, abs=1e-13
    )


def test_high_dimensional_vectors_with_decaying_spectrum_converge_in_few_scans():
    assert (
        run_bidiagonalisation(matrix_with_spectrum(1 / np.arange(1, 513)), 8, 8)[2]
        <= 16
    )


def test_rows_with_large_mean_are_centred_before_multiplication(spark):
    matrix = (
        np.random.default_rng(1).normal(size=(400, 12)) * np.logspace(1, -2, 12) + 1e8
    )
    df = vectors(spark, enumerate(matrix.tolist()))
    model = whitening.fit_whitening(df, components=10, block=4)
    assert_matches_dense_fit(model, matrix - 1e8, 10)
    assert whitening.identity_error(whitening.whiten(df, model)) < 1e-9


def test_pads_short_vectors_and_drops_invalid_vectors(spark):
    valid_rows = [(1, [1.0, 5.0, 7.0]), (1, [1.0, 5.0, 7.0]), (None, [4.0]), (2, [])]
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [float("nan")] * 9),
        (6, [float("-inf")]),
    ]
    df = vectors(spark, valid_rows + invalid_rows)
    model = whitening.fit_whitening(df)
    assert_matches_dense_fit(
        model, np.array([[1, 5, 7], [1, 5, 7], [4, 0, 0], [0, 0, 0]]), 2
    )
    whitened = whitening.whiten(df, model)
    assert sorted(str(row.vec_id) for row in whitened.collect()) == [
        "1",
        "1",
        "2",
        "None",
    ]
    assert (
        whitening.identity_error(whitened)
        < 1e-12
        < 0.1
        < whitening.identity_error(whitened.dropna())
    )


@pytest.mark.parametrize(
    "embeddings", [[], [None], [[]], [[0.5, 3e38]], [[0.1, 0.7]] * 7]
)
def test_zero_variance_input_yields_no_components(spark, tmp_path, embeddings):
    columns = [
        pa.array(range(len(embeddings)), pa.int64()),
        pa.array(embeddings, pa.list_(pa.float32())),
    ]
    pq.write_table(
        pa.table(columns, ["vec_id", "embedding"]), tmp_path / "embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_sample_matches_numpy_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    x = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    centred = x - x.mean(axis=0)
    variances, axes = (
        array[..., :-9:-1] for array in np.linalg.eigh(centred.T @ centred / len(x))
    )
    expected = centred @ axes / np.sqrt(variances)

    result = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(x), 8) for name in result.column_names
    }
    assert (actual["vec_id"].T == table["vec_id"].to_numpy()).all() and (
        actual["n"] == len(x)
    ).all()
    assert (actual["component"] == np.arange(1, 9)).all()
    assert (
        actual["deviation"].T == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    ).all()
    assert np.allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        0,
        1e-9,
    )
    assert np.allclose(
        actual["explained"], variances / centred.var(axis=0).sum(), 1e-12, 0
    )
    assert (actual["identity_error"] < 1e-12).all()
