import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from priceflow.llm import queries, whitening
from tests.building import read_table
from tests.comparing import assert_same_rows, collect_records

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [1.0, -math.inf, 2.0],
]


def generate_vectors_with_spectrum(num_rows, deviations):
    """Generate vectors with a large mean and exactly the given standard deviations along their principal axes."""
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((num_rows, len(deviations)))
    scores = np.linalg.qr(noise - noise.mean(axis=0))[0]
    rotation = np.linalg.qr(noise[: len(deviations)])[0]
    return scores * math.sqrt(num_rows) * deviations @ rotation + 50


def test_query_matches_covariance_eigendecomposition(
    spark, tiny_dir, embeddings_folder
):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_table(tiny_dir, "embeddings")
    ]
    rows += [rows[0], (None, rows[1][1])]
    invalid_rows = [
        (-1, [value, *rows[0][1][1:]]) for value in (None, math.nan, math.inf, 1e300)
    ] + [(-2, None)]
    actual = collect_records(
        queries.embedding_whitening(spark, embeddings_folder(rows + invalid_rows))
    )

    x = np.array(
        [[math.floor(1024 * value) + 100_000 for value in vector] for _, vector in rows]
    )
    variances, components = np.linalg.eigh(np.cov(x.T, bias=True))
    components *= np.sign(components[np.abs(components).argmax(axis=0), np.arange(64)])
    expected = [
        {
            "vec_id": vec_id,
            "component": k,
            "n": len(x),
            "deviation": int(((len(x) * vector - x.sum(axis=0)) ** 2).sum()),
            "whitened": float(
                (vector - x.mean(axis=0)) @ components[:, -k] / math.sqrt(variances[-k])
            ),
            "explained": float(variances[-k] / variances.sum()),
            "identity_error": 0.0,
        }
        for (vec_id, _), vector in zip(rows, x)
        for k in range(1, 9)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "deviations",
    [
        [1.0] * 12,
        [3.0, 3.0, 3.0, 3.0, 3.0, *[1.0] * 15],
        [5.0, 2.0, 1.0, *[0.0] * 30],
        np.repeat(0.5 ** np.arange(20), 2),
        np.geomspace(1e4, 1e-2, 7),
    ],
    ids=["all tied", "two levels", "low rank", "tied pairs", "wide range"],
)
def test_fit_handles_repeated_zero_and_tiny_eigenvalues(embeddings, deviations):
    matrix = generate_vectors_with_spectrum(120, np.array(deviations))
    model = whitening.fit_whitening(embeddings(matrix.tolist()), 6)
    expected_variances = np.square(deviations[:6])[np.nonzero(deviations[:6])]
    assert model.variances == pytest.approx(expected_variances, rel=1e-9)
    assert model.total_variance == pytest.approx(np.square(deviations).sum())
    assert model.components @ model.components.T == pytest.approx(
        np.eye(len(expected_variances)), abs=1e-12
    )
    assert np.cov(model.project(matrix).T, bias=True) == pytest.approx(
        np.eye(len(expected_variances)), abs=1e-8
    )


def test_float32_blocks_are_fitted_in_float64(embeddings):
    matrix = generate_vectors_with_spectrum(200, np.geomspace(4, 1, 11)) + 100_000
    matrix[:150] = matrix[:150].astype(np.float32)
    model = whitening.fit_whitening(
        embeddings(matrix[:150].tolist()).union(embeddings(matrix[150:].tolist())), 11
    )
    assert model.sums == pytest.approx(matrix.sum(axis=0), rel=1e-14)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1], rel=1e-12
    )


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions(
    embeddings, monkeypatch
):
    passes, original_add_up = [], whitening.add_up
    monkeypatch.setattr(
        whitening, "add_up", lambda *args: passes.append(1) or original_add_up(*args)
    )
    deviations = 1 / np.arange(1, 201)
    model = whitening.fit_whitening(
        embeddings(generate_vectors_with_spectrum(300, deviations).tolist()), 3
    )
    assert (
        model.variances == pytest.approx(deviations[:3] ** 2, rel=1e-10)
        and len(passes) < 40
    )


def test_invalid_and_wrong_dimension_vectors_yield_null_with_conflicting_column_names(
    embeddings,
):
    df = embeddings([[1.0, 5.0, 0.0], [3.0, 5.0, 0.0], [9.0], *INVALID_VECTORS])
    df = df.select(
        "*", *[F.lit(name).alias(name) for name in ("size", "count", "col", "whitened")]
    )
    whitened_df = whitening.whiten(df, whitening.fit_whitening(df, 8))
    assert [
        row["whitened"] for row in collect_records(whitened_df.orderBy("vec_id"))
    ] == [
        pytest.approx([-1.0]),
        pytest.approx([1.0]),
        *[None] * 6,
    ]
    assert (
        whitened_df.columns == df.columns
        and whitening.identity_error(whitened_df, 1) < 1e-12
    )


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS, [[0.1, 0.7]], [[0.1, 0.7]] * 3]
)
def test_input_without_variance_yields_no_components(
    spark, embeddings, embeddings_folder, vectors
):
    assert (
        collect_records(queries.embedding_whitening(spark, embeddings_folder(vectors)))
        == []
    )
    assert not len(whitening.fit_whitening(embeddings(vectors), 2).components)
