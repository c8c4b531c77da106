import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bankspark.llm import row_blocks
from bankspark.llm.queries import whitened_embeddings
from bankspark.llm.whitening import whiten
from tests.llm.corpora import (
    collect_multiset,
    to_multiset,
    read_rows,
    with_clashing_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
    [1.0, 2.0, 3.0],
]


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    ids, vectors = zip(*rows) if rows else ((), ())
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )


def reference_whitening(
    matrix: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened rows and explained variance ratios, computed by SVD of the full matrix."""
    u, singular_values, vt = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    return (u * signs * math.sqrt(len(matrix)))[:, :num_components], (
        singular_values**2 / np.sum(singular_values**2)
    )[:num_components]


def test_sample_whitening_matches_numpy_svd(spark, small):
    ids, vectors = zip(*sorted(read_rows(small, "embeddings", "vec_id", "embedding")))
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    whitened, variance_ratios = reference_whitening(x, 32)

    result_df = whitened_embeddings(spark, small)
    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(ids), 32)
        for name in table.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (actual["n"] == len(x)).all() and (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(actual["whitened"], whitened, atol=1e-7) and np.allclose(
        actual["explained"], variance_ratios
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and 0 < actual["identity_error"][0, 0] < 1e-12
    )


def test_whitens_multiple_blocks_and_panels_with_large_offset(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "BLOCK_VALUES", 100)
    monkeypatch.setattr(row_blocks, "PANEL_BLOCKS", 30)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) + 1e9
    result = whiten(
        spark.createDataFrame(to_arrow_table(list(enumerate(matrix)))).repartition(5), 4
    )

    assert (
        len(result.panels) == 2
        and sum(panel.matrices.count() for panel in result.panels) > 40
    )
    whitened = [vector for _, vector in sorted(result.rows.collect())]
    assert np.allclose(whitened, reference_whitening(matrix, 4)[0], atol=1e-5)
    assert result.identity_error() < 1e-9


def test_drops_invalid_vectors_and_preserves_other_columns(spark):
    valid_rows = [
        (1, [12.0, 5.0]),
        (1, [12.0, 5.0]),
        (None, [8.0, 5.0]),
        (2, [8.0, 5.0]),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(
            to_arrow_table([*valid_rows, *((9, vector) for vector in INVALID_VECTORS)])
        )
    )
    df = df.selectExpr("*", "7 AS vector", "8 AS c0")
    result = whiten(df, 2)
    assert result.rows.dtypes == df.dtypes
    expected = [(vec_id, [(x - 10) / 2], 7, 8) for vec_id, (x, _) in valid_rows]
    assert collect_multiset(
        result.rows, "vec_id", "embedding", "vector", "c0"
    ) == to_multiset(expected)
    assert (result.whitening.centre.count, result.whitening.explained.tolist()) == (
        4,
        [1.0],
    )

    queries_df = spark.createDataFrame(to_arrow_table([(5, [16.0, 0.0]), (6, [1.0])]))
    assert result.whitening.apply(queries_df).rows.collect() == [(5, [3.0])]
    assert result.whitening.apply(queries_df.limit(0)).rows.collect() == []


def test_whitens_components_with_equal_variance(spark):
    vectors = [[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]]
    df = spark.createDataFrame(to_arrow_table(list(enumerate(vectors))))
    whitened = np.array([row.embedding for row in whiten(df).rows.collect()])
    assert np.allclose(whitened.T @ whitened / 4, np.eye(2))


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS[:-1], [[0.1, 0.7]] * 3, [[1e300, 1.0]]]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    pq.write_table(
        to_arrow_table(list(enumerate(vectors))), tmp_path / "embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
    whitened_df = whiten(spark.read.parquet(str(tmp_path / "embeddings.parquet"))).rows
    assert [row.embedding for row in whitened_df.collect()] == [
        [] for vector in vectors if vector not in INVALID_VECTORS
    ]
