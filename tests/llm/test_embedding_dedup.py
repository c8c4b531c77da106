import math

import numpy as np
import pyarrow as pa
import pytest

from bankspark.llm import metric_join
from bankspark.llm.embedding_dedup import (
    drop_similar_embeddings,
    find_embedding_components,
)
from bankspark.llm.queries import embedding_duplicates
from tests.llm.corpora import (
    collect_multiset,
    to_multiset,
    read_rows,
    reference_component_ids,
    with_clashing_columns,
)

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows: list[tuple]):
    ids, vectors, labels = zip(*rows) if rows else ((), (), ())
    columns = (
        pa.array(ids, pa.int64()),
        pa.array(vectors, pa.list_(pa.float64())),
        pa.array(labels, pa.int32()),
    )
    df = spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding", "kind"])
    ).repartition(3)
    return (
        with_clashing_columns(df)
        .drop("label")
        .selectExpr("*", "kind AS label", "0 AS vector", "0 AS kept")
    )


def reference_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = np.array(
        reference_component_ids(ids.tolist(), lambda i, j: adjacency[i, j])
    )
    return list(
        zip(
            *(
                column.tolist()
                for column in (
                    ids,
                    adjacency.sum(axis=1),
                    components,
                    ids == components,
                )
            )
        )
    )


def test_sample_matches_all_pairs_reference(spark, small):
    expected = reference_dedup(
        read_rows(small, "embeddings", "vec_id", "embedding", "label"), 0.98
    )
    assert collect_multiset(
        embedding_duplicates(spark, small), *RESULT_COLUMNS
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("size", "threshold", "most_pivots"),
    [(3, 0.995, 4096), (4, 0.98, 5), (16, 0.7, 4096)],
)
def test_links_are_counted_exactly_once_across_cell_and_tile_boundaries(
    spark, monkeypatch, size, threshold, most_pivots
):
    monkeypatch.setattr(metric_join, "CELL_POINTS", 25)
    monkeypatch.setattr(metric_join, "BAND_VALUES", 25 * size)
    monkeypatch.setattr(metric_join, "MOST_PIVOTS", most_pivots)
    monkeypatch.setattr(metric_join, "STRIDE", 7)
    rng = np.random.default_rng(size)
    vectors = rng.normal(size=(700, size))[rng.integers(700, size=900)] * rng.choice(
        [1, 1, 3], (900, 1)
    )
    rows = list(
        zip(
            rng.permutation(900).tolist(),
            vectors.tolist(),
            rng.integers(2, size=900).tolist(),
        )
    )
    expected = reference_dedup(rows, threshold)
    assert 20 < sum(row[3] for row in expected) < 700
    assert collect_multiset(
        find_embedding_components(make_embeddings_df(spark, rows), threshold),
        *RESULT_COLUMNS
    ) == to_multiset(expected)


def test_points_are_replicated_only_within_half_radius_of_cell_boundary():
    def make_unit_vectors(*angles: float) -> list[list[float]]:
        return [[math.cos(angle), math.sin(angle)] for angle in angles]

    pivots = pa.table({"slot": [0, 1], "vector": make_unit_vectors(-1, 1)})
    points = pa.table(
        {"lot": [0] * 4, "vector": make_unit_vectors(-0.11, -0.09, 0.09, 0.11)}
    )
    assignments = metric_join._assign_cells(points, pivots, radius=0.2)
    assert assignments.select(["home", "visits"]).to_pydict() == {
        "home": [0, 0, 1, 1],
        "visits": [[], [1], [0], []],
    }


@pytest.mark.parametrize("reach", [1, 9])
def test_ring_at_similarity_threshold_forms_one_component_across_cells(
    spark, monkeypatch, reach
):
    monkeypatch.setattr(metric_join, "CELL_POINTS", 5)
    step = math.tau / 200
    rows = [(n, [math.cos(n * step), math.sin(n * step)], 0) for n in range(200)]
    result_df = find_embedding_components(
        make_embeddings_df(spark, rows), math.cos(reach * step) - 1e-12
    )
    assert collect_multiset(result_df, "n_links", "component_id") == {
        (2 * reach, 0): 200
    }


def test_dense_duplicate_clusters_are_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    tiled_row_counts = []
    original_tiled = metric_join._tiled
    monkeypatch.setattr(
        metric_join,
        "_tiled",
        lambda *args: tiled_row_counts.append(original_tiled(*args).count())
        or original_tiled(*args),
    )
    near_duplicates = (
        np.eye(8)[np.arange(6000) % 2]
        + np.random.default_rng(0).normal(size=(6000, 8)) / 1000
    )
    rows = [(n, vector, n % 2) for n, vector in enumerate(near_duplicates.tolist())]
    exact_duplicates = [(6000 + n, rows[0][1], 0) for n in range(3000)]
    result_df = find_embedding_components(
        make_embeddings_df(spark, rows + exact_duplicates)
    )
    assert collect_multiset(result_df, "n_links", "component_id") == {
        (5999, 0): 6000,
        (2999, 1): 3000,
    }
    assert tiled_row_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    cases = [
        *(
            ((100 + n, vector, 1), (0, 100 + n, True))
            for n, vector in enumerate(invalid_vectors)
        ),
        *(((n, [4.0, 3.0], None), (0, n, True)) for n in (1, 2)),
        ((3, [4.0, 3.0], 2), (0, 3, True)),
        ((4, [4.0, 3.0, 0.0], 1), (0, 4, True)),
        ((5, [4.0, 3.0], 1), (3, 5, True)),
        ((5, [4.0, 3.0], 1), (3, 5, True)),
        ((None, [4 * 2.0**900, 3 * 2.0**900], 1), (3, 5, False)),
        # Cosine similarity with the previous three rows is exactly 24/25.
        ((7, [3 * 2.0**-1000, 4 * 2.0**-1000], 1), (4, 5, False)),
        ((8, [2.9, 4.0], 1), (1, 5, False)),
        ((None, [-4.0, -3.0], 1), (0, None, True)),
    ]
    embeddings_df = make_embeddings_df(spark, [row for row, _ in cases])
    assert collect_multiset(
        find_embedding_components(embeddings_df, 0.96), *RESULT_COLUMNS
    ) == to_multiset((row[0], *expected) for row, expected in cases)
    deduplicated_df = drop_similar_embeddings(embeddings_df, 0.96)
    assert deduplicated_df.dtypes == embeddings_df.dtypes
    assert collect_multiset(deduplicated_df, "vec_id") == to_multiset(
        row[:1] for row, expected in cases if expected[2]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(make_embeddings_df(spark, [])).collect() == []
