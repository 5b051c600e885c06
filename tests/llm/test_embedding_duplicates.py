import numpy as np
import pytest

from staycourse.llm import embedding_duplicates as module
from staycourse.llm.embedding_duplicates import find_embedding_duplicates
from staycourse.llm.multi_index import Crowds, MultiIndex, normalize_rows
from staycourse.sources.tables import create_small_table
from tests.llm.support import reference_connected_components
from tests.support import collect_by_key

COLUMNS = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


def rotate_vectors(vectors, cosines, rng):
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def run(spark, vectors, labels, **settings):
    df = create_small_table(
        spark,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        COLUMNS,
    )
    actual = collect_by_key(
        find_embedding_duplicates(df, **settings), "vec_id", "n_links", "component_id"
    )
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    return np.array(
        [actual[vec_id] for vec_id in range(len(vectors))]
    ).T, adjacency & ~np.eye(len(vectors), dtype=bool)


def test_nearest_cells_are_sorted_by_distance():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((400, 9)))
    index = MultiIndex(MultiIndex.fit(vectors, 36, 0.93, 0.9).codebooks, n_probes=20)
    centroids = np.array(
        [np.concatenate([a, b]) for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_array_equal(
        index.nearest_cells(vectors), np.argsort(distances, axis=1)[:, :20]
    )


def test_probe_count_increases_with_target_recall_but_stays_bounded():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((4000, 32)))
    low, high = (
        MultiIndex.fit(vectors, 1024, 0.93, target_recall).n_probes
        for target_recall in (0.8, 0.99)
    )
    assert low < high < 100


def test_full_recall_matches_brute_force_on_duplicates_dense_clusters_and_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "TILE_SIDE", 64)
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((200, 32)))
    dense_cluster = rotate_vectors(base[[0] * 300], rng.uniform(0.96, 0.999, 300), rng)
    chain = [base[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], np.array([0.95]), rng))
    vectors = np.vstack(
        [base, dense_cluster, dense_cluster[:20], base[[2] * 40], 3 * base[3:9], *chain]
    )
    labels = np.append(rng.integers(2, size=len(vectors) - 13), [0] * 13)
    assert (
        50
        < np.count_nonzero(Crowds.fit(normalize_rows(vectors), 0.93).of(dense_cluster))
        < 300
    )

    (n_links, components), adjacency = run(
        spark, vectors, labels, target_recall=1.01, rows_per_cell=32
    )

    np.testing.assert_array_equal(n_links, adjacency.sum(axis=1))
    assert dict(enumerate(components)) == reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [base, rotate_vectors(base, np.repeat([0.9301, 0.9299], 750), rng)]
    )
    (n_links, _), adjacency = run(
        spark, vectors, np.zeros(len(vectors), int), rows_per_cell=16
    )
    assert adjacency.sum() == 1500 and (n_links <= adjacency.sum(axis=1)).all()
    assert n_links.sum() / adjacency.sum() >= 0.97


def test_handles_edge_case_vectors(spark):
    base = [1.0, 2.0, 3.0]
    nan = float("nan")
    inf = float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [-inf, 2.0, 3.0],
    ]
    rows = [(1, base, 0), (1, base, 0), (2, [1e300 * x for x in base], 0), (3, base, 1)]
    rows += [
        (4, base, None),
        (5, base, None),
        (6, [*base, 0.0], 0),
        (7, [*base, 0.1], 0),
        (None, base, 0),
    ]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    df = create_small_table(spark, rows, COLUMNS).selectExpr(
        "*", "1 AS id", "2 AS digest", "3 AS n_links"
    )
    actual = collect_by_key(
        find_embedding_duplicates(df), "vec_id", "n_links", "component_id", "kept"
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in (3, 4, 5, *range(10, 22))}
    assert actual == singletons | {
        1: (1, 1, True),
        2: (1, 1, False),
        6: (1, 6, True),
        7: (1, 6, False),
    }


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = create_small_table(spark, [], COLUMNS)
    assert find_embedding_duplicates(empty_df).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        find_embedding_duplicates(empty_df, threshold=1.5)
