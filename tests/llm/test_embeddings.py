"""Test embedding near-deduplication and nearest-neighbour search against brute-force results."""

from collections import Counter

import numpy as np
import pytest

from ratehouse.llm import queries
from ratehouse.llm.embedding_dedup import CrossPolytopeHash, link_near_duplicates
from ratehouse.llm.neighbours import OneBitQuantiser, build_index, nearest_neighbours
from ratehouse.llm.vectors import Rotations, normalize_rows
from tests.llm.corpora import components, read_rows, with_clashing_columns


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<float>")
    )


def enumerate_vectors(vectors: np.ndarray) -> list[tuple]:
    return list(enumerate(vectors.tolist()))


def make_invalid_vectors(first_id: int, vector: list[float]) -> list[tuple]:
    corrupted = [
        [value, *vector[1:]]
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    return list(
        enumerate(
            [
                None,
                [],
                [0.0] * len(vector),
                [0.0] * len(vector),
                vector[:-1],
                *corrupted,
            ],
            first_id,
        )
    )


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vecs: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    noise = rng.standard_normal(unit_vecs.shape)
    orthogonal = normalize_rows(
        noise - unit_vecs * (noise * unit_vecs).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vecs + np.sqrt(1 - cosine**2) * orthogonal


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int = 10) -> list[int]:
    sorted_ids = np.argsort(
        np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
    )
    return sorted_ids[sorted_ids != query_id][:k].tolist()


def compute_recall(actual, vectors: np.ndarray, query_ids: range) -> float:
    assert Counter(row.query_id for row in actual) == dict.fromkeys(query_ids, 10)
    for row in actual:
        assert row.score == pytest.approx(
            np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]), rel=1e-12
        )
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in find_exact_neighbours(vectors, query_id)
    }
    return len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )


def test_rotations_preserve_inner_products():
    vectors = np.random.default_rng(0).standard_normal((5, 100))
    rotated = Rotations(100, 2, seed=0).apply(vectors)
    assert rotated.shape == (128, 2, 5)
    np.testing.assert_allclose(
        rotated[:, 1].T @ rotated[:, 1], vectors @ vectors.T, atol=1e-9
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((300, 48)))
    chain = [originals[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(originals[1:2], 1300, axis=0), 0.9995
    )
    borderline = make_vectors_at_cosine(
        rng, originals[100:200], rng.uniform(0.93, 0.97, (100, 1))
    )
    vectors = np.vstack(
        [
            originals,
            *chain[1:],
            cluster,
            borderline,
            originals[[2, 2, 100]],
            7 * originals[3:5],
            cluster[:3],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    invalid_rows = make_invalid_vectors(len(vectors), vectors[0].tolist())
    rows = [
        *enumerate_vectors(vectors),
        *invalid_rows,
        *enumerate_vectors(vectors[:20]),
        (None, vectors[0].tolist()),
        (5, None),
    ]

    unit_vecs = normalize_rows(vectors.astype(np.float64))
    is_linked = (unit_vecs @ unit_vecs.T >= 0.95) & ~np.eye(len(unit_vecs), dtype=bool)
    roots = components(range(len(unit_vecs)), np.argwhere(np.triu(is_linked)).tolist())
    expected = [
        (node, is_linked[node].sum(), root, node == root)
        for node, root in roots.items()
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows] + [
        (None, 0, None, False)
    ]
    actual = link_near_duplicates(
        make_embeddings_df(spark, rows), recall=0.99999
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("count", [100, 10**7, 10**10])
def test_tuned_lsh_maintains_recall_across_dataset_sizes(count):
    rng = np.random.default_rng(2)
    hasher = CrossPolytopeHash.tuned(64, count, 0.95, 0.99, seed=0)
    vectors = normalize_rows(rng.standard_normal((1000, 64)))
    keys = hasher.keys(vectors)
    similar_keys = hasher.keys(make_vectors_at_cosine(rng, vectors, 0.95))
    assert ((keys[:, :, :1] == similar_keys) | (similar_keys[:, :, :1] == keys)).any(
        axis=(1, 2)
    ).mean() >= 0.975


def test_estimated_distances_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 100)) + 3
    query_vectors = rng.standard_normal((20, 100)) + 3
    quantiser = OneBitQuantiser(vectors.mean(axis=0), seed=0)
    estimate, std_dev = quantiser.estimate(query_vectors, *quantiser.encode(vectors))
    z_scores = (
        estimate - np.square(query_vectors[:, None] - vectors).sum(axis=2)
    ) / std_dev
    assert z_scores.mean() == pytest.approx(0, abs=0.05)
    assert 0.9 < z_scores.std() < 1.05


@pytest.mark.parametrize("block_bytes", [16 << 20, 40 * 8 * 96])
def test_neighbour_search_has_high_recall_and_exact_scores(spark, block_bytes):
    rng = np.random.default_rng(4)
    centroids = 2 * rng.standard_normal((20, 96))[rng.integers(0, 20, 3000)]
    vectors = (
        centroids + rng.standard_normal((3000, 96)) * rng.uniform(0.5, 2, (3000, 1)) + 5
    ).astype(np.float32)
    df = make_embeddings_df(spark, enumerate_vectors(vectors))
    actual = nearest_neighbours(
        build_index(df), df.where("vec_id % 50 = 0"), block_bytes=block_bytes
    ).collect()
    assert (
        compute_recall(actual, vectors.astype(np.float64), range(0, 3000, 50)) >= 0.98
    )


def test_neighbour_search_breaks_ties_by_lowest_id_and_skips_invalid_vectors(spark):
    vector, distant = [1.0, 2.0, 3.0], [4.0, 6.0, 3.0]
    df = make_embeddings_df(
        spark,
        [
            (0, vector),
            (0, vector),
            (3, vector),
            (2, vector),
            (1, distant),
            (None, vector),
            *make_invalid_vectors(10, vector),
        ],
    )
    result_df = nearest_neighbours(
        build_index(df), df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert result_df.orderBy("rank").collect() == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_empty_and_single_row_inputs_have_no_matches(spark, rows):
    df = make_embeddings_df(spark, rows)
    assert link_near_duplicates(df).collect() == [(1, 0, 1, True)] * len(rows)
    assert nearest_neighbours(build_index(df), df).collect() == []


def test_embedding_queries_on_medium_dataset(spark, datasets):
    rows = sorted(
        read_rows(datasets["medium"], "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result_df = queries.nearest_embeddings(spark, datasets["medium"])
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(result_df.collect(), vectors, range(0, len(vectors), 100))
        >= 0.95
    )
    links = (
        queries.near_duplicate_embeddings(spark, datasets["medium"])
        .orderBy("vec_id")
        .toPandas()
    )
    assert (
        links.n_links.tolist()
        == (
            (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95).sum(axis=1)
            - 1
        ).tolist()
    )
