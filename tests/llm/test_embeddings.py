import math

import numpy as np
import pytest

from matchloom.llm import embeddings
from matchloom.llm.components import merge_stars, label_components
from matchloom.llm.embeddings import embedding_groups, passes_for_recall
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import create_df

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_embedding_groups(spark, vectors: np.ndarray, **options) -> np.ndarray:
    df = create_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    return np.array(sorted(collect_tuples(embedding_groups(df, **options))))


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.standard_normal((2000, 48)))
    noise = rng.standard_normal((2000, 48))
    orthogonal = normalize_vectors(
        noise - base_vectors * (base_vectors * noise).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([[0.9001], [0.8999]], 1000, axis=0)
    result = collect_embedding_groups(
        spark,
        np.vstack(
            (
                base_vectors,
                cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal,
            )
        ),
    )
    assert (result[2000:3000, 2] == np.arange(1000)).mean() >= 0.97
    assert not result[3000:, 1].any()


@pytest.mark.parametrize("depth", [None, 4], ids=["measured depth", "several passes"])
def test_recall_with_a_third_of_the_vectors_in_one_cluster(spark, monkeypatch, depth):
    rng = np.random.default_rng(3)
    base_vectors = np.column_stack(
        (
            np.full(1000, 0.8**0.5),
            0.2**0.5 * normalize_vectors(rng.standard_normal((1000, 63))),
        )
    )
    noise = rng.standard_normal((1000, 64))
    orthogonal = normalize_vectors(
        noise - base_vectors * (base_vectors * noise).sum(axis=1, keepdims=True)
    )
    neighbors = 0.9001 * base_vectors + math.sqrt(1 - 0.9001**2) * orthogonal
    vectors = np.vstack(
        (base_vectors, neighbors, normalize_vectors(rng.standard_normal((4000, 64))))
    )
    left, right = np.nonzero(np.triu(vectors @ vectors.T >= 0.9, 1))
    if depth:
        monkeypatch.setattr(embeddings, "_cheapest_depth", lambda *_: depth)
    _, n_links, components, _ = collect_embedding_groups(spark, vectors, window=8).T
    is_found = components[left] == components[right]
    assert is_found.mean() >= 0.99
    assert (
        components.tolist()
        == label_components(len(vectors), left[is_found], right[is_found]).tolist()
    )
    assert (
        n_links.tolist()
        == np.bincount(
            [*left[is_found], *right[is_found]], minlength=len(vectors)
        ).tolist()
    )


def test_finds_single_neighbor_in_large_near_duplicate_cluster(spark):
    offsets = normalize_vectors(np.random.default_rng(4).standard_normal((3000, 63)))
    angles = np.repeat([[0.1], [0.1 + math.acos(0.9001)]], [3000, 100], axis=0)
    result = collect_embedding_groups(
        spark,
        np.hstack(
            (np.cos(angles), np.sin(angles) * np.vstack((offsets, offsets[:100])))
        ),
    )
    assert result[:, 1].tolist() == [3000] * 100 + [2999] * 2900 + [1] * 100
    assert not result[:, 2].any()


def test_link_counts_are_exact_for_cluster_larger_than_window_and_tile(spark):
    rng = np.random.default_rng(1)
    cluster = 1 + 0.3 * rng.standard_normal((2500, 16))
    vectors = rng.permutation(
        np.vstack(
            (cluster, cluster[:1].repeat(300, axis=0), rng.standard_normal((100, 16)))
        )
    )
    is_linked = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    result = collect_embedding_groups(spark, vectors, recall=0.8)
    assert result[:, 1].tolist() == is_linked.sum(axis=1).tolist()
    assert (
        result[:, 2].tolist()
        == label_components(len(vectors), *np.nonzero(is_linked)).tolist()
    )


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, seats_of):
    rng = np.random.default_rng(2)
    cluster = (1 + 0.05 * rng.standard_normal((6000, 16))) * 10.0 ** rng.integers(
        -300, 300, (6000, 1)
    )
    compared_row_counts = seats_of(embeddings)
    result = collect_embedding_groups(
        spark, np.vstack((cluster, cluster[:50])), recall=0.5
    )
    assert result[:, 1:3].tolist() == [[6049, 0]] * 6050
    assert compared_row_counts == [0]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
    ]
    result = embedding_groups(
        create_df(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])],
            SCHEMA,
        )
    )
    expected_linked = [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    assert_rows_equal(
        result,
        [(i, 0, i, True) for i in [*range(len(invalid_vectors)), 23]] + expected_linked,
    )


def test_finds_components_with_link_counting_disabled(spark):
    chain = np.array(
        [[math.cos(angle), math.sin(angle)] for angle in (0, 0.4, 0.8, 1.4)]
    )
    assert collect_embedding_groups(spark, chain, count_links=False)[:, 1].tolist() == [
        0,
        0,
        0,
        3,
    ]


def test_empty_table(spark):
    assert embedding_groups(create_df(spark, [], SCHEMA)).count() == 0


def test_pass_count_increases_with_table_size():
    assert [
        passes_for_recall(n, 0.9, 256, 0.99) for n in (0, 256, 10**4, 10**6)
    ] == [1, 1, 8, 27]


def test_merge_stars_contracts_long_chain_across_tasks(spark, tiny_slices):
    star_edges = [(i + step, i) for i in range(300) if i != 200 for step in (0, 1)]
    components = merge_stars(
        create_df(spark, star_edges, "one bigint, root bigint").selectExpr(
            "one AS id", "root"
        )
    )
    assert_rows_equal(components, [(i, 0 if i <= 200 else 201) for i in range(301)])
