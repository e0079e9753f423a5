import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import embedding_dedup
from tallyhouse.llm.embedding_dedup import (
    Hashing,
    collision_probability,
    find_similar_embeddings,
    estimate_background_similarity,
)
from tallyhouse.llm.vector_sketch import may_reach_cosine_threshold, sketch
from tallyhouse.session import default_settings
from tests.llm.support import (
    frame,
    sort_nulls_first,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("count", [1_000, 10**9])
def test_lsh_tuning_meets_target_recall_at_threshold_for_any_row_count(count):
    rng = np.random.default_rng(1)
    vectors = units(rng.standard_normal((2000, 64)))
    lsh = Hashing.tuned(count, threshold=0.9, recall=0.99)
    same_bucket = lsh.buckets(vectors) == lsh.buckets(
        make_vectors_at_cosine(vectors, 0.9, rng)
    )
    assert same_bucket.any(axis=1).mean() > 0.98
    assert same_bucket.mean() == pytest.approx(
        collision_probability(math.sqrt(0.2), 2) ** lsh.projections, rel=0.15
    )


def test_lsh_tuning_on_anisotropic_vectors_reduces_collisions_and_preserves_recall():
    rng = np.random.default_rng(8)
    vectors = units(units(rng.standard_normal((1000, 64))) + np.eye(64)[0])
    background = estimate_background_similarity(
        pa.array(vectors[:500].tolist() + [[1.0]]), threshold=0.9
    )
    assert sum(
        cosine * fraction for cosine, fraction in background.items()
    ) == pytest.approx(0.5, abs=0.02)
    default_lsh, fitted_lsh = (
        Hashing.tuned(10**7, 0.9, 0.99, distribution)
        for distribution in (None, background)
    )
    assert fitted_lsh.collisions(background) < default_lsh.collisions(background) / 4
    assert (
        fitted_lsh.buckets(vectors)
        == fitted_lsh.buckets(make_vectors_at_cosine(vectors, 0.9, rng))
    ).any(axis=1).mean() > 0.98


def test_bucket_assignment_is_independent_of_batch_size():
    vectors = units(np.random.default_rng(5).standard_normal((200, 300)))
    # Use a tiny bucket width to expose any floating-point rounding differences.
    lsh = Hashing(tables=3, projections=4, width=1e-15)
    assert (
        lsh.buckets(vectors)
        == np.vstack([lsh.buckets(vector[None]) for vector in vectors])
    ).all()


@pytest.mark.parametrize("dimensions", [2, 3, 64, 769])
@pytest.mark.parametrize("cosine", [0.1, 0.9, 1.0])
@pytest.mark.parametrize("tails", [1, 100], ids=["spiky", "even"])
def test_sketch_filter_has_no_false_negatives_at_threshold(dimensions, cosine, tails):
    rng = np.random.default_rng(6)
    vectors = units(rng.standard_t(tails, (500, dimensions)))
    indices = np.arange(500)
    sketches = sketch(
        np.vstack([vectors, make_vectors_at_cosine(vectors, cosine, rng)])
    )
    assert (
        may_reach_cosine_threshold(sketches, indices, indices + 500, cosine)
        .diagonal()
        .all()
    )


def test_sketches_are_compact_and_prune_dissimilar_pairs():
    sketches = sketch(units(np.random.default_rng(7).standard_normal((1000, 64))))
    indices = np.arange(500)
    assert (
        sketches.shape == (1000, 33)
        and not may_reach_cosine_threshold(sketches, indices, indices + 500, 0.9).any()
    )


def test_meets_recall_against_brute_force_with_no_false_positives(spark):
    rng = np.random.default_rng(2)
    above_threshold, below_threshold = (
        units(rng.standard_normal((400, 64))) for _ in range(2)
    )
    vectors = np.vstack(
        [
            above_threshold,
            7 * make_vectors_at_cosine(above_threshold, 0.901, rng),
            below_threshold,
            make_vectors_at_cosine(below_threshold, 0.899, rng),
        ]
    )
    df = frame(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    actual_counts = np.array(
        [
            n_links
            for _, n_links in collect_sorted_tuples(
                find_similar_embeddings(df), "vec_id n_links"
            )
        ]
    )
    exact_counts = (units(vectors) @ units(vectors).T >= 0.9).sum(axis=1) - 1
    assert (
        exact_counts.sum() == 800
        and (actual_counts <= exact_counts).all()
        and actual_counts.sum() >= 0.97 * exact_counts.sum()
    )


@pytest.mark.parametrize(
    "spread", [0.3, (0.02, 0.1, 0.35)], ids=["loose crowd", "tight core"]
)
def test_counts_every_pair_in_skewed_bucket_exactly_once(spark, spread):
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(16) + np.resize(
        spread, (300, 1)
    ) * rng.standard_normal((300, 16))
    vectors = np.vstack(
        [rng.standard_normal((300, 16)), cluster, np.tile(cluster[0], (300, 1))]
    )
    df = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    # Use small Arrow batches so that tiles span batch boundaries.
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "333"}
    ):
        result_df = find_similar_embeddings(df, recall=1 - 1e-8, block_rows=40)
    adjacency = units(vectors) @ units(vectors).T >= 0.9
    components = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    assert collect_sorted_tuples(result_df, "vec_id n_links component_id kept") == [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_links_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tile_dfs = []
    original_into_tiles = embedding_dedup._into_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_into_tiles",
        lambda *args: tile_dfs.append(original_into_tiles(*args)) or tile_dfs[-1],
    )
    cluster = rng.standard_normal(16) + 1e-5 * rng.standard_normal((3000, 16))
    result_df = find_similar_embeddings(
        frame(spark, enumerate(cluster.tolist()), VECTOR_SCHEMA), block_rows=50
    )
    assert set(collect_sorted_tuples(result_df, "n_links component_id")) == {(2999, 0)}
    assert len(tile_dfs) == 2 and sum(tile_df.count() for tile_df in tile_dfs) < len(
        cluster
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (11, [1.0, 1.0]),
        (11, [1.0, 1.0]),
        (12, [1e300, 1e300]),
        (None, [1e-320, 1e-320]),
        (13, [1.0, 1.0, 0.0]),
    ]
    df = add_conflicting_columns(
        frame(
            spark,
            [*enumerate(invalid_vectors), *valid_rows, (None, [-1.0, 5.0])],
            VECTOR_SCHEMA,
        )
    )
    assert collect_sorted_tuples(
        find_similar_embeddings(df), "vec_id n_links component_id kept"
    ) == sort_nulls_first(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
            (11, 3, 11, True),
            (11, 3, 11, True),
            (12, 3, 11, False),
            (None, 3, 11, False),
            (13, 0, 13, True),
            (None, 0, None, True),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_embeddings(frame(spark, [], VECTOR_SCHEMA)).collect() == []
