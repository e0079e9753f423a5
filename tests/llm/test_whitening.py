import numpy as np
import pytest

from tallyhouse.llm.queries import whitened_embeddings
from tallyhouse.llm.whitening import (
    apply_whitening,
    load_whitening,
    save_whitening,
    whiten_embeddings,
)
from tests.llm.support import frame, add_conflicting_columns
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("count_copies", [True, False])
def test_fit_optionally_weights_duplicates_and_is_stable_with_large_mean(
    spark, count_copies
):
    rng = np.random.default_rng(2)
    distinct_vectors = rng.standard_normal((200, 6)) @ rng.standard_normal((6, 6)) + 1e8
    vectors = np.vstack(
        [distinct_vectors, np.repeat(distinct_vectors[:2], [700, 5], axis=0)]
    )
    whitened_df, model, error = whiten_embeddings(
        frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), 4, count_copies
    )

    training_vectors = vectors if count_copies else distinct_vectors
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(training_vectors.T, bias=True))
    expected = (
        (vectors - training_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :1:-1]
    whitened = np.array(
        [vector for _, vector in collect_sorted_tuples(whitened_df, "vec_id whitened")]
    )
    assert np.allclose(
        whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-5
    )
    assert model.weight == len(training_vectors) and np.allclose(
        model.explained(), eigenvalues[:1:-1] / eigenvalues.sum()
    )
    assert (
        np.abs(np.cov(whitened[: len(training_vectors)].T, bias=True) - np.eye(4)).max()
        < 1e-9
        > error
    )
    assert np.allclose(model(vectors), whitened)


def test_invalid_vectors_are_excluded_from_fit_but_rows_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [float("nan"), 0.0],
        [float("-inf"), 0.0],
        [1e200, 0.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (None, [3.0, 5.0]),
        (1, [-1.0, 5.0]),
        (1, [-1.0, 5.0]),
        (1, [3.0, 5.0]),
    ]
    whitened_df, model, _ = whiten_embeddings(
        add_conflicting_columns(
            frame(spark, [*valid_rows, *enumerate(invalid_vectors, 2)], VECTOR_SCHEMA)
        )
    )
    assert (model.weight, model.explained()) == (4, [1])
    assert collect_sorted_tuples(whitened_df, "vec_id whitened") == [
        (None, [1]),
        (1, [-1]),
        (1, [-1]),
        (1, [1]),
    ] + [(vec_id, None) for vec_id in range(2, 9)]


def test_handles_equal_variances_and_high_dimensional_vectors(spark):
    vectors = np.vstack([np.eye(3, 600), -np.eye(3, 600)])
    whitened_df, model, error = whiten_embeddings(
        frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    assert (
        np.allclose(model.explained(), [1 / 3] * 3)
        and error < 1e-12
        and whitened_df.count() == 6
    )


@pytest.mark.parametrize(
    "vectors",
    [[], [(1, None)], [(1, [0.1, 0.7])] * 3],
    ids=["empty", "unusable", "all equal"],
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, vectors):
    frame(spark, vectors, VECTOR_SCHEMA).write.parquet(
        path := str(tmp_path / "embeddings.parquet")
    )
    whitened_df, model, error = whiten_embeddings(spark.read.parquet(path))
    assert (whitened_df.count(), model.explained(), error) == (len(vectors), [], 0)
    assert collect_sorted_tuples(
        apply_whitening(whitened_df, model), "vec_id whitened"
    ) == collect_sorted_tuples(whitened_df, "vec_id whitened")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_summary_query_drops_out_of_range_vectors_without_overflow(spark, tmp_path):
    vectors = [[0.0], [1e12], [float("nan")], [1e30], [None]]
    frame(spark, enumerate(vectors), VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_tuples(
        whitened_embeddings(spark, str(tmp_path)), "vec_id n deviation whitened"
    ) == [
        (0, 2, None, -1),
        (1, 2, None, 1),
    ]


def test_saved_model_whitens_unseen_vectors(spark, tmp_path):
    # The mean is (10, 20), with standard deviations of 3 along the first axis and 1 along the second.
    training_vectors = [[7.0, 19.0], [7.0, 21.0], [13.0, 19.0], [13.0, 21.0]]
    fitted_model = whiten_embeddings(
        frame(spark, enumerate(training_vectors), VECTOR_SCHEMA)
    ).model
    save_whitening(spark, fitted_model, path := str(tmp_path / "whitening.npz"))
    loaded_model = load_whitening(spark, path)
    assert all(map(np.array_equal, loaded_model, fitted_model)) and isinstance(
        loaded_model.weight, int
    )

    unseen_vectors = [
        None,
        [16.0, 17.0],
        [1.0],
        [1.0, None],
        [10.0, 20.5],
        [float("nan"), 0.0],
        [],
    ]
    unseen_df = add_conflicting_columns(
        frame(spark, enumerate(unseen_vectors), VECTOR_SCHEMA)
    ).coalesce(1)
    whitened_df = apply_whitening(unseen_df, loaded_model)
    assert whitened_df.columns == unseen_df.columns
    assert collect_sorted_tuples(whitened_df, "vec_id whitened") == list(
        enumerate([None, [2, -3], None, None, [0, 0.5], None, None])
    )
