"""PCA whitening of embeddings, so that their leading principal components are uncorrelated and have unit variance.

Vectors are deduplicated first. Each distinct vector contributes to the covariance with a weight, is whitened once,
and is joined back to its rows, so a vector shared by a third of all rows costs no more than any other.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.frames import filter_without_pushdown, aggregate_by
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.sources.files import FileSystemClient
from tallyhouse.sources.scratch import materialise

# Components with less than this fraction of the largest variance are rounding error and have no meaningful direction.
_VARIANCE_EPSILON = 1e-12

_IS_VALID_EMBEDDING = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < 1e100)"
_CONTENT_HASH = "struct(xxhash64(embedding), xxhash64(size(embedding), embedding))"


class WhiteningModel(NamedTuple):
    """A fitted transform. The columns of ``axes`` are unit eigenvectors of the covariance, by descending variance."""

    weight: int
    """The number of vectors fitted, including duplicates if they were counted."""
    sums: np.ndarray
    """Per-dimension sums of the fitted vectors. Integer sums are exact up to 2^53."""
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.weight) @ self.axes / np.sqrt(self.variances)

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()


class WhiteningResult(NamedTuple):
    rows: DataFrame
    model: WhiteningModel
    identity_error: float
    """Maximum absolute difference between the whitened covariance and the identity, measured on the stored results."""


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _sum_over_batches(
    vectors_df: DataFrame, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the matrix ``batch_fn(vectors, weights)`` over all batches of ``vectors_df``, which must not be empty.

    Each task sums its own batches. The partial sums are then merged row by row on the executors, so the driver
    receives a single matrix regardless of the number of tasks.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(_to_matrix(batch["vector"]), batch["weight"].to_numpy())
            for batch in filter(len, batches)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"row": np.arange(len(total)), "entries": _to_list_array(total)}
            )

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in filter(len, batches):
            for row, entries in zip(
                batch["row"].to_pylist(), _to_matrix(batch["entries"])
            ):
                totals[row] = totals.get(row, 0) + entries
        if totals:
            yield pa.record_batch(
                {
                    "row": list(totals),
                    "entries": _to_list_array(np.array(list(totals.values()))),
                }
            )

    schema = "row long, entries array<double>"
    partial_sums_df = vectors_df.select("vector", "weight").mapInArrow(
        sum_partition, schema
    )
    table = (
        partial_sums_df.repartition("row")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("row")
    )
    return _to_matrix(table["entries"].combine_chunks())


def _scatter_matrix(
    mean: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    centred = vectors - mean
    return (centred.T * weights) @ centred


def weighted_moments(
    vectors_df: DataFrame, total_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted sums and covariance of ``vector``. The ``weight`` column must sum to ``total_weight``.

    The mean is computed in a separate pass to avoid catastrophic cancellation for vectors far from the origin.
    """
    (sums,) = _sum_over_batches(
        vectors_df, lambda vectors, weights: weights[None] @ vectors
    )
    return (
        sums,
        _sum_over_batches(vectors_df, partial(_scatter_matrix, sums / total_weight))
        / total_weight,
    )


def fit_whitening(
    vectors_df: DataFrame, total_weight: int, components: int
) -> WhiteningModel:
    """Fit the top ``components`` axes with non-zero variance, each signed so its largest-magnitude entry is positive."""
    sums, covariance = weighted_moments(vectors_df, total_weight)
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _VARIANCE_EPSILON * variances[-1])[::-1][
        :components
    ]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return WhiteningModel(
        total_weight,
        sums,
        (axes * signs)[:, top_indices],
        variances[top_indices],
        float(covariance.trace()),
    )


def _whiten_groups(vectors_df: DataFrame, model: WhiteningModel) -> DataFrame:
    broadcast_model = vectors_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        return _to_list_array(broadcast_model.value(_to_matrix(vectors)))

    return vectors_df.select("content", "weight", whiten("vector").alias("vector"))


def whiten_embeddings(
    embeddings: DataFrame, components: int | None = None, count_copies: bool = True
) -> WhiteningResult:
    """Fit a whitening transform on the ``embedding`` column and apply it.

    With ``count_copies``, each distinct vector is weighted by its row count; otherwise each has weight 1, so that
    boilerplate cannot skew the axes. The covariance is normalised by the total weight. It is the only sizeable data
    collected to the driver, with one value per pair of dimensions. Up to ``components`` axes are kept (all by
    default), excluding any with zero variance. Axes with equal variance may appear in any order.

    ``rows`` has one row per input row: ``vec_id``, ``embedding`` and ``whitened``. A vector is excluded from the fit
    and gets a null ``whitened`` if it is null or empty, contains a null, a non-finite value or a magnitude of 1e100 or
    more, or does not have the most common length (the longest, on a tie). Rows with null or duplicate ids are treated
    as separate vectors, and extra columns are ignored. Fewer than two distinct vectors yield no components. Empty
    input returns no rows.
    """
    if components is not None and components < 1:
        raise ValueError("There must be at least one component")
    prepare_workers(embeddings.sparkSession)
    hashed_df = embeddings.selectExpr(
        "vec_id", "embedding", f"{_CONTENT_HASH} AS content"
    )
    distinct_df = aggregate_by(
        embeddings, "embedding", f"{'count(*)' if count_copies else '1L'} AS weight"
    )
    valid_df = filter_without_pushdown(distinct_df, _IS_VALID_EMBEDDING)
    vectors_df = materialise(
        valid_df.selectExpr(
            f"{_CONTENT_HASH} AS content", "embedding AS vector", "weight"
        ),
        "vectors",
    )

    length_stats_df = aggregate_by(
        vectors_df,
        ["size(vector) AS length"],
        "sum(weight) AS weight",
        "count(*) AS vectors",
    )
    dimension, total_weight, num_vectors = length_stats_df.orderBy(
        F.desc("weight"), F.desc("length")
    ).first() or (0, 0, 0)
    training_df = vectors_df.filter(f"size(vector) = {dimension}")
    model = WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    if num_vectors:
        model = fit_whitening(
            training_df, total_weight, min(components or dimension, num_vectors - 1)
        )

    whitened_df = materialise(_whiten_groups(training_df, model), "whitened")
    identity = np.eye(len(model.variances))
    identity_error = (
        float(np.abs(weighted_moments(whitened_df, total_weight)[1] - identity).max())
        if len(identity)
        else 0.0
    )
    joined_df = salted_lookup(
        hashed_df,
        whitened_df.selectExpr("content", "vector AS whitened"),
        "content",
        "vec_id",
    )
    return WhiteningResult(joined_df.drop("content"), model, identity_error)


def apply_whitening(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a ``whitened`` column using a fitted model, so queries and later batches share the corpus's vector space.

    Vectors that are invalid (see :func:`whiten_embeddings`) or do not have the fitted length get null. No shuffle is
    required. All rows and other columns are preserved, including nulls and duplicates, and empty input returns no rows.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors), pa.list_(pa.float64()))
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        take_indices = pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        return _to_list_array(
            broadcast_model.value(_to_matrix(vectors.drop_null()))
        ).take(take_indices)

    valid_embedding_expr = f"if(size(embedding) = {len(model.sums)} AND {_IS_VALID_EMBEDDING}, embedding, NULL)"
    return embeddings.withColumn("whitened", whiten(F.expr(valid_embedding_expr)))


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save the model losslessly as a new NumPy archive on any file system that Spark can access."""
    np.savez(buffer := BytesIO(), **model._asdict())
    FileSystemClient(spark).create(path, buffer.getvalue())


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    with np.load(BytesIO(FileSystemClient(spark).read(path))) as archive:
        return WhiteningModel(
            **{
                name: value if value.ndim else value.item()
                for name, value in archive.items()
            }
        )
