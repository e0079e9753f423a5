"""Verify that results are unchanged when Spark recomputes shuffle files after a simulated executor loss."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from tallyhouse.llm import queries
from tests.support import run_all, sample_dir

QUERIES_UNDER_TEST = {
    "toxicity": queries.toxicity_scores,
    "mixing": queries.curriculum_mix,
    "sharding": queries.minimax_shards,
    "exact copies": queries.exact_duplicates,
    "near copies": queries.simhash_duplicates,
    "embeddings": queries.embedding_duplicates,
    "secrets": queries.secret_spans,
    "search": queries.benchmark_search,
    "pipeline": corpus_pipeline.run,
}

# Spark aborts a stage after four consecutive failures.
FAILURE_COUNT = 3
FAILURE_INTERVAL_SECONDS = 3


@pytest.fixture(scope="module")
def undisturbed(spark):
    return run_all(spark, QUERIES_UNDER_TEST, sample_dir("sf0.001"))


@pytest.fixture(scope="module")
def disturbed(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_all, spark, QUERIES_UNDER_TEST, sample_dir("sf0.001"))
        for _ in range(FAILURE_COUNT):
            wait([future], FAILURE_INTERVAL_SECONDS)
            tracker.removeOutputsOnHost(
                spark._jsc.sc().env().blockManager().blockManagerId().host()
            )
    return future.result()


@pytest.mark.parametrize("name", QUERIES_UNDER_TEST)
def test_results_are_unchanged_after_shuffle_file_loss(disturbed, undisturbed, name):
    actual, expected = (
        Counter(map(repr, results[name].result()))
        for results in (disturbed, undisturbed)
    )
    assert expected and actual == expected
