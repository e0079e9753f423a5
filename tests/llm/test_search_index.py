import random

import pytest

from tallyhouse.llm.lexical_search import Bm25Params
from tallyhouse.llm.search_index import SearchIndex
from tallyhouse.session import default_settings
from tallyhouse.sources.store import TableStore
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    frame,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_lexical_search import (
    QUERY_SCHEMA,
    RESULT_COLUMNS,
    brute_force_search,
)
from tests.support import collect_sorted_tuples


def test_scores_reflect_all_batches_and_adding_a_batch_is_idempotent(spark, tmp_path):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(150)]
    docs = [
        (doc_id, rng.choice(texts) if doc_id % 3 else texts[0], "")
        for doc_id in rng.sample(range(999), 300)
    ]
    queries = list(
        enumerate(
            [
                texts[0],
                *(generate_text(rng, rng.randint(1, 12)).upper() for _ in range(20)),
            ]
        )
    )
    index = SearchIndex(spark, str(tmp_path))
    queries_df = frame(spark, queries, QUERY_SCHEMA)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        index.add(frame(spark, docs[:200]).coalesce(2), "monday", segment_bytes=3000)
    assert collect_sorted_tuples(
        index.search(queries_df, 5), RESULT_COLUMNS
    ) == brute_force_search(docs[:200], queries, 5)

    reopened_index = SearchIndex(spark, str(tmp_path))
    for _ in range(2):
        reopened_index.add(frame(spark, docs[200:]).coalesce(2), "tuesday")
    assert collect_sorted_tuples(
        index.search(queries_df, 5, Bm25Params(12, 100)), RESULT_COLUMNS
    ) == brute_force_search(docs, queries, 5, 12, 100)


def test_handles_edge_case_documents_and_segment_without_terms(
    spark, odd_docs, tmp_path
):
    queries = [
        (1, "Alpha, alpha!"),
        (None, "Ünïcode no\xa0break"),
        (2, None),
        (4, "end"),
        (5, LONG_TEXT),
        (6, "none"),
    ]
    index = SearchIndex(spark, str(tmp_path))
    index.add(odd_docs, "odd")
    index.add(frame(spark, [(20, "?!", None), (21, None, None)]), "wordless")
    result_df = index.search(
        add_conflicting_columns(frame(spark, queries, QUERY_SCHEMA)), 4
    )
    assert collect_sorted_tuples(result_df, RESULT_COLUMNS) == brute_force_search(
        EDGE_CASE_ROWS, queries, 4
    )


def test_uncommitted_batch_is_not_searchable(spark, no_docs, tmp_path, monkeypatch):
    index = SearchIndex(spark, str(tmp_path))
    queries_df = frame(spark, [(1, "alpha")], QUERY_SCHEMA)
    with pytest.raises(FileNotFoundError):
        index.search(queries_df)
    index.add(no_docs, "empty")
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "commit", lambda *_: None)
        index.add(frame(spark, [(1, "alpha", None)]), "stopped")
    result_df = index.search(queries_df)
    assert (result_df.columns, result_df.collect()) == (RESULT_COLUMNS.split(), [])
    with pytest.raises(TypeError, match="bigint, not string"):
        index.add(
            frame(spark, [("one", "alpha")], "doc_id string, text string"), "named"
        )
