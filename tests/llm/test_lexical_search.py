import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.lexical_search import Bm25Params, search_documents
from tallyhouse.llm.posting_lists import ScoredPostingList, top_k_documents
from tallyhouse.session import default_settings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    frame,
    sort_nulls_first,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_tuples

QUERY_SCHEMA = "query_id long, text string"
RESULT_COLUMNS = "query_id rank doc_id score"

IMPACTS = st.dictionaries(st.integers(0, 11), st.integers(0, 4), min_size=1)
SMALL_INDEX_OPTIONS = {"block_bytes": 1200, "segment_bytes": 3000}


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_search(
    docs, queries, top_k: int, k1_tenths: int = 8, b_percent: int = 90
) -> list[tuple]:
    doc_terms = [
        (doc_id, Counter(terms))
        for doc_id, text, *_ in docs
        if (terms := extract_terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)

    def bm25_score(term_freqs: Counter, query_terms: set[str]) -> int:
        length_norm = (
            100
            - b_percent
            + b_percent * term_freqs.total() * len(doc_terms) // total_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + k1_tenths * length_norm)
            )
            for term in query_terms & term_freqs.keys()
        )

    results = []
    for query_id, text in queries:
        scored = sorted(
            (-bm25_score(term_freqs, set(extract_terms(text))), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_terms
        )
        results += [
            (query_id, rank, hit[2], -hit[0])
            for rank, hit in enumerate(scored[:top_k], 1)
            if hit[0]
        ]
    return sort_nulls_first(results)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(IMPACTS, max_size=8), st.integers(1, 4), st.integers(1, 9))
def test_accumulator_pruning_preserves_top_k_including_ties(
    term_impacts, top_k, min_score
):
    posting_lists = [
        ScoredPostingList(*np.array(sorted(impacts.items())).T, max(impacts.values()))
        for impacts in term_impacts
    ]
    ranked = sorted(
        (-sum(impacts.get(doc, 0) for impacts in term_impacts), doc)
        for doc in range(12)
    )
    assert list(zip(*top_k_documents(posting_lists, 12, top_k, min_score))) == [
        (doc, -score) for score, doc in ranked[:top_k] if -score >= min_score
    ]


def test_common_term_is_probed_only_for_remaining_candidates():
    class ImpactsSpy:
        def __getitem__(self, indices):
            probed_indices.extend(indices)
            return np.ones(len(indices), np.int64)

    probed_indices = []
    rare_postings = ScoredPostingList(
        np.array([3, 500, 900]), np.array([50, 60, 10]), 60
    )
    top_docs, scores = top_k_documents(
        [rare_postings, ScoredPostingList(np.arange(1000), ImpactsSpy(), 1)], 1000, 2
    )
    assert (list(top_docs), list(scores), probed_indices) == (
        [500, 3],
        [61, 51],
        [3, 500],
    )


@pytest.mark.parametrize(
    ("bm25", "sizes"), [(Bm25Params(), {}), (Bm25Params(12, 100), SMALL_INDEX_OPTIONS)]
)
def test_search_matches_brute_force_across_block_and_segment_sizes(spark, bm25, sizes):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(200)]
    docs = [
        (doc_id, rng.choice(texts) if doc_id % 3 else texts[0], "")
        for doc_id in rng.sample(range(999), 450)
    ]
    queries = list(
        enumerate(
            [
                texts[0],
                *(generate_text(rng, rng.randint(1, 12)).upper() for _ in range(25)),
            ]
        )
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        result_df = search_documents(
            frame(spark, docs).coalesce(3),
            frame(spark, queries, QUERY_SCHEMA),
            5,
            bm25,
            **sizes,
        )
    assert collect_sorted_tuples(result_df, RESULT_COLUMNS) == brute_force_search(
        docs, queries, 5, *bm25
    )


def test_handles_edge_case_documents_and_queries(spark, odd_docs):
    queries = [
        (1, "Alpha, alpha!"),
        (1, "Alpha, alpha!"),
        (None, "ÜNÏCODE Ünïcode no\xa0break"),
        (2, None),
        (3, "?"),
    ]
    queries += [(4, "end"), (5, LONG_TEXT), (6, "unheard")]
    result_df = search_documents(
        odd_docs, add_conflicting_columns(frame(spark, queries, QUERY_SCHEMA)), 4
    )
    assert collect_sorted_tuples(result_df, RESULT_COLUMNS) == brute_force_search(
        EDGE_CASE_ROWS, queries, 4
    )
    assert collect_sorted_tuples(
        result_df.filter("query_id = 1").distinct(), "rank doc_id"
    ) == [(1, 1), (2, 1), (3, 2), (4, None)]


def test_returns_no_rows_without_documents_queries_or_terms(spark, odd_docs, no_docs):
    for docs_df, queries in [
        (no_docs, [(1, "alpha")]),
        (odd_docs, []),
        (odd_docs, [(1, None)]),
    ]:
        result_df = search_documents(docs_df, frame(spark, queries, QUERY_SCHEMA))
        assert (result_df.columns, result_df.collect()) == (RESULT_COLUMNS.split(), [])
