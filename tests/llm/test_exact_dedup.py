import random

import pytest

from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import frame, sort_nulls_first
from tests.support import collect_sorted_tuples


def test_assigns_every_edge_case_row_to_a_duplicate_group(odd_docs):
    assert collect_sorted_tuples(
        find_exact_duplicates(odd_docs), "doc_id keep_id group_size kept"
    ) == sort_nulls_first(
        [
            (1, 1, 4, True),
            (1, 1, 4, False),
            (2, 1, 4, False),
            (None, 1, 4, False),
            (3, 3, 3, True),
            (4, 3, 3, False),
            (None, 3, 3, False),
            (5, 5, 1, True),
            (6, 6, 1, True),
            (6, 6, 1, True),
            (None, None, 1, True),
            (-7, -7, 1, True),
            (8, 8, 1, True),
            (9, 9, 1, True),
        ]
    )


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_hash_collisions_do_not_merge_different_texts(spark, hash_bytes):
    rng = random.Random(1)
    texts = [
        "hot" if doc_id % 3 else f"text {rng.randrange(700)}" for doc_id in range(3000)
    ]
    result_df = find_exact_duplicates(frame(spark, enumerate(texts)), hash_bytes)
    assert collect_sorted_tuples(result_df, "doc_id keep_id group_size kept") == [
        (doc_id, texts.index(text), texts.count(text), doc_id == texts.index(text))
        for doc_id, text in enumerate(texts)
    ]


def test_normalises_only_ascii_whitespace_runs(spark):
    texts = ["a b", "a\x0b\x0cb", " a b", "a b ", "a\xa0b", "A b", "\t\ta b"]
    result_df = find_exact_duplicates(frame(spark, enumerate(texts)))
    assert [
        keep_id for _, keep_id in collect_sorted_tuples(result_df, "doc_id keep_id")
    ] == [0, 0, 2, 3, 4, 5, 2]


def test_deduplication_preserves_schema_and_row_values(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id kept") == [
        (doc_id, "mine") for doc_id in (None, -7, 1, 3, 5, 6, 6, 8, 9)
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert drop_exact_duplicates(no_docs).isEmpty()
