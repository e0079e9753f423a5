import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import token_counts
from tallyhouse.llm.queries import TOKEN_COUNT_MODEL
from tallyhouse.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_nulls_first,
    get_executed_plan,
    read_sample_rows,
    tokenizer_path,
)
from tests.support import collect_sorted_tuples

MODEL_PATH = tokenizer_path(TOKEN_COUNT_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
COUNTER = TokenCounter(MODEL_PATH)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "\N{LOWER ONE EIGHTH BLOCK}",
    "\n",
    "\r",
    "\x00",
    "<s>",
    "<0x41>",
    "the",
    "ing",
    "==",
]


@pytest.mark.parametrize(
    ("word", "ranks", "merges"),
    [
        ("", {}, 0),
        ("abc", {"ab": 2, "bc": 1}, 1),
        ("abcd", {"bc": 1, "ab": 2, "cd": 3}, 1),
        ("abcd", {"ab": 1, "bc": 2, "cd": 3, "abcd": 4}, 3),
        ("aaab", {"aa": 1, "ab": 2}, 2),
    ],
)
def test_merges_lowest_rank_first_and_breaks_ties_leftmost(word, ranks, merges):
    assert count_merges(word, ranks) == merges


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=8)).map("".join)
)
def test_token_count_matches_sentencepiece(text):
    assert COUNTER([text]) == [len(REFERENCE_TOKENIZER.encode(text))]


@pytest.mark.parametrize(
    "text",
    ["ab" * 30_000, " " * 50_001, "漢\U0001f9ee" * 9_000],
    ids=["word", "spaces", "bytes"],
)
def test_token_count_matches_sentencepiece_on_long_runs(text):
    assert COUNTER([text]) == [len(REFERENCE_TOKENIZER.encode(text))]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    word=st.text("ab", min_size=10, max_size=60),
    ranks=st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(1, 6), min_size=4
    ),
    window=st.integers(1, 20),
)
def test_merge_count_is_independent_of_window_size(word, ranks, window):
    assert count_merges(word, ranks, window) == count_merges(word, ranks)


@pytest.mark.parametrize("letters", ["a", "ACGT", "etaoinshr"])
def test_heap_size_is_bounded_for_text_without_spaces(monkeypatch, letters):
    chunk_sizes = []
    original_merge = token_counts._merge
    monkeypatch.setattr(
        token_counts,
        "_merge",
        lambda word, ranks: chunk_sizes.append(len(word))
        or original_merge(word, ranks),
    )
    text = "".join(random.Random(1).choices(letters, k=300_000))
    assert (
        COUNTER([text]) == [len(REFERENCE_TOKENIZER.encode(text))]
        and max(chunk_sizes) < 10_000
    )


def test_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 100)
    texts = [row["text"] for row in read_sample_rows("documents")]
    assert TokenCounter(MODEL_PATH)(texts) == list(
        map(len, REFERENCE_TOKENIZER.encode(texts))
    )


def test_counts_edge_case_rows_without_shuffle(odd_docs):
    counts_df = count_tokens(odd_docs, MODEL_PATH)
    assert (
        counts_df.columns == odd_docs.columns
        and "Exchange" not in get_executed_plan(counts_df)
    )
    expected = [
        (doc_id, len(REFERENCE_TOKENIZER.encode(text or "")))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert collect_sorted_tuples(counts_df, "doc_id n_tokens") == sort_nulls_first(
        expected
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    (count,) = count_tokens(invalid_utf8_df, MODEL_PATH).select("n_tokens").first()
    assert count == len(REFERENCE_TOKENIZER.encode("a\N{REPLACEMENT CHARACTER}b"))


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(no_docs, MODEL_PATH).collect() == []
