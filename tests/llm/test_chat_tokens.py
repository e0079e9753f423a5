"""Tests for chat tokenization and loss masks. All conversations in this file are synthetic."""

import random
from itertools import accumulate, pairwise

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.chat_template import END
from tallyhouse.llm.chat_tokens import tokenize_windows
from tallyhouse.llm.chat_windows import Budget, format_conversations
from tallyhouse.sources.scratch import materialise
from tests.llm.support import LONG_TEXT, frame, tokenizer_path, add_conflicting_columns
from tests.support import collect_sorted_tuples

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
WINDOW_SCHEMA = "conv_id long, first_turn long, text string, loss_spans array<struct<start: long, end: long>>"

# Fragments that BPE merges with a template marker, that mimic a marker, or that encode one character as several tokens.
TEXT_FRAGMENTS = [
    "\n",
    " ",
    ".",
    "<",
    "|",
    "\\",
    "word",
    " two words",
    "<|im_end|>\n",
    "<|endoftext|>",
    "漢",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def windows(spark):
    rng = random.Random(4)
    roles = ["system", *["user", "assistant"] * 6]
    rows = [
        (
            conv_id,
            turn,
            role,
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6))) or None,
        )
        for conv_id in [None, *range(40)]
        for turn, role in enumerate(roles)
    ]
    turns_df = frame(
        spark,
        [*rows, (99, 0, "assistant", LONG_TEXT)],
        "conv_id long, turn long, role string, text string",
    )
    return materialise(
        format_conversations(turns_df, TOKENIZER_PATH, Budget(160, 64, 2)), "windows"
    )


@pytest.mark.parametrize("learn_to_stop", [True, False])
def test_loss_mask_covers_exactly_the_tokens_overlapping_new_assistant_turns(
    windows, learn_to_stop
):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    end_marker_len = len(END) * learn_to_stop
    window_rows = collect_sorted_tuples(
        windows, "conv_id first_turn text loss_spans n_tokens"
    )
    tokenized_df = tokenize_windows(
        add_conflicting_columns(windows), TOKENIZER_PATH, learn_to_stop
    )
    assert not windows.filter("repeated_turns > 2").isEmpty()
    for window_row, token_row in zip(
        window_rows,
        collect_sorted_tuples(tokenized_df, "conv_id first_turn ids loss_mask"),
        strict=True,
    ):
        (*expected_key, text, spans, n_tokens), (*actual_key, ids, mask) = (
            window_row,
            token_row,
        )
        assert (
            actual_key,
            len(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        ) == (expected_key, n_tokens, text)
        # A byte-level token string has one character per byte, so cumulative lengths give byte offsets.
        token_offsets = pairwise(
            accumulate(
                (len(tokenizer.id_to_token(token_id)) for token_id in ids), initial=0
            )
        )
        loss_byte_spans = [
            (len(text[:start].encode()), len(text[:end].encode()) + end_marker_len)
            for start, end in spans
        ]
        assert mask == [
            any(
                max(token_start, start) < min(token_end, end)
                for start, end in loss_byte_spans
            )
            for token_start, token_end in token_offsets
        ]


def test_preserves_null_and_duplicate_windows_and_handles_empty_input(spark):
    edge_case_df = frame(
        spark, [(None, None, None, None)] * 2 + [(1, 0, "", [])], WINDOW_SCHEMA
    )
    assert collect_sorted_tuples(
        tokenize_windows(edge_case_df, TOKENIZER_PATH), "conv_id ids loss_mask"
    ) == [(None, [], [])] * 2 + [(1, [], [])]
    assert (
        tokenize_windows(frame(spark, [], WINDOW_SCHEMA), TOKENIZER_PATH).collect()
        == []
    )
