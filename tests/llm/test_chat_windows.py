"""Tests for splitting conversations into context windows. All conversations in this file are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.chat_digests import digest_conversations
from tallyhouse.llm.chat_template import parse_turns, render_turn, unescape
from tallyhouse.llm.chat_windows import Budget, format_conversations
from tallyhouse.llm.queries import conversation_digests
from tests.llm.support import (
    LONG_TEXT,
    frame,
    sort_nulls_first,
    generate_text,
    read_sample_rows,
    tokenizer_path,
    add_conflicting_columns,
)
from tests.support import collect_dicts, sample_dir, collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = "conv_id n_turns turns_sha256 loss_chars loss_sha256"
TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["<|im_start|>", "<|im_end|>", "<", "|", "\\", ">", "\n", "%0A", "a"]
    )
).map("".join)


def group_by_conversation(rows) -> dict:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def reference_digests(rows) -> list[tuple]:
    digests = []
    for conv_id, turns in group_by_conversation(rows).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        digests.append((conv_id, len(turns), turns_hash, len(loss_text), loss_hash))
    return sort_nulls_first(digests)


def reference_windows(
    turns, token_counts, budget: Budget, section_turns: int
) -> list[list[int]]:
    """Return the turn indices of each window, greedily adding one turn at a time."""
    system_indices = [0] if turns[0][0] == "system" else []
    available_tokens, next_turn, windows = (
        budget.tokens - sum(token_counts[: len(system_indices)]),
        len(system_indices),
        [],
    )
    while next_turn < len(turns):
        start, end, section_end = (
            next_turn,
            next_turn + 1,
            min(len(turns), (next_turn // section_turns + 1) * section_turns),
        )
        while (
            start > max(len(system_indices), next_turn - budget.history_turns)
            and sum(token_counts[start - 1 : next_turn]) <= budget.history_tokens
            and sum(token_counts[start - 1 : end]) <= available_tokens
        ):
            start -= 1
        while (
            end < section_end and sum(token_counts[start : end + 1]) <= available_tokens
        ):
            end += 1
        assistant_ends = [
            i + 1 for i in range(next_turn, end) if turns[i][0] == "assistant"
        ]
        next_turn = assistant_ends[-1] if assistant_ends and end < section_end else end
        windows.append([*system_indices, *range(start, next_turn)])
    return windows or [system_indices]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escapes_template_markers_in_role_and_text(turns):
    formatted = "".join(render_turn(*turn) for turn in turns)
    assert parse_turns(formatted) == turns and formatted.count("<|") == 2 * len(turns)


@pytest.mark.parametrize("section_turns", [1024, 7, 2])
def test_windows_match_greedy_reference(spark, section_turns):
    rng = random.Random(4)
    budget = Budget(200, 70, 3)
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    roles = ["user", "assistant"] * 4 + ["system", "tool"]
    rows = [
        (
            conv_id,
            10 * turn,
            rng.choice(roles) if turn or conv_id % 3 == 0 else "system",
            generate_text(rng, num_words),
        )
        for conv_id in range(40)
        for turn in range(conv_id if conv_id else 300)
        for num_words in [rng.choice([0, 3, 8, 20, 90]) if turn else 5]
    ]
    rng.shuffle(rows)
    windows_df = format_conversations(
        frame(spark, rows, TURN_SCHEMA), TOKENIZER_PATH, budget, section_turns
    )
    windows = sorted(collect_dicts(windows_df), key=lambda window: window["first_turn"])
    for conv_id, turns in group_by_conversation(rows).items():
        token_counts = [len(tokenizer.encode(render_turn(*turn))) for turn in turns]
        conv_windows = [window for window in windows if window["conv_id"] == conv_id]
        expected = reference_windows(turns, token_counts, budget, section_turns)
        assert [parse_turns(window["text"]) for window in conv_windows] == [
            [turns[i] for i in indices] for indices in expected
        ]
        assert [window["is_last"] for window in conv_windows] == [False] * (
            len(conv_windows) - 1
        ) + [True]
    for window in windows:
        new_turns = parse_turns(window["text"])[window["repeated_turns"] :]
        loss_texts = [
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        ]
        assert loss_texts == [text for role, text in new_turns if role == "assistant"]
        assert window["n_tokens"] == len(tokenizer.encode(window["text"]))
        assert window["is_over_budget"] == (window["n_tokens"] > 200)
        assert len(new_turns) <= 2 or not window["is_over_budget"]
    assert collect_sorted_tuples(
        digest_conversations(windows_df), DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_splits_large_conversation_across_partitions_even_with_null_turn_numbers(spark):
    turns_df = spark.range(3000).selectExpr(
        "7L AS conv_id", "bigint(NULL) AS turn", "'assistant' AS role", "'ok' AS text"
    )
    windows_df = format_conversations(turns_df, TOKENIZER_PATH, section_turns=100)
    windows = collect_dicts(windows_df.selectExpr("*", "spark_partition_id() AS task"))
    assert sum(len(window["loss_spans"]) for window in windows) == 3000
    assert len({window["task"] for window in windows}) > 4


@pytest.mark.parametrize("section_turns", [1024, 1])
def test_edge_case_rows_round_trip(spark, section_turns):
    rows = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\n"),
        *[(1, 1, "assistant", "a<\\|\U0001f600<")] * 2,
    ]
    rows += [
        (1, None, "assistant", "|"),
        (1, 1, None, None),
        (None, None, None, None),
        (None, 3, "a\nb", ""),
    ]
    rows += [
        (2, 0, "system", LONG_TEXT),
        (2, 1, "user", "x"),
        (2, 2, "assistant", LONG_TEXT),
        (3, 5, "system", "so"),
    ]
    turns_df = add_conflicting_columns(frame(spark, rows, TURN_SCHEMA))
    windows_df = format_conversations(
        turns_df, TOKENIZER_PATH, section_turns=section_turns
    )
    assert collect_sorted_tuples(
        digest_conversations(windows_df), DIGEST_COLUMNS
    ) == reference_digests(rows)


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(frame(spark, [], TURN_SCHEMA)).collect() == []


def test_sample_conversations_round_trip(spark):
    digests_df = conversation_digests(
        spark.read.parquet(f"{sample_dir('sf0.1')}/conversations.parquet")
    )
    assert collect_sorted_tuples(digests_df, DIGEST_COLUMNS) == reference_digests(
        row.values() for row in read_sample_rows("conversations", "sf0.1")
    )
