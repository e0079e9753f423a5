from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.encoding import TOKEN_ID_DTYPE, TextEncoder
from tallyhouse.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_examples,
)
from tallyhouse.llm.queries import PACKING_TOKENIZER
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    frame,
    sort_nulls_first,
    get_executed_plan,
    read_sample_rows,
    tokenizer_path,
)
from tests.support import collect_dicts

TOKENIZER_PATH = tokenizer_path(PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = TextEncoder(TOKENIZER_PATH)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'",
    "<|endoftext|>",
    "<|end",
    "12",
    "word",
    "漢",
]


def encode_reference(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def group_contiguous_pieces(
    pieces: list[dict], group_key: str, offset_key: str
) -> list[list[dict]]:
    """Group pieces by ``group_key`` and assert that each group is contiguous in ``offset_key``."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        groups[piece[group_key]].append(piece)
    for group in groups.values():
        assert [piece[offset_key] for piece in group] == [
            0,
            *accumulate(piece["length"] for piece in group[:-1]),
        ]
    return list(groups.values())


def reassemble_examples(pieces: list[dict], limits: SequenceLimits) -> list[tuple]:
    for sequence in group_contiguous_pieces(pieces, "sequence_id", "offset"):
        assert (
            sum(piece["length"] for piece in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(piece["loss_tokens"] for piece in sequence) <= limits.loss_tokens
    examples = []
    for example_pieces in group_contiguous_pieces(pieces, "example_id", "start"):
        token_ids = np.frombuffer(
            b"".join(piece["ids"] for piece in example_pieces), TOKEN_ID_DTYPE
        ).tolist()
        assert {piece["doc_tokens"] for piece in example_pieces} == {len(token_ids)}
        examples.append(
            (
                example_pieces[0]["doc_id"],
                token_ids,
                sum(piece["loss_tokens"] for piece in example_pieces),
            )
        )
    return sort_nulls_first(examples)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=8)).map("".join)
)
def test_encoder_matches_reference_tokenizer(text):
    assert ENCODER(text).tolist() == encode_reference(text)


@pytest.mark.parametrize(
    "text",
    [LONG_TEXT, "ab" * 30_000, " " * 70_000 + "x", "a  \n b <|endoftext|> " * 3_000],
    ids=range(4),
)
def test_chunking_long_texts_preserves_token_ids(text):
    assert ENCODER(text).tolist() == encode_reference(text)


def test_unicode_character_classes_match_reference_tokenizer():
    chars = (
        chr(code_point)
        for code_point in range(0x33000)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(f" a{char}'s" for char in chars)
    assert ENCODER(text).tolist() == encode_reference(text)


def test_encoder_supports_other_vocabulary_types():
    path = tokenizer_path("word_bpe_49k.json")
    assert TextEncoder(path)("Hello  World").tolist() == encode_reference(
        "Hello  World", Tokenizer.from_file(path)
    )


def test_dot_product_heuristic_pairs_complementary_examples():
    prompt_heavy = (70, 1, 5)
    answer_heavy = (30, 1, 30)
    balanced = (30, 1, 10)
    demands = np.array(
        [prompt_heavy, prompt_heavy, balanced, answer_heavy, answer_heavy]
    ).T
    assert sorted(map(sorted, pack_bins(demands, np.array([100, 8, 35])))) == [
        [0, 3],
        [1, 4],
        [2],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 64), st.just(1), st.integers(0, 32)),
        min_size=1,
        max_size=30,
    )
)
def test_bin_packing_matches_naive_greedy_reference(items):
    capacity = (64, 4, 32)
    total_demand = list(map(sum, zip(*items)))
    pending, bins, remaining = dict(enumerate(items)), [], (0, 0, 0)
    while pending:
        dot_products = {
            index: sum(
                demand * size * free / limit**3
                for demand, size, free, limit in zip(
                    total_demand, item, remaining, capacity
                )
            )
            for index, item in pending.items()
            if all(size <= free for size, free in zip(item, remaining))
        }
        if dot_products:
            bins[-1].append(best_index := max(dot_products, key=dot_products.get))
            remaining = np.subtract(remaining, pending.pop(best_index))
        else:
            bins.append([])
            remaining = capacity
    assert list(pack_bins(np.array(items).T, np.array(capacity))) == bins


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 64, 256),
        SequenceLimits(256, 2, 256),
        SequenceLimits(256, 64, 40),
    ],
)
def test_packed_instruction_data_respects_sequence_limits(spark, limits):
    turns = [row["text"] for row in read_sample_rows("conversations")]
    examples = list(zip(range(len(turns)), turns, turns[1:]))
    docs_df = frame(spark, examples, "doc_id int, question string, text string")
    pieces = collect_dicts(
        pack_examples(docs_df, TOKENIZER_PATH, 1, limits, prompt="question")
    )
    assert reassemble_examples(pieces, limits) == [
        (
            doc_id,
            [*encode_reference(question), *encode_reference(answer), 1],
            len(encode_reference(answer)) + 1,
        )
        for doc_id, question, answer in examples
    ]


def test_edge_case_rows_round_trip_without_a_shuffle(odd_docs):
    packed_df = pack_examples(odd_docs, TOKENIZER_PATH, 1)
    assert "Exchange" not in get_executed_plan(packed_df)
    expected = [
        (doc_id, [*encode_reference(text), 1], len(encode_reference(text)) + 1)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert reassemble_examples(
        collect_dicts(packed_df.coalesce(1)), SequenceLimits()
    ) == sort_nulls_first(expected)


def test_sequences_do_not_mix_phases(spark):
    docs_df = frame(spark, [(doc_id, "short") for doc_id in range(30)]).coalesce(1)
    sequences = group_contiguous_pieces(
        collect_dicts(pack_examples(docs_df, TOKENIZER_PATH, 1, phase="doc_id DIV 10")),
        "sequence_id",
        "offset",
    )
    assert sorted([piece["phase"] for piece in sequence] for sequence in sequences) == [
        [0] * 10,
        [1] * 10,
        [2] * 10,
    ]


def test_assembled_sequences_include_padding_and_segment_metadata(spark):
    docs_df = frame(
        spark,
        [(1, "Yes", "Why not?"), (2, "", None)],
        "doc_id long, text string, question string",
    )
    pieces_df = pack_examples(
        docs_df.coalesce(1),
        TOKENIZER_PATH,
        1,
        SequenceLimits(8, 4, 8),
        prompt="question",
    )
    (sequence,) = collect_dicts(assemble_sequences(pieces_df, 8, pad_id=300))
    assert np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist() == [
        *encode_reference("Why not?"),
        *encode_reference("Yes"),
        1,
        1,
        300,
        300,
    ]
    assert [tuple(segment.values()) for segment in sequence["segments"]] == [
        (1, 0, 5, 2),
        (2, 5, 1, 1),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert pack_examples(no_docs, TOKENIZER_PATH, 1).collect() == []
