"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from tallyhouse.llm.workers import chunk_text

TOKEN_ID_DTYPE = np.dtype("<u4")

# Split pattern of the byte-level pre-tokenizer. The atomic group only avoids backtracking.
_BYTE_LEVEL_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The pattern always splits where whitespace follows non-whitespace, so text can be chunked at those boundaries.
_CHUNK_LENGTH = 2**14


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("BPE", "ByteLevel", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    )


def _build_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map each token's bytes to its id. Return None unless every byte is a token and the ids follow merge order."""
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + n): byte
        for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
    }
    vocabulary = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if char_to_byte.keys() - vocabulary.keys() or any(
        vocabulary[a] >= vocabulary[b] for a, b in pairwise(merged)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged)
    }


class TextEncoder:
    """Encodes text to the same ids that ``tokenizers`` returns for the whole text, without adding special tokens.

    Plain byte-level BPE vocabularies use ``tiktoken``, which merges about six times as fast. Other vocabularies, and
    any chunk containing an added token or a very long word, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text("utf-8")
        config = json.loads(self._definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = (
            _build_merge_ranks(config["model"])
            if _is_plain_byte_level_bpe(config)
            else None
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_level(self) -> Encoding:
        return Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def _encode_part(self, chunk: str) -> np.ndarray:
        if (
            not self._ranks
            or len(chunk) > 2 * _CHUNK_LENGTH
            or any(token in chunk for token in self._added_tokens)
        ):
            return np.array(
                self._general.encode(chunk, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
        return np.array(self._byte_level.encode_ordinary(chunk), TOKEN_ID_DTYPE)

    def __call__(self, text: str) -> np.ndarray:
        chunks = chunk_text(text, " \n", _CHUNK_LENGTH) if self._ranks else [text]
        return np.concatenate([self._encode_part(chunk) for chunk in chunks])
