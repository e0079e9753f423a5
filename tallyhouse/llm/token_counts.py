"""Token counting for SentencePiece byte-pair encoding (BPE) models, without materialising the tokens."""

import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.workers import chunk_text, apply_text_model

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# A word with its leading spaces. No piece spans two matches, so each match can be counted independently.
_WORD = re.compile(r" *+[^ ]+| +")

_CHUNK_LENGTH = 2**17
_MERGE_WINDOW_SIZE = 2**13
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32

_PROBE_TEXT = "Unbelievably,  the naïve encyclopaedist's 12,345 counterexamples\n\tweren't peer-reviewed \U0001f9ee"


def _merge(word: str, ranks: Mapping[str, int]) -> tuple[int, list[int]]:
    """Apply BPE merges and return the merge count and each final symbol's end offset, indexed by its start offset.

    Symbols form a doubly linked list over their start offsets. The heap holds ``(rank, start, end)`` for each pair,
    and stale entries that no longer span exactly two symbols are skipped. Runs in O(n log n) for any word.
    """
    length, get_rank = len(word), ranks.get
    next_offsets = list(range(1, length + 2))
    prev_offsets = list(range(-1, length))
    heap = [
        (rank, start, start + 2)
        for start in range(length - 1)
        if (rank := get_rank(word[start : start + 2]))
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_offsets[start]
        if not middle or next_offsets[middle] != end:
            continue
        next_offsets[start], next_offsets[middle], prev_offsets[end] = end, 0, start
        num_merges += 1
        if start and (rank := get_rank(word[prev_offsets[start] : end])):
            heappush(heap, (rank, prev_offsets[start], end))
        if end < length and (rank := get_rank(word[start : next_offsets[end]])):
            heappush(heap, (rank, start, next_offsets[end]))
    return num_merges, next_offsets


def count_merges(
    word: str, ranks: Mapping[str, int], window: int = _MERGE_WINDOW_SIZE
) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked pair first and the leftmost on a tie.

    Long words are processed one window at a time to bound memory use. Each window is split at a symbol boundary some
    distance before its end. The split does not affect the result if the symbols on either side of it also stay separate
    when merged in isolation. Otherwise, counting restarts with a larger window.
    """
    if len(word) <= window:
        return _merge(word, ranks)[0]
    num_merges, start, last_symbol = 0, 0, ""
    while chunk := word[start : start + window]:
        _, end_offsets = _merge(chunk, ranks)
        if last_symbol and _merge(last_symbol + chunk[: end_offsets[0]], ranks)[1][
            0
        ] != len(last_symbol):
            return count_merges(word, ranks, 2 * window)
        offset = 0
        while offset < min(len(chunk), window - window // 16):
            last_symbol = chunk[offset : end_offsets[offset]]
            num_merges = num_merges + len(last_symbol) - 1
            offset = end_offsets[offset]
        start += offset
    return num_merges


class _TokenCountCache(dict):
    """A bounded cache of token counts per word, computed on a cache miss. Only short words are stored."""

    def __init__(self, ranks: Mapping[str, int]) -> None:
        self.ranks = ranks

    def __missing__(self, word: str) -> int:
        num_symbols = len(word)
        if not word.isascii():
            # Byte fallback: an out-of-vocabulary character becomes one symbol per UTF-8 byte, and those never merge.
            num_symbols += sum(
                len(char.encode()) - 1 for char in word if char not in self.ranks
            )
        num_tokens = num_symbols - count_merges(word, self.ranks)
        if len(self) >= _REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(_REMEMBERED_WORDS // 4):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = num_tokens
        return num_tokens


class TokenCounter:
    """Counts the tokens in each text, using SentencePiece for the vocabulary and normalisation."""

    def __init__(self, model_path: str) -> None:
        self._model = model = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.get_piece_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
        }
        self._counts = _TokenCountCache(
            {piece: rank_by_score[score] for piece, score in scores.items()}
        )
        is_supported = all(
            _WORD.fullmatch(piece) and scores.keys() >= set(piece) for piece in scores
        )
        if not is_supported or self([_PROBE_TEXT]) != [len(model.encode(_PROBE_TEXT))]:
            raise ValueError(
                f"{model_path} is not a byte-pair model with byte fallback whose pieces stay within words"
            )

    def __call__(self, texts: list[str]) -> list[int]:
        return list(map(self._count, texts))

    def _count(self, text: str) -> int:
        chunks = chunk_text(
            self._model.normalize(text).replace(_SPACE_MARK, " "), " ", _CHUNK_LENGTH
        )
        return sum(
            sum(map(self._counts.__getitem__, _WORD.findall(chunk))) for chunk in chunks
        )


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an ``n_tokens`` column: the number of initial symbols in the full ``text`` minus the number of merges.

    The count matches SentencePiece without BOS and EOS tokens; special token names are treated as ordinary text.
    No shuffle is required. Null or empty text has 0 tokens. Rows with null or duplicate ids are counted normally. An
    existing ``n_tokens`` column is overwritten, other columns are preserved, and empty input returns no rows.
    """
    return docs.withColumn(
        "n_tokens",
        apply_text_model(
            docs.sparkSession, TokenCounter(model_path), F.col("text"), "long"
        ),
    )
