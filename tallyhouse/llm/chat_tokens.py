"""Tokenize formatted chat windows into token ids and loss masks for training."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.chat_template import END, opening
from tallyhouse.llm.chat_windows import ASSISTANT
from tallyhouse.llm.encoding import TextEncoder
from tallyhouse.llm.workers import decode_texts, prepare_workers

_ASSISTANT_PREFIX = opening(ASSISTANT)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the number of leading token ids that the two arrays share."""
    return int((left[: len(right)] == right[: len(left)]).cumprod().sum())


class _WindowEncoder:
    """Encodes each turn separately, matching the token budget calculation, so its ids are the same in every window."""

    def __init__(self, encoder: TextEncoder, learn_to_stop: bool) -> None:
        self._encode = encoder
        self._learn_to_stop = learn_to_stop
        self._opening = encoder(_ASSISTANT_PREFIX)
        self._ending = encoder(END)

    def _answer(self, ids: np.ndarray, is_empty: bool) -> slice:
        """Return the slice of a turn's response tokens, including the end marker only if ``learn_to_stop`` is set."""
        start = _common_prefix_length(ids, self._opening)
        if self._learn_to_stop:
            return slice(start, None)
        return slice(
            start,
            (
                start
                if is_empty
                else len(ids) - _common_prefix_length(ids[::-1], self._ending[::-1])
            ),
        )

    def __call__(
        self, text: str, loss_spans: Mapping[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's token ids and loss mask. ``loss_spans`` maps each span's start offset to its end offset."""
        ids = [np.empty(0, np.int32)]
        masks = [np.empty(0, bool)]
        offset = 0
        for turn in text.split(END)[:-1]:
            ids.append(self._encode(turn + END).astype(np.int32))
            masks.append(np.zeros(len(ids[-1]), bool))
            if (start := offset + len(_ASSISTANT_PREFIX)) in loss_spans:
                masks[-1][
                    self._answer(ids[-1], is_empty=loss_spans[start] == start)
                ] = True
            offset += len(turn) + len(END)
        return np.concatenate(ids), np.concatenate(masks)


def tokenize_windows(
    windows_df: DataFrame, tokenizer_path: str, learn_to_stop: bool = True
) -> DataFrame:
    """Compute ``ids`` and ``loss_mask`` for each window from :func:`tallyhouse.llm.chat_windows.format_conversations`.

    With the same tokenizer that was used for windowing, each window has exactly ``n_tokens`` ids. The mask is true for
    every token that overlaps a new assistant response and, with ``learn_to_stop``, for that response's end marker.
    Responses repeated as context are excluded from the loss. No shuffle is required.

    Returns one row per window, including duplicates, with its ``conv_id`` and ``first_turn``, which may be null. Null
    or empty text yields no ids, null spans contribute no loss, and text is never truncated. Extra columns are ignored,
    and empty input returns no rows.
    """
    spark = windows_df.sparkSession
    prepare_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    key_dtypes = windows_df.select("conv_id", "first_turn").dtypes

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_window = _WindowEncoder(broadcast_encoder.value, learn_to_stop)
        for batch in filter(len, batches):
            loss_spans = (
                {span["start"]: span["end"] for span in window_spans or ()}
                for window_spans in batch["loss_spans"].to_pylist()
            )
            ids, masks = zip(
                *map(encode_window, decode_texts(batch["text"]), loss_spans)
            )
            encoded_batch = batch.drop_columns(["text", "loss_spans"]).append_column(
                "ids", pa.array(ids)
            )
            yield encoded_batch.append_column("loss_mask", pa.array(masks))

    schema = ", ".join(
        [*map(" ".join, key_dtypes), "ids array<int>", "loss_mask array<boolean>"]
    )
    return windows_df.select("conv_id", "first_turn", "text", "loss_spans").mapInArrow(
        encode_batches, schema
    )
