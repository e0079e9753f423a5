"""Compute conversation checksums from formatted windows to verify that no turn is lost, altered or trained on twice."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.chat_template import parse_turns, unescape

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_windows", "n_tokens")
_HASHED_FIELDS = ("turns", "loss")
_ROWS_PER_BATCH = 256


def _summarize_window(window: dict) -> dict:
    """Return a window's counts and new content. Single-window conversations are hashed here to avoid shuffling text."""
    turns = parse_turns(window["text"])[window["repeated_turns"] :]
    loss_text = "".join(
        unescape(window["text"][span["start"] : span["end"]])
        for span in window["loss_spans"]
    )
    payloads = (
        "".join(f"{role}\n{text}\n" for role, text in turns).encode(),
        loss_text.encode(),
    )
    is_hashed = window["is_last"] and not window["first_turn"]
    return {
        "conv_id": window["conv_id"],
        "first_turn": window["first_turn"],
        "is_hashed": is_hashed,
        **dict(
            zip(
                _COUNT_COLUMNS,
                (
                    len(turns),
                    len(loss_text),
                    len(window["text"]),
                    1,
                    window["n_tokens"],
                ),
            )
        ),
        **{
            name: sha256(payload).digest() if is_hashed else payload
            for name, payload in zip(_HASHED_FIELDS, payloads)
        },
    }


def _merge_window_summaries(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts, hashers = Counter(), {name: sha256() for name in _HASHED_FIELDS}
        for part in conv_parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for name in _HASHED_FIELDS:
                hashers[name].update(part[name])
        turns_digest, loss_digest = (
            part[name] if part["is_hashed"] else hashers[name].digest()
            for name in _HASHED_FIELDS
        )
        yield {
            "conv_id": conv_id,
            **counts,
            "turns_sha256": turns_digest.hex(),
            "loss_sha256": loss_digest.hex(),
        }


def digest_conversations(windows_df: DataFrame) -> DataFrame:
    """Return one digest row per conversation, including a null id, computed only from window texts and loss masks.

    ``turns_sha256`` covers each turn's role and original text, both followed by a line feed. ``loss_sha256`` and
    ``loss_chars`` cover all original text under the loss mask. SHA-256 is sequential, so a conversation's windows are
    streamed through a single task one at a time. Empty input returns no rows.
    """
    id_type = windows_df.schema["conv_id"].dataType.simpleString()
    count_columns_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)

    def map_partitions(
        df: DataFrame,
        transform: Callable[[Iterable[dict]], Iterable[dict]],
        extra_columns_ddl: str,
    ) -> DataFrame:
        schema = StructType.fromDDL(
            f"conv_id {id_type}, {count_columns_ddl}, {extra_columns_ddl}"
        )
        arrow_schema = to_arrow_schema(schema)

        def transform_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = transform(row for batch in batches for row in batch.to_pylist())
            return (
                pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
                for chunk in batched(results, _ROWS_PER_BATCH)
            )

        return df.mapInArrow(transform_batches, schema)

    summaries_df = map_partitions(
        windows_df,
        lambda rows: map(_summarize_window, rows),
        "first_turn long, is_hashed boolean, turns binary, loss binary",
    )
    sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_partitions(
        sorted_df, _merge_window_summaries, "turns_sha256 string, loss_sha256 string"
    )
