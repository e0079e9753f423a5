"""Sequence packing for training examples: vector bin packing under three limits, using the dot-product heuristic."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.encoding import TOKEN_ID_DTYPE, TextEncoder
from tallyhouse.llm.workers import decode_texts, prepare_workers
from tallyhouse.operators.frames import assign, aggregate_by

# Number of chunks packed at a time. A larger buffer packs slightly more tightly but is slower.
PACKING_BUFFER_SIZE = 2048

_ROWS_PER_BATCH = 256


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class _Chunk(NamedTuple):
    doc_id: object
    phase: int | None
    example_id: int
    doc_tokens: int
    start: int
    length: int
    loss_tokens: int
    ids: bytes


# Builds the output rows for one sequence from its id and its chunks.
_RowBuilder = Callable[[int, list[_Chunk]], list[tuple]]


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield each bin's item indices. ``demands`` has shape (resources, items), and each item must fit an empty bin.

    Of the items that still fit, the current bin takes the one whose demand has the largest dot product with its
    remaining capacity. Both are normalised by ``capacity``, and each resource is weighted by its total demand.
    """
    normalised = demands / capacity[:, None]
    weighted = normalised * (normalised.sum(axis=1) / capacity)[:, None]
    is_pending = np.ones(demands.shape[1], bool)
    while is_pending.any():
        remaining = capacity.copy()
        is_candidate = is_pending.copy()
        items = []
        while is_candidate.any():
            best = int(np.where(is_candidate, remaining @ weighted, -1).argmax())
            items.append(best)
            remaining -= demands[:, best]
            is_pending[best] = is_candidate[best] = False
            is_candidate &= (demands <= remaining[:, None]).all(axis=0)
        yield items


def _encode_chunks(
    batches: Iterable[pa.RecordBatch],
    encode: TextEncoder,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[_Chunk]:
    """Tokenize each example, splitting it into chunks only if it does not fit into an empty sequence."""
    empty_ids = np.empty(0, TOKEN_ID_DTYPE)
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    for batch in batches:
        metadata_rows = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "phase", "example_id"))
        )
        for metadata, prompt, text in zip(
            metadata_rows, decode_texts(batch["prompt"]), decode_texts(batch["text"])
        ):
            prompt_ids = encode(prompt) if prompt else empty_ids
            ids = np.concatenate([prompt_ids, encode(text), end_token])
            start = 0
            while start < len(ids):
                loss_start = max(start, len(prompt_ids))
                end = min(
                    len(ids), start + limits.tokens, loss_start + limits.loss_tokens
                )
                yield _Chunk(
                    *metadata,
                    len(ids),
                    start,
                    end - start,
                    max(end - loss_start, 0),
                    ids[start:end].tobytes(),
                )
                start = end


def _chunk_offsets(pieces: list[_Chunk]) -> Iterator[int]:
    return accumulate((chunk.length for chunk in pieces), initial=0)


def _build_chunk_rows(sequence_id: int, pieces: list[_Chunk]) -> list[tuple]:
    return [
        (*chunk, sequence_id, offset)
        for chunk, offset in zip(pieces, _chunk_offsets(pieces))
    ]


def _build_sequence_row(
    padding: bytes, sequence_id: int, pieces: list[_Chunk]
) -> list[tuple]:
    ids = b"".join(chunk.ids for chunk in pieces)
    segments = [
        (offset, chunk.length, chunk.loss_tokens, chunk.example_id, chunk.start)
        for chunk, offset in zip(pieces, _chunk_offsets(pieces))
    ]
    num_tokens = sum(chunk.length for chunk in pieces)
    doc_ids = [chunk.doc_id for chunk in pieces]
    return [
        (
            pieces[0].phase,
            sequence_id,
            num_tokens,
            ids + padding[len(ids) :],
            doc_ids,
            segments,
        )
    ]


def _pack_sequences(
    pieces: Iterable[_Chunk],
    limits: SequenceLimits,
    build_rows: _RowBuilder,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    sequence_ids = None
    for _, phase_chunks in groupby(pieces, lambda chunk: chunk.phase):
        for buffer in batched(phase_chunks, PACKING_BUFFER_SIZE):
            # Each partition's example ids start at least 2^33 from any other's, so sequence ids do not collide.
            sequence_ids = sequence_ids or count(buffer[0].example_id)
            demands = np.array(
                [(chunk.length, 1, chunk.loss_tokens) for chunk in buffer]
            ).T.copy()
            rows = []
            for items, sequence_id in zip(
                pack_bins(demands, np.array(limits)), sequence_ids
            ):
                rows += build_rows(sequence_id, [buffer[item] for item in items])
            for batch_rows in batched(rows, _ROWS_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)


def _pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    build_rows: _RowBuilder,
    schema_ddl: str,
) -> DataFrame:
    if min(limits) < 1:
        raise ValueError(f"Every limit must be at least 1: {limits}")
    prepare_workers(examples.sparkSession)
    encoder = examples.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))
    schema = StructType.fromDDL(
        schema_ddl.format(id=examples.schema["doc_id"].dataType.simpleString())
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_sequences(
            _encode_chunks(batches, encoder.value, end_id, limits),
            limits,
            build_rows,
            arrow_schema,
        )

    return examples.mapInArrow(pack_partition, schema)


def _prepare_examples(docs: DataFrame, prompt: str, phase: str) -> DataFrame:
    texts = docs.selectExpr(
        "doc_id",
        f"bigint({phase}) AS phase",
        f"string({prompt}) AS prompt",
        "string(text) AS text",
    )
    # Without the explode, Spark would assign ids to a local relation before distributing it across partitions.
    return assign(
        assign(texts, phase="explode(array(phase))"),
        example_id="monotonically_increasing_id()",
    )


def order_preserving_phase(docs: DataFrame) -> str:
    """Return a ``phase`` expression that preserves sort order, whether rows come from the sort or its saved output.

    Spark numbers the files of a sorted table in order but assigns them to tasks by size. For a direct file scan the
    phase is therefore derived from the file number and split offset. Otherwise it is the partition id.
    """
    is_file_scan = (
        docs._jdf.queryExecution().analyzed().children().isEmpty() and docs.inputFiles()
    )
    if not is_file_scan or "_metadata" in map(str.lower, docs.columns):
        return "spark_partition_id()"
    file_number = "coalesce(try_cast(regexp_extract(_metadata.file_name, '^part-([0-9]{1,6})-') AS bigint), 0)"
    return f"shiftleft({file_number}, 42) + _metadata.file_block_start"


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str = "NULL",
    phase: str = "NULL",
) -> DataFrame:
    """Tokenize the examples and pack them into sequences that satisfy all three ``limits``.

    An example consists of the tokens of the ``prompt`` expression (masked from the loss), then ``text``, then ``end_id``.
    Each partition is packed independently, ``PACKING_BUFFER_SIZE`` chunks at a time, so there is no shuffle, memory is
    bounded and adjacent rows stay close. The result therefore depends on the partitioning; avoid very small partitions.
    ``phase`` is an integer expression that marks contiguous runs of rows: no sequence spans two runs.

    Returns one row per chunk: ``doc_id``, ``phase``, ``example_id``, ``doc_tokens``, ``start``, ``length``,
    ``loss_tokens`` (counted from the chunk's end), ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset``.
    Every token belongs to exactly one chunk, regardless of text length. Null or empty text yields only ``end_id``. Rows
    with null or duplicate ids are separate examples, distinguished by ``example_id``. Ties between chunks are broken
    by input order. Extra columns are ignored, and empty input returns no rows.
    """
    schema_ddl = """doc_id {id}, phase long, example_id long, doc_tokens long, start long, length long, loss_tokens long,
        ids binary, sequence_id long, offset long"""
    return _pack_examples(
        _prepare_examples(docs, prompt, phase),
        tokenizer_path,
        end_id,
        limits,
        _build_chunk_rows,
        schema_ddl,
    )


def pack_into_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    pad_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str = "NULL",
    phase: str = "NULL",
) -> DataFrame:
    """Pack like :func:`pack_examples`, edge cases included, but return training-ready sequences without a shuffle.

    Returns one row per sequence: ``phase`` and ``sequence_id``, which define the training order, ``n_tokens``, ``ids``
    (little-endian 32-bit, padded with ``pad_id``), and ``doc_ids`` and ``segments`` with one entry per chunk, in order.
    """
    schema_ddl = """phase long, sequence_id long, n_tokens long, ids binary, doc_ids array<{id}>,
        segments array<struct<offset: long, length: long, loss_tokens: long, example_id: long, start: long>>"""
    build_rows = partial(
        _build_sequence_row, np.full(limits.tokens, pad_id, TOKEN_ID_DTYPE).tobytes()
    )
    return _pack_examples(
        _prepare_examples(docs, prompt, phase),
        tokenizer_path,
        end_id,
        limits,
        build_rows,
        schema_ddl,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Assemble stored chunks into sequences, with ``ids`` padded to ``sequence_length`` and ordered ``segments``.

    A segment's ``offset`` and ``length`` define its attention span, and its last ``loss_tokens`` count towards the loss.
    Null phases and ids are kept, chunks must be unique, extra columns are ignored, and empty input returns no rows.
    """
    sorted_chunks_expr = "sort_array(collect_list(struct(offset, length, loss_tokens, doc_id, ids))) AS pieces"
    padding = f"unhex(repeat('{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}', int({sequence_length} - tokens)))"
    return aggregate_by(
        pieces, "phase, sequence_id", sorted_chunks_expr, "sum(length) AS tokens"
    ).selectExpr(
        "phase",
        "sequence_id",
        f"aggregate(pieces.ids, X'', (ids, more) -> ids || more) || {padding} AS ids",
        "transform(pieces, piece -> struct(piece.doc_id, piece.offset, piece.length, piece.loss_tokens)) AS segments",
    )
