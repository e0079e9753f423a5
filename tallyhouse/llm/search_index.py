"""A persistent inverted index for corpora that are searched repeatedly or grow in batches.

Each segment of documents is indexed within its partition and stored as one Parquet row, so indexing needs no shuffle
and frequent terms cause no skew. Corpus-wide statistics are not stored. They are aggregated at query time from the
segment dictionaries, without reading postings, so scores stay exact regardless of how many batches have been added.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.lexical_search import (
    BLOCK_BYTES,
    SEGMENT_BYTES,
    Bm25Params,
    Corpus,
    CorpusScan,
    search_corpus,
    iter_sorted_segments,
)
from tallyhouse.llm.posting_lists import Postings, build_inverted_index
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.sources.formats import FileFormat
from tallyhouse.sources.store import TableStore

SEGMENTS_TABLE = "search_segments"

_DICTIONARY_COLUMNS = ("terms", "holders", "lengths")
_NUMERIC_COLUMNS = ("holders", "lengths", "doc_gaps", "frequencies")

# Each row is megabytes in size. By default Parquet would buffer 100 rows before checking the page size.
_SEGMENT_FORMAT = FileFormat(
    "parquet",
    {
        "compression": "zstd",
        "parquet.block.size": str(2**23),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    },
)


class _SegmentStore(TableStore):
    def write_folder(
        self, table: str, rows: DataFrame, path: str, partition_by: str
    ) -> None:
        _SEGMENT_FORMAT.write(rows, path)


def _build_segments(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment. Postings are delta-encoded, and arrays are binary so Spark passes them as one value."""
    for segment in iter_sorted_segments(batches, segment_bytes):
        terms, postings = build_inverted_index(segment["text"])
        list_columns = {"doc_ids": segment["doc_id"], "terms": terms.cast(pa.binary())}
        numeric_arrays = (
            np.diff(postings.offsets),
            postings.lengths,
            np.diff(postings.docs, prepend=0),
            postings.frequencies,
        )
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            | {
                name: [values.astype("<i4").tobytes()]
                for name, values in zip(_NUMERIC_COLUMNS, numeric_arrays, strict=True)
            }
        )


def _decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    def decode(name: str, value: pa.Scalar) -> np.ndarray | pa.Array:
        return (
            np.frombuffer(value.as_buffer(), "<i4").astype(np.int64)
            if name in _NUMERIC_COLUMNS
            else value.values
        )

    for batch in batches:
        for row_index in range(len(batch)):
            yield {
                name: decode(name, batch[name][row_index])
                for name in batch.schema.names
            }


def _locate_postings(
    segment: dict, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's posting list offset and document frequency in the segment. Missing terms have frequency 0."""
    term_indices = (
        pc.index_in(vocabulary, value_set=segment["terms"].cast(vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    doc_freqs = np.append(segment["holders"], 0)
    return (doc_freqs.cumsum() - doc_freqs)[term_indices], doc_freqs[term_indices]


def _read_segment_stats(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    return (
        (_locate_postings(segment, vocabulary)[1], segment["lengths"])
        for segment in _decode_segments(batches)
    )


def _read_postings(
    vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for segment in _decode_segments(batches):
        starts, doc_freqs = _locate_postings(segment, vocabulary)
        offsets = np.append(0, doc_freqs.cumsum())
        posting_indices = (starts - offsets[:-1]).repeat(doc_freqs) + np.arange(
            offsets[-1]
        )
        doc_indices = segment["doc_gaps"].cumsum()[posting_indices]
        term_freqs = segment["frequencies"][posting_indices]
        yield segment["doc_ids"], Postings(
            offsets, doc_indices, term_freqs, segment["lengths"]
        )


class SearchIndex:
    """An inverted index stored in ``index_dir`` on any Spark-accessible file system. Assumes a single writer."""

    def __init__(self, spark: SparkSession, index_dir: str) -> None:
        self._store = _SegmentStore(spark, index_dir)

    def add(
        self, docs: DataFrame, batch_id: str, segment_bytes: int = SEGMENT_BYTES
    ) -> None:
        """Index all terms in the full ``text`` of each document, without reading or modifying existing segments.

        Each batch is committed atomically, and adding the same ``batch_id`` again is a no-op. Rows with null or
        duplicate ids are indexed as separate documents, within and across batches, but all ids must have the same type.
        Null text is treated as empty, extra columns are ignored, and empty input adds no documents.
        """
        store = self._store
        if store.has_applied(SEGMENTS_TABLE, batch_id):
            return
        texts_df = docs.selectExpr("doc_id", "string(text) AS text")
        id_type = texts_df.schema["doc_id"].dataType.simpleString()
        if store.exists(SEGMENTS_TABLE) and id_type != (
            stored_type := self._corpus().id_type
        ):
            raise TypeError(f"The index holds ids of type {stored_type}, not {id_type}")
        prepare_workers(store.spark)
        schema = f"doc_ids array<{id_type}>, terms array<binary>, {', '.join(f'{name} binary' for name in _NUMERIC_COLUMNS)}"
        store.append(
            SEGMENTS_TABLE,
            texts_df.mapInArrow(partial(_build_segments, segment_bytes), schema),
            batch_id,
        )

    def search(
        self,
        queries: DataFrame,
        top_k: int = 10,
        bm25: Bm25Params = Bm25Params(),
        query_id: str = "query_id",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Search all indexed documents. Results are identical to :func:`~tallyhouse.llm.lexical_search.search_documents`.

        Raises :class:`FileNotFoundError` if no batch has been added yet.
        """
        return search_corpus(
            self._corpus(), queries, top_k, bm25, query_id, block_bytes
        )

    def _corpus(self) -> Corpus:
        segments_df = self._store.read(SEGMENTS_TABLE)
        id_type = segments_df.schema["doc_ids"].dataType.elementType.simpleString()
        return Corpus(
            id_type,
            CorpusScan(segments_df.select(*_DICTIONARY_COLUMNS), _read_segment_stats),
            CorpusScan(segments_df, _read_postings),
        )
