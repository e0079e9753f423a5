"""BM25 top-k search over a whole corpus for a set of queries.

Queries are broadcast in size-bounded blocks, so the corpus is never shuffled. The first scan computes corpus-wide
statistics for a block's terms. In the second, each task indexes its documents one segment at a time and ranks them
using those statistics, so its scores are final and only the top candidates for each query are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import quoted, sum_columns
from tallyhouse.llm.posting_lists import (
    Postings,
    ScoredPostingList,
    top_k_documents,
    build_postings,
    split_terms,
)
from tallyhouse.llm.workers import prepare_workers
from tallyhouse.operators.frames import constant_rows, stack, aggregate_by
from tallyhouse.operators.ordered import top, with_preceding_aggregates
from tallyhouse.sources.scratch import materialise

# Target sizes of the document segment a task indexes at a time, and of each broadcast query block.
SEGMENT_BYTES = 2**23
BLOCK_BYTES = 2**21

# Fixed size added per query, so that a block cannot hold an unbounded number of empty queries.
_QUERY_OVERHEAD_BYTES = 64

# Sentinel term id for the statistics row that holds corpus-wide totals over all terms.
_ANY_TERM = -1


class Bm25Params(NamedTuple):
    """BM25 k1 and b as scaled integers. Integer scoring makes results independent of summation order."""

    saturation_tenths: int = 8
    length_percent: int = 90


class CorpusScan(NamedTuple):
    """Corpus rows, and a function that decodes a task's batches into one result per segment for a given vocabulary."""

    rows: DataFrame
    decode: Callable[[pa.Array, Iterable[pa.RecordBatch]], Iterator[tuple]]


class Corpus(NamedTuple):
    """The two scans a search requires, backed by either raw text or a stored index."""

    id_type: str
    census: CorpusScan
    """Yields each term's document frequency and each document's length."""
    postings: CorpusScan
    """Yields the document ids, sorted ascending with nulls last, and their :class:`Postings`."""


class _QueryBlock(NamedTuple):
    """Term ids (``vocabulary`` indices) by query number, with the corpus statistics needed to score them."""

    queries: dict[int, list[int]]
    vocabulary: pa.Array
    weights: np.ndarray
    documents: int
    occurrences: int


def _iter_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= segment_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _scan_text_term_stats(
    segment_bytes: int, vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for segment in _iter_segments(batches, segment_bytes):
        postings = build_postings(segment["text"], vocabulary)
        yield np.diff(postings.offsets), postings.lengths


def iter_sorted_segments(
    batches: Iterable[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's documents in segments, each sorted by id so that row position can break score ties."""
    return (
        segment.sort_by("doc_id") for segment in _iter_segments(batches, segment_bytes)
    )


def _scan_text_postings(
    segment_bytes: int, vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    return (
        (segment["doc_id"], build_postings(segment["text"], vocabulary))
        for segment in iter_sorted_segments(batches, segment_bytes)
    )


def _count_terms(
    vocabulary: pa.Array, segments: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    """Count a task's ``documents`` per term. Total ``occurrences`` are recorded only in the ``_ANY_TERM`` row."""
    doc_freqs, occurrences = np.zeros((2, len(vocabulary) + 1), np.int64)
    for segment_doc_freqs, lengths in segments:
        doc_freqs += np.append(segment_doc_freqs, np.count_nonzero(lengths))
        occurrences[_ANY_TERM] += lengths.sum()
    terms = np.append(np.arange(len(vocabulary)), _ANY_TERM)
    yield pa.record_batch(
        {"term": terms, "documents": doc_freqs, "occurrences": occurrences}
    ).filter(doc_freqs > 0)


def _prepare_query_block(stats_scan: CorpusScan, queries: pa.Table) -> _QueryBlock:
    """Compute corpus-wide IDF weights for the query terms and sort each query's terms rarest first."""
    texts = queries["text"].combine_chunks()
    vocabulary = split_terms(texts)[0].unique()
    corpus_df, decode = stats_scan
    broadcast_vocab = corpus_df.sparkSession.sparkContext.broadcast(vocabulary)
    partial_counts = corpus_df.mapInArrow(
        lambda batches: _count_terms(
            broadcast_vocab.value, decode(broadcast_vocab.value, batches)
        ),
        "term long, documents long, occurrences long",
    )
    term_stats = {
        term: stats
        for term, *stats in aggregate_by(
            partial_counts, "term", *sum_columns("documents", "occurrences")
        ).collect()
    }
    broadcast_vocab.unpersist()

    num_docs, total_occurrences = term_stats.pop(_ANY_TERM, (0, 0))
    query_postings = build_postings(texts, vocabulary)
    query_numbers = queries["query"].to_pylist()
    weights = np.zeros(len(vocabulary), np.int64)
    terms_by_query = {}
    for doc_freq, term in sorted(
        (doc_freq, term) for term, (doc_freq, _) in term_stats.items()
    ):
        weights[term] = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
        )
        for query_index in query_postings.docs[
            query_postings.offsets[term] : query_postings.offsets[term + 1]
        ]:
            terms_by_query.setdefault(query_numbers[query_index], []).append(term)
    return _QueryBlock(terms_by_query, vocabulary, weights, num_docs, total_occurrences)


def _score_postings(
    postings: Postings, block: _QueryBlock, bm25: Bm25Params
) -> dict[int, ScoredPostingList]:
    k1_tenths, b_percent = bm25
    # Use Python integers so the product cannot overflow, regardless of corpus size.
    length_norms = [
        b_percent * length * block.documents // block.occurrences
        for length in postings.lengths.tolist()
    ]
    denominators = (
        1000 * postings.frequencies
        + k1_tenths * (100 - b_percent + np.array(length_norms))[postings.docs]
    )
    impacts = block.weights.repeat(np.diff(postings.offsets)) * (
        10**9 * postings.frequencies // denominators
    )
    return {
        term: ScoredPostingList(
            postings.docs[start:end], impacts[start:end], int(impacts[start:end].max())
        )
        for term, (start, end) in enumerate(pairwise(postings.offsets.tolist()))
        if start < end
    }


def _rank_segments(
    block: _QueryBlock,
    bm25: Bm25Params,
    count: int,
    segments: Iterable[tuple[pa.Array, Postings]],
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's top documents per query, pruning with the task's running ``count``-th best score."""
    top_scores: dict[int, list[int]] = {query: [] for query in block.queries}
    for doc_ids, postings in segments:
        posting_lists = _score_postings(postings, block, bm25)
        hits = []
        for query, terms in block.queries.items():
            min_score = top_scores[query][-1] if len(top_scores[query]) == count else 1
            top_docs, scores = top_k_documents(
                [posting_lists[term] for term in terms if term in posting_lists],
                len(doc_ids),
                count,
                min_score,
            )
            top_scores[query] = sorted(
                [*top_scores[query], *scores.tolist()], reverse=True
            )[:count]
            hits.append(np.stack([np.full_like(top_docs, query), top_docs, scores]))
        queries, top_docs, scores = np.hstack(hits)
        yield pa.record_batch(
            {"query": queries, "doc_id": doc_ids.take(top_docs), "score": scores}
        )


def _assign_query_blocks(
    queries: DataFrame, query_id: str, block_bytes: int
) -> DataFrame:
    """Assign each query a number and a block. A block exceeds ``block_bytes`` by at most its last query."""
    texts = queries.selectExpr(
        f"{quoted(query_id)} AS query_id", "coalesce(string(text), '') AS text"
    )
    numbered = materialise(
        texts.selectExpr("*", "monotonically_increasing_id() AS query", "0 AS line"),
        "queries",
    )
    with_offsets = with_preceding_aggregates(
        numbered,
        "line",
        ["query"],
        ahead=("sum", f"octet_length(text) + {_QUERY_OVERHEAD_BYTES}L"),
    )
    return materialise(
        with_offsets.selectExpr(
            "query", "query_id", "text", f"ahead DIV {block_bytes} AS block"
        ),
        "queries",
    )


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 10,
    bm25: Bm25Params = Bm25Params(),
    query_id: str = "query_id",
    block_bytes: int = BLOCK_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return the top ``count`` documents by BM25 for each query's full ``text``, identical to exhaustive scoring.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each term counts
    once per query. Its inverse document frequency (IDF) is scaled by a thousand and its term frequency factor by a
    million, both rounded down.

    Returns ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Only positive scores are returned, and ties are
    broken by ascending id, nulls last. Null or empty text has no terms: such queries return no rows, and such documents
    are excluded from statistics and results. Rows with null or duplicate ids are treated as separate documents or
    queries. Texts may be any length, extra columns are ignored, and no rows are returned if either input is empty.
    """
    texts = docs.selectExpr("doc_id", "string(text) AS text")
    corpus = Corpus(
        texts.schema["doc_id"].dataType.simpleString(),
        CorpusScan(texts.select("text"), partial(_scan_text_term_stats, segment_bytes)),
        CorpusScan(texts, partial(_scan_text_postings, segment_bytes)),
    )
    return search_corpus(corpus, queries, count, bm25, query_id, block_bytes)


def search_corpus(
    corpus: Corpus,
    queries: DataFrame,
    count: int,
    bm25: Bm25Params,
    query_id: str,
    block_bytes: int,
) -> DataFrame:
    """Run the search described in :func:`search_documents` over any source of posting lists."""
    if count < 1 or bm25.saturation_tenths < 0 or not 0 <= bm25.length_percent <= 100:
        raise ValueError(
            "The count must be at least 1, k1 must not be negative, and b must lie between 0 and 100%"
        )
    spark = queries.sparkSession
    prepare_workers(spark)
    corpus_df, decode = corpus.postings
    schema = f"query long, doc_id {corpus.id_type}, score long"
    numbered_queries = _assign_query_blocks(queries, query_id, block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_queries = numbered_queries.filter(f"block = {block_id}").select(
            "query", "text"
        )
        block = _prepare_query_block(corpus.census, block_queries.toArrow())
        broadcast_block = spark.sparkContext.broadcast(block)
        hits = corpus_df.filter(F.lit(bool(block.queries))).mapInArrow(
            lambda batches: _rank_segments(
                broadcast_block.value,
                bm25,
                count,
                decode(broadcast_block.value.vocabulary, batches),
            ),
            schema,
        )
        top_hits = materialise(
            top(hits, count, F.desc("score"), F.asc_nulls_last("doc_id"), per="query"),
            "hits",
        )
        broadcast_block.unpersist()
        return top_hits

    block_ids = sorted(
        block_id
        for (block_id,) in numbered_queries.select("block").distinct().collect()
    )
    results = stack(
        constant_rows(spark, f"{schema}, position int", []),
        *map(search_block, block_ids),
    )
    return results.join(
        numbered_queries.select("query", "query_id"), "query"
    ).selectExpr(
        f"query_id AS {quoted(query_id)}", "position AS rank", "doc_id", "score"
    )
