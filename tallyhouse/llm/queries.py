"""Run each corpus operator with its production settings on a directory of Parquet tables and summarize the output."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal
from tallyhouse.llm.chat_digests import digest_conversations
from tallyhouse.llm.chat_windows import Budget, format_conversations
from tallyhouse.llm.curriculum import plan_curriculum, assign_schedules_round_robin
from tallyhouse.llm.documents import read_table
from tallyhouse.llm.embedding_dedup import find_similar_embeddings
from tallyhouse.llm.exact_dedup import find_exact_duplicates
from tallyhouse.llm.lexical_search import Bm25Params, search_documents
from tallyhouse.llm.packing import (
    SequenceLimits,
    order_preserving_phase,
    pack_examples,
    pack_into_sequences,
)
from tallyhouse.llm.secret_scan import STRONG_DETECTORS, scan_secrets
from tallyhouse.llm.sharding import shard_documents
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.llm.whitening import whiten_embeddings

TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID, PAD_ID = 1, 0
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)

# Weights at the start, middle and end of training. The schedules average 3, 1 and 2.
SCHEDULES = ((4, 3, 2), (0.5, 0.75, 2), (1.5, 2.25, 2))
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

MIN_COSINE = 0.9

SEARCH_TOP_K = 10
SEARCH_SCORING = Bm25Params(saturation_tenths=8, length_percent=90)

# Embeddings are quantized to integers before whitening, using this scale (steps per unit) and zero-point offset.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
WHITENED_COMPONENTS = 32

CHAT_BUDGET = Budget(tokens=2048, history_tokens=512, history_turns=4)

# Hold out 20% of documents for evaluation. Their labels are never used in training.
_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def _read_texts(spark: SparkSession, corpus_dir: str, *more: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").selectExpr(
        "doc_id", "coalesce(text, '') AS text", *more
    )


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def train_corpus_toxicity_model(docs: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the corpus labels, excluding the holdout set."""
    return train_toxicity_model(
        docs,
        read_table(docs.sparkSession, corpus_dir, "labels").filter(
            f"NOT {_IS_HELD_OUT}"
        ),
    )


def build_curriculum(docs: DataFrame) -> DataFrame:
    """Build a training plan for ``docs`` with a budget of 1.5x their word count and at most two epochs per source."""
    return plan_curriculum(
        docs, assign_schedules_round_robin(docs, SCHEDULES), BUDGET_RATIO, MAX_EPOCHS
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` and pack the token ids into padded sequences, preserving row order."""
    tokenizer_path = _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_into_sequences(
        docs,
        tokenizer_path,
        END_ID,
        PAD_ID,
        SEQUENCE_LIMITS,
        phase=order_preserving_phase(docs),
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = _read_texts(spark, corpus_dir)
    return score_toxicity(
        docs, train_corpus_toxicity_model(docs, corpus_dir)
    ).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(
        _read_texts(spark, corpus_dir),
        _tokenizer_path(TOKEN_COUNT_MODEL, tokenizer_dir),
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def curriculum_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first position in the training order."""
    first_epoch_df = build_curriculum(_read_texts(spark, corpus_dir, "source")).filter(
        "coalesce(epoch, 0) = 0"
    )
    return first_epoch_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "draws * size AS taken",
        "source",
        "position AS first_position",
    )


def minimax_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by byte size, and identical texts share a shard."""
    return shard_documents(
        _read_texts(spark, corpus_dir),
        NUM_SHARDS,
        RECORD_OVERHEAD_BYTES,
        "crc32(text) AS text_crc32",
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(_read_texts(spark, corpus_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return find_similar_embeddings(
        read_table(spark, corpus_dir, "embeddings"), MIN_COSINE
    )


def packed_sequences(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    tokenizer_path = _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_examples(
        _read_texts(spark, corpus_dir), tokenizer_path, END_ID, SEQUENCE_LIMITS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "example_id",
    )


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(_read_texts(spark, corpus_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the strong detector matches.

    Strong spans cover the full match, so an assignment starts at its keyword.
    """

    def serialize_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    expanded_spans = """sort_array(transform(spans, (span, place) -> struct(
        if(span.is_strong, span.match_start, span.start) AS start, NOT span.is_strong AS is_weak, place,
        span.kind, span.end)))"""
    scanned_df = scan_secrets(_read_texts(spark, corpus_dir)).selectExpr(
        "doc_id", f"{expanded_spans} AS spans"
    )
    return scanned_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind, *_ in STRONG_DETECTORS
        ),
        f"sha2({serialize_spans('filter(spans, span -> NOT span.is_weak)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def benchmark_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top-k documents for each benchmark item as candidates for contamination checks."""
    benchmark_df = read_table(spark, corpus_dir, "benchmark")
    return search_documents(
        _read_texts(spark, corpus_dir),
        benchmark_df,
        SEARCH_TOP_K,
        SEARCH_SCORING,
        query_id="item_id",
    )


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per valid vector and top whitened component, with the exact squared distance from the mean.

    The distance, ``deviation``, is scaled by the squared vector count and is null on 64-bit overflow. A vector is
    invalid if any element is too large to quantize.
    """
    quantized = f"transform(embedding, c -> if(abs(c) < 1e16, floor({GRID_STEPS} * double(c)) + {GRID_ORIGIN}, NULL))"
    vectors_df = read_table(spark, corpus_dir, "embeddings").selectExpr(
        "vec_id", f"{quantized} AS embedding"
    )
    whitened_df, model, identity_error = whiten_embeddings(
        vectors_df, WHITENED_COMPONENTS
    )
    sums = f"try_cast(array({', '.join(map(literal, model.sums.tolist()))}) AS array<bigint>)"
    scaled_diffs = f"zip_with(embedding, {sums}, (x, total) -> try_subtract(try_multiply({model.weight}L, x), total))"
    deviation = f"aggregate({scaled_diffs}, 0L, (squares, gap) -> try_add(squares, try_multiply(gap, gap)))"
    deviation_df = whitened_df.selectExpr(
        "vec_id", f"{deviation} AS deviation", "whitened AS components"
    )
    return deviation_df.selectExpr(
        "*", "posexplode(components) AS (place, whitened)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.weight}L AS n",
        "deviation",
        "whitened",
        f"double(get(array({', '.join(map(literal, model.explained()))}), place)) AS explained",
        f"{literal(identity_error)} AS identity_error",
    )


def conversation_digests(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations into windows, then digest the turns and loss-bearing text reconstructed from them."""
    windows_df = format_conversations(
        conversations, _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), CHAT_BUDGET
    )
    return digest_conversations(windows_df).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_windows",
        "n_tokens",
    )
