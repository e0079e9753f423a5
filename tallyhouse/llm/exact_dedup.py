"""Exact deduplication by content hash, verified by a byte comparison within each group. DataFrame functions only."""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal
from tallyhouse.llm.documents import (
    DEDUP_PRIORITY,
    WHITESPACE_CHARS,
    join_documents,
    select_with_row_hash,
)
from tallyhouse.operators.frames import assign, stack, aggregate_by
from tallyhouse.session import get_parallelism
from tallyhouse.sources.scratch import materialise

# Matches any whitespace run that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"


def find_exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Group documents whose texts are identical after collapsing each whitespace run to a single space.

    Texts are grouped by the first ``hash_bytes`` of their SHA-256 (128 bits by default). Rows that share a hash
    are compared byte for byte, so a collision never merges different texts. Every group is salted by id: rows
    are first compared within each salt, then one representative per distinct text is compared across salts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``,
    ``digest`` (the SHA-256) and ``row_hash``. Exactly one row per group is kept, even if entire rows are duplicated.
    Null text is treated as empty. A null id is kept only if its group has no non-null id. Extra columns are ignored,
    texts are compared in full regardless of length, and empty input returns no rows.
    """
    num_salts = get_parallelism(docs.sparkSession)
    normalised = assign(
        select_with_row_hash(docs),
        text=f"regexp_replace(text, {literal(_IRREGULAR_WHITESPACE_PATTERN)}, ' ')",
    )
    hashed = normalised.selectExpr("*", "unhex(sha2(text, 256)) AS digest").selectExpr(
        "*",
        f"left(digest, {hash_bytes}) AS content_hash",
        f"pmod(xxhash64(doc_id), {num_salts}) AS salt",
    )
    hash_counts = materialise(_count_hashes(hashed), "hashes")
    unique_docs = hash_counts.filter("hash_size = 1").selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "digest",
        "row_hash",
    )
    duplicate_keys = hash_counts.filter("hash_size > 1").selectExpr(
        "content_hash AS crowded_hash", "salt AS crowded_salt"
    )
    # Use null-safe equality: with plain equality Spark infers a not-null filter and hashes every text again for it.
    join_condition = hashed.content_hash.eqNullSafe(
        duplicate_keys.crowded_hash
    ) & hashed.salt.eqNullSafe(duplicate_keys.crowded_salt)
    return stack(
        unique_docs,
        _resolve_hash_collisions(
            hashed.join(duplicate_keys, join_condition, "left_semi")
        ),
    )


def _count_hashes(hashed: DataFrame) -> DataFrame:
    """Count rows per hash and salt, and in total per hash. Unique rows retain their ``doc_id`` and ``row_hash``."""
    salt_counts = aggregate_by(
        hashed,
        "content_hash, digest, salt",
        "count(*) AS size",
        "min(doc_id) AS doc_id",
        "min(row_hash) AS row_hash",
    )
    return salt_counts.selectExpr(
        "*", "sum(size) OVER (PARTITION BY content_hash) AS hash_size"
    )


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Split each hash group by distinct text and select the row to keep for each text."""
    text_window = "PARTITION BY content_hash, salt, variant"
    variant_expr = "dense_rank() OVER (PARTITION BY content_hash, salt ORDER BY text)"
    ranked = assign(candidates, variant=variant_expr).selectExpr(
        "*",
        f"row_number() OVER ({text_window} ORDER BY {DEDUP_PRIORITY}) = 1 AS leads",
        f"count(*) OVER ({text_window}) AS size",
    )
    members = materialise(assign(ranked, text="if(leads, text, NULL)"), "copies")
    groups = members.filter("leads").selectExpr(
        "content_hash",
        "salt",
        "variant",
        "min(doc_id) OVER (PARTITION BY content_hash, text) AS keep_id",
        "sum(size) OVER (PARTITION BY content_hash, text) AS group_size",
    )
    return members.join(groups, ["content_hash", "salt", "variant"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "leads AND doc_id <=> keep_id AS kept",
        "digest",
        "row_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, unchanged and with all their columns."""
    kept_keys = find_exact_duplicates(docs).filter("kept").select("doc_id", "row_hash")
    return join_documents(docs, kept_keys).select("document.*")
