"""Near-duplicate detection using SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.components import with_component_min
from tallyhouse.llm.documents import (
    DEDUP_PRIORITY,
    WHITESPACE_CHARS,
    join_documents,
    select_with_row_hash,
)
from tallyhouse.llm.gray_index import find_pairs_within_distance
from tallyhouse.llm.workers import chunk_text, apply_text_model
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_CHUNK_LENGTH = 2**17
_HASH_BATCH_SIZE = 2**15


def shingle_hashes(text: str, shingle_words: int = SHINGLE_WORDS) -> Iterator[int]:
    """Return the XXH64 hash of each shingle of ``shingle_words`` words. A shorter text forms a single shingle."""
    # On bytes, lower() and split() only handle ASCII letters and whitespace.
    words = chain.from_iterable(
        chunk.encode().lower().split()
        for chunk in chunk_text(text, WHITESPACE_CHARS, _CHUNK_LENGTH)
    )
    first_words = list(islice(words, shingle_words))
    shifted_iters = (
        islice(word_iter, offset, None)
        for offset, word_iter in enumerate(
            tee(chain(first_words, words), len(first_words))
        )
    )
    return map(xxh64_intdigest, map(b" ".join, zip(*shifted_iters)), repeat(HASH_SEED))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as a signed 64-bit integer, setting each bit that is set in over half of the shingle hashes.

    Repeated shingles are counted once per occurrence, and a text with no words returns 0.
    """
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _compute_fingerprints(shingle_words: int, texts: list[str]) -> list[int]:
    return [fingerprint(text, shingle_words) for text in texts]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Fingerprints are deduplicated before Gray-order indexing, so copies are never expanded into pairs. The search is exact.

    Returns one row per input row: ``doc_id``, ``row_hash``, ``fingerprint``, ``component_id`` (the smallest id in the
    component) and ``kept``, which flags the row with that id and its exact copies. Null and empty texts have
    fingerprint 0 and are matched like any other, and long texts are not truncated. ``component_id`` is null only if all
    ids in the component are null. Rows that share an id are grouped independently by their text. Extra columns are
    ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint_col = apply_text_model(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words),
        F.col("text"),
        "long",
    )
    fingerprints_df = materialise(
        select_with_row_hash(docs).select(
            "doc_id", "row_hash", fingerprint_col.alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct_df = materialise(
        aggregate_by(fingerprints_df, "fingerprint", f"min({DEDUP_PRIORITY}) AS first"),
        "distinct",
    )
    edges_df = materialise(
        find_pairs_within_distance(distinct_df, max_distance), "links"
    )
    components_df = with_component_min(
        distinct_df.withColumnRenamed("fingerprint", "node"), edges_df, "first"
    )
    grouped_df = salted_lookup(
        fingerprints_df,
        components_df.selectExpr("node AS fingerprint", "smallest"),
        "fingerprint",
        "row_hash",
    )
    return grouped_df.selectExpr(
        "doc_id",
        "row_hash",
        "fingerprint",
        "smallest.doc_id AS component_id",
        f"{DEDUP_PRIORITY} = smallest AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per :func:`find_near_duplicates` component with all columns unchanged."""
    retained_keys_df = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .filter("kept")
        .select("doc_id", "row_hash")
    )
    return join_documents(docs, retained_keys_df.distinct()).select("document.*")
