"""Posting lists for a segment of documents, and term-at-a-time top-k ranking with safe accumulator pruning."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps all other bytes to spaces.
_CASE_FOLD_TABLE = bytes(
    ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)
) + bytes(range(128, 256))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of UTF-8 terms and the index of each term's source text. Null texts have no terms."""
    folded = [
        (text or b"").translate(_CASE_FOLD_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    tokens = pc.split_pattern(pa.array(folded, pa.large_binary()), b" ")
    is_term = pc.greater(pc.binary_length(tokens.flatten()), 0)
    return (
        tokens.flatten().filter(is_term),
        pc.list_parent_indices(tokens).filter(is_term).to_numpy(),
    )


class Postings(NamedTuple):
    """CSR posting lists: term ``t`` occurs in ``docs[offsets[t] : offsets[t + 1]]`` (sorted), with parallel ``frequencies``."""

    offsets: np.ndarray
    docs: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray
    """Number of terms in each document, including out-of-vocabulary terms."""


def build_postings(texts: pa.Array, vocabulary: pa.Array) -> Postings:
    """Build postings for a fixed vocabulary. Documents and terms are identified by their indices in the two arrays."""
    terms, doc_indices = split_terms(texts)
    term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    return _postings_from_occurrences(
        term_ids, doc_indices, len(vocabulary), len(texts)
    )


def build_inverted_index(texts: pa.Array) -> tuple[pa.Array, Postings]:
    """Return the full vocabulary of ``texts`` and the postings for every term in it."""
    terms, doc_indices = split_terms(texts)
    encoded = terms.dictionary_encode()
    return encoded.dictionary, _postings_from_occurrences(
        encoded.indices.to_numpy(), doc_indices, len(encoded.dictionary), len(texts)
    )


def _postings_from_occurrences(
    term_ids: np.ndarray, doc_indices: np.ndarray, term_count: int, doc_count: int
) -> Postings:
    """Build postings from each occurrence's term id and document index. Out-of-vocabulary terms have negative ids."""
    in_vocabulary = term_ids >= 0
    term_doc_keys, frequencies = np.unique(
        term_ids[in_vocabulary] * np.int64(doc_count) + doc_indices[in_vocabulary],
        return_counts=True,
    )
    offsets = term_doc_keys.searchsorted(np.arange(term_count + 1) * doc_count)
    return Postings(
        offsets,
        term_doc_keys % doc_count,
        frequencies,
        np.bincount(doc_indices, minlength=doc_count),
    )


class ScoredPostingList(NamedTuple):
    """One term's sorted documents, its score contribution to each, and the upper bound on those contributions."""

    docs: np.ndarray
    impacts: np.ndarray
    bound: int


def _kth_largest_score(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def top_k_documents(
    posting_lists: Sequence[ScoredPostingList],
    doc_count: int,
    k: int,
    min_score: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` documents scoring at least ``min_score`` and their exact scores. Ties are broken by index.

    ``posting_lists`` should be ordered rarest term first. Lists are scanned in full only while the remaining upper
    bounds allow a new document to reach the ``k``-th best partial score. After that no accumulators are created, those
    that can no longer reach that score are pruned, and the long lists are only probed for the remaining candidates.
    """
    remaining_bounds = [
        *accumulate(
            (posting_list.bound for posting_list in reversed(posting_lists)), initial=0
        )
    ][::-1]
    scores = np.zeros(doc_count, np.int64)
    is_candidate = np.zeros(doc_count, bool)
    candidates = np.empty(0, np.int64)
    for (docs, impacts, _), remaining_bound in zip(posting_lists, remaining_bounds):
        if remaining_bound >= min_score:
            candidates = np.concatenate([candidates, docs[~is_candidate[docs]]])
            is_candidate[docs] = True
            scores[docs] += impacts
        else:
            candidates = candidates[scores[candidates] + remaining_bound >= min_score]
            if not len(candidates):
                break
            positions = docs.searchsorted(candidates) % len(docs)
            scores[candidates] += impacts[positions] * (docs[positions] == candidates)
        min_score = max(min_score, _kth_largest_score(scores[candidates], k))
    candidates = candidates[scores[candidates] >= min_score]
    top_docs = candidates[np.lexsort((candidates, -scores[candidates]))[:k]]
    return top_docs, scores[top_docs]
