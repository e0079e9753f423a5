"""Validate each query on a full sample table against plain SQL, the tokenizer libraries or a brute-force reference."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import plain_sql, queries
from tests.llm.support import (
    distance,
    reference_simhash,
    read_sample_rows,
    reference_connected_components,
    tokenizer_path,
    split_words,
)
from tests.support import (
    DuckDBReference,
    assert_same_rows,
    collect_dicts,
    sample_dir,
    collect_sorted_tuples,
)

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def documents():
    return {row["doc_id"]: row for row in read_sample_rows("documents", SCALE)}


@pytest.fixture(scope="module")
def texts(documents):
    return {doc_id: documents[doc_id]["text"] for doc_id in sorted(documents)}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, plain_sql.EXACT_DUPLICATES_SQL),
        (queries.embedding_duplicates, plain_sql.EMBEDDING_DUPLICATES_SQL),
        (queries.benchmark_search, plain_sql.BENCHMARK_SEARCH_SQL),
    ],
    ids=["exact", "embeddings", "search"],
)
def test_query_matches_reference_sql(spark, query, statement):
    reference_db = DuckDBReference(sample_dir(SCALE))
    reference_db.register("documents", "embeddings", "benchmark")
    assert_same_rows(
        collect_dicts(query(spark, sample_dir(SCALE))), reference_db.query(statement)
    )


def test_toxicity_model_meets_precision_and_recall_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows("labels", "sf0.1")
    }
    scored_rows = collect_dicts(queries.toxicity_scores(spark, sample_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored_rows
        if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_are_excluded_from_training(spark, monkeypatch):
    monkeypatch.setattr(queries, "train_toxicity_model", lambda docs, labels: labels)
    training_ids = collect_sorted_tuples(
        queries.train_corpus_toxicity_model(spark.range(0), sample_dir(SCALE)), "doc_id"
    )
    assert training_ids and all(
        zlib.crc32(b"%d" % doc_id) % 5 for (doc_id,) in training_ids
    )


def test_token_counts_match_sentencepiece(spark, texts):
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(queries.TOKEN_COUNT_MODEL)
    )
    counts = map(len, tokenizer.encode(list(texts.values())))
    assert collect_sorted_tuples(
        queries.token_counts(spark, sample_dir(SCALE)),
        "doc_id n_bytes n_tokens over_limit",
    ) == [
        (doc_id, len(text.encode()), count, count > 4096)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]


def test_mix_meets_source_targets_within_half_a_document(spark, documents):
    rows = collect_dicts(queries.curriculum_mix(spark, sample_dir(SCALE)))
    assert all(
        row["size"] == len(split_words(documents[row["doc_id"]]["text"]))
        for row in rows
    )
    assert len(rows) == len(documents) and all(
        row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows
    )
    sources = sorted({row["source"] for row in documents.values()})
    rows_by_source = [
        [row for row in rows if documents[row["doc_id"]]["source"] == source]
        for source in sources
    ]
    sizes = np.array(
        [sum(row["size"] for row in source_rows) for source_rows in rows_by_source]
    )
    weights = np.resize([3, 1, 2], len(sources))
    targets = 1.5 * sizes.sum() * weights / weights.sum()
    while (excess := np.maximum(targets - 2 * sizes, 0).sum()) > 0:
        uncapped_weights = weights * (targets < 2 * sizes)
        targets = (
            np.minimum(targets, 2 * sizes)
            + excess * uncapped_weights / uncapped_weights.sum()
        )
    for source_rows, target in zip(rows_by_source, targets):
        assert source_rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_shards_are_balanced_and_colocate_duplicates(spark, texts):
    rows = collect_dicts(queries.minimax_shards(spark, sample_dir(SCALE)))
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = np.bincount(
        [row["shard"] for row in rows], [row["size"] for row in rows]
    )
    assert (
        len(shard_sizes) == 40
        and 0.5 * shard_sizes.mean() < shard_sizes.min()
        and shard_sizes.max() < 1.1 * shard_sizes.mean()
    )


def test_packing_preserves_all_tokens_with_minimal_padding(spark, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    sequence_lengths = Counter()
    for piece in collect_dicts(queries.packed_sequences(spark, sample_dir(SCALE))):
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= 2048 and sequence_lengths.total() == sum(
        map(len, token_ids.values())
    ) >= 0.99 * 2048 * len(sequence_lengths)


def test_simhash_groups_match_all_pairs_comparison(spark, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 2
    )
    components = reference_connected_components(fingerprints, edges)
    assert collect_sorted_tuples(
        queries.simhash_duplicates(spark, sample_dir(SCALE)),
        "doc_id fingerprint component_id",
    ) == [
        (doc_id, f"{fingerprint % 2**64:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_secret_digests_match_reference_regex_scan(spark, texts):
    detectors = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans_by_doc = defaultdict(list)
    for kind, (pattern, min_length) in detectors.items():
        for doc_id, text in texts.items():
            spans_by_doc[doc_id] += [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
    expected = []
    for doc_id, spans in spans_by_doc.items():
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *map(serialised_spans.count, detectors),
                sha256(serialised_spans.encode()).hexdigest(),
            )
        )
    result_df = queries.secret_spans(spark, sample_dir(SCALE))
    assert (
        any(spans_by_doc.values())
        and collect_sorted_tuples(
            result_df, "doc_id n_assign n_access n_hex base_sha256"
        )
        == expected
    )


def test_assignment_span_starts_at_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    # These credentials are synthetic test data.
    sample_texts = [
        f'\U0001f600 Token = "{"ab" * 12}"',
        "password=short",
        f"{'0' * 23}api_key:abcdef",
        None,
    ]
    documents = spark.createDataFrame(
        list(enumerate(sample_texts)), "doc_id long, text string"
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    expected = ["assign:2:35,hex:11:35", "", "hex:0:24,assign:23:37", ""]
    assert collect_sorted_tuples(
        queries.secret_spans(spark, str(tmp_path)), "doc_id spans base_sha256"
    ) == [
        (doc_id, spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(expected)
    ]


def test_whitening_matches_full_matrix_svd(spark):
    vectors = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows("embeddings", SCALE)
    )
    quantised = (
        np.floor(64 * np.array([vector for _, vector in vectors])).astype(np.int64)
        + 1_000_000
    )
    num_vectors = len(quantised)
    centred = quantised - quantised.mean(axis=0)
    _, singular_values, principal_axes = np.linalg.svd(centred, full_matrices=False)
    result = (
        queries.whitened_embeddings(spark, sample_dir(SCALE))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(num_vectors, 32)
        for name in result.column_names
    }

    expected = (
        centred @ principal_axes[:32].T / singular_values[:32] * np.sqrt(num_vectors)
    )
    assert np.allclose(
        actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0)),
        expected,
        atol=1e-8,
    )
    assert np.allclose(
        actual["explained"],
        singular_values[:32] ** 2 / (singular_values**2).sum(),
        rtol=1e-9,
    )
    assert (
        actual["deviation"].T
        == ((num_vectors * quantised - quantised.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == num_vectors
    ).all()
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-9
