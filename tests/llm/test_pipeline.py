"""All documents in this file, including the toxic examples, are synthetic test data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.encoding import TOKEN_ID_DTYPE
from tallyhouse.llm.queries import END_ID, PACKING_TOKENIZER, PAD_ID
from tallyhouse.session import default_settings
from tallyhouse.sources.scratch import materialise
from tests.llm.support import frame, sort_nulls_first, generate_text, tokenizer_path
from tests.support import collect_dicts, collect_sorted_tuples


def write_corpus(spark, corpus_dir, docs_df, labels=()) -> str:
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    frame(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def run_stages(spark, corpus_dir: str) -> dict:
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialise(stage(spark, docs_df, corpus_dir), name)
    return results


def decode(sequences_df) -> list[tuple]:
    """Decode packed sequences into one ``(doc_id, text)`` tuple per example, in the original input order."""
    examples = defaultdict(dict)
    for sequence in collect_dicts(sequences_df):
        token_ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        assert token_ids[sequence["n_tokens"] :] == [PAD_ID] * (
            2048 - sequence["n_tokens"]
        )
        for doc_id, segment in zip(
            sequence["doc_ids"], sequence["segments"], strict=True
        ):
            tokens_by_position = examples[
                sequence["phase"], segment["example_id"], doc_id
            ]
            tokens_by_position.update(
                enumerate(
                    token_ids[segment["offset"] :][: segment["length"]],
                    segment["start"],
                )
            )
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    texts = []
    for (*_, doc_id), tokens_by_position in sorted(examples.items()):
        *token_ids, last_token_id = (
            tokens_by_position[position] for position in range(len(tokens_by_position))
        )
        assert last_token_id == END_ID
        texts.append((doc_id, tokenizer.decode(token_ids)))
    return texts


def collect_documents(docs_df) -> list[tuple]:
    return list(map(tuple, docs_df.select("doc_id", "text").collect()))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {i: generate_text(rng, 3000 if i < 5 else 100) for i in range(100)}
    texts |= {100 + i: texts[i].replace(" ", " \n", 3) for i in range(10)}
    texts |= {200 + i: texts[i].upper() + " more" for i in range(5)}
    texts |= {
        300 + i: f"you stupid idiot, {generate_text(rng, 100)} worthless scum"
        for i in range(15)
    }
    docs_df = frame(
        spark,
        [(doc_id, text, f"source {doc_id % 3}") for doc_id, text in texts.items()],
    )
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in texts if doc_id % 2]
    return run_stages(
        spark, write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs_df, labels)
    )


def test_each_filter_removes_only_its_target_documents(stages):
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for name, df in list(stages.items())[:3]
    }
    assert ids_by_stage["toxicity"] == [*range(110), *range(200, 205)]
    assert ids_by_stage["exact_dedup"] == [*range(100), *range(200, 205)]
    assert ids_by_stage["simhash_near_dedup"] == [*range(100)]


def test_packs_every_sampled_row_including_repeats(stages):
    sample_counts = Counter(collect_sorted_tuples(stages["mixing"], "doc_id"))
    assert set(sample_counts.values()) == {1, 2}
    assert sorted(decode(stages["packing"])) == collect_sorted_tuples(
        stages["mixing"], "doc_id text"
    )


def test_packing_preserves_mix_order_with_or_without_materialisation(spark, stages):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = corpus_pipeline.mix_sources(spark, stages["simhash_near_dedup"], "")
        materialised_df = materialise(mixed_df, "mixed")
        assert len(materialised_df.inputFiles()) > 1 and collect_documents(
            materialised_df
        ) != collect_documents(mixed_df)
        for docs_df in (mixed_df, materialised_df):
            assert decode(
                materialise(
                    corpus_pipeline.pack_sequences(spark, docs_df, ""), "packed"
                )
            ) == collect_documents(mixed_df)


def test_packing_accepts_input_joined_from_multiple_sources(spark, stages):
    joined_df = stages["toxicity"].join(
        stages["simhash_near_dedup"].select("doc_id"), "doc_id"
    )
    assert sorted(
        decode(corpus_pipeline.pack_sequences(spark, joined_df, ""))
    ) == collect_sorted_tuples(joined_df, "doc_id text")


def test_every_stage_handles_edge_case_rows(spark, odd_docs, tmp_path):
    *filtered_dfs, packed_df = run_stages(
        spark, write_corpus(spark, tmp_path, odd_docs, [(None, 1), (1, None)])
    ).values()
    assert all(df.dtypes == odd_docs.dtypes for df in filtered_dfs)
    assert [df.count() for df in filtered_dfs[:3]] == [14, 9, 7]
    assert (
        sort_nulls_first(decode(packed_df))
        == collect_sorted_tuples(filtered_dfs[-1], "doc_id text")
        != []
    )


def test_empty_corpus_returns_no_sequences(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, no_docs)).collect()
        == []
    )
