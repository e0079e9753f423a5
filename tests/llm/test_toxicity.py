"""The insults and slang in this file are synthetic test data."""

import random
from itertools import batched, product
from string import ascii_lowercase

import numpy as np
import pytest

from tallyhouse.llm.label_model import LabelModel, fit_label_model
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tallyhouse.llm.voters import (
    ANY_ABUSE,
    PATTERNS,
    SEED_LEXICONS,
    LabelingFunctionSet,
    LabelingFunction,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    frame,
    sort_nulls_first,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
FAKE_TOXIC_WORDS = [f"zorgl{suffix}" for suffix in ("ub", "ax", "ip", "om", "et")]
DUPLICATED_TEXT = "quaint walrus umbrella juniper " + generate_text(
    random.Random(0), 200
)


def corpus(insults: list[str], seed: int) -> list[tuple[int, str]]:
    """Generate 600 (doc_id, text) rows, appending four random insults to every fifth text."""
    rng = random.Random(seed)
    return [
        (
            doc_id,
            " ".join(
                [
                    generate_text(rng, 60),
                    *rng.choices(insults, k=0 if doc_id % 5 else 4),
                ]
            ),
        )
        for doc_id in range(600)
    ]


def count_vote_patterns(votes: np.ndarray) -> list[tuple[int, None, int]]:
    vote_masks, counts = np.unique(
        votes @ 2 ** np.arange(votes.shape[1]), return_counts=True
    )
    return [
        (int(vote_mask), None, int(count))
        for vote_mask, count in zip(vote_masks, counts)
    ]


def test_terms_match_whole_words_and_stems_case_insensitively():
    lf_set = LabelingFunctionSet(
        {"mild": ["dolt", "dolt*", "oaf"]}, {"order": "go away"}
    )
    (counts,) = lf_set.count(["DOLT! doltish, loaf oafs oaf. Go away"])
    counts_by_name = {lf_set.measures[index]: hits for index, hits in counts.items()}
    assert counts_by_name == {
        "dolt": 1,
        "dolt*": 2,
        "oaf": 1,
        "mild": 3,
        "order": 1,
        ANY_ABUSE: 4,
    }


def test_terms_match_in_scripts_without_word_delimiters():
    lf_set = LabelingFunctionSet({"insults": ["笨蛋", "oaf", "*dolt*"]}, {})
    counts = lf_set.count(["你是笨蛋吗", "你是oaf吗", "你是loaf吗", "whatadoltyouare"])
    assert [hits[lf_set.measures.index("insults")] for hits in counts] == [1, 1, 0, 1]


@pytest.mark.parametrize(
    ("text", "voters"),
    [
        ("", {"no abuse"}),
        (
            "You're a joke, shut up",
            {
                "personal attack",
                "dismissal",
                "repeated abuse",
                "frequent abuse",
                "dense abuse",
            },
        ),
        ("calm " * 500 + "scum", {"dehumanising"}),
    ],
    ids=["empty", "attack", "long"],
)
def test_expected_labeling_functions_fire(text, voters):
    lf_set = LabelingFunctionSet(SEED_LEXICONS, PATTERNS)
    (vote_mask,) = lf_set.vote([text])
    assert {
        lf.name for i, lf in enumerate(lf_set.voters) if vote_mask >> i & 1
    } == voters


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.2
    rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.5, 0.6, 0.5], [0.01, 0.02, 0.05, 0.01, 0.2]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.02)])
    model = fit_label_model(
        [LabelingFunction(name) for name in "a b c d noisy copycat".split()],
        count_vote_patterns(votes),
    )

    assert model.toxic_share == pytest.approx(0.2, abs=0.02)
    assert list(model.accuracies.values()) == pytest.approx(
        [is_toxic[column].mean() for column in votes.T], abs=0.04
    )
    correlated_pairs = {
        frozenset(pair)
        for pair, correlation in model.correlations.items()
        if abs(correlation) > 0.2
    }
    assert correlated_pairs == {frozenset({"noisy", "copycat"})}
    correlated_posterior, independent_posterior = model.posterior([0b110000, 0b000011])
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_posterior_matches_exact_enumeration_of_known_distribution():
    def joint_probability(toxic: int, votes: tuple[int, ...]) -> float:
        rates = [
            (0.02, 0.7),
            (0.05, 0.6),
            (0.01, 0.5),
            (0.2, 0.6),
            (0.9, 0.95) if votes[3] else (0.01, 0.1),
        ]
        return (0.8, 0.2)[toxic] * np.prod(
            [
                rate[toxic] if fired else 1 - rate[toxic]
                for rate, fired in zip(rates, votes)
            ]
        )

    joint = np.array(
        [
            [joint_probability(toxic, votes[::-1]) for toxic in (0, 1)]
            for votes in product((0, 1), repeat=5)
        ]
    )
    vote_counts = [
        (vote_mask, None, round(10**8 * probs.sum()))
        for vote_mask, probs in enumerate(joint)
    ]
    model = fit_label_model([LabelingFunction(name) for name in "abcde"], vote_counts)
    assert model.posterior(range(32)) == pytest.approx(
        joint[:, 1] / joint.sum(axis=1), abs=0.02
    )


def test_classifier_trains_only_on_label_model_posterior(spark, monkeypatch):
    def fit_uninformative_model(labeling_functions, vote_counts) -> LabelModel:
        model = fit_label_model(labeling_functions, vote_counts)
        model.rates[1] = model.rates[0]
        return model

    monkeypatch.setattr(
        "tallyhouse.llm.toxicity.fit_label_model", fit_uninformative_model
    )
    labels_df = frame(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)], LABEL_SCHEMA
    )
    assert (
        train_toxicity_model(
            frame(spark, corpus(FAKE_TOXIC_WORDS, seed=2)), labels_df
        ).classifier([" ".join(FAKE_TOXIC_WORDS)])
        < 0.5
    )


def test_learns_large_vocabulary_of_equally_predictive_insults(spark):
    rng = random.Random(7)
    insults = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(1000)]
    toxic_phrases = [
        " ".join(batch)
        for _ in range(6)
        for batch in batched(rng.sample(insults, 1000), 4)
    ]
    docs = list(
        enumerate(
            f"{generate_text(rng, 30)} {phrase}"
            for phrase in toxic_phrases + [""] * 7000
        )
    )
    labels = [(doc_id, int(doc_id < len(toxic_phrases))) for doc_id, _ in docs]
    model = train_toxicity_model(frame(spark, docs), frame(spark, labels, LABEL_SCHEMA))
    assert (
        model.classifier([f"bace {insult} dilo " * 4 for insult in insults]).min() > 0.5
    )


@pytest.mark.parametrize(
    ("letters", "insult"),
    [([chr(0x4E00 + n) for n in range(300)], "笨蛋"), ("bcdfghaeiu", "zorgl")],
    ids=["Han", "Latin"],
)
def test_learns_insult_from_text_without_spaces(spark, letters, insult):
    rng = random.Random(8)

    def pad_with_random_letters(infix: str) -> str:
        return infix.join("".join(rng.choices(letters, k=30)) for _ in range(2))

    docs = [
        (doc_id, pad_with_random_letters("" if doc_id % 5 else insult))
        for doc_id in range(400)
    ]
    model = train_toxicity_model(
        frame(spark, docs),
        frame(spark, [(n, int(n % 5 == 0)) for n, _ in docs], LABEL_SCHEMA),
    )
    assert (
        list(
            model.classifier(
                [pad_with_random_letters(infix) for infix in [insult, ""] * 20]
            )
            > 0.5
        )
        == [True, False] * 20
    )


def test_learns_out_of_lexicon_slang_without_labels(spark):
    known_insult_docs = corpus(["idiot", "moron", "scum", "stupid"], seed=0)
    docs = [
        (doc_id, f"{text} {slang_text}")
        for (doc_id, text), (_, slang_text) in zip(
            known_insult_docs, corpus(FAKE_TOXIC_WORDS, seed=1)
        )
    ]
    model = train_toxicity_model(frame(spark, docs))
    slang_score, clean_score = model.classifier(
        ["bace zorglub zorglax dilo zorglun", "bace dilo"]
    )
    assert slang_score > 0.5 > clean_score


@pytest.fixture(scope="module")
def slang_model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    near_duplicates = [
        (1000 + i, f"{DUPLICATED_TEXT} {FAKE_TOXIC_WORDS[0]} {i}") for i in range(60)
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    docs_df = frame(spark, corpus(FAKE_TOXIC_WORDS, seed=2) + near_duplicates)
    return train_toxicity_model(
        docs_df, frame(spark, labels, LABEL_SCHEMA), max_examples=300
    )


def test_induced_lexicons_generalize_to_unseen_texts(slang_model):
    scores = slang_model.classifier(
        [text for _, text in corpus(FAKE_TOXIC_WORDS, seed=3)]
    )
    assert list(scores >= 0.5) == [doc_id % 5 == 0 for doc_id in range(600)]


def test_benign_words_in_duplicated_toxic_text_do_not_affect_score(slang_model):
    assert slang_model.classifier([DUPLICATED_TEXT]) == slang_model.classifier([""])


def test_detects_toxicity_at_end_of_long_text(slang_model):
    assert slang_model.classifier([" ".join([LONG_TEXT, *FAKE_TOXIC_WORDS])])[0] > 0.5


def test_scores_and_filters_edge_case_rows_independently(spark, odd_docs, slang_model):
    toxic_df = frame(
        spark, [(doc_id, " ".join(FAKE_TOXIC_WORDS), "a") for doc_id in (1, None)]
    )
    docs_df = odd_docs.unionByName(toxic_df, allowMissingColumns=True)
    scored_df = score_toxicity(docs_df, slang_model)
    filtered_df = drop_toxic(docs_df, slang_model)
    assert [round(score) for (score,) in collect_sorted_tuples(scored_df, "score")] == [
        0
    ] * len(EDGE_CASE_ROWS) + [1, 1]
    assert filtered_df.dtypes == docs_df.dtypes and "Exchange" not in get_executed_plan(
        filtered_df
    )
    assert collect_sorted_tuples(filtered_df, "doc_id text source") == sort_nulls_first(
        EDGE_CASE_ROWS
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark, no_docs):
    model = train_toxicity_model(no_docs, frame(spark, [], LABEL_SCHEMA))
    assert (
        model.classifier(["anything"])[0] < 0.5
        and score_toxicity(no_docs, model).collect() == []
    )
