"""Toxicity scoring with weak supervision.

1. Lexicon and regex labeling functions vote on every text. If labelled texts are available, additional lexicons are
   induced from them to cover languages and slang missing from the seed lexicons.
2. A generative label model estimates the labeling functions' accuracies and correlations from the votes on the
   whole corpus, and converts each text's votes into a probability that it is toxic.
3. A linear classifier is trained on these posterior labels. It learns terms outside the lexicons and produces the score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import nsmallest

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.label_model import LabelModel, fit_label_model
from tallyhouse.llm.simhash import shingle_hashes
from tallyhouse.llm.term_classifier import (
    TermClassifier,
    fit_classifier,
    select_predictive_terms,
)
from tallyhouse.llm.voters import PATTERNS, SEED_LEXICONS, LabelingFunctionSet
from tallyhouse.llm.workers import apply_text_model
from tallyhouse.operators.frames import spread, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialise

THRESHOLD = 0.5
MAX_EXAMPLES = 20_000
NUM_INDUCED_LEXICONS = 4

# Vote counts have one row per observed combination of labeling functions, so this limit bounds their size.
MAX_LABELING_FUNCTIONS = 22

_SKETCH_SIZE = 8


@dataclass(frozen=True)
class ToxicityModel:
    label_model: LabelModel
    classifier: TermClassifier


def _minhash_sketches(texts: list[str]) -> list[list[int]]:
    """Return the bottom-k MinHash sketch of each text. Near-duplicates share most of their hashes."""
    return [
        [value >> 1 for value in nsmallest(_SKETCH_SIZE, set(shingle_hashes(text)))]
        for text in texts
    ]


def _sample_examples(
    docs: DataFrame, candidates: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` candidates by id hash, returning ``example``, ``text`` and ``toxic``.

    Exact and near-duplicates are removed, or every rare word in a heavily duplicated toxic text would appear toxic.
    """
    hashed_df = candidates.selectExpr(
        "doc_id",
        "toxic",
        "shiftrightunsigned(xxhash64(doc_id), 11) / pow(2, 53) AS lot",
    )
    oversampled_df = hashed_df.filter(
        F.col("lot") < 2 * max_examples / max(candidates.count(), 1)
    )
    sampled_df = spread(
        docs.join(
            F.broadcast(oversampled_df.orderBy("lot").limit(max_examples)), "doc_id"
        ),
        "doc_id",
    ).selectExpr(
        "xxhash64(doc_id) AS example",
        "text",
        "toxic",
        "row_number() OVER (PARTITION BY doc_id ORDER BY xxhash64(text)) AS repeat",
    )
    examples = materialise(sampled_df.filter("repeat = 1").drop("repeat"), "examples")
    sketches_df = examples.withColumn(
        "sketch",
        apply_text_model(
            docs.sparkSession, _minhash_sketches, F.col("text"), "array<long>"
        ),
    )
    hash_owners_df = aggregate_by(
        sketches_df.selectExpr("*", "explode(sketch) AS hash"),
        "hash",
        "min(struct(toxic IS NULL, example, size(sketch) AS size)) AS owner",
    )
    deduplicated_ids_df = (
        aggregate_by(hash_owners_df, "owner", "count(*) AS owned")
        .filter("2 * owned > owner.size")
        .select("owner.example")
    )
    return examples.join(
        F.broadcast(materialise(deduplicated_ids_df, "originals")),
        "example",
        "left_semi",
    )


def _induce_lexicons(labelled_df: DataFrame) -> dict[str, list[str]]:
    """Split the terms most predictive of the labels round-robin into lexicons, each a weak labeling function."""
    examples = labelled_df.withColumnRenamed("toxic", "target")
    terms = fit_classifier(
        LabelingFunctionSet({}, {}, select_predictive_terms(examples)), examples
    ).weighty_terms()
    return {
        f"induced {index + 1}": terms[index::NUM_INDUCED_LEXICONS]
        for index in range(NUM_INDUCED_LEXICONS)
    }


def _count_vote_patterns(
    docs: DataFrame, known_labels_df: DataFrame, panel: LabelingFunctionSet
) -> list[tuple[int, float | None, int]]:
    """Count all documents by vote bitmask and known label."""
    votes_df = docs.select(
        "doc_id",
        apply_text_model(docs.sparkSession, panel.vote, F.col("text"), "long").alias(
            "ballot"
        ),
    )
    counts_df = aggregate_by(
        lookup(votes_df, known_labels_df, "doc_id"), "ballot, toxic", "count(*)"
    )
    return sorted(map(tuple, counts_df.collect()), key=str)


def _posterior(
    panel: LabelingFunctionSet, label_model: LabelModel, texts: list[str]
) -> np.ndarray:
    return label_model.posterior(panel.vote(texts))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``. Optional ``labels`` (``doc_id``, ``toxic`` as 0 or 1) may cover any subset.

    Votes are counted over all documents. Lexicons are induced from at most ``max_examples`` labelled documents, and
    the classifier is fitted on at most as many with posterior labels; both are sampled by id hash. The supplied labels
    only affect the induced lexicons and the label model, and are never passed directly to the final classifier.

    Null labels and labels with a null or unknown id are ignored. Conflicting labels resolve to toxic. Null text is
    treated as empty, and extra columns are ignored. Empty input produces a model that scores everything as non-toxic.
    """
    if (
        len(LabelingFunctionSet(lexicons, patterns).voters) + NUM_INDUCED_LEXICONS
        > MAX_LABELING_FUNCTIONS
    ):
        raise ValueError(
            f"Merge some lexicons or patterns: there may be {MAX_LABELING_FUNCTIONS} voters in all"
        )
    texts_df = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    ids_df = texts_df.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    input_labels_df = (
        ids_df.selectExpr("doc_id", "NULL AS toxic").limit(0)
        if labels is None
        else labels
    )
    resolved_labels_df = aggregate_by(
        input_labels_df, "doc_id", "double(max(boolean(toxic))) AS toxic"
    )
    doc_labels_df = materialise(
        ids_df.join(resolved_labels_df, "doc_id", "left"), "labels"
    )
    known_labels_df = doc_labels_df.filter("toxic IS NOT NULL")

    induced_lexicons = (
        {}
        if known_labels_df.isEmpty()
        else _induce_lexicons(_sample_examples(texts_df, known_labels_df, max_examples))
    )
    labeling_functions = LabelingFunctionSet({**lexicons, **induced_lexicons}, patterns)
    label_model = fit_label_model(
        labeling_functions.voters,
        _count_vote_patterns(texts_df, known_labels_df, labeling_functions),
    )

    posterior_col = apply_text_model(
        docs.sparkSession,
        partial(_posterior, labeling_functions, label_model),
        F.col("text"),
        "double",
    )
    sampled_df = _sample_examples(texts_df, doc_labels_df, max_examples)
    examples = materialise(sampled_df.withColumn("target", posterior_col), "examples")
    classifier = fit_classifier(
        LabelingFunctionSet(
            labeling_functions.lexicons, patterns, select_predictive_terms(examples)
        ),
        examples,
    )
    return ToxicityModel(label_model, classifier)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_model(
        docs.sparkSession, model.classifier, F.col("text"), "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1, computed solely from the full ``text``. No shuffle is required.

    Null or empty text gets the model's lowest score. Rows with null or duplicate ids are scored normally. An
    existing ``score`` column is overwritten, other columns are preserved, and empty input returns no rows.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)
