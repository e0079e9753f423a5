"""A sparse linear classifier over words, subwords and aggregated lexicon matches, trained on soft labels."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal
from tallyhouse.llm.voters import UNSPACED_SCRIPT_PATTERN, LabelingFunctionSet
from tallyhouse.llm.workers import apply_text_model
from tallyhouse.operators.frames import aggregate_by, with_global_aggregates
from tallyhouse.sources.scratch import materialise

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Letter runs that exceed this length or use an unspaced script are tokenised into character n-grams instead of words.
_MAX_WORD_LENGTH = 40
_NGRAM_LENGTHS = (2, 3, 4, 5)

# Minimum log-likelihood ratio for selecting a term. About one in 30,000 unrelated terms reaches it by chance.
_MIN_EVIDENCE = 8.0

_NUM_ITERATIONS = 1000
_TERM_PENALTY = 0.5
_RIDGE_PENALTY = 0.02
_MASKED_WEIGHT = 0.1


def _distinct_words(examples: DataFrame) -> DataFrame:
    """Return each example's distinct words, plus asterisk-wrapped n-grams of its non-word letter runs."""
    non_word_pattern = literal(
        rf"(?<!\p{{L}})(?=\p{{L}}{{{_MAX_WORD_LENGTH + 1}}}|\p{{L}}*?{UNSPACED_SCRIPT_PATTERN})\p{{L}}++"
    )
    runs_df = examples.selectExpr(
        "example", "target", "lower(text) AS text"
    ).selectExpr(
        "*",
        f"explode(array(array_join(regexp_extract_all(text, {non_word_pattern}, 0), ' '))) AS runs",
    )
    words_expr = f"split(if(runs = '', text, regexp_replace(text, {non_word_pattern}, '')), {literal(r'\P{L}+')})"
    ngram_exprs = (
        f"transform(regexp_extract_all(runs, '(?=([^ ]{{{length}}})).'), gram -> '*' || gram || '*')"
        for length in _NGRAM_LENGTHS
    )
    return runs_df.selectExpr(
        "example",
        "target",
        f"explode(array_distinct(concat({words_expr}, {', '.join(ngram_exprs)}))) AS word",
    )


def select_predictive_terms(examples: DataFrame) -> list[str]:
    """Return the words, stems and n-grams that are strongly associated with a high ``target``."""
    vocabulary_df = aggregate_by(
        _distinct_words(examples).filter("length(word) > 1"),
        "word",
        "sum(cast(target AS decimal(7,6))) AS toxic",
        "count(*) AS uses",
        "min(example) AS first",
        "max(example) AS last",
    )
    vocabulary_df = materialise(vocabulary_df, "vocabulary")
    stem_exprs = ", ".join(
        f"if(length(word) >= {length} AND word NOT LIKE '*%', left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    )
    term_stats_df = aggregate_by(
        vocabulary_df.selectExpr(
            "*", f"explode(array(word, {stem_exprs})) AS term"
        ).filter("term IS NOT NULL"),
        "term",
        "double(sum(toxic)) / sum(uses) AS share",
        "sum(uses) AS uses",
        "min(first) < max(last) AS is_shared",
    )
    candidates_df = with_global_aggregates(
        term_stats_df, vocabulary_df, usual="double(sum(toxic)) / sum(uses)"
    ).filter("is_shared AND share > (1 + 2 * usual) / 3")
    kl_divergence = """share * ln(try_divide(share, usual))
        + coalesce((1 - share) * ln(try_divide(1 - share, 1 - usual)), 0)"""
    scored_df = candidates_df.selectExpr(
        "term", f"uses * ({kl_divergence}) AS evidence"
    ).filter(f"evidence >= {_MIN_EVIDENCE}")
    return _prune_redundant_terms(dict(scored_df.collect()))


def _stem_patterns(term: str) -> list[str]:
    if term.startswith("*"):
        return [f"*{term[2:]}", f"{term[:-2]}*"]
    return [term.rstrip("*")[:length] + "*" for length in _STEM_LENGTHS]


def _prune_redundant_terms(term_scores: Mapping[str, float]) -> list[str]:
    """Drop terms that are no more predictive than a narrower term, since they would also match harmless words."""
    redundant_terms = {
        broader_term
        for term, score in term_scores.items()
        for broader_term in _stem_patterns(term)
        if broader_term != term and term_scores.get(broader_term, 0) <= 1.05 * score
    }
    return [term for term in term_scores if term not in redundant_terms]


def _extract_features(
    panel: LabelingFunctionSet, texts: list[str]
) -> list[list[tuple[int, float]]]:
    """Extract two log-scaled features for each measure with matches: match count and match density.

    Density is scaled down so that text length only dilutes abuse when the training data supports it.
    """
    return [
        [
            feature
            for measure_index, match_count in sorted(counts.items())
            for feature in (
                (2 * measure_index, math.log1p(match_count)),
                (
                    2 * measure_index + 1,
                    math.log1p(2000 * match_count / (1000 + len(text))) / 2,
                ),
            )
        ]
        for text, counts in zip(texts, panel.count(texts))
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class TermClassifier:
    """Scores each text from 0 to 1. Weights are non-negative, so harmless words cannot offset abusive ones."""

    panel: LabelingFunctionSet
    weights: np.ndarray
    intercept: float

    def __call__(self, texts: list[str]) -> np.ndarray:
        weighted_sums = [
            sum(self.weights[index] * value for index, value in row)
            for row in _extract_features(self.panel, texts)
        ]
        return _sigmoid(self.intercept + np.array(weighted_sums))

    def weighty_terms(self) -> list[str]:
        """Return the terms with a positive weight, in descending order of weight."""
        term_weights = self.weights.reshape(-1, 2).sum(axis=1)[len(self.panel.pooled) :]
        return [
            self.panel.terms[index]
            for index in np.argsort(-term_weights, kind="stable")
            if term_weights[index] > 0
        ]


class _SparseDesignMatrix(NamedTuple):
    """A non-negative sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _minimise_log_loss(
    design_matrix: _SparseDesignMatrix,
    targets: np.ndarray,
    importance: np.ndarray,
    penalty: np.ndarray,
    floor: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression by accelerated proximal gradient descent, with per-weight L1 penalties and lower bounds."""
    rows, columns, values = design_matrix
    curvature = (
        np.bincount(columns, values * (importance * np.bincount(rows, values))[rows])
        / 4
        + _RIDGE_PENALTY
    )
    weights = lookahead = np.zeros(len(floor))
    for step in range(_NUM_ITERATIONS):
        residuals = importance * (
            _sigmoid(np.bincount(rows, values * lookahead[columns])) - targets
        )
        gradient = (
            np.bincount(columns, values * residuals[rows])
            + _RIDGE_PENALTY * lookahead
            + penalty
        )
        previous_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, floor)
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights


def _collect_features(
    panel: LabelingFunctionSet, examples: DataFrame
) -> tuple[_SparseDesignMatrix, np.ndarray]:
    extract = partial(_extract_features, panel)
    features_col = apply_text_model(
        examples.sparkSession,
        extract,
        F.col("text"),
        "array<struct<index: int, value: float>>",
    )
    table = (
        examples.select("example", "target", features_col.alias("features"))
        .toArrow()
        .sort_by("example")
    )
    feature_lists = table["features"].combine_chunks()
    columns, values = (
        feature_lists.flatten().field(name).to_numpy() for name in ("index", "value")
    )
    return (
        _SparseDesignMatrix(
            pc.list_parent_indices(feature_lists).to_numpy(), columns, values
        ),
        table["target"].to_numpy(),
    )


def fit_classifier(panel: LabelingFunctionSet, examples: DataFrame) -> TermClassifier:
    """Fit on a bounded number of examples, extracting features on the executors so that no text is collected.

    The L1 penalty zeroes out terms that only co-occur with stronger ones, so labels derived from the labeling functions
    would be explained entirely by those functions' own features. To counter this, each example with terms outside the
    lexicons is duplicated at a low sample weight with all other features masked. Such a term then gains weight if it
    occurs in many toxic examples.
    """
    (rows, columns, values), targets = _collect_features(panel, examples)
    # Add one featureless negative example so that text defaults to non-toxic when there is no evidence.
    targets = np.append(targets, 0)
    num_examples = len(targets)
    intercept_index = 2 * len(panel.measures)
    is_new_term = np.array(panel.new_measures())[columns // 2]
    duplicated_rows, masked_rows = np.unique(rows[is_new_term], return_inverse=True)
    all_rows = np.arange(num_examples + len(duplicated_rows))
    design_matrix = _SparseDesignMatrix(
        np.concatenate([rows, num_examples + masked_rows, all_rows]),
        np.concatenate(
            [columns, columns[is_new_term], np.full_like(all_rows, intercept_index)]
        ),
        np.concatenate([values, values[is_new_term], np.ones(len(all_rows))]),
    )
    feature_group_sizes = [2 * len(panel.pooled), 2 * len(panel.terms), 1]
    weights = _minimise_log_loss(
        design_matrix,
        np.append(targets, targets[duplicated_rows]),
        importance=np.where(all_rows < num_examples, 1, _MASKED_WEIGHT),
        penalty=np.repeat([0, _TERM_PENALTY, 0], feature_group_sizes),
        floor=np.repeat([0, 0, -np.inf], feature_group_sizes),
    )
    return TermClassifier(
        panel, weights[:intercept_index], float(weights[intercept_index])
    )
