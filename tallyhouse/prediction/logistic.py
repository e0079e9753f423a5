"""Fit, apply and back-test a logistic regression model whose features are SQL expressions."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.sql import literal, total
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.sources.scratch import materialise

# L2 (ridge) regularisation strength as an equivalent number of examples, so it weakens as the training set grows.
PRIOR_STRENGTH = 10.0

# Round the weights so that scores do not depend on the order in which partitions were summed.
WEIGHT_DECIMALS = 4

# The back-test ranks probabilities at this precision, which limits its only global sort to 10,001 rows.
RANKING_DECIMALS = 4


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model, with the SQL expression and weight of each feature."""

    features: Mapping[str, str]
    intercept: float
    weights: Mapping[str, float]

    @property
    def probability(self) -> str:
        """SQL expression for the predicted probability, so scoring runs in the JVM."""
        terms = (
            f"{literal(weight)} * {_value(self.features[name])}"
            for name, weight in self.weights.items()
        )
        return f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"


def _value(feature: str) -> str:
    return f"coalesce(double({feature}), 0)"


def fit_logistic(
    train_df: DataFrame, features: Mapping[str, str], label_col: str
) -> LogisticModel:
    """Fit on the full training set, falling back to the smoothed base rate if either class is missing.

    Identical examples are aggregated into one weighted row, so each optimiser iteration scans far fewer rows.
    """
    feature_exprs = ", ".join(map(_value, features.values()))
    weighted_df = aggregate_by(
        train_df,
        [f"array({feature_exprs}) AS features", f"double({label_col}) AS label"],
        "count(*) AS weight",
    )
    examples = materialise(weighted_df, "examples")
    positives, negatives = examples.selectExpr(
        total("weight", "label = 1"), total("weight", "label = 0")
    ).first()
    if not positives or not negatives:
        return LogisticModel(features, log((positives + 1) / (negatives + 1)), {})
    estimator = LogisticRegression(
        regParam=PRIOR_STRENGTH / (positives + negatives), tol=1e-5, weightCol="weight"
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    weights = (
        round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients.toArray()
    )
    return LogisticModel(
        features, round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
    )


def back_test(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row of metrics for discrimination (ROC AUC) and calibration (observed and predicted means, Brier score)."""
    score_buckets = aggregate_by(
        predictions,
        [f"round({probability_col}, {RANKING_DECIMALS}) AS score"],
        f"count_if({label_col}) AS hits",
        f"count_if(NOT {label_col}) AS misses",
        f"sum({probability_col}) AS expected",
        f"sum(pow({probability_col} - int({label_col}), 2)) AS squared_error",
    ).selectExpr(
        "*", "sum(misses) OVER (ORDER BY score) - misses / 2 AS misses_ranked_lower"
    )
    return score_buckets.selectExpr(
        f"{total('hits + misses')} AS row_count",
        f"{safe_divide('sum(hits)', 'sum(hits + misses)')} AS observed_share",
        f"{safe_divide('sum(expected)', 'sum(hits + misses)')} AS mean_probability",
        f"{safe_divide('sum(hits * misses_ranked_lower)', 'double(sum(hits)) * sum(misses)')} AS roc_area",
        f"{safe_divide('sum(squared_error)', 'sum(hits + misses)')} AS brier_score",
    )
