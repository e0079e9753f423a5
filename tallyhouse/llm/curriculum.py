"""Mix data sources using weights that change over the course of training.

Training time runs from 0 to 1. A source's schedule gives its weight at evenly spaced knots, with linear interpolation
between them. The schedule's integral determines how many words the source contributes, and its shape determines when.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal, total
from tallyhouse.llm.documents import (
    WHITESPACE_CHARS,
    join_documents,
    select_with_row_hash,
)
from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.sources.scratch import materialise

WORD_COUNT_EXPR = f"regexp_count(text, {literal(f'[^{WHITESPACE_CHARS}]+')})"

# Wrap the source in a struct to make joins and grouping null-safe.
_SOURCE_KEY = "struct(source) AS source_key"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources of ``docs``, ordered by code point with nulls last."""
    sources = materialise(
        docs.selectExpr(
            "source", "source IS NULL AS is_last", "0 AS corpus"
        ).distinct(),
        "sources",
    )
    ranked = with_preceding_aggregates(
        sources, "corpus", ["is_last", "source"], turn=("sum", "1")
    )
    choices = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return ranked.select(
        "source",
        F.get(choices, (F.col("turn") % len(schedules)).cast("int")).alias("weights"),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each schedule and add ``areas`` (cumulative integral per knot, in step units) and mean ``weight``."""
    per_source = aggregate_by(
        schedules, [_SOURCE_KEY], "min(weights) AS weights", "max(weights) AS other"
    )
    is_valid = "weights = other AND size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    validated = per_source.selectExpr(
        "source_key",
        f"""if({is_valid}, cast(if(size(weights) = 1, weights || weights, weights) AS array<double>),
            raise_error('Each source needs one schedule of finite weights, none below zero')) AS weights""",
    )
    integrated = validated.selectExpr(
        "*",
        """aggregate(sequence(1, size(weights) - 1), array(0D), (areas, knot) ->
            array_append(areas, areas[knot - 1] + (weights[knot - 1] + weights[knot]) / 2)) AS areas""",
    )
    return integrated.selectExpr(
        "*", "element_at(areas, -1) / (size(weights) - 1) AS weight"
    )


def _allocate_source_budgets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    capacity = f"{max_epochs} * source_size"
    words_per_weight = 0.0
    while True:
        share = f"{literal(words_per_weight)} * weight"
        remaining_budget, uncapped_weight = sources.selectExpr(
            f"{literal(float(budget_ratio))} * {total('source_size')} - {total(capacity, f'{share} >= {capacity}')}",
            # Decimal sums are independent of row order, so reruns give identical results.
            total("cast(weight AS decimal(38,18))", f"{share} < {capacity}"),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / float(uncapped_weight) <= words_per_weight
        ):
            return assign(sources, target=f"least({share}, double({capacity}))")
        words_per_weight = remaining_budget / float(uncapped_weight)


def _with_positions(draws: DataFrame) -> DataFrame:
    """Add ``position``, the training time at which the source's cumulative demand reaches ``consumed`` words.

    Within a step the weight is linear and cumulative demand is quadratic, so inverting it solves a quadratic equation.
    """
    with_demand = assign(draws, demand="consumed / target * element_at(areas, -1)")
    with_step = assign(
        with_demand, step="greatest(size(filter(areas, area -> area < demand)) - 1, 0)"
    )
    with_coefficients = with_step.selectExpr(
        "*",
        "demand - areas[step] AS rest",
        "weights[step] AS level",
        "weights[step + 1] - weights[step] AS slope",
    )
    step_fraction = (
        "2 * rest / (level + sqrt(greatest(level * level + 2 * slope * rest, 0)))"
    )
    return assign(
        with_coefficients, position=f"(step + {step_fraction}) / (size(weights) - 1)"
    )


def _sort_by_training_order(draws: DataFrame) -> DataFrame:
    return draws.orderBy(F.asc_nulls_last("position"), "doc_id", "row_hash")


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    size_expr: str = WORD_COUNT_EXPR,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled during training.

    ``schedules`` has one row of ``source`` and ``weights`` per source. The budget is ``budget_ratio`` times the corpus
    size, as measured by ``size_expr``. It is split among the sources by mean weight, with each capped at ``max_epochs``
    epochs. A source is read in the same pseudo-random order in every epoch. A document is drawn in full if its midpoint
    falls within the source's target, so the target is met to within half a document.

    Returns one row per draw, range-sorted by ``position``: ``doc_id``, ``row_hash``, ``source``, ``size``,
    ``source_size``, ``target``, ``draws`` (count for this document), ``epoch`` and ``position``. A document that is
    never drawn has one row at the end, with null ``epoch`` and ``position``. This includes null or empty texts and
    sources without a schedule. A null source is treated like any other. Rows with null or duplicate ids count as
    separate documents, ties in position are broken by id, extra columns are ignored, and empty input returns no rows.
    """
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and there must be at least one epoch"
        )
    measured = select_with_row_hash(
        docs, _SOURCE_KEY, f"greatest(bigint({size_expr}), 0) AS size"
    ).drop("text")
    doc_sizes = materialise(
        measured.selectExpr(
            "*",
            f"xxhash64({seed}, doc_id) AS lot",
            "monotonically_increasing_id() AS serial",
        ),
        "sizes",
    )
    source_sizes = aggregate_by(doc_sizes, "source_key", "sum(size) AS source_size")
    weighted = source_sizes.join(_integrate_schedules(schedules), "source_key", "left")
    sources = materialise(assign(weighted, weight="coalesce(weight, 0)"), "sources")

    offsets = with_preceding_aggregates(
        doc_sizes, "source_key", ["lot", "row_hash", "serial"], ahead=("sum", "size")
    )
    targets = _allocate_source_budgets(sources, budget_ratio, max_epochs)
    midpoints = salted_lookup(
        materialise(offsets, "queue"), targets, "source_key", "serial"
    ).selectExpr(
        "*",
        f"""filter(transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + ahead + size / 2),
            middle -> size > 0 AND middle < target) AS middles""",
    )
    draws = midpoints.selectExpr(
        "*", "size(middles) AS draws", "posexplode_outer(middles) AS (epoch, consumed)"
    )
    return _sort_by_training_order(
        _with_positions(draws).select(
            "doc_id",
            "row_hash",
            "source_key.source",
            "size",
            "source_size",
            "target",
            "draws",
            "epoch",
            "position",
        )
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the full ``docs`` row for each draw in ``plan``, in training order.

    Ties in position are broken by id. Duplicate rows and rows with null or duplicate ids each appear once per draw.
    All columns are preserved regardless of name, and an empty ``docs`` or ``plan`` returns no rows.
    """
    draws = plan.filter("draws > 0").select("doc_id", "row_hash", "position")
    return _sort_by_training_order(join_documents(docs, draws)).select("document.*")
