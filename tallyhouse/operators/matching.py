"""Reconcile tables by aggregating them to a common grain.

All sides are unioned and aggregated once instead of using a full outer join. Null keys therefore match each other,
and hot keys are partially aggregated in each task before the shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.money import beyond, round_money
from tallyhouse.functions.sql import names, sum_columns
from tallyhouse.operators.frames import stack, aggregate_by


class ReconciliationSide(NamedTuple):
    rows: DataFrame
    amounts: Mapping[str, str]
    """The expressions to sum, keyed by output column name."""


def reconcile_sides(
    by: str, num_partitions: int = 0, /, **sides: ReconciliationSide
) -> DataFrame:
    """Return one row per key found on any side, with the totals of every side.

    A side with no rows for a key totals 0; ``has_<side>`` distinguishes that from rows that sum to 0.
    When every key has few rows, partial aggregation before the shuffle only wastes memory. In that case, set
    ``num_partitions`` to repartition by key first.
    """
    tagged_dfs = (
        df.selectExpr(
            *names(by),
            f"{index} AS _side",
            *(f"{amount} AS {name}" for name, amount in amounts.items()),
        )
        for index, (df, amounts) in enumerate(sides.values())
    )
    union_df = stack(*tagged_dfs)
    return aggregate_by(
        (
            union_df.repartition(num_partitions, *names(by))
            if num_partitions
            else union_df
        ),
        by,
        *(
            f"bool_or(_side = {index}) AS has_{name}"
            for index, name in enumerate(sides)
        ),
        *sum_columns(*(name for side in sides.values() for name in side.amounts)),
    )


def compare_totals_by_key(
    actual_df: DataFrame,
    expected_df: DataFrame,
    amounts: Mapping[str, str],
    by: str,
    tolerance: str = "0",
) -> DataFrame:
    """Return every key in either table with both totals and a ``fails`` flag. Passing keys are kept for counting.

    ``amounts`` maps a column of ``actual_df`` to an expression over ``expected_df``, whose total is returned as
    ``expected_<column>``. A key fails if any difference, rounded to pence, exceeds the tolerance.
    """
    totals_df = reconcile_sides(
        by,
        actual=ReconciliationSide(actual_df, {name: name for name in amounts}),
        expected=ReconciliationSide(
            expected_df,
            {f"expected_{name}": amount for name, amount in amounts.items()},
        ),
    )
    mismatch_condition = " OR ".join(
        beyond(round_money(f"{name} - expected_{name}"), tolerance) for name in amounts
    )
    return totals_df.selectExpr("*", f"{mismatch_condition} AS fails")
