"""Operators on month intervals: rows that cover ``month`` through ``last_month``, inclusive.

Both operators work on interval endpoints, so their cost does not depend on interval length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import names, total
from tallyhouse.operators.frames import assign, fan_out, aggregate_by
from tallyhouse.operators.months import forward_fill_months, running_aggregate


def merge_intervals(intervals_df: DataFrame, keys: str) -> DataFrame:
    """Return non-overlapping intervals that cover the same months for each key. Other columns are dropped.

    Only the longest interval per key and start month is kept, so each window partition has at most one row per month.
    """
    longest_df = aggregate_by(
        intervals_df, f"{keys}, month", "max(last_month) AS last_month"
    )
    preceding_window = f"PARTITION BY {keys} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    trimmed_df = assign(
        longest_df,
        month=f"greatest(month, add_months(max(last_month) OVER ({preceding_window}), 1))",
    )
    return trimmed_df.filter("month <= last_month")


def sum_intervals_by_month(
    intervals_df: DataFrame, keys: str, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures over the active intervals for each key and month. Months with no active interval are omitted.

    Each interval adds its measures in its first month and subtracts them after its last. Nulls count as 0.
    """
    endpoints_expr = fan_out(
        "month, _opens", ["month", "true"], ["add_months(last_month, 1)", "false"]
    )
    sum_cols = [*measures, "_spells"]
    deltas_df = aggregate_by(
        intervals_df.filter("month <= last_month").selectExpr(
            *names(keys), *measures, "1 AS _spells", endpoints_expr
        ),
        f"{keys}, month",
        *(f"{total(f'if(_opens, {name}, -{name})')} AS {name}" for name in sum_cols),
    )
    running_totals_df = assign(
        deltas_df,
        **{name: running_aggregate(f"sum({name})", keys) for name in sum_cols},
    )
    return (
        forward_fill_months(running_totals_df, keys, "month")
        .filter("_spells > 0")
        .select(*names(keys), "month", *measures)
    )
