"""Densify sparse facts into monthly series without gaps.

Months are generated by exploding each row, never by joining to a calendar table. The windows here run over
data already reduced to one or two rows per key and month, so window partitions stay small for any key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import month_diff
from tallyhouse.functions.sql import names, sum_columns
from tallyhouse.operators.frames import (
    assign,
    stack,
    aggregate_by,
    with_global_aggregates,
)


def list_months(df: DataFrame, column: str) -> list[date | None]:
    """Collect a column's distinct months, sorted with None last. The calendar bounds the size of the result."""
    return sorted(
        (month for (month,) in df.select(column).distinct().collect()),
        key=lambda month: month or date.max,
    )


def explode_months(df: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Explode each row into one row per month from ``first_month`` to ``last_month``, dropping empty ranges.

    Sets ``month`` and ``months_elapsed``, which is 0 in the first month.
    """
    spans_df = df.selectExpr(
        "*",
        f"{first_month} AS _first",
        f"{month_diff(first_month, last_month)} AS _span",
    )
    exploded_df = spans_df.selectExpr(
        "*", "explode(if(_span >= 0, sequence(0, _span), NULL)) AS months_elapsed"
    )
    return assign(exploded_df, month="add_months(_first, months_elapsed)").drop(
        "_first", "_span"
    )


def running_aggregate(aggregate: str, keys: str, order: str = "month") -> str:
    """Build SQL for a running aggregate per key, up to and including the current row."""
    return f"{aggregate} OVER (PARTITION BY {keys} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"


def previous(column: str, keys: str) -> str:
    """Build SQL for the column's value in the key's previous row, ordered by month."""
    return f"lag({column}) OVER (PARTITION BY {keys} ORDER BY month)"


def valid_to_month(keys: str, last_month: str, order: str = "month") -> str:
    """Build SQL for the month before the key's next row, or ``last_month`` if there is none."""
    return f"coalesce(add_months(lead(month) OVER (PARTITION BY {keys} ORDER BY {order}), -1), {last_month})"


def forward_fill_months(
    changes_df: DataFrame, keys: str, last_month: str, order: str = "month"
) -> DataFrame:
    """Forward-fill each row monthly until the key's next row, or through ``last_month`` if there is none.

    Only the sparse rows are shuffled and sorted; the dense series is generated after the last shuffle.
    If a key has several rows in one month, the last by ``order`` is carried forward.
    """
    bounded_df = changes_df.selectExpr(
        "*", f"{valid_to_month(keys, last_month, order)} AS _until"
    )
    return explode_months(bounded_df, "month", "_until").drop("_until")


def fill_months(
    df: DataFrame,
    keys: str,
    measures: Sequence[str],
    *extra_aggregates: str,
    in_every: str | None = None,
) -> DataFrame:
    """Sum the measures for every key and month across the full date range, filling gaps with 0.

    ``extra_aggregates`` are additional aggregate expressions. ``in_every`` names a low-cardinality column, such
    as the currency; each key then gets a series for every distinct value of that column.
    """
    series_keys = names(keys)
    global_aggregates = {"first_month": "min(month)", "last_month": "max(month)"}
    if in_every:
        global_aggregates["choices"] = f"collect_set({in_every})"
    keys_df = with_global_aggregates(
        df.selectExpr(*series_keys).distinct(), df, **global_aggregates
    )
    if in_every:
        keys_df = keys_df.selectExpr("*", f"explode(choices) AS {in_every}")
        series_keys.append(in_every)
    spine_df = explode_months(keys_df, "first_month", "last_month").selectExpr(
        "month", *series_keys
    )
    return aggregate_by(
        stack(df, spine_df),
        ["month", *series_keys],
        *sum_columns(*measures),
        *extra_aggregates,
    )
