"""Data quality checks over DataFrames. Each check returns its failing rows, so an empty result is a pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.money import beyond, verdict
from tallyhouse.functions.sql import holds, literal, names, quoted, total
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.operators.months import previous


def violations(rows: DataFrame, rule: str) -> DataFrame:
    """Return the rows for which the rule evaluates to false or null."""
    return rows.filter(f"NOT {holds(rule)}")


def find_duplicate_keys(rows: DataFrame, key: str, *measures: str) -> DataFrame:
    """Return the key values that occur more than once, with their ``row_count``."""
    return aggregate_by(rows, key, "count(*) AS row_count", *measures).filter(
        "row_count > 1"
    )


def find_nonzero_groups(
    rows: DataFrame, by: str, amounts: Sequence[str], tolerance: str = "0"
) -> DataFrame:
    """Return the groups in which any amount does not net to zero, within the tolerance."""
    net_exprs = {
        f"net_{index}": total(amount) for index, amount in enumerate(amounts, 1)
    }
    grouped_df = aggregate_by(
        rows, by, *(f"{expr} AS {name}" for name, expr in net_exprs.items())
    )
    return grouped_df.filter(" OR ".join(beyond(name, tolerance) for name in net_exprs))


def reconcile_totals(
    left_df: DataFrame,
    right_df: DataFrame,
    amounts: Mapping[str, str],
    by: str = "",
    tolerance: str = "0",
) -> DataFrame:
    """Return the groups whose totals differ between two tables. A group missing from one side counts as 0 there.

    ``amounts`` maps an expression over ``left_df`` to one over ``right_df``. Both sides are summed in a single
    aggregation with opposite signs, which avoids a join.
    """
    diff_cols = [f"gap_{index}" for index in range(len(amounts))]
    union_df = stack(
        left_df.selectExpr(
            *names(by),
            *(f"{amount} AS {name}" for amount, name in zip(amounts, diff_cols)),
        ),
        right_df.selectExpr(
            *names(by),
            *(
                f"-({amount}) AS {name}"
                for amount, name in zip(amounts.values(), diff_cols)
            ),
        ),
    )
    return find_nonzero_groups(union_df, by, diff_cols, tolerance)


def find_continuity_breaks(
    rows: DataFrame, keys: str, balances: Mapping[str, str]
) -> DataFrame:
    """Return the monthly rows whose opening balance differs from the previous row's closing balance.

    ``balances`` maps each opening balance column to its closing balance column.
    """
    break_condition = " OR ".join(
        f"{opening} <> coalesce({previous(closing, keys)}, 0)"
        for opening, closing in balances.items()
    )
    return (
        rows.selectExpr("*", f"{break_condition} AS _broken")
        .filter("_broken")
        .drop("_broken")
    )


def checksum(rows: DataFrame) -> DataFrame:
    """Return one row with the ``row_count`` and an order-independent ``checksum``, without shuffling the input."""
    # Spark's hash functions skip nulls, so prefix each value with a null indicator.
    hash_inputs = ", ".join(
        f"isnull({quoted(name)}), {quoted(name)}" for name in rows.columns
    )
    return rows.selectExpr(
        "count(*) AS row_count",
        f"sum(cast(xxhash64({hash_inputs}) AS decimal(28,0))) AS checksum",
    )


def compare_rows(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return one row with the left ``row_count`` and the number of unmatched ``differing_rows``, counting duplicates."""
    union_df = left_df.selectExpr("*", "true AS _is_left").unionByName(
        right_df.selectExpr("*", "false AS _is_left")
    )
    counts_df = aggregate_by(
        union_df,
        left_df.columns,
        "count_if(_is_left) AS _left",
        "count_if(NOT _is_left) AS _right",
    )
    return counts_df.selectExpr(
        f"{total('_left')} AS row_count",
        f"{total('abs(_left - _right)')} AS differing_rows",
    )


def count_failures(failures: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of ``failures`` for each named check, using a single query plan."""
    return stack(
        *(
            df.selectExpr(f"{literal(name)} AS check_name", "count(*) AS failures")
            for name, df in failures.items()
        )
    )


def overall_verdict(results: DataFrame) -> DataFrame:
    """Summarise the ``status`` of all checks in one row. Any FAIL fails the overall verdict; a WARN does not."""
    return results.selectExpr(
        "count(*) AS checks",
        "count_if(status = 'FAIL') AS failed",
        "count_if(status = 'WARN') AS warned",
    ).selectExpr("*", f"{verdict('failed > 0')} AS verdict")
