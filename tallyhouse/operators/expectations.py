"""Declarative data quality expectations on columns and rows, evaluated with as few scans as possible."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import holds, literal, names, is_in
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.frames import (
    fan_out,
    filter_without_pushdown,
    stack,
    aggregate_by,
    unpivot,
)
from tallyhouse.operators.gauges import ObservedMetrics
from tallyhouse.operators.joins import salted_lookup
from tallyhouse.sources.scratch import materialise

# Broadcast orphaned foreign key values up to this size. Above it, fall back to a salted shuffle join.
BROADCAST_BYTES = 2**23
_ROW_BYTES = 96


@dataclass(frozen=True)
class Expectation:
    """A data quality test declared on a table."""

    test: str
    subject: str
    """The column or columns under test, or the name of a rule."""
    fails_if: str = ""
    """The SQL failure condition, for row-level tests."""
    parent: tuple[str, str] | None = None
    """The parent table name and key column, for relationship tests."""


def not_null(columns: str) -> list[Expectation]:
    return [
        Expectation("not_null", column, f"{column} IS NULL")
        for column in names(columns)
    ]


def unique(key: str) -> Expectation:
    """Expect the comma-separated key to be unique. Each row after the first for a key counts as a failure."""
    return Expectation("unique", key)


def accepted_values(column: str, values: Iterable[object]) -> Expectation:
    """Expect the column to be null or one of the given values."""
    return Expectation("accepted_values", column, f"NOT {is_in(column, values)}")


def relationship(
    column: str, parent_table: str, parent_key: str | None = None
) -> Expectation:
    """Expect the column to be null or to match a key in the parent table."""
    return Expectation(
        "relationship", column, parent=(parent_table, parent_key or column)
    )


def rule(name: str, condition: str) -> Expectation:
    """Expect every row to satisfy the condition. A null result counts as a failure."""
    return Expectation("rule", name, f"NOT {holds(condition)}")


def any_failure(expectations: Iterable[Expectation]) -> str:
    """Build a SQL predicate, never null, that is true if a row fails any of these row-level expectations."""
    return holds(" OR ".join(f"({exp.fails_if})" for exp in expectations) or "false")


def failed_tests(expectations: Iterable[Expectation]) -> str:
    """Build a SQL array naming the row-level expectations that a row fails, such as ``not_null(currency)``."""
    label_exprs = (
        f"if({exp.fails_if}, {literal(f'{exp.test}({exp.subject})')}, NULL)"
        for exp in expectations
    )
    return f"array_compact(array({', '.join(label_exprs)}))"


def _find_orphans(
    df: DataFrame,
    key: str,
    relationships: Sequence[Expectation],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Check referential integrity on distinct foreign key values, rescanning the rows only for failing columns."""

    def unpivot_foreign_keys(columns: Iterable[str]) -> DataFrame:
        unpivot_expr = unpivot(
            "_subject", "_value", {column: f"string({column})" for column in columns}
        )
        return df.selectExpr("*", unpivot_expr).filter("_value IS NOT NULL")

    parent_key_dfs = (
        parents[table].selectExpr(
            f"{literal(column)} AS _subject", f"string({parent_key}) AS _value"
        )
        for column, (table, parent_key) in (
            (exp.subject, exp.parent) for exp in relationships
        )
    )
    foreign_keys_df = unpivot_foreign_keys(
        exp.subject for exp in relationships
    ).selectExpr("_subject", "_value", "1 AS uses")
    counts_df = aggregate_by(
        stack(foreign_keys_df, *parent_key_dfs),
        "_subject, _value",
        "sum(uses) AS uses",
        "every(uses <=> 1) AS is_lost",
    )
    orphans_df = counts_df.filter("is_lost")
    metrics = {}
    if key:
        observer = ObservedMetrics(
            orphans_df,
            {
                "columns": "collect_set(_subject)",
                "bytes": f"sum(octet_length(_value) + {_ROW_BYTES})",
            },
        )
        orphans_df = materialise(observer.rows, "orphans")
        metrics = observer.read()
    if failing_cols := sorted(metrics.get("columns", ())):
        evidence_fields = {
            column: ", ".join(dict.fromkeys([*names(key), column]))
            for column in failing_cols
        }
        cases = " ".join(
            f"WHEN {literal(column)} THEN to_json(struct({fields}))"
            for column, fields in evidence_fields.items()
        )
        if metrics["bytes"] <= BROADCAST_BYTES:
            orphans_df = unpivot_foreign_keys(failing_cols).join(
                F.broadcast(orphans_df), ["_subject", "_value"], "left_semi"
            )
        else:
            orphans_df = salted_lookup(
                unpivot_foreign_keys(failing_cols),
                orphans_df,
                "_subject, _value",
                key,
                "left_semi",
            )
        result_exprs = "1L AS failing_rows", f"CASE _subject {cases} END AS evidence"
    else:
        result_exprs = (
            "uses AS failing_rows",
            "to_json(map(_subject, _value)) AS evidence",
        )
    return orphans_df.selectExpr(
        "'relationship' AS test", "_subject AS subject", *result_exprs
    )


def find_failures(
    df: DataFrame,
    key: str,
    expectations: Sequence[Expectation],
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one row per failure, with ``test``, ``subject``, a ``failing_rows`` count and ``evidence`` as JSON.

    All row-level tests share one scan, as do all relationship tests. ``key`` identifies each orphaned row in
    the evidence. Without a key, orphans are reported per distinct value, which is cheaper.
    """
    failure_dfs = []
    if row_level := [exp for exp in expectations if exp.fails_if]:
        test_exprs = (
            [literal(exp.test), literal(exp.subject), exp.fails_if] for exp in row_level
        )
        invalid_df = filter_without_pushdown(df, any_failure(row_level))
        row_failures_df = invalid_df.selectExpr(
            "struct(*) AS row", fan_out("test, subject, fails", *test_exprs)
        ).filter("fails")
        failure_dfs.append(
            row_failures_df.selectExpr(
                "test", "subject", "1L AS failing_rows", "to_json(row) AS evidence"
            )
        )
    if relationships := [exp for exp in expectations if exp.parent]:
        failure_dfs.append(_find_orphans(df, key, relationships, parents))
    failure_dfs += (
        find_duplicate_keys(df, exp.subject).selectExpr(
            "'unique' AS test",
            f"{literal(exp.subject)} AS subject",
            "row_count - 1 AS failing_rows",
            "to_json(struct(*)) AS evidence",
        )
        for exp in expectations
        if exp.test == "unique"
    )
    return stack(*failure_dfs)
