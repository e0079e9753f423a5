"""Helpers for building Spark SQL expression strings.

The library uses SQL strings for expressions throughout. Each one is sent to the JVM in a single call,
which keeps planning time low for wide finance tables.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal


def literal(value: object) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${name} so that Spark's variable substitution does not replace it with a config value.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, Decimal):
        return f"{value:f}"
    if isinstance(value, int):
        return str(value).lower()
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def quoted(column: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def names(text: str) -> list[str]:
    """Split a comma-separated string into trimmed, non-empty names."""
    return [name.strip() for name in text.split(",") if name.strip()]


def holds(condition: str) -> str:
    """Evaluate a condition, treating null as false."""
    return f"coalesce({condition}, false)"


def is_in(expression: str, values: Iterable[object]) -> str:
    return f"{expression} IN ({', '.join(map(literal, values))})"


def between(expression: str, lower_bound: object, upper_bound: object) -> str:
    return f"{expression} BETWEEN {literal(lower_bound)} AND {literal(upper_bound)}"


def map_lookup(
    expression: str, mapping: Mapping[object, object], default: object = None
) -> str:
    """Build a CASE expression that looks up ``expression`` in ``mapping``, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} ELSE {literal(default)} END"


def case_when(conditions: Mapping[object, str], default: object = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true, or ``default``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def total(expression: str, where: str | None = None) -> str:
    """Sum an expression with an optional filter, returning 0 instead of null."""
    return (
        f"coalesce(sum({expression}){f' FILTER (WHERE {where})' if where else ''}, 0)"
    )


def sum_columns(*columns: str) -> list[str]:
    """Sum each column and alias the result to the original column name."""
    return [f"{total(column)} AS {column}" for column in columns]


def coalesce_zero(*columns: str) -> list[str]:
    """Replace nulls with 0 in each column, preserving the column name."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def concat_distinct(expression: str, separator: str) -> str:
    """Concatenate a group's distinct non-null values in sorted order, returning null if there are none."""
    distinct_values = f"collect_set({expression})"
    return f"CASE WHEN size({distinct_values}) > 0 THEN array_join(sort_array({distinct_values}), {literal(separator)}) END"
