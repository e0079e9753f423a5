"""Month arithmetic. A month is represented by its first day."""

from collections.abc import Collection
from datetime import date

from tallyhouse.functions.sql import literal, is_in


def trunc_to_month(date_expr: str) -> str:
    return f"trunc({date_expr}, 'MM')"


def month_index(date_expr: str) -> str:
    """Return the number of months since January of year 0, so that subtracting two indexes gives calendar months."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_diff(start_date: str, end_date: str) -> str:
    return f"({month_index(end_date)} - {month_index(start_date)})"


def format_period(date_expr: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"left(string({date_expr}), 7)"


def format_period_or_undated(date_expr: str) -> str:
    return f"coalesce({format_period(date_expr)}, 'UNDATED')"


def is_in_months(month: str, months: Collection[date | None]) -> str:
    """Build a null-safe membership test in which ``None`` matches a null month. Never evaluates to null."""
    non_null_months = list(filter(None, months))
    return f"if({month} IS NULL, {literal(None in months)}, {is_in(month, non_null_months) if non_null_months else 'false'})"
