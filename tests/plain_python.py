"""Pure-Python reference implementation of the type casting rules, for value-by-value comparisons."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from tallyhouse.sources.staging import ColumnKind


def _parse_number(text: str) -> Decimal | None:
    cleaned = text.replace(",", "")
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cleaned, re.ASCII)
        or abs(Decimal(cleaned)) > 10**15
    ):
        return None
    rounded = Decimal(cleaned).quantize(
        Decimal("0.0001"), ROUND_HALF_UP, Context(prec=50)
    )
    return rounded if abs(rounded) < 10**14 else None


def _parse_date(text: str) -> date | None:
    try:
        return (
            date(*map(int, text.split("-")))
            if re.fullmatch(r"\d{4}-\d\d?-\d\d?", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def typed(raw_value: str | None, kind: ColumnKind) -> object:
    text = (raw_value or "").strip(" ")
    if not text:
        return None
    match kind:
        case ColumnKind.TEXT:
            return text
        case ColumnKind.CODE:
            return text.upper()
        case ColumnKind.NUMBER:
            return _parse_number(text)
        case ColumnKind.INTEGER:
            number = _parse_number(text)
            int_value = (
                None if number is None else int(number.quantize(1, ROUND_HALF_UP))
            )
            return (
                int_value
                if int_value is not None and -(2**31) <= int_value < 2**31
                else None
            )
        case ColumnKind.DAY:
            return _parse_date(text)
        case ColumnKind.PERIOD:
            return _parse_date(f"{text}-1")
        case ColumnKind.FLAG:
            bool_by_literal = dict.fromkeys(
                ["true", "t", "1", "yes", "y"], True
            ) | dict.fromkeys(["false", "f", "0", "no", "n"], False)
            return bool_by_literal.get(text.lower())
