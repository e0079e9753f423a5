"""Safe casts for raw string columns. Invalid values become null instead of raising an error.

Spark's built-in casts are too lenient for finance data: they accept a timestamp or a bare year as a date
and ignore tabs and line breaks. Each value is therefore validated against a regex before it is cast.
"""

from tallyhouse.functions.sql import is_in

# Accepted boolean strings, matched case-insensitively.
TRUE_STRINGS = ("true", "t", "1", "yes", "y")
FALSE_STRINGS = ("false", "f", "0", "no", "n")

# The number pattern only checks the allowed characters and exponent length; the cast validates the syntax.
_NUMBER_PATTERN = r"^ *[-+0-9.,]++(?:[eE][-+,0]*+[0-9,]{0,5})? *\z"
_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d?-\d\d? *\z"
_PERIOD_PATTERN = r"^ *(?!0000)\d{4}-\d\d? *\z"


def to_text(column: str) -> str:
    """Trim surrounding spaces and convert empty strings to null."""
    return f"if(trim({column}) = '', NULL, trim({column}))"


def to_code(column: str) -> str:
    """Normalise an identifier or code by trimming it and converting it to upper case."""
    return f"upper({to_text(column)})"


def to_number(column: str, places: int = 4) -> str:
    """Parse an 18-digit decimal, rounding half away from zero. Accepts thousands separators (commas) and exponents."""
    cast_expr = f"try_cast(replace({column}, ',', '') AS decimal(18,{places}))"
    # Fast path: every ledger line has a zero debit or credit, so half of all amounts skip parsing.
    return f"if({column} = '0.00', 0, if({column} RLIKE r'{_NUMBER_PATTERN}', {cast_expr}, NULL))"


def to_integer(column: str) -> str:
    """Parse a number and round it to a 32-bit integer."""
    return f"try_cast(round({to_number(column)}) AS int)"


def to_day(column: str) -> str:
    """Parse a valid year-month-day date, with or without leading zeros."""
    return f"if({column} RLIKE r'{_DATE_PATTERN}', try_cast({column} AS date), NULL)"


def to_period(column: str) -> str:
    """Parse a year-month string as the first day of that month."""
    return f"if({column} RLIKE r'{_PERIOD_PATTERN}', try_cast({column} AS date), NULL)"


def to_flag(column: str) -> str:
    """Parse a boolean from any value in ``TRUE_STRINGS`` or ``FALSE_STRINGS``."""
    normalised = f"lower(trim({column}))"
    return (
        f"CASE WHEN {is_in(normalised, FALSE_STRINGS)} THEN false "
        f"WHEN {is_in(normalised, TRUE_STRINGS)} THEN true END"
    )
