"""Exact monetary arithmetic, tolerance checks and safe division."""

# Every amount is stored in both the row's local currency and GBP.
AMOUNT_SUFFIXES = ("local", "gbp")

PENNY = "0.01"


def both(*templates: str) -> list[str]:
    """Expand each template for both currencies, e.g. ``total_*`` becomes ``total_local`` and ``total_gbp``."""
    return [
        template.replace("_*", f"_{suffix}")
        for suffix in AMOUNT_SUFFIXES
        for template in templates
    ]


def all_currencies_match(condition: str) -> str:
    """Check that the condition is true for both the local and GBP amounts."""
    return "(" + " AND ".join(f"({predicate})" for predicate in both(condition)) + ")"


def any_currency_matches(condition: str) -> str:
    """Check that the condition is true for either the local or GBP amounts."""
    return "(" + " OR ".join(f"({predicate})" for predicate in both(condition)) + ")"


def round_money(amount: str) -> str:
    """Round a decimal to two places, half away from zero."""
    return f"round({amount}, 2)"


def beyond(amount: str, tolerance: str = PENNY) -> str:
    """Check whether the absolute amount exceeds the tolerance."""
    return f"abs({amount}) > {tolerance}"


def verdict(failure_condition: str) -> str:
    return f"if({failure_condition}, 'FAIL', 'PASS')"


def safe_divide(numerator: str, divisor: str, otherwise: str = "NULL") -> str:
    """Return the quotient as a double if the divisor is positive, else ``otherwise``."""
    return f"if(({divisor}) > 0, double({numerator}) / double({divisor}), {otherwise})"


def safe_divide_signed(numerator: str, divisor: str, otherwise: str = "NULL") -> str:
    """Return the quotient as a double if the divisor is non-zero, else ``otherwise``."""
    return f"if(({divisor}) <> 0, double({numerator}) / double({divisor}), {otherwise})"


def prorate(amount: str, weight: str, total_weight: str, places: int = 2) -> str:
    """Compute ``amount * weight / total_weight``, rounding once, half away from zero.

    High-precision decimal division rounds to six places, and rounding again can be off by one in the last
    place. Subtracting the remainder first makes the division exact. Inputs may have up to four decimal
    places, and ``total_weight`` must be non-zero.
    """

    def to_scaled_integer(value: str) -> str:
        return f"cast(cast({value} AS decimal(32,4)) * 10000 AS decimal(32,0))"

    product = f"{to_scaled_integer(amount)} * {to_scaled_integer(weight)} * {10 ** max(places - 3, 0)}"
    divisor = f"({to_scaled_integer(total_weight)} * {10 ** max(3 - places, 0)})"
    quotient_with_guard_digit = f"({product} - {product} % {divisor}) / {divisor}"
    return f"cast(string({quotient_with_guard_digit}) || 'e-{places + 1}' AS decimal(32,{places}))"
