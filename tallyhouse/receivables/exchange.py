"""Convert receipts to GBP at monthly average exchange rates."""

from pyspark.sql import DataFrame

from tallyhouse.functions.casts import to_number
from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.money import round_money
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import Table
from tallyhouse.sources.extracts import PAYMENTS
from tallyhouse.sources.masters import RATES


def average_rates(quotes: DataFrame) -> DataFrame:
    """Average daily or monthly quotes into one rate per currency and month. Invalid quotes are ignored."""
    parsed_quotes = quotes.selectExpr(
        "*", f"{to_number('rate_to_gbp', places=6)} AS quote"
    )
    return aggregate_by(
        parsed_quotes.filter(
            "quote > 0 AND rate_date IS NOT NULL AND currency <> 'UNKNOWN'"
        ),
        ["currency", f"{trunc_to_month('rate_date')} AS month"],
        "round(avg(quote), 6) AS rate",
    )


MONTHLY_RATES = Table("monthly_rates", average_rates, [RATES], key="currency, month")


def convert_receipts(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each receipt at its month's rate and compare the result with its recorded GBP amount.

    ``rates`` has one ``rate`` to GBP per ``currency`` and ``month``. There is no fallback to another
    month: a receipt with no rate is kept, left unconverted and flagged as ``rate_missing``.
    """
    payments_with_month = payments.selectExpr(
        "*", f"{trunc_to_month('payment_date')} AS month"
    )
    rate_lookup = rates.selectExpr("currency", "month", "rate AS quoted_rate")
    # Split the rate into fractional and integer parts to keep the product within 38 digits of precision,
    # so Spark does not round the intermediate result.
    converted_amount = """cast(payment_amount_local * cast(rate % 1 AS decimal(6,6)) AS decimal(37,10))
        + cast(payment_amount_local * cast(rate - rate % 1 AS decimal(19,0)) AS decimal(37,10))"""
    return lookup(payments_with_month, rate_lookup, "currency, month").selectExpr(
        "payment_id",
        "currency",
        "month",
        "cast(if(currency = 'GBP', 1, quoted_rate) AS decimal(38,6)) AS rate",
        f"{round_money(converted_amount)} AS converted_gbp",
        "payment_amount_gbp - converted_gbp AS difference_gbp",
        "rate IS NULL AS rate_missing",
    )


CONVERTED_RECEIPTS = Table(
    "converted_receipts",
    convert_receipts,
    [
        PAYMENTS.only(
            "payment_date, currency, payment_amount_local, payment_amount_gbp"
        ),
        MONTHLY_RATES,
    ],
    key="payment_id",
    columns="""payment_id string, currency string, month date, rate decimal(38,6), converted_gbp money,
        difference_gbp money, rate_missing boolean""",
)


def list_missing_rates(converted: DataFrame) -> DataFrame:
    """Return the currency and month pairs for which treasury has yet to supply a rate."""
    return aggregate_by(
        converted.filter("rate_missing"), "currency, month", "count(*) AS payment_count"
    )


MISSING_RATES = Table(
    "missing_rates", list_missing_rates, [CONVERTED_RECEIPTS], key="currency, month"
)
