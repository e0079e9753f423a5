"""List prices from an effective-dated price book."""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import case_when
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.tables import Table
from tallyhouse.sources.extracts import SUBSCRIPTIONS
from tallyhouse.sources.masters import PRICES


def look_up_prices(subscriptions: DataFrame, price_book: DataFrame) -> DataFrame:
    """Price each subscription from the latest active row for its product, segment and currency.

    If there is no match, fall back to the GBP price for the same product and segment, without currency conversion.
    Ties on effective date are broken by the highest ``price_id``.
    """
    join_key = "product_id, customer_segment"
    latest_prices = aggregate_by(
        price_book.filter("is_active AND effective_date IS NOT NULL"),
        f"{join_key}, currency",
        "max(struct(effective_date, price_id, list_price, currency)) AS local_price",
    )
    gbp_prices = (
        latest_prices.filter("currency = 'GBP'")
        .drop("currency")
        .withColumnRenamed("local_price", "gbp_price")
    )
    source_expr = case_when(
        {"LOCAL": "local_price IS NOT NULL", "GBP_FALLBACK": "gbp_price IS NOT NULL"},
        "MISSING",
    )
    with_prices = lookup(
        lookup(subscriptions, latest_prices, f"{join_key}, currency"),
        gbp_prices,
        join_key,
    )
    return with_prices.selectExpr(
        "*", "coalesce(local_price, gbp_price) AS price"
    ).selectExpr(
        "subscription_id",
        f"{source_expr} AS price_source",
        "price.currency AS price_currency",
        "price.list_price",
        "price.effective_date",
    )


SUBSCRIPTION_PRICES = Table(
    "subscription_prices",
    look_up_prices,
    [SUBSCRIPTIONS.only("product_id, customer_segment, currency"), PRICES],
    key="subscription_id",
    columns="""subscription_id string, price_source string, price_currency string, list_price decimal(18,4),
        effective_date date""",
)
