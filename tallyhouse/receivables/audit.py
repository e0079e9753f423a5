"""Detect customer invoice defects from the invoice data, independently of the billing system's defect labels."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import beyond, all_currencies_match, round_money
from tallyhouse.functions.sql import case_when, literal, map_lookup
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.frames import stack, aggregate_by, unpivot
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.months import running_aggregate
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import EVENTS, INVOICE_LINES, INVOICES
from tallyhouse.subscriptions.billing import DEFAULT_TERM_DAYS, TAX_RATES

# Maps keywords in an invoice's payment terms to days of credit. The first matching entry is used.
TERM_KEYWORDS = {"receipt": 0, "90": 90, "60": 60}

_TERM_DAYS = case_when(
    {
        days: f"contains(lower(payment_terms), {literal(keyword)})"
        for keyword, days in TERM_KEYWORDS.items()
    },
    DEFAULT_TERM_DAYS,
)
_EXPECTED_TAX = round_money(
    f"subtotal_local * {map_lookup('currency', TAX_RATES, Decimal('0.00'))}"
)

# The SQL condition for each finding, keyed by the billing system's label for that defect.
FINDING_CONDITIONS = {
    "DUPLICATE_INVOICE": "original_id < invoice_id",
    "TAX_CALCULATION_ERROR": beyond(f"tax_amount_local - {_EXPECTED_TAX}"),
    "PAYMENT_TERM_MISMATCH": f"datediff(due_date, invoice_date) <> {_TERM_DAYS}",
    "ZERO_VALUE_INVOICE": all_currencies_match("total_* = 0"),
    "CURRENCY_MISMATCH": "mixes_currencies",
    "INVOICE_AFTER_CHURN": "follows_churn",
}

_BILLING_DAY_KEY = "subscription_id, invoice_date"


def date_lines(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    headers = invoices.selectExpr(
        "invoice_id", "invoice_date", "currency AS invoice_currency"
    )
    joined = lookup(lines, headers, "invoice_id", "inner").selectExpr(
        "*", "currency <> invoice_currency AS is_foreign"
    )
    return joined.select(
        "invoice_id",
        "invoice_date",
        "subscription_id",
        "line_amount_local",
        "is_foreign",
    )


AUDITED_LINES = Table(
    "audited_invoice_lines",
    date_lines,
    [
        INVOICE_LINES.only("invoice_id, subscription_id, currency, line_amount_local"),
        INVOICES.only("invoice_date, currency"),
    ],
    keep=Materialization.IF_SHARED,
)


def find_days_after_churn(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Return each subscription's billing dates where its latest non-defective event before that date was a churn.

    Events and lines are each reduced to one row per subscription and day before the as-of lookup, which keeps
    window partitions small even for skewed subscriptions.
    """
    last_event = "max(struct(coalesce(event_sequence, 0), event_id, lower(event_type) <=> 'churn' AS churns))"
    daily_events = aggregate_by(
        events.filter("NOT is_defect_flag"),
        ["subscription_id", "event_date AS day"],
        f"{last_event}.churns AS churns",
    )
    billing_days = lines.selectExpr("subscription_id", "invoice_date AS day").distinct()
    timeline = stack(daily_events, billing_days).filter(
        "subscription_id IS NOT NULL AND day IS NOT NULL"
    )
    # `churns` is null on billing rows, so they sort before events on the same day.
    last_churn_flag = running_aggregate(
        "last(churns, true)", "subscription_id", order="day, churns"
    )
    flagged = timeline.selectExpr(
        "subscription_id",
        "day AS invoice_date",
        "churns",
        f"{last_churn_flag} AS follows_churn",
    )
    return flagged.filter("churns IS NULL AND follows_churn").drop("churns")


DAYS_AFTER_CHURN = Table(
    "billing_days_after_churn",
    find_days_after_churn,
    [
        AUDITED_LINES,
        EVENTS.only(
            "subscription_id, event_date, event_sequence, event_type, is_defect_flag"
        ).loose(),
    ],
    key=_BILLING_DAY_KEY,
)


def describe_invoices(
    invoices: DataFrame, lines: DataFrame, days_after_churn: DataFrame
) -> DataFrame:
    """Enrich invoices with flags from their lines and ``contents``, an order-independent fingerprint of the lines.

    The fingerprint sums the lines' 128-bit hashes as two 64-bit halves. Sums support partial aggregation, so an
    invoice's lines never have to be collected in one task, however many there are.
    """
    line_hash = "md5(to_json(struct(subscription_id, line_amount_local)))"
    hash_sums = (
        f"sum(cast(conv(substring({line_hash}, {start}, 16), 16, 10) AS decimal(28,0)))"
        for start in (1, 17)
    )
    line_summary = aggregate_by(
        lookup(lines, days_after_churn, _BILLING_DAY_KEY),
        "invoice_id",
        f"concat_ws(':', count(*), {', '.join(hash_sums)}) AS contents",
        "bool_or(is_foreign) AS mixes_currencies",
        "bool_or(follows_churn) AS follows_churn",
    )
    return invoices.join(line_summary, "invoice_id", "left")


AUDITED_INVOICES = Table(
    "audited_invoices",
    describe_invoices,
    [
        INVOICES.only(
            """customer_id, invoice_date, due_date, payment_terms, currency, subtotal_local, tax_amount_local,
            total_local, total_gbp, defect_type"""
        ),
        AUDITED_LINES,
        DAYS_AFTER_CHURN,
    ],
    key="invoice_id",
    keep=Materialization.ALWAYS,
)


def list_findings(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and finding. Among duplicates, the lowest invoice ID is treated as the original."""
    duplicate_key = "customer_id, currency, invoice_date, contents"
    originals = find_duplicate_keys(
        invoices, duplicate_key, "min(invoice_id) AS original_id"
    )
    rule_results = lookup(invoices, originals, duplicate_key).selectExpr(
        "*", unpivot("finding", "is_found", FINDING_CONDITIONS)
    )
    return rule_results.filter("is_found").selectExpr(
        "*", "defect_type <=> finding AS is_labelled"
    )


BILLING_AUDIT = Table(
    "billing_audit",
    list_findings,
    [AUDITED_INVOICES],
    key="invoice_id, finding",
    columns="""invoice_id string, finding string, customer_id string, invoice_date date, total_gbp decimal(18,4),
        is_labelled boolean""",
)


def billing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return findings for duplicate, post-churn and zero-value invoices, and for incorrect tax, terms or currency."""
    return Warehouse(spark, source_dir).frame(BILLING_AUDIT)
