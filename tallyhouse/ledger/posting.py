"""Posting rules that turn subledger documents into balanced double-entry journals.

Each document is validated first and gets a rejection ``reason`` if it cannot be posted. A document is
posted in full or not at all, and rejected documents are reported with their reason.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import format_period
from tallyhouse.functions.money import (
    PENNY,
    both,
    all_currencies_match,
    any_currency_matches,
)
from tallyhouse.functions.sql import case_when, literal, map_lookup, is_in
from tallyhouse.ledger import accounts
from tallyhouse.operators.frames import fan_out, filter_without_pushdown, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.payables.ageing import IS_CLEARED
from tallyhouse.payables.facts import LINE_COUNT, sum_invoice_lines
from tallyhouse.plans.tables import Input, Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.recognition import POSTING_SCHEDULE
from tallyhouse.sources.extracts import (
    ALLOCATIONS,
    INVOICE_LINES,
    INVOICES,
    PAYMENTS,
    VENDOR_INVOICES,
    VENDOR_PAYMENTS,
)

ENTRY_KEY = "journal_id, account_code, source_id"
ENTRY_COLUMNS = """journal_id string, account_code string, source_id string, journal_date date, currency string,
    dc_indicator string, amount_local money, amount_gbp money"""

_CASH_ACCOUNT_EXPR = map_lookup("currency", accounts.CASH_BY_CURRENCY)
_IS_VALID_ALLOCATION = (
    f"NOT is_defect_flag AND {all_currencies_match('allocated_amount_* > 0')}"
)


def _validate_documents(
    documents: DataFrame,
    journal_prefix: str,
    id_expr: str,
    date_column: str,
    rejection_rules: Mapping[str, str],
) -> DataFrame:
    """Add each document's journal ID, journal date and first matching rejection reason (NULL if it is valid)."""
    common_rules = {
        "UNDATED": f"{date_column} IS NULL",
        "UNSUPPORTED_CURRENCY": f"NOT {is_in('currency', accounts.CASH_BY_CURRENCY)}",
    }
    return documents.selectExpr(
        "*",
        f"{id_expr} AS document_id",
        f"{literal(journal_prefix)} || document_id AS journal_id",
        f"{date_column} AS journal_date",
        f"{case_when(common_rules | dict(rejection_rules))} AS reason",
    )


def _debit_entry(account: str, amount: str, source: str = "document_id") -> list[str]:
    return [account, source, "'D'", *both(f"cast({amount} AS decimal(38,4))")]


def _credit_entry(account: str, amount: str, source: str = "document_id") -> list[str]:
    return [account, source, "'C'", *both(f"cast({amount} AS decimal(38,4))")]


def _build_journal_entries(reviewed: DataFrame, *entries: Sequence[str]) -> DataFrame:
    """Explode each valid row into the given entries, dropping those that are zero in both currencies."""
    columns = "account_code, source_id, dc_indicator, amount_local, amount_gbp"
    valid_rows = filter_without_pushdown(reviewed, "reason IS NULL")
    journal_entries = valid_rows.selectExpr(
        "journal_id", "journal_date", "currency", fan_out(columns, *entries)
    )
    return journal_entries.filter(any_currency_matches("amount_* <> 0"))


def review_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate invoices. The last line absorbs the residual (subtotal minus lines) and must stay non-negative."""
    is_negative = any_currency_matches("line_amount_* < 0")
    line_stats = aggregate_by(
        lines,
        "invoice_id",
        "bool_or(is_defect_flag) AS has_defective_line",
        f"count_if({is_negative}) AS negative_lines",
        *both("sum(line_amount_*) AS lines_*"),
        f"max(struct(invoice_line_id, line_amount_local, line_amount_gbp, {is_negative} AS is_negative)) AS last_line",
    )
    joined = invoices.join(line_stats, "invoice_id", "left").selectExpr(
        "*", *both("subtotal_* - lines_* AS residual_*")
    )
    rejection_rules = {
        "NO_LINES": "last_line IS NULL",
        "DEFECTIVE_HEADER": "is_defect_flag",
        "DEFECTIVE_LINE": "has_defective_line",
        "TOTAL_NOT_POSITIVE": any_currency_matches("total_* <= 0"),
        "TOTAL_DOES_NOT_ADD_UP": any_currency_matches(
            "total_* <> subtotal_* + tax_amount_*"
        ),
        "NEGATIVE_ENTRY": f"""negative_lines > int(last_line.is_negative)
            OR {any_currency_matches('tax_amount_* < 0 OR last_line.line_amount_* + residual_* < 0')}""",
    }
    return _validate_documents(
        joined, "GL-INV-", "invoice_id", "invoice_date", rejection_rules
    ).selectExpr(
        "document_id",
        "journal_id",
        "journal_date",
        "currency",
        "reason",
        "last_line.invoice_line_id AS last_line_id",
        *both("total_*", "tax_amount_*", "residual_*"),
    )


def journalise_invoices(reviewed: DataFrame, lines: DataFrame) -> DataFrame:
    """Debit receivables with the total; credit tax per invoice and deferred revenue per line."""
    line_amounts = lines.selectExpr(
        "invoice_id AS document_id", "invoice_line_id", *both("line_amount_*")
    )
    deferred_expr = "line_amount_* + if(invoice_line_id = last_line_id, residual_*, 0)"
    header_entries = _build_journal_entries(
        reviewed,
        _debit_entry(literal(accounts.RECEIVABLES), "total_*"),
        _credit_entry(literal(accounts.TAX), "tax_amount_*"),
    )
    line_entries = _build_journal_entries(
        lookup(line_amounts, reviewed, "document_id", "inner"),
        _credit_entry(
            literal(accounts.DEFERRED_REVENUE), deferred_expr, source="invoice_line_id"
        ),
    )
    return header_entries.unionByName(line_entries)


def review_receipts(payments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Validate receipts, allowing over-allocation of up to a penny. Defective allocations and refunds are ignored."""
    applied_totals = aggregate_by(
        allocations.filter(_IS_VALID_ALLOCATION),
        "payment_id",
        *both("sum(allocated_amount_*) AS applied_*"),
    )
    joined = payments.join(applied_totals, "payment_id", "left").selectExpr(
        "*", *both("payment_amount_* - coalesce(applied_*, 0) AS unapplied_*")
    )
    rejection_rules = {
        "DEFECTIVE": "is_defect_flag",
        "AMOUNT_NOT_POSITIVE": any_currency_matches("payment_amount_* <= 0"),
        "OVER_ALLOCATED": any_currency_matches(f"unapplied_* < -{PENNY}"),
    }
    return _validate_documents(
        joined, "GL-PAY-", "payment_id", "payment_date", rejection_rules
    ).selectExpr(
        "document_id",
        "journal_id",
        "journal_date",
        "currency",
        "reason",
        *both("payment_amount_*", "unapplied_*"),
    )


def journalise_receipts(reviewed: DataFrame, allocations: DataFrame) -> DataFrame:
    """Debit cash; credit receivables for each allocation, and unapplied cash for the remainder."""
    allocated_amounts = allocations.filter(_IS_VALID_ALLOCATION).selectExpr(
        "payment_id AS document_id", "allocation_id", *both("allocated_amount_*")
    )
    header_entries = _build_journal_entries(
        reviewed,
        _debit_entry(_CASH_ACCOUNT_EXPR, "payment_amount_*"),
        _credit_entry(literal(accounts.UNAPPLIED_CASH), "greatest(unapplied_*, 0)"),
    )
    allocation_entries = _build_journal_entries(
        lookup(allocated_amounts, reviewed, "document_id", "inner"),
        _credit_entry(
            literal(accounts.RECEIVABLES), "allocated_amount_*", source="allocation_id"
        ),
    )
    return header_entries.unionByName(allocation_entries)


def review_recognition(schedule: DataFrame) -> DataFrame:
    """Validate the recognition schedule, rejecting negative amounts (credits) and zero-amount months."""
    rejection_rules = {
        "NEGATIVE_AMOUNT": any_currency_matches("recognised_* < 0"),
        "NOTHING_TO_POST": all_currencies_match("recognised_* = 0"),
    }
    return _validate_documents(
        schedule,
        "GL-REV-",
        f"invoice_line_id || '-' || {format_period('month')}",
        "month",
        rejection_rules,
    )


def journalise_recognition(reviewed: DataFrame) -> DataFrame:
    """Debit deferred revenue with each month's recognised amount; credit current or legacy subscription revenue."""
    revenue_account = map_lookup(
        "line_type",
        {"Legacy Subscription": accounts.LEGACY_REVENUE},
        accounts.SUBSCRIPTION_REVENUE,
    )
    return _build_journal_entries(
        reviewed,
        _debit_entry(
            literal(accounts.DEFERRED_REVENUE), "recognised_*", source="invoice_line_id"
        ),
        _credit_entry(revenue_account, "recognised_*", source="invoice_line_id"),
    )


def review_vendor_invoices(invoices: DataFrame) -> DataFrame:
    """Validate vendor invoices. Input tax is not reclaimed, so the last line is grossed up to match the total."""
    gross_amount_exprs = ", ".join(
        both(
            f"line.line_amount_* + if(position = {LINE_COUNT} - 1, uncovered_*, 0) AS amount_*"
        )
    )
    with_expenses = invoices.selectExpr(
        "*", *both(f"total_* - {sum_invoice_lines('line_amount_*')} AS uncovered_*")
    ).selectExpr(
        "*",
        f"transform(invoice_lines, (line, position) -> struct(line.account_code, {gross_amount_exprs})) AS expenses",
    )
    rejection_rules = {
        "NO_LINES": f"{LINE_COUNT} = 0",
        "TOTAL_NOT_POSITIVE": any_currency_matches("total_* <= 0"),
        "NEGATIVE_ENTRY": f"exists(expenses, expense -> {any_currency_matches('expense.amount_* < 0')})",
    }
    return _validate_documents(
        with_expenses, "GL-VINV-", "vendor_invoice_id", "posting_date", rejection_rules
    ).selectExpr(
        "document_id",
        "journal_id",
        "journal_date",
        "currency",
        "reason",
        "expenses",
        *both("total_*"),
    )


def journalise_vendor_invoices(reviewed: DataFrame) -> DataFrame:
    """Debit each line's expense account; credit payables with the total."""
    lines = reviewed.selectExpr("*", "posexplode(expenses) AS (position, expense)")
    line_entries = _build_journal_entries(
        lines,
        _debit_entry(
            "expense.account_code",
            "expense.amount_*",
            source="document_id || '-' || (position + 1)",
        ),
    )
    return _build_journal_entries(
        reviewed, _credit_entry(literal(accounts.PAYABLES), "total_*")
    ).unionByName(line_entries)


def review_vendor_payments(payments: DataFrame) -> DataFrame:
    """Validate vendor payments. Only cleared payments are posted, whether or not they match an invoice."""
    rejection_rules = {
        "NOT_CLEARED": f"NOT {IS_CLEARED}",
        "AMOUNT_NOT_POSITIVE": any_currency_matches("payment_amount_* <= 0"),
    }
    return _validate_documents(
        payments, "GL-VPMT-", "vendor_payment_id", "payment_date", rejection_rules
    )


def journalise_vendor_payments(reviewed: DataFrame) -> DataFrame:
    """Debit payables; credit the bank account for the payment's currency."""
    return _build_journal_entries(
        reviewed,
        _debit_entry(literal(accounts.PAYABLES), "payment_amount_*"),
        _credit_entry(_CASH_ACCOUNT_EXPR, "payment_amount_*"),
    )


def list_rejections(reviewed: DataFrame) -> DataFrame:
    return filter_without_pushdown(reviewed, "reason IS NOT NULL").selectExpr(
        "document_id", "journal_date", "currency", "reason"
    )


_LINE_AMOUNTS = INVOICE_LINES.only(
    "invoice_id, line_amount_local, line_amount_gbp, is_defect_flag"
)
_ALLOCATED_AMOUNTS = ALLOCATIONS.only(
    "payment_id, allocated_amount_local, allocated_amount_gbp, is_defect_flag"
)
_PAYMENT_COLUMNS = "payment_date, currency, payment_amount_local, payment_amount_gbp"

VALIDATED_INVOICES = Table(
    "reviewed_invoices",
    review_invoices,
    [INVOICES, _LINE_AMOUNTS],
    keep=Materialization.ALWAYS,
)
VALIDATED_RECEIPTS = Table(
    "reviewed_receipts",
    review_receipts,
    [PAYMENTS.only(f"{_PAYMENT_COLUMNS}, is_defect_flag"), _ALLOCATED_AMOUNTS],
    keep=Materialization.ALWAYS,
)
VALIDATED_RECOGNITION = Table(
    "reviewed_recognition", review_recognition, [POSTING_SCHEDULE]
)
VALIDATED_VENDOR_INVOICES = Table(
    "reviewed_vendor_invoices",
    review_vendor_invoices,
    [
        VENDOR_INVOICES.only(
            """posting_date, currency, total_local, total_gbp, invoice_lines.account_code,
            invoice_lines.line_amount_local, invoice_lines.line_amount_gbp"""
        )
    ],
    keep=Materialization.ALWAYS,
)
VALIDATED_VENDOR_PAYMENTS = Table(
    "reviewed_vendor_payments",
    review_vendor_payments,
    [VENDOR_PAYMENTS.only(f"{_PAYMENT_COLUMNS}, payment_status")],
)


def _define_entries_table(
    name: str, build_entries: Callable[..., DataFrame], *inputs: Input
) -> Table:
    return Table(name, build_entries, inputs, ENTRY_KEY, ENTRY_COLUMNS)


INVOICE_ENTRIES = _define_entries_table(
    "post_customer_invoices", journalise_invoices, VALIDATED_INVOICES, _LINE_AMOUNTS
)
RECEIPT_ENTRIES = _define_entries_table(
    "post_customer_payments",
    journalise_receipts,
    VALIDATED_RECEIPTS,
    _ALLOCATED_AMOUNTS,
)
RECOGNITION_ENTRIES = _define_entries_table(
    "post_revenue_recognition", journalise_recognition, VALIDATED_RECOGNITION
)
VENDOR_INVOICE_ENTRIES = _define_entries_table(
    "post_vendor_invoices", journalise_vendor_invoices, VALIDATED_VENDOR_INVOICES
)
VENDOR_PAYMENT_ENTRIES = _define_entries_table(
    "post_vendor_payments", journalise_vendor_payments, VALIDATED_VENDOR_PAYMENTS
)

REJECTED_INVOICES = Table(
    "rejected_invoices", list_rejections, [VALIDATED_INVOICES], "document_id"
)
REJECTED_RECEIPTS = Table(
    "rejected_receipts", list_rejections, [VALIDATED_RECEIPTS], "document_id"
)
REJECTED_VENDOR_INVOICES = Table(
    "rejected_vendor_invoices",
    list_rejections,
    [VALIDATED_VENDOR_INVOICES],
    "document_id",
)
REJECTED_VENDOR_PAYMENTS = Table(
    "rejected_vendor_payments",
    list_rejections,
    [VALIDATED_VENDOR_PAYMENTS],
    "document_id",
)


def _report_rejections_and_get_entries(
    warehouse: Warehouse, entries_table: Table, rejected_table: Table
) -> DataFrame:
    warehouse.publish(rejected_table)
    return warehouse.frame(entries_table)


def post_customer_invoices(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return journal entries for valid customer invoices, and publish the rejected invoices with their reason."""
    return _report_rejections_and_get_entries(
        Warehouse(spark, source_dir, target_dir), INVOICE_ENTRIES, REJECTED_INVOICES
    )


def post_customer_payments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return journal entries for valid receipts, and publish rejected ones (e.g. over-allocated) with their reason."""
    return _report_rejections_and_get_entries(
        Warehouse(spark, source_dir, target_dir), RECEIPT_ENTRIES, REJECTED_RECEIPTS
    )


def post_revenue_recognition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return entries that release deferred revenue, with one journal per valid row of the recognition schedule."""
    return Warehouse(spark, source_dir).frame(RECOGNITION_ENTRIES)


def post_vendor_invoices(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return journal entries for valid vendor invoices, and publish the rejected invoices with their reason."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    return _report_rejections_and_get_entries(
        warehouse, VENDOR_INVOICE_ENTRIES, REJECTED_VENDOR_INVOICES
    )


def post_vendor_payments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return journal entries for cleared vendor payments, and publish the rejected payments with their reason."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    return _report_rejections_and_get_entries(
        warehouse, VENDOR_PAYMENT_ENTRIES, REJECTED_VENDOR_PAYMENTS
    )
