"""Post all subledgers to a single journal and run the month-end close from that journal alone."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.money import PENNY, both, all_currencies_match
from tallyhouse.functions.sql import literal, map_lookup, sum_columns
from tallyhouse.ledger import accounts, posting
from tallyhouse.ledger.balances import define_trial_balance, aggregate_ledger_movements
from tallyhouse.ledger.statements import (
    BALANCE_SHEET,
    INCOME_STATEMENT,
    draw_up_statements,
)
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import (
    Check,
    Materialization,
    Table,
    row_rule_check,
    zero_sum_check,
    reconciliation_check,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.recognition import POSTING_SCHEDULE, UNSCHEDULED_LINES

# Maps each source document type to its (validated documents, journal entries) tables.
SUBLEDGERS = {
    "Invoice": (posting.VALIDATED_INVOICES, posting.INVOICE_ENTRIES),
    "Payment": (posting.VALIDATED_RECEIPTS, posting.RECEIPT_ENTRIES),
    "RevenueRecognition": (posting.VALIDATED_RECOGNITION, posting.RECOGNITION_ENTRIES),
    "VendorInvoice": (
        posting.VALIDATED_VENDOR_INVOICES,
        posting.VENDOR_INVOICE_ENTRIES,
    ),
    "VendorPayment": (
        posting.VALIDATED_VENDOR_PAYMENTS,
        posting.VENDOR_PAYMENT_ENTRIES,
    ),
}

_DEBIT_CREDIT_COLUMNS = both("debit_*", "credit_*")


def _union_by_document_type(dfs: tuple[DataFrame, ...]) -> DataFrame:
    dfs_by_type = zip(SUBLEDGERS, dfs, strict=True)
    return stack(
        *(
            df.selectExpr(f"{literal(document_type)} AS document_type", "*")
            for document_type, df in dfs_by_type
        )
    )


def assemble_journal(*entries: DataFrame) -> DataFrame:
    """Union all entries and add debit and credit columns. ``entry_id`` hashes the entry key, so it is deterministic."""
    return _union_by_document_type(entries).selectExpr(
        f"md5(concat_ws(chr(31), {posting.ENTRY_KEY})) AS entry_id",
        "*",
        *both(
            "if(dc_indicator = 'D', amount_*, 0) AS debit_*",
            "if(dc_indicator = 'C', amount_*, 0) AS credit_*",
        ),
    )


JOURNAL = Table(
    "subledger_journal",
    assemble_journal,
    [entries for _, entries in SUBLEDGERS.values()],
    key="entry_id",
    columns="""entry_id string, journal_id string, document_type string, source_id string, journal_date date,
        account_code string, currency string, dc_indicator string, debit_local money, credit_local money,
        debit_gbp money, credit_gbp money""",
    checks=[
        zero_sum_check(
            "journals balance", "journal_id", both("debit_* - credit_*"), PENNY
        ),
        row_rule_check(
            "no amount is negative",
            all_currencies_match("debit_* >= 0 AND credit_* >= 0"),
        ),
    ],
)


def list_rejected_documents(*reviewed: DataFrame) -> DataFrame:
    return _union_by_document_type(tuple(map(posting.list_rejections, reviewed)))


REJECTED_DOCUMENTS = Table(
    "rejected_documents",
    list_rejected_documents,
    [validated for validated, _ in SUBLEDGERS.values()],
    key="document_type, document_id",
)


def summarise_journal(journal: DataFrame) -> DataFrame:
    """Compute control totals for the stored journal by month, account and currency."""
    return aggregate_by(
        journal,
        [f"{trunc_to_month('journal_date')} AS month", "account_code", "currency"],
        "count(*) AS entry_count",
        "count(DISTINCT journal_id) AS journal_count",
        *sum_columns(*_DEBIT_CREDIT_COLUMNS),
    )


JOURNAL_SUMMARY = Table(
    "subledger_posting_run",
    summarise_journal,
    [JOURNAL],
    key="month, account_code, currency",
    columns="""month date, account_code string, currency string, entry_count bigint, journal_count bigint,
        debit_local money, credit_local money, debit_gbp money, credit_gbp money""",
)


def total_journal_movements(journal: DataFrame) -> DataFrame:
    """Aggregate the journal into the ledger movements schema, to reuse the trial balance and statement logic."""
    return aggregate_ledger_movements(
        journal.selectExpr(
            f"{trunc_to_month('journal_date')} AS posting_period",
            "account_code",
            f"{map_lookup('left(account_code, 1)', accounts.CLASS_BY_PREFIX, 'Expense')} AS account_class",
            "currency",
            "false AS is_defect_flag",
            "string(NULL) AS defect_type",
            *_DEBIT_CREDIT_COLUMNS,
        )
    )


JOURNAL_MOVEMENTS = Table(
    "journal_movements", total_journal_movements, [JOURNAL], keep=Materialization.ALWAYS
)


def find_untied_months(balance: DataFrame, journal: DataFrame) -> DataFrame:
    dated_entries = journal.selectExpr(
        "*", f"{trunc_to_month('journal_date')} AS month"
    ).filter("month IS NOT NULL")
    return reconcile_totals(
        balance,
        dated_entries,
        dict(zip(both("debits_*", "credits_*"), both("debit_*", "credit_*"))),
        by="month",
    )


CLOSING_TRIAL_BALANCE = define_trial_balance(
    "closing_trial_balance",
    JOURNAL_MOVEMENTS,
    Check("ties to the ledger's lines", find_untied_months, [JOURNAL]),
)
CLOSING_FIGURES = Table(
    "closing_figures",
    draw_up_statements,
    [JOURNAL_MOVEMENTS],
    keep=Materialization.IF_SHARED,
)
CLOSING_INCOME_STATEMENT = replace(
    INCOME_STATEMENT,
    name="closing_income_statement",
    inputs=[CLOSING_FIGURES],
    checks=[
        reconciliation_check(
            CLOSING_TRIAL_BALANCE,
            {"net_income_gbp": "credits_gbp - debits_gbp"},
            by="month, currency",
            where="left(account_code, 1) NOT IN ('1', '2', '3')",
        )
    ],
)
CLOSING_BALANCE_SHEET = replace(
    BALANCE_SHEET,
    name="closing_balance_sheet",
    inputs=[CLOSING_FIGURES],
    checks=[
        reconciliation_check(
            CLOSING_TRIAL_BALANCE, {"check_gbp": "closing_gbp"}, by="month, currency"
        )
    ],
)


def consolidate_close(figures: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate the closing figures to one row per month, in GBP across all currencies."""
    return aggregate_by(
        figures,
        "month",
        "sum(line_count) AS entry_count",
        "sum(revenue_gbp - net_income_gbp) AS expense_gbp",
        *sum_columns(
            "revenue_gbp",
            "net_income_gbp",
            "assets_gbp",
            "liabilities_gbp",
            "equity_gbp",
            "check_gbp",
        ),
    ).selectExpr("*", f"{calendar.period_status()} AS period_status")


CLOSE_SUMMARY = Table(
    "month_end_close",
    consolidate_close,
    [CLOSING_FIGURES, Calendar],
    key="month",
    columns="""month date, period_status string, entry_count bigint, revenue_gbp money, expense_gbp money,
        net_income_gbp money, assets_gbp money, liabilities_gbp money, equity_gbp money, check_gbp money""",
)

CLOSE_OUTPUTS = (
    POSTING_SCHEDULE,
    UNSCHEDULED_LINES,
    JOURNAL,
    REJECTED_DOCUMENTS,
    CLOSING_TRIAL_BALANCE,
    CLOSING_INCOME_STATEMENT,
    CLOSING_BALANCE_SHEET,
)


def run_month_end_close(warehouse: Warehouse) -> DataFrame:
    """Recognise revenue, post the journal, and build the trial balance and financial statements.

    Each stage is validated before the next reads it. Stages overwrite their previous output, so reruns are
    idempotent, and a warehouse with the same ``run_id`` resumes after the last published stage.
    """
    warehouse.publish(*CLOSE_OUTPUTS)
    return warehouse.frame(CLOSE_SUMMARY)


def subledger_posting_run(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the journal for all five subledgers and the rejected documents, and return the journal's summary."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    warehouse.publish(JOURNAL, REJECTED_DOCUMENTS)
    return warehouse.frame(JOURNAL_SUMMARY)


def month_end_close(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run the month-end close using only the subledgers, and return the consolidated result per month."""
    return run_month_end_close(Warehouse(spark, source_dir, target_dir))
