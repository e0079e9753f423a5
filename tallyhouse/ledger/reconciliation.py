"""Reconcile invoices, receipts, supplier bills and supplier payments against their general ledger lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import coalesce_unassigned
from tallyhouse.functions.money import beyond
from tallyhouse.functions.sql import case_when, literal, is_in, total, sum_columns
from tallyhouse.ledger import accounts
from tallyhouse.operators.frames import assign, stack, aggregate_by
from tallyhouse.operators.matching import ReconciliationSide, reconcile_sides
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import get_parallelism
from tallyhouse.sources.extracts import (
    INVOICES,
    LEDGER,
    PAYMENTS,
    VENDOR_INVOICES,
    VENDOR_PAYMENTS,
)
from tallyhouse.sources.staging import Extract

DOCUMENT_KEY = "document_type, document_id"
POSTING_COLUMNS = """journal_id, source_document_type, source_document_id, account_code, debit_gbp, credit_gbp,
    is_reversal"""

# Approximate row limit per task, since a task keeps aggregation state for each of its journals and documents.
ROWS_PER_TASK = 2**19

_POSTING_MEASURES = ("line_count", "reversals", "ledger_gbp")
_DEBITED = "debit_gbp - credit_gbp"
_CREDITED = "credit_gbp - debit_gbp"
_CASH = tuple(accounts.CASH_BY_CURRENCY.values())
_PAYABLES = (accounts.PAYABLES,)


class Subledger(NamedTuple):
    """Reconciliation rule: a document's ``amount`` should equal the total ``posting`` on the ``control_accounts``."""

    extract: Extract
    amount: str
    control_accounts: tuple[str, ...]
    posting: str
    party: str
    day: str
    """The column holding a document's expected posting date."""


# Keyed by the ledger's source document type.
SUBLEDGERS = {
    "Invoice": Subledger(
        INVOICES,
        "total_gbp",
        (accounts.RECEIVABLES,),
        _DEBITED,
        "customer_id",
        "invoice_date",
    ),
    "Payment": Subledger(
        PAYMENTS, "payment_amount_gbp", _CASH, _DEBITED, "customer_id", "payment_date"
    ),
    "VendorInvoice": Subledger(
        VENDOR_INVOICES, "total_gbp", _PAYABLES, _CREDITED, "vendor_id", "posting_date"
    ),
    "VendorPayment": Subledger(
        VENDOR_PAYMENTS,
        "payment_amount_gbp",
        _PAYABLES,
        _DEBITED,
        "vendor_id",
        "payment_date",
    ),
}


def aggregate_by_journal(
    ledger: DataFrame, *measures: str, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ledger lines by document and journal, with optional extra ``measures`` and grouping keys ``within``.

    All lines without a document share one id. Grouping by journal first spreads that skewed key across the cluster and
    lets callers use a plain count instead of a distinct count.
    """
    posting_cases = " ".join(
        f"WHEN source_document_type = {literal(document_type)} AND {is_in('account_code', subledger.control_accounts)} "
        f"THEN {subledger.posting}"
        for document_type, subledger in SUBLEDGERS.items()
    )
    return aggregate_by(
        ledger.filter(is_in("source_document_type", SUBLEDGERS)),
        [
            *within,
            "source_document_type AS document_type",
            f"{coalesce_unassigned('source_document_id')} AS document_id",
            "journal_id",
        ],
        "count(*) AS line_count",
        "count_if(is_reversal) AS reversals",
        f"{total(f'CASE {posting_cases} END')} AS ledger_gbp",
        *measures,
    )


def _partial_aggregate_by_document(
    lines_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute partial totals, at most one row per document and partition however many journals the document has.

    A journal's lines for a document are co-located in one partition, so the journal is counted once. Lines without a
    journal are distributed by line id.
    """
    partition_hash = f"xxhash64({coalesce_unassigned('source_document_id')}, coalesce(journal_id, journal_line_id))"
    partitioned_df = assign(
        lines_df, _task=f"int(pmod({partition_hash}, {num_partitions}))"
    ).repartitionById(num_partitions, "_task")
    journals_df = aggregate_by_journal(partitioned_df, within=["_task"])
    return aggregate_by(
        journals_df,
        f"_task, {DOCUMENT_KEY}",
        *sum_columns(*_POSTING_MEASURES),
        "count(journal_id) AS journal_count",
    )


def reconcile_documents(ledger: DataFrame, *subledgers: DataFrame) -> DataFrame:
    """Return one reconciliation row per document found in a subledger or the ledger.

    ``subledgers`` must follow the order of ``SUBLEDGERS``. A zero-value document without ledger lines is still
    'Not Posted', and lines without a document are still 'No Document' when they net to zero.
    """
    documents_df = stack(
        *(
            subledger_df.selectExpr(
                f"{literal(document_type)} AS document_type",
                f"{subledger.extract.id_column} AS document_id",
                f"{subledger.amount} AS document_gbp",
                "is_defect_flag",
            )
            for subledger_df, (document_type, subledger) in zip(
                subledgers, SUBLEDGERS.items(), strict=True
            )
        )
    )
    lines_df = ledger.filter(is_in("source_document_type", SUBLEDGERS))
    num_partitions = max(
        get_parallelism(ledger.sparkSession),
        (lines_df.count() + documents_df.count()) // ROWS_PER_TASK + 1,
    )
    reconciled_df = reconcile_sides(
        DOCUMENT_KEY,
        num_partitions,
        document=ReconciliationSide(
            documents_df,
            {"document_gbp": "document_gbp", "defects": "int(is_defect_flag)"},
        ),
        posting=ReconciliationSide(
            _partial_aggregate_by_document(lines_df, num_partitions),
            {name: name for name in (*_POSTING_MEASURES, "journal_count")},
        ),
    )
    status_conditions = {
        "No Document": "NOT has_document",
        "Not Posted": "NOT has_posting",
        "Matched": f"NOT {beyond('variance_gbp')}",
        "Reversed": "reversals > 0",
    }
    return reconciled_df.selectExpr(
        "*",
        "ledger_gbp - document_gbp AS variance_gbp",
        f"{case_when(status_conditions, 'Amount Differs')} AS status",
        "defects > 0 AS is_defect",
    )


DOCUMENT_LEDGER_RECONCILIATION = Table(
    "document_ledger_reconciliation",
    reconcile_documents,
    [
        LEDGER.only(POSTING_COLUMNS),
        *(
            subledger.extract.only(f"{subledger.amount}, is_defect_flag")
            for subledger in SUBLEDGERS.values()
        ),
    ],
    key=DOCUMENT_KEY,
    columns="""document_type string, document_id string, line_count bigint, journal_count bigint, document_gbp money,
        ledger_gbp money, variance_gbp money, status string, is_defect boolean""",
)


def document_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's reconciliation status: matched, not posted, reversed, misposted or missing."""
    return Warehouse(spark, source_dir).frame(DOCUMENT_LEDGER_RECONCILIATION)
