"""Match each reversal to its original journal.

The ledger flags reversals but does not reference the original. A reversal with no outstanding original moves money that
was never booked, and one posted in a different month from its original leaves both months misstated.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.keys import coalesce_unassigned
from tallyhouse.functions.sql import case_when, names, total
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.stacks import match_lifo
from tallyhouse.plans.tables import Check, Materialization, Table, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import LEDGER

_POSTING_MATCH_KEY = "document_id, line_count, amount_gbp, fingerprint"

# Undated journals sort last, and within a day originals sort before reversals.
_BOOKING_ORDER = (
    "struct(journal_date IS NULL AS is_undated, journal_date, is_reversal, journal_id)"
)


def _posting_fingerprint_exprs(net_amount_expr: str) -> str:
    """Build SQL that aggregates any number of net line amounts into a total and an order-independent fingerprint."""
    fingerprint_expr = f"sum(cast(xxhash64(account_code, currency, {net_amount_expr}) AS decimal(28,0)))"
    return f"struct({total(f'greatest({net_amount_expr}, 0)')} AS amount_gbp, {fingerprint_expr} AS fingerprint)"


def fingerprint_journals(ledger: DataFrame) -> DataFrame:
    """Return one row per journal, with a ``fingerprint`` of its lines that an exact reversal shares with its original.

    A journal is a reversal if any of its lines is flagged as one, in which case debits and credits are swapped. Line
    hashes are summed to avoid collecting a journal's lines. Lines without a journal are excluded.
    """
    journals_df = aggregate_by(
        ledger.filter("journal_id IS NOT NULL"),
        "journal_id",
        f"{coalesce_unassigned('min(source_document_id)')} AS document_id",
        "min(journal_date) AS journal_date",
        "min(posting_period) AS posting_period",
        "count(*) AS line_count",
        "bool_or(is_reversal) AS is_reversal",
        f"{_posting_fingerprint_exprs('debit_gbp - credit_gbp')} AS posted",
        f"{_posting_fingerprint_exprs('credit_gbp - debit_gbp')} AS undone",
    )
    normalised_df = journals_df.selectExpr(
        "* EXCEPT (posted, undone)", "if(is_reversal, undone, posted) AS posting"
    )
    return normalised_df.selectExpr("* EXCEPT (posting)", "posting.*")


JOURNAL_FINGERPRINTS = Table(
    "journal_fingerprints",
    fingerprint_journals,
    [
        LEDGER.only(
            """journal_id, journal_date, posting_period, source_document_id, account_code, currency, debit_gbp,
            credit_gbp, is_reversal"""
        )
    ],
    key="journal_id",
    keep=Materialization.ALWAYS,
)


def select_reversed_postings(journals: DataFrame) -> DataFrame:
    """Filter to reversals and the journals that share their match key, so only this small subset needs sorting."""
    reversal_keys_df = (
        journals.filter("is_reversal").select(names(_POSTING_MATCH_KEY)).distinct()
    )
    return lookup(journals, reversal_keys_df, _POSTING_MATCH_KEY, "left_semi")


REVERSED_POSTINGS = Table(
    "reversed_postings",
    select_reversed_postings,
    [JOURNAL_FINGERPRINTS],
    key="journal_id",
    keep=Materialization.ALWAYS,
)


def trace_reversals(journals: DataFrame) -> DataFrame:
    """Give each reversal the latest earlier journal of its document that it mirrors and that is not yet reversed.

    A document that is posted, reversed, posted again and reversed again thus gives two pairs, and a second reversal of
    one journal has 'No Original'. So has a reversal that changes any line's account, currency or amount.
    """
    status_conditions = {
        "No Original": "opening IS NULL",
        "Same Period": "closing.posting_period = opening.posting_period",
        "Other Period": "closing.posting_period <> opening.posting_period",
    }
    return match_lifo(
        journals, _POSTING_MATCH_KEY, _BOOKING_ORDER, closes="is_reversal"
    ).selectExpr(
        "closing.*",
        "opening.journal_id AS original_journal_id",
        "opening.posting_period AS original_period",
        "datediff(closing.journal_date, opening.journal_date) AS days_standing",
        f"{case_when(status_conditions, 'Period Unknown')} AS status",
    )


def _find_duplicate_reversals(traced: DataFrame) -> DataFrame:
    return find_duplicate_keys(
        traced.filter("original_journal_id IS NOT NULL"), "original_journal_id"
    )


JOURNAL_REVERSALS = Table(
    "journal_reversals",
    trace_reversals,
    [REVERSED_POSTINGS],
    key="journal_id",
    columns="""journal_id string, document_id string, journal_date date, posting_period date, line_count bigint,
        amount_gbp money, original_journal_id string, original_period date, days_standing int, status string""",
    checks=[
        Check("no journal is reversed twice", _find_duplicate_reversals),
        reconciliation_check(
            JOURNAL_FINGERPRINTS,
            {"amount_gbp": "amount_gbp", "line_count": "line_count"},
            where="is_reversal",
        ),
    ],
)


def journal_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each reversal with its original journal, the days between them, and whether they share a period."""
    return Warehouse(spark, source_dir).frame(JOURNAL_REVERSALS)
