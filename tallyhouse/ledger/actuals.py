"""Line-level views of the general ledger: the fact table, unbalanced journals and account activity."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import format_period
from tallyhouse.functions.keys import UNASSIGNED, hash_key, coalesce_unassigned
from tallyhouse.functions.money import beyond, both, any_currency_matches, round_money
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.plans.tables import Materialization, Table, same_rows
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import LEDGER

# HyperLogLog sketches use 2**14 registers, giving a standard error of about 0.8% in at most 16 KB per sketch.
HLL_PRECISION_BITS = 14

# Maximum journal imbalance allowed by the release quality gate.
QUALITY_GATE_TOLERANCE = "0.05"

_AMOUNT_COLUMNS = "journal_id, debit_local, credit_local, debit_gbp, credit_gbp"

# Ledger columns shared by the balance tables and their controls, so a run that builds several deduplicates only once.
LEDGER_AMOUNTS = Table(
    "ledger_amounts",
    same_rows,
    [
        LEDGER.only(
            f"""{_AMOUNT_COLUMNS}, journal_date, posting_period, account_code, account_class, currency, is_defect_flag,
            defect_type"""
        )
    ],
    key="journal_line_id",
    keep=Materialization.IF_SHARED,
)


def conform_ledger(ledger: DataFrame) -> DataFrame:
    """Add hash keys, flags and net amounts. Net amounts are debit minus credit, regardless of the line's indicator."""
    return ledger.selectExpr(
        "*",
        f"{hash_key('journal_line_id')} AS gl_actual_hk",
        f"{hash_key('account_code')} AS account_hk",
        f"{hash_key('customer_id')} AS customer_hk",
        f"{hash_key('vendor_id')} AS vendor_hk",
        f"{hash_key('journal_date')} AS date_hk",
        *both("debit_* - credit_* AS net_*"),
        f"customer_id <> '{UNASSIGNED}' AS has_customer",
        f"vendor_id <> '{UNASSIGNED}' AS has_vendor",
        "is_defect_flag AS is_defect",
    )


FCT_GL_ACTUALS = Table(
    "fct_gl_actuals",
    conform_ledger,
    [
        LEDGER.only(
            """journal_id, journal_date, posting_period, customer_id, vendor_id, account_code, currency,
            debit_local, credit_local, debit_gbp, credit_gbp, is_reversal, is_defect_flag"""
        )
    ],
    key="journal_line_id",
    columns="""journal_line_id string, gl_actual_hk string, account_hk string, customer_hk string, vendor_hk string,
        date_hk string, journal_id string, journal_date date, posting_period date, account_code string,
        currency string, net_local money, net_gbp money, has_customer boolean, has_vendor boolean,
        is_reversal boolean, is_defect boolean""",
    partition_by="posting_period",
)


def find_unbalanced_journals(ledger: DataFrame) -> DataFrame:
    """Find unbalanced journals, summing across periods and currencies. Lines with a null journal ID form one group."""
    return aggregate_by(
        ledger,
        [f"{coalesce_unassigned('journal_id')} AS journal_id"],
        "count(*) AS line_count",
        "sum(debit_gbp) AS debits_gbp",
        "sum(credit_gbp) AS credits_gbp",
        *both(f"{round_money('sum(debit_*) - sum(credit_*)')} AS net_*"),
    ).filter(any_currency_matches(beyond("net_*")))


UNBALANCED_JOURNALS = Table(
    "unbalanced_journals",
    find_unbalanced_journals,
    [LEDGER.only(_AMOUNT_COLUMNS)],
    key="journal_id",
    columns="journal_id string, line_count bigint, debits_gbp money, credits_gbp money, net_gbp money, net_local money",
)


def measure_journal_gaps(ledger: DataFrame) -> DataFrame:
    """Return one row with the largest GBP imbalance and the number of journals exceeding the quality gate tolerance."""
    journal_totals_df = aggregate_by(
        ledger.filter("journal_id IS NOT NULL"),
        "journal_id",
        *both("sum(debit_* - credit_*) AS net_*"),
    )
    return journal_totals_df.selectExpr(
        "coalesce(max(abs(net_gbp)), 0) AS largest_gap_gbp",
        f"count_if({any_currency_matches(beyond('net_*', QUALITY_GATE_TOLERANCE))}) AS unbalanced_count",
    )


JOURNAL_IMBALANCES = Table(
    "journal_gaps", measure_journal_gaps, [LEDGER_AMOUNTS], keep=Materialization.ALWAYS
)


def profile_account_activity(ledger: DataFrame) -> DataFrame:
    """Estimate distinct journals and customers per account and month, merging the HLL sketches for the all-time row.

    Duplicates do not affect a sketch, so the ledger is scanned once with no deduplication or line-level shuffle.
    """
    monthly_sketches_df = aggregate_by(
        ledger.filter("posting_period IS NOT NULL"),
        "account_code, posting_period",
        f"hll_sketch_agg(journal_id, {HLL_PRECISION_BITS}) AS journals",
        f"hll_sketch_agg(nullif(customer_id, '{UNASSIGNED}'), {HLL_PRECISION_BITS}) AS customers",
        "min(journal_date) AS first_date",
        "max(journal_date) AS last_date",
    )
    return aggregate_by(
        monthly_sketches_df.selectExpr(
            "*", f"explode(array({format_period('posting_period')}, 'ALL')) AS period"
        ),
        "account_code, period",
        "hll_sketch_estimate(hll_union_agg(journals)) AS journals",
        "hll_sketch_estimate(hll_union_agg(customers)) AS customers",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
    )


LEDGER_ACTIVITY_PROFILE = Table(
    "ledger_activity_profile",
    profile_account_activity,
    [
        LEDGER.only(
            "journal_id, journal_date, posting_period, customer_id, account_code"
        ).loose()
    ],
    key="account_code, period",
    columns="account_code string, period string, journals bigint, customers bigint, first_date date, last_date date",
)


def fct_gl_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated ledger lines with hash keys and signed net amounts."""
    return Warehouse(spark, source_dir).frame(FCT_GL_ACTUALS)


def unbalanced_journals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return journals whose debits and credits differ by more than 0.01."""
    return Warehouse(spark, source_dir).frame(UNBALANCED_JOURNALS)


def ledger_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate distinct journal and customer counts for each account, by month and overall."""
    return Warehouse(spark, source_dir).frame(LEDGER_ACTIVITY_PROFILE)
