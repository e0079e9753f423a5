"""Deferred revenue rollforward derived from billing, and controls on the ledger-reported balance."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month
from tallyhouse.functions.money import beyond, both, all_currencies_match, round_money
from tallyhouse.functions.sql import concat_distinct, literal, total, sum_columns
from tallyhouse.ledger import accounts
from tallyhouse.operators.frames import fan_out, stack, aggregate_by
from tallyhouse.operators.months import fill_months, previous, running_aggregate
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import (
    Materialization,
    Table,
    row_rule_check,
    balance_continuity_check,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.recognition import (
    EARNING_LINES,
    IS_BILLED,
    REVENUE_RECOGNITION_SCHEDULE,
)
from tallyhouse.sources.extracts import LEDGER
from tallyhouse.sources.masters import DEFERRED_REVENUE_REPORT

_SERIES_KEY = "currency, revenue_category"
_FLOW_COLUMNS = both("billings_*", "recognised_*")


def total_deferred_flows(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Aggregate billings and recognised revenue by month, currency and category, omitting months with no activity."""
    billed = lines.filter(IS_BILLED).selectExpr(
        f"{trunc_to_month('invoice_date')} AS month",
        "currency",
        "revenue_category",
        *both("line_amount_* AS billings_*"),
    )
    recognised = schedule.selectExpr(
        "month", "currency", "revenue_category", *both("recognised_*")
    )
    return aggregate_by(
        stack(billed, recognised), f"month, {_SERIES_KEY}", *sum_columns(*_FLOW_COLUMNS)
    )


DEFERRED_FLOWS = Table(
    "deferred_revenue_flows",
    total_deferred_flows,
    [EARNING_LINES, REVENUE_RECOGNITION_SCHEDULE],
    keep=Materialization.ALWAYS,
)


def roll_deferred_forward(flows: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute monthly balances, where closing = opening + billings - recognised revenue.

    Amounts that are billed but never scheduled remain in the balance.
    """
    return fill_months(
        flows, "revenue_category", _FLOW_COLUMNS, in_every="currency"
    ).selectExpr(
        "*",
        *both(
            f"{running_aggregate('sum(billings_* - recognised_*)', _SERIES_KEY)} AS closing_*"
        ),
        *both("closing_* - billings_* + recognised_* AS opening_*"),
        f"{calendar.period_status()} AS period_status",
    )


DEFERRED_REVENUE_ROLLFORWARD = Table(
    "deferred_revenue_rollforward",
    roll_deferred_forward,
    [DEFERRED_FLOWS, Calendar],
    key=f"month, {_SERIES_KEY}",
    columns="""month date, currency string, revenue_category string, period_status string, opening_local money,
        billings_local money, recognised_local money, closing_local money, opening_gbp money, billings_gbp money,
        recognised_gbp money, closing_gbp money""",
    checks=[
        row_rule_check(
            "rolls forward",
            all_currencies_match("opening_* + billings_* - recognised_* = closing_*"),
        ),
        balance_continuity_check(
            _SERIES_KEY,
            {"opening_local": "closing_local", "opening_gbp": "closing_gbp"},
        ),
    ],
    keep=Materialization.IF_SHARED,
)


def total_deferred_balance(rollforward: DataFrame) -> DataFrame:
    return aggregate_by(
        rollforward,
        "month",
        *sum_columns("opening_gbp", "billings_gbp", "recognised_gbp"),
        "sum(closing_gbp) AS deferred_gbp",
    )


DEFERRED_BY_MONTH = Table(
    "deferred_by_month",
    total_deferred_balance,
    [DEFERRED_REVENUE_ROLLFORWARD],
    key="month",
)


def read_reported_rollforward(ledger: DataFrame, suffix: str = "gbp") -> DataFrame:
    """Build the ledger-reported rollforward: opening balances by journal date, closing balances by posting period."""
    deferred_lines = ledger.filter(
        f"""account_code = {literal(accounts.DEFERRED_REVENUE)}
        AND posting_period IS NOT NULL AND journal_date IS NOT NULL"""
    )
    net_amounts = aggregate_by(
        deferred_lines,
        [
            "currency",
            "posting_period",
            f"{trunc_to_month('journal_date')} AS dated",
            "source_document_type",
            "defect_type",
        ],
        f"sum(credit_{suffix} - debit_{suffix}) AS net",
    )
    unpivot_months_expr = fan_out(
        "month, is_posted", ["posting_period", "true"], ["dated", "false"]
    )
    is_invoice = "is_posted AND source_document_type = 'Invoice'"
    is_recognition = "is_posted AND source_document_type = 'RevenueRecognition'"
    monthly_totals = aggregate_by(
        net_amounts.selectExpr("*", unpivot_months_expr),
        "currency, month",
        "bool_or(is_posted) AS has_postings",
        f"{total('net', 'NOT is_posted')} AS dated_net",
        f"{total('net', 'is_posted')} AS posted_net",
        f"{total('net', is_invoice)} AS billings_{suffix}",
        f"{total('-net', is_recognition)} AS recognised_{suffix}",
        f"{concat_distinct('if(is_posted, defect_type, NULL)', ', ')} AS defect_types",
    )
    return monthly_totals.selectExpr(
        "*",
        f"{running_aggregate('sum(dated_net)', 'currency')} - dated_net AS opening_{suffix}",
        f"{running_aggregate('sum(posted_net)', 'currency')} AS closing_{suffix}",
    ).filter("has_postings")


REPORTED_ROLLFORWARD = Table(
    "reported_deferred_rollforward",
    read_reported_rollforward,
    [
        LEDGER.only(
            """account_code, currency, journal_date, posting_period, source_document_type, debit_gbp, credit_gbp,
            defect_type"""
        )
    ],
    key="currency, month",
    stands_in_for=DEFERRED_REVENUE_REPORT,
)


def control_rollforward(reported: DataFrame, suffix: str = "gbp") -> DataFrame:
    """Flag months in a reported rollforward that do not reconcile or do not open at the previous closing balance."""
    variance_expr = (
        f"opening_{suffix} + billings_{suffix} - recognised_{suffix} - closing_{suffix}"
    )
    continuity_expr = (
        f"coalesce(opening_{suffix} - {previous(f'closing_{suffix}', 'currency')}, 0)"
    )
    return reported.selectExpr(
        "*",
        f"{round_money(variance_expr)} AS rollforward_variance",
        f"{round_money(continuity_expr)} AS continuity_variance",
    ).selectExpr(
        "*",
        f"{beyond('rollforward_variance')} OR {beyond('continuity_variance')} AS has_exception",
    )


MART_DEFERRED_REVENUE_CONTROL = Table(
    "mart_deferred_revenue_control",
    control_rollforward,
    [REPORTED_ROLLFORWARD],
    key="currency, month",
    columns="""currency string, month date, opening_gbp money, billings_gbp money, recognised_gbp money,
        closing_gbp money, rollforward_variance money, continuity_variance money, has_exception boolean,
        defect_types string""",
)


def control_local_rollforward(ledger: DataFrame) -> DataFrame:
    return control_rollforward(read_reported_rollforward(ledger, "local"), "local")


DEFERRED_REVENUE_LOCAL_CONTROL = Table(
    "deferred_revenue_local_control",
    control_local_rollforward,
    [
        LEDGER.only(
            """account_code, currency, journal_date, posting_period, source_document_type, debit_local, credit_local,
            defect_type"""
        )
    ],
    key="currency, month",
    columns=MART_DEFERRED_REVENUE_CONTROL.columns.replace("_gbp", "_local"),
)


def deferred_revenue_local_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ledger's deferred revenue control in local currency, so exchange rates cannot affect it."""
    return Warehouse(spark, source_dir).frame(DEFERRED_REVENUE_LOCAL_CONTROL)


def deferred_revenue_rollforward(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish deferred revenue by month, currency and category."""
    return Warehouse(spark, source_dir, target_dir).publish(
        DEFERRED_REVENUE_ROLLFORWARD
    )


def mart_deferred_revenue_control(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish reconciliation variances in the ledger's deferred revenue balance, with each period's defect types."""
    return Warehouse(spark, source_dir, target_dir).publish(
        MART_DEFERRED_REVENUE_CONTROL
    )
