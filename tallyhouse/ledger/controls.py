"""Financial controls over the ledger, statements and subledgers, and the resulting audit findings."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import format_period
from tallyhouse.functions.money import beyond, round_money, verdict
from tallyhouse.functions.sql import (
    case_when,
    concat_distinct,
    literal,
    map_lookup,
    is_in,
    sum_columns,
)
from tallyhouse.ledger import accounts
from tallyhouse.ledger.actuals import JOURNAL_IMBALANCES
from tallyhouse.ledger.balances import LEDGER_MOVEMENTS, TRIAL_BALANCE
from tallyhouse.ledger.statements import (
    BALANCE_SHEET,
    FINANCIAL_STATEMENT_EXTRACT,
    calculated_line_variance,
)
from tallyhouse.operators.frames import fan_out, stack, aggregate_by
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import Materialization, Table, reconciliation_check
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.revenue.deferred import DEFERRED_REVENUE_ROLLFORWARD
from tallyhouse.sources.extracts import (
    ALLOCATIONS,
    INVOICES,
    VENDOR_INVOICES,
    VENDOR_PAYMENTS,
)

# Identifiers of the eight controls, as used by auditors.
JOURNAL_BALANCE_CHECK = "GL_JOURNAL_BALANCE_CHECK"
TRIAL_BALANCE_GBP_CHECK = "TRIAL_BALANCE_GBP_ZERO_CHECK"
TRIAL_BALANCE_LOCAL_CHECK = "TRIAL_BALANCE_LOCAL_ZERO_CHECK"
ACCOUNTING_EQUATION_CHECK = "BALANCE_SHEET_EQUATION_CHECK"
NET_INCOME_CHECK = "P_AND_L_NET_INCOME_CHECK"
RECEIVABLES_TIE_OUT_CHECK = "AR_CONTROL_TIE_OUT_CHECK"
PAYABLES_TIE_OUT_CHECK = "AP_CONTROL_TIE_OUT_CHECK"
DEFERRED_REVENUE_TIE_OUT_CHECK = "DEFERRED_REVENUE_CONTROL_TIE_OUT_CHECK"

TIE_OUT_CHECK_BY_ACCOUNT = {
    accounts.RECEIVABLES: RECEIVABLES_TIE_OUT_CHECK,
    accounts.PAYABLES: PAYABLES_TIE_OUT_CHECK,
    accounts.DEFERRED_REVENUE: DEFERRED_REVENUE_TIE_OUT_CHECK,
}

# Failing one of these violates double-entry integrity, so it is high risk regardless of the amount.
INTEGRITY_CONTROLS = (
    ACCOUNTING_EQUATION_CHECK,
    TRIAL_BALANCE_GBP_CHECK,
    JOURNAL_BALANCE_CHECK,
)

HIGH_RISK_THRESHOLD_GBP = 1_000_000
MEDIUM_RISK_THRESHOLD_GBP = 100_000

_STATUS_EXPR = f"{verdict(beyond(round_money('variance_gbp')))} AS status"


def total_subledgers(
    invoices: DataFrame,
    allocations: DataFrame,
    vendor_invoices: DataFrame,
    vendor_payments: DataFrame,
    rollforward: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute the expected balance of each control account from its subledger, by currency."""
    sources = [
        (RECEIVABLES_TIE_OUT_CHECK, invoices, "total_gbp"),
        (RECEIVABLES_TIE_OUT_CHECK, allocations, "-allocated_amount_gbp"),
        (PAYABLES_TIE_OUT_CHECK, vendor_invoices, "total_gbp"),
        (PAYABLES_TIE_OUT_CHECK, vendor_payments, "-payment_amount_gbp"),
        (
            DEFERRED_REVENUE_TIE_OUT_CHECK,
            rollforward.filter(f"month = {literal(calendar.current_month)}"),
            "closing_gbp",
        ),
    ]
    amount_dfs = (
        df.selectExpr(
            f"{literal(control)} AS control_check",
            "currency",
            f"{amount_expr} AS subledger_gbp",
        )
        for control, df, amount_expr in sources
    )
    return aggregate_by(
        stack(*amount_dfs), "control_check, currency", *sum_columns("subledger_gbp")
    )


SUBLEDGER_BALANCES = Table(
    "subledger_balances",
    total_subledgers,
    [
        INVOICES.only("currency, total_gbp"),
        ALLOCATIONS.only("currency, allocated_amount_gbp"),
        VENDOR_INVOICES.only("currency, total_gbp"),
        VENDOR_PAYMENTS.only("currency, payment_amount_gbp"),
        DEFERRED_REVENUE_ROLLFORWARD,
        Calendar,
    ],
    key="control_check, currency",
    keep=Materialization.ALWAYS,
)


def tie_subledgers(
    movements: DataFrame, subledgers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Reconcile each control account with its subledger. A currency missing from either side is treated as 0."""
    is_asset = f"account_code = {literal(accounts.RECEIVABLES)}"
    ledger_amounts = movements.filter(
        f"month <= {literal(calendar.current_month)} AND {is_in('account_code', TIE_OUT_CHECK_BY_ACCOUNT)}"
    ).selectExpr(
        f"{map_lookup('account_code', TIE_OUT_CHECK_BY_ACCOUNT)} AS control_check",
        "currency",
        f"if({is_asset}, debits_gbp - credits_gbp, credits_gbp - debits_gbp) AS ledger_gbp",
    )
    totals = aggregate_by(
        stack(ledger_amounts, subledgers),
        "control_check, currency",
        *sum_columns("ledger_gbp", "subledger_gbp"),
    )
    return totals.selectExpr(
        "*", "ledger_gbp - subledger_gbp AS variance_gbp", _STATUS_EXPR
    )


SUBLEDGER_TIEOUT = Table(
    "subledger_tieout",
    tie_subledgers,
    [LEDGER_MOVEMENTS, SUBLEDGER_BALANCES, Calendar],
    key="control_check, currency",
    columns="""control_check string, currency string, ledger_gbp money, subledger_gbp money, variance_gbp money,
        status string""",
)


def run_controls(
    journal_gaps: DataFrame,
    trial_balance: DataFrame,
    balance_sheet: DataFrame,
    statement_lines: DataFrame,
    tieouts: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Evaluate all controls in a single aggregation. Each control contributes amounts that should net to zero."""

    def select_variances(
        df: DataFrame,
        period_expr: str,
        variance_expr: str,
        *control_scopes: tuple[str, str],
    ) -> DataFrame:
        controls_expr = fan_out("control_check, scope", *control_scopes)
        return df.selectExpr(
            f"{period_expr} AS period",
            f"{variance_expr} AS variance_gbp",
            controls_expr,
        )

    month_expr = format_period("month")
    contributions = stack(
        select_variances(
            journal_gaps,
            "'ALL'",
            "largest_gap_gbp",
            (literal(JOURNAL_BALANCE_CHECK), "'ALL'"),
        ),
        select_variances(
            trial_balance,
            month_expr,
            "closing_gbp",
            (literal(TRIAL_BALANCE_GBP_CHECK), "'GBP_CONSOLIDATED'"),
            (literal(TRIAL_BALANCE_LOCAL_CHECK), "currency"),
        ),
        select_variances(
            balance_sheet,
            month_expr,
            "check_gbp",
            (literal(ACCOUNTING_EQUATION_CHECK), "currency"),
        ),
        select_variances(
            statement_lines,
            month_expr,
            calculated_line_variance("Net Income", Revenue=1, Expense=-1),
            (literal(NET_INCOME_CHECK), "currency"),
        ),
        select_variances(
            tieouts,
            format_period(literal(calendar.current_month)),
            "variance_gbp",
            ("control_check", "currency"),
        ),
    )
    variances = aggregate_by(
        contributions,
        ["control_check", "period", "scope AS currency"],
        *sum_columns("variance_gbp"),
    )
    return variances.selectExpr("*", _STATUS_EXPR)


FINANCIAL_CONTROLS = Table(
    "financial_controls",
    run_controls,
    [
        JOURNAL_IMBALANCES,
        TRIAL_BALANCE,
        BALANCE_SHEET,
        FINANCIAL_STATEMENT_EXTRACT,
        SUBLEDGER_TIEOUT,
        Calendar,
    ],
    key="control_check, period, currency",
    columns="control_check string, period string, currency string, variance_gbp money, status string",
    keep=Materialization.IF_SHARED,
)


def register_findings(controls: DataFrame) -> DataFrame:
    """Return one risk-rated finding for each control with at least one failure."""
    findings = aggregate_by(
        controls.filter("status = 'FAIL'"),
        "control_check",
        "count(*) AS failed_rows",
        "min(period) AS first_period",
        "max(period) AS latest_period",
        f"{concat_distinct('currency', ' | ')} AS currencies",
        "size(collect_set(currency)) AS currency_count",
        "max(abs(variance_gbp)) AS largest_variance_gbp",
        "max(struct(period, abs(variance_gbp) AS variance)).variance AS latest_variance_gbp",
    )
    rating_conditions = {
        "High": f"largest_variance_gbp >= {HIGH_RISK_THRESHOLD_GBP} OR {is_in('control_check', INTEGRITY_CONTROLS)}",
        "Medium": f"largest_variance_gbp >= {MEDIUM_RISK_THRESHOLD_GBP}",
    }
    # An unpartitioned window is safe: there is at most one row per control, regardless of ledger size.
    finding_number_expr = "row_number() OVER (ORDER BY control_check) AS finding_number"
    return findings.selectExpr(
        "*",
        finding_number_expr,
        f"{case_when(rating_conditions, 'Low')} AS risk_rating",
    )


CONTROL_FINDINGS_REGISTER = Table(
    "control_findings_register",
    register_findings,
    [FINANCIAL_CONTROLS],
    key="control_check",
    columns="""control_check string, finding_number int, failed_rows bigint, first_period string,
        latest_period string, currencies string, currency_count int, largest_variance_gbp money,
        latest_variance_gbp money, risk_rating string""",
    checks=[
        reconciliation_check(
            FINANCIAL_CONTROLS,
            {"failed_rows": "1"},
            by="control_check",
            where="status = 'FAIL'",
        )
    ],
)


def subledger_tieout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the receivables, payables and deferred revenue accounts with their subledgers, by currency."""
    return Warehouse(spark, source_dir).frame(SUBLEDGER_TIEOUT)


def financial_controls(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish PASS or FAIL for each control, period and currency. A failed control does not raise an error."""
    return Warehouse(spark, source_dir, target_dir).publish(FINANCIAL_CONTROLS)


def control_findings_register(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the audit findings for failed controls."""
    return Warehouse(spark, source_dir, target_dir).publish(CONTROL_FINDINGS_REGISTER)
