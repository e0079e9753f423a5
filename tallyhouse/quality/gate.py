"""Release quality gate: a pass/fail status for each ledger, statement, payroll and planning check."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import beyond, verdict
from tallyhouse.functions.sql import is_in, total
from tallyhouse.ledger.actuals import QUALITY_GATE_TOLERANCE, JOURNAL_IMBALANCES
from tallyhouse.ledger.balances import TRIAL_BALANCE
from tallyhouse.ledger.controls import CONTROL_FINDINGS_REGISTER, FINANCIAL_CONTROLS
from tallyhouse.ledger.statements import BALANCE_SHEET
from tallyhouse.operators.checks import (
    count_failures,
    find_nonzero_groups,
    overall_verdict,
    find_duplicate_keys,
    reconcile_totals,
)
from tallyhouse.operators.frames import (
    constant_rows,
    stack,
    aggregate_by,
    with_global_aggregates,
)
from tallyhouse.planning.budget import REVENUE_TARGETS
from tallyhouse.planning.forecast import CLOSED_RESULTS
from tallyhouse.planning.variance import MART_FINANCIAL_PERFORMANCE
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import BUDGET_LINES
from tallyhouse.workforce.payroll import (
    FCT_EMPLOYEE_COMPENSATION,
    FCT_PAYROLL_EXPENSE_LINES,
)

# Reconciliation tolerance for payroll and plan totals, in GBP.
PLAN_TOLERANCE = "1"


def check_ledger(
    journal_gaps: DataFrame,
    trial_balance: DataFrame,
    balance_sheet: DataFrame,
    controls: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """Check that journals, trial balance and balance sheet are balanced, and every failed control has a finding."""
    failed_controls = (
        controls.filter("status = 'FAIL'").select("control_check").distinct()
    )
    failure_counts = count_failures(
        {
            "trial_balance_zero": find_nonzero_groups(
                trial_balance, "month", ["closing_gbp"], QUALITY_GATE_TOLERANCE
            ),
            "balance_sheet": balance_sheet.filter(
                beyond("check_gbp", QUALITY_GATE_TOLERANCE)
            ),
            "findings": failed_controls.join(findings, "control_check", "left_anti"),
        }
    )
    return stack(
        failure_counts,
        journal_gaps.selectExpr(
            "'journal_balance' AS check_name", "unbalanced_count AS failures"
        ),
    )


def check_payroll(payroll: DataFrame, compensation: DataFrame) -> DataFrame:
    """Check that each payroll expense line reconciles to the underlying employee compensation."""
    mismatches = reconcile_totals(
        payroll,
        compensation,
        {"debit_gbp": "amount_gbp"},
        FCT_PAYROLL_EXPENSE_LINES.key,
        PLAN_TOLERANCE,
    )
    return count_failures({"payroll": mismatches})


def check_plans(
    budget: DataFrame, performance: DataFrame, closed_results: DataFrame
) -> DataFrame:
    """Check that budgets match targets, closed-month revenue ties to the ledger, and open months have no actuals."""
    targets = constant_rows(
        budget.sparkSession,
        "budget_version_code string, target bigint",
        REVENUE_TARGETS.items(),
    )
    revenue_budget = budget.filter(
        f"account_class = 'Revenue' AND {is_in('budget_version_code', REVENUE_TARGETS)}"
    )
    is_closed_revenue = "account_class = 'Revenue' AND period_status = 'Actual'"
    revenue_aggs = (
        f"{total(column, is_closed_revenue)} AS {column}"
        for column in ("forecast_gbp", "actual_gbp")
    )
    scenario_totals = aggregate_by(performance, "scenario", *revenue_aggs)
    comparison_df = with_global_aggregates(
        scenario_totals, closed_results, booked_gbp=total("ledger_revenue_gbp")
    )
    failure_counts = count_failures(
        {
            "budget_targets": reconcile_totals(
                revenue_budget,
                targets,
                {"budget_amount_gbp": "target"},
                "budget_version_code",
                PLAN_TOLERANCE,
            ),
            "forecast_revenue": comparison_df.filter(
                beyond("forecast_gbp - booked_gbp", PLAN_TOLERANCE)
            ),
            "variance_revenue": comparison_df.filter(
                beyond("actual_gbp - booked_gbp", PLAN_TOLERANCE)
            ),
            "future_actuals": performance.filter(
                "period_status = 'Forecast' AND actual_gbp <> 0"
            ),
        }
    )
    duplicate_count_df = find_duplicate_keys(
        performance, MART_FINANCIAL_PERFORMANCE.key
    ).selectExpr(
        "'variance_grain' AS check_name", f"{total('row_count - 1')} AS failures"
    )
    return stack(failure_counts, duplicate_count_df)


def judge_checks(*counts: DataFrame) -> DataFrame:
    return stack(*counts).selectExpr("*", f"{verdict('failures > 0')} AS status")


_LEDGER_INPUTS = [
    JOURNAL_IMBALANCES,
    TRIAL_BALANCE,
    BALANCE_SHEET,
    FINANCIAL_CONTROLS,
    CONTROL_FINDINGS_REGISTER,
]

SOURCE_QUALITY_GATE = Table(
    "source_quality_gate",
    judge_checks,
    [
        Table("ledger_gate", check_ledger, _LEDGER_INPUTS),
        Table(
            "payroll_gate",
            check_payroll,
            [FCT_PAYROLL_EXPENSE_LINES, FCT_EMPLOYEE_COMPENSATION],
            keep=Materialization.ALWAYS,
        ),
        Table(
            "plan_gate",
            check_plans,
            [BUDGET_LINES, MART_FINANCIAL_PERFORMANCE, CLOSED_RESULTS],
            keep=Materialization.ALWAYS,
        ),
    ],
    key="check_name",
    columns="check_name string, failures bigint, status string",
)

GATE_VERDICT = Table("source_quality_verdict", overall_verdict, [SOURCE_QUALITY_GATE])


def source_quality_gate(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish every check's result and the overall verdict. A failing check never stops the others."""
    return Warehouse(spark, source_dir, target_dir).publish(
        SOURCE_QUALITY_GATE, GATE_VERDICT
    )
