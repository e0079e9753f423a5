"""Data quality expectations for each dimension, fact and mart, in addition to the not-null and unique key tests.

``ERROR_EXPECTATIONS`` must hold for any source data; a failure indicates a bug in the warehouse.
``WARNING_EXPECTATIONS`` hold for clean source data. Source defects are deliberately retained, so failures only warn.
"""

from tallyhouse.dimensions import organisation, parties
from tallyhouse.dimensions.dates import CALENDAR_DAYS
from tallyhouse.executive import command_center
from tallyhouse.executive.readiness import MART_MODEL_ACTUALS_FEED
from tallyhouse.functions.sql import names
from tallyhouse.ledger import accounts
from tallyhouse.ledger.actuals import FCT_GL_ACTUALS
from tallyhouse.ledger.balances import MART_OPENING_BALANCE_SHEET
from tallyhouse.operators.expectations import (
    Expectation,
    accepted_values,
    not_null,
    relationship,
    rule,
)
from tallyhouse.payables import ageing
from tallyhouse.payables import facts as payables
from tallyhouse.payables.working_capital import MART_AP_WORKING_CAPITAL
from tallyhouse.planning import forecast
from tallyhouse.planning.budget import FCT_BUDGET
from tallyhouse.planning.variance import MART_FINANCIAL_PERFORMANCE
from tallyhouse.quality.source_tests import CURRENCIES, SEGMENTS
from tallyhouse.receivables import facts as receivables
from tallyhouse.receivables.collections import MART_CUSTOMER_COLLECTIONS
from tallyhouse.revenue.deferred import MART_DEFERRED_REVENUE_CONTROL
from tallyhouse.revenue.recognition import FCT_REVENUE_RECOGNITION
from tallyhouse.revenue.waterfall import MART_REVENUE_WATERFALL
from tallyhouse.subscriptions.arr import MART_ARR_MOVEMENT, MART_CUSTOMER_RETENTION
from tallyhouse.subscriptions.events import (
    EVENT_TYPES,
    EXPLAINED_ARR_CHANGE,
    FCT_SUBSCRIPTION_EVENTS,
    GAIN_COLUMNS,
    LOSS_COLUMNS,
)
from tallyhouse.subscriptions.states import FCT_SUBSCRIPTION_MONTHLY_STATES
from tallyhouse.workforce import headcount, payroll


def _not_negative(columns: str) -> list[Expectation]:
    return [
        rule(f"{column} is not negative", f"{column} >= 0") for column in names(columns)
    ]


def _close_to(name: str, actual: str, expected: str) -> Expectation:
    return rule(
        name,
        f"{actual} <=> {expected} OR abs({actual} - {expected}) <= 1e-6 * (1 + abs({actual}))",
    )


def _calendar_relationship(column: str) -> Expectation:
    return relationship(column, CALENDAR_DAYS.name, "date_hk")


_MONTH_START = rule("month is a first day", "day(month) = 1")
_MOVEMENTS_NOT_NEGATIVE = _not_negative(", ".join([*GAIN_COLUMNS, *LOSS_COLUMNS]))
_ACCEPTED_CURRENCY = accepted_values("currency", CURRENCIES)
_CUSTOMER_FK = relationship("customer_id", parties.DIM_CUSTOMER.name)
_VENDOR_FK = relationship("vendor_id", parties.DIM_VENDOR.name)
_EMPLOYEE_FK = relationship("employee_id", parties.DIM_EMPLOYEE.name)
_REGION_FK = relationship("region_id", organisation.DIM_REGION.name)
_DEPARTMENT_FK = relationship("department_id", organisation.DIM_DEPARTMENT.name)
_ACCOUNT_FK = relationship("account_code", organisation.DIM_GL_ACCOUNT.name)

ERROR_EXPECTATIONS = {
    parties.DIM_CUSTOMER: [
        *not_null("customer_hk, industry, segment_sort"),
        *_not_negative(
            "subscription_rows, invoice_rows, invoice_line_rows, payment_rows"
        ),
        relationship("region_hk", organisation.DIM_REGION.name),
    ],
    parties.DIM_VENDOR: [
        *not_null("vendor_hk"),
        *_not_negative("line_rows, payment_rows"),
        rule("only invoices are aged", "ageing_rows <= invoice_rows"),
    ],
    parties.DIM_EMPLOYEE: [
        *not_null("employee_hk, manager_hk, is_active, snapshot_rows"),
        rule("a ghost has left", "NOT is_ghost OR is_terminated"),
        relationship("department_hk", organisation.DIM_DEPARTMENT.name),
        relationship("region_hk", organisation.DIM_REGION.name),
    ],
    organisation.DIM_REGION: not_null(
        "region_hk, region_name, operating_region, currency, is_home_market"
    ),
    organisation.DIM_DEPARTMENT: [
        *not_null("department_hk, functional_group, business_unit"),
        accepted_values("business_unit", organisation.BUSINESS_UNITS),
    ],
    organisation.DIM_GL_ACCOUNT: [
        *not_null("account_hk"),
        rule(
            "every known class has a statement",
            "(class_sort = 99) = (statement IS NULL)",
        ),
    ],
    organisation.DIM_PLAN_VERSION: [
        *not_null("version_hk, is_locked"),
        accepted_values("plan_type", ["Budget", "Forecast"]),
        rule(
            "periods are in order", "first_month IS NULL OR first_month <= last_month"
        ),
        rule("actual rows are among the lines", "actual_rows <= line_rows"),
    ],
    FCT_GL_ACTUALS: [
        *not_null(
            "gl_actual_hk, account_hk, customer_hk, vendor_hk, date_hk, net_local, net_gbp, is_defect"
        ),
        relationship("account_hk", organisation.DIM_GL_ACCOUNT.name),
    ],
    FCT_BUDGET: [
        *not_null(
            "version_hk, department_hk, account_hk, date_hk, budget_amount_local, budget_amount_gbp"
        ),
        relationship("version_hk", organisation.DIM_PLAN_VERSION.name),
        relationship("department_hk", organisation.DIM_DEPARTMENT.name),
        relationship("account_hk", organisation.DIM_GL_ACCOUNT.name),
    ],
    forecast.FCT_FORECAST: [
        *not_null("basis, budget_gbp, forecast_gbp"),
        accepted_values("scenario", forecast.SCENARIOS),
        accepted_values(
            "basis",
            [forecast.SOURCE_PAYROLL, forecast.SOURCE_LEDGER, forecast.SOURCE_SCENARIO],
        ),
        relationship("budget_line_id", FCT_BUDGET.name),
        _MONTH_START,
    ],
    FCT_SUBSCRIPTION_EVENTS: [
        *not_null(
            "customer_id, region_id, product_id, customer_segment, net_arr, net_mrr, identity_break"
        ),
        *_MOVEMENTS_NOT_NEGATIVE,
        accepted_values("event_type", EVENT_TYPES.values()),
        rule(
            "a change is explained in full or not at all",
            f"{EXPLAINED_ARR_CHANGE} IN (0, net_arr)",
        ),
        _CUSTOMER_FK,
    ],
    FCT_SUBSCRIPTION_MONTHLY_STATES: [
        *not_null(
            "customer_id, region_id, product_id, customer_segment, ending_mrr, has_control_issue"
        ),
        *_MOVEMENTS_NOT_NEGATIVE,
        rule("balance rolls forward", "beginning_arr + net_arr = ending_arr"),
        rule("a quiet month has no movement", "event_count > 0 OR net_arr = 0"),
        rule(
            "an ended subscription is not active",
            "NOT (is_active AND (is_churned OR is_paused))",
        ),
        rule(
            "only an active subscription has active ARR",
            "active_arr = if(is_active, ending_arr, 0)",
        ),
        _MONTH_START,
    ],
    FCT_REVENUE_RECOGNITION: [
        *not_null(
            "invoice_date, customer_id, region_id, account_code, recognised_gbp, line_defect"
        ),
        accepted_values("status", ["Actual", "Scheduled"]),
        rule("a month holds part of the period", "day_ratio > 0 AND day_ratio <= 1"),
        relationship("invoice_id", receivables.FCT_BILLING_INVOICES.name),
        relationship("invoice_line_id", receivables.FCT_BILLING_INVOICE_LINES.name),
        _MONTH_START,
    ],
    receivables.FCT_BILLING_INVOICES: [
        *not_null(
            "invoice_hk, customer_hk, invoice_date_hk, due_date_hk, currency, total_gbp, is_defect"
        ),
        relationship("region_hk", organisation.DIM_REGION.name),
    ],
    receivables.FCT_BILLING_INVOICE_LINES: [
        *not_null("customer_id, region_id, currency, line_amount_gbp, is_defect"),
        rule(
            "an orphan has no header fields",
            "NOT is_orphan OR (invoice_date IS NULL AND invoice_status IS NULL)",
        ),
    ],
    receivables.FCT_BILLING_PAYMENTS: [
        *not_null(
            "payment_hk, customer_hk, date_hk, currency, is_cash_realised, is_zero"
        ),
        rule(
            "sign flag follows the amounts",
            "is_negative = (least(payment_amount_local, payment_amount_gbp) < 0)",
        ),
    ],
    receivables.FCT_PAYMENT_ALLOCATIONS: [
        *not_null("customer_id, allocated_amount_gbp"),
        rule(
            "days need an invoice",
            "NOT orphan_invoice OR coalesce(days_from_invoice, days_from_due) IS NULL",
        ),
        rule("days need a receipt", "NOT orphan_payment OR days_from_payment IS NULL"),
    ],
    payables.FCT_VENDOR_INVOICES: [
        *not_null(
            "vendor_invoice_hk, vendor_hk, currency, payment_status, variance_gbp"
        ),
        rule("sign flag follows the total", "is_not_positive = (total_gbp <= 0)"),
        _VENDOR_FK,
    ],
    payables.FCT_VENDOR_INVOICE_LINES: [
        *not_null(
            "vendor_id, account_code, line_amount_gbp, lines_total_gbp, header_defect"
        ),
        rule(
            "lines are numbered within their invoice",
            "line_number BETWEEN 1 AND line_count",
        ),
        relationship("vendor_invoice_id", payables.FCT_VENDOR_INVOICES.name),
    ],
    payables.FCT_VENDOR_PAYMENTS: [
        *not_null("vendor_id, invoice_total_gbp, invoice_paid_gbp"),
        rule(
            "faults raise an exception",
            "has_exception OR NOT (is_orphan OR is_overpaid OR payment_amount_gbp <= 0)",
        ),
    ],
    ageing.FCT_AP_AGEING_SNAPSHOT: [
        *not_null("vendor_id, paid_gbp, bucket, has_exception"),
        accepted_values("bucket", ageing.BUCKETS),
        rule(
            "only open items are aged",
            f"greatest(abs(open_local), abs(open_gbp)) > {ageing.SETTLEMENT_TOLERANCE}",
        ),
        rule(
            "overdue buckets hold overdue items",
            "endswith(bucket, 'Overdue') = coalesce(days_past_due > 0, false)",
        ),
        relationship("vendor_invoice_id", payables.FCT_VENDOR_INVOICES.name),
    ],
    headcount.FCT_HEADCOUNT_SNAPSHOT: [
        *not_null(
            "department_id, region_id, currency_code, monthly_salary_gbp, is_ghost, is_status_mismatch"
        ),
        rule("snapshot is a month end", "snapshot_date = last_day(snapshot_date)"),
        _EMPLOYEE_FK,
    ],
    headcount.FCT_HEADCOUNT_PLAN: [
        accepted_values("plan_status", ["ACTIVE", "BACKFILL", "OPEN_BUDGETED"]),
        rule(
            "only a filled position has an employee", "is_open = (employee_id IS NULL)"
        ),
        rule("status follows the open flag", "is_open = (plan_status <> 'ACTIVE')"),
        rule("start is a first day", "day(start_month) = 1"),
        _EMPLOYEE_FK,
    ],
    payroll.FCT_EMPLOYEE_COMPENSATION: [
        *not_null("department_id, currency, amount_local, amount_gbp"),
        accepted_values("component", payroll.COMPONENT_COLUMNS),
        rule(
            "on-costs are a fraction of salary",
            "if(component = 'BASE_SALARY', rate = 1, rate > 0 AND rate < 1)",
        ),
        _EMPLOYEE_FK,
        _MONTH_START,
    ],
    payroll.FCT_PAYROLL_EXPENSE_LINES: [
        accepted_values("component", payroll.COMPONENT_COLUMNS),
        accepted_values("account_code", [accounts.PAYROLL]),
        rule("a line covers someone", "employee_count > 0"),
        _DEPARTMENT_FK,
        _MONTH_START,
    ],
    MART_ARR_MOVEMENT: [
        *_MOVEMENTS_NOT_NEGATIVE,
        *_not_negative(
            "active_arr, expansion_rate, contraction_rate, churn_rate, pause_rate"
        ),
        rule(
            "waterfall closes",
            f"abs(beginning_arr + {EXPLAINED_ARR_CHANGE} + waterfall_variance - ending_arr) <= 0.005",
        ),
        rule(
            "active subscriptions are among all",
            "active_count BETWEEN 0 AND subscription_count",
        ),
        _REGION_FK,
        _MONTH_START,
    ],
    MART_CUSTOMER_RETENTION: [
        *_not_negative("active_arr, gross_retained_arr"),
        accepted_values(
            "logo_status", ["Retained", "Churned", "Paused", "Inactive", "New", "None"]
        ),
        rule(
            "gross retention is a share",
            "if(beginning_arr > 0, grr BETWEEN 0 AND 1, grr IS NULL)",
        ),
        rule("new business is not retention", "logo_status <> 'New' OR nrr IS NULL"),
        rule(
            "an unexplained exit is an issue",
            "logo_status <> 'Inactive' OR has_control_issue",
        ),
        _close_to(
            "net retention follows its amounts",
            "nrr",
            "if(beginning_arr > 0, net_retained_arr / beginning_arr, NULL)",
        ),
        _MONTH_START,
    ],
    MART_CUSTOMER_COLLECTIONS: [
        *not_null("region_id, collection_rate, collection_status"),
        rule(
            "exposure covers the net debt",
            "open_exposure_gbp >= greatest(billed_gbp - allocated_gbp, 0)",
        ),
        rule("capped rate is capped", "billed_gbp <= 0 OR capped_rate <= 1"),
        rule(
            "counts are among the invoices",
            "greatest(defective_count, overdue_count, under_allocated_count + over_allocated_count) <= invoice_count",
        ),
        _REGION_FK,
        _MONTH_START,
    ],
    MART_REVENUE_WATERFALL: [
        accepted_values("lifecycle", ["Billing Only", "Recognition Only", "Both"]),
        rule(
            "lifecycle follows billing",
            "(lifecycle = 'Recognition Only') = (line_count = 0)",
        ),
        rule("backlog is not billed", "NOT is_backlog OR line_count = 0"),
        rule(
            "leakage comes from unscheduled lines",
            "unscheduled_lines > 0 OR leakage_gbp = 0",
        ),
        rule(
            "counts are among the lines",
            "greatest(invoice_count, unscheduled_lines) <= line_count",
        ),
        _MONTH_START,
    ],
    MART_DEFERRED_REVENUE_CONTROL: [
        *not_null("opening_gbp, closing_gbp"),
        rule(
            "a break raises an exception",
            "has_exception = (greatest(abs(rollforward_variance), abs(continuity_variance)) > 0.01)",
        ),
        _MONTH_START,
    ],
    MART_AP_WORKING_CAPITAL: [
        *not_null("spend_share_pct, open_share_pct, has_exception"),
        rule("days payable need spend", "(dpo_days IS NOT NULL) = (spend_gbp > 0)"),
        rule(
            "cycle days are in order",
            "avg_cycle_days IS NULL OR avg_cycle_days BETWEEN min_cycle_days AND max_cycle_days",
        ),
        _MONTH_START,
    ],
    payroll.MART_WORKFORCE_COST: [
        *_not_negative("headcount, open_positions"),
        rule(
            "ghosts and mismatches are among the heads",
            "greatest(ghost_count, mismatch_count) <= headcount",
        ),
        rule("payroll needs heads", "headcount > 0 OR payroll_gbp = 0"),
        _close_to(
            "cost per head follows its amounts",
            "cost_per_head * headcount",
            "payroll_gbp",
        ),
        _DEPARTMENT_FK,
        _MONTH_START,
    ],
    MART_FINANCIAL_PERFORMANCE: [
        accepted_values("period_status", ["Actual", "Forecast"]),
        accepted_values("favourability", ["On Plan", "Favourable", "Adverse"]),
        rule(
            "forecast variance adds up",
            "forecast_vs_budget = forecast_gbp - budget_gbp",
        ),
        rule(
            "budget variance adds up",
            "actual_vs_budget <=> if(period_status = 'Actual', actual_gbp - budget_gbp, NULL)",
        ),
        rule(
            "the three variances agree",
            "actual_vs_budget <=> actual_vs_forecast + forecast_vs_budget",
        ),
        rule(
            "a percentage needs a base",
            "(forecast_vs_budget_pct IS NULL) = (abs(budget_gbp) < 0.005)",
        ),
        _ACCOUNT_FK,
        _DEPARTMENT_FK,
    ],
    MART_OPENING_BALANCE_SHEET: not_null(
        "total_assets_gbp, total_liabilities_gbp, total_equity_gbp, is_balanced"
    ),
    command_center.MART_EXECUTIVE_COMMAND_CENTER: [
        *not_null(", ".join(command_center.MEASURES)),
        *_not_negative("headcount, open_exposure_gbp, active_arr, gross_retained_arr"),
        accepted_values(
            "scope",
            [
                command_center.COMPANY,
                command_center.REGION,
                command_center.BUSINESS_UNIT,
            ],
        ),
        rule(
            "the company has one member",
            f"NOT {command_center.IS_COMPANY_SCOPE} OR member = 'ALL'",
        ),
        _MONTH_START,
    ],
    MART_MODEL_ACTUALS_FEED: [
        accepted_values(
            "readiness_status",
            ["Blocked", "Usable with review", "Accepted limitation", "Ready"],
        ),
        rule(
            "profit adds up", "operating_profit_gbp = actual_revenue - actual_expense"
        ),
        rule(
            "only past, unblocked months are used",
            "NOT use_as_actuals OR (period_status = 'Actual' AND readiness_status <> 'Blocked')",
        ),
        _MONTH_START,
    ],
}

WARNING_EXPECTATIONS = {
    parties.DIM_CUSTOMER: [
        *not_null("customer_name, customer_segment"),
        accepted_values("customer_segment", [*SEGMENTS, "Unassigned"]),
        accepted_values(
            "customer_status", ["Active", "Paused", "Churned", "Unassigned"]
        ),
    ],
    parties.DIM_EMPLOYEE: [
        *not_null("employee_name"),
        relationship("manager_hk", parties.DIM_EMPLOYEE.name, "employee_hk"),
    ],
    organisation.DIM_GL_ACCOUNT: not_null("account_name, account_class, statement"),
    FCT_GL_ACTUALS: [
        *not_null("journal_id, journal_date, posting_period"),
        relationship("customer_hk", parties.DIM_CUSTOMER.name),
        relationship("vendor_hk", parties.DIM_VENDOR.name),
        _calendar_relationship("date_hk"),
        _ACCEPTED_CURRENCY,
    ],
    FCT_BUDGET: [
        accepted_values("account_class", ["Revenue", "Expense"]),
        rule("month lies in its fiscal year", "year(month) = fiscal_year"),
        *_not_negative("budget_amount_gbp"),
    ],
    FCT_SUBSCRIPTION_EVENTS: [
        *not_null("event_date, event_type"),
        rule("subscription is known", "NOT missing_subscription"),
        rule("previous plus change is new", "NOT identity_break"),
        rule("sign fits the type", f"{EXPLAINED_ARR_CHANGE} = net_arr"),
    ],
    FCT_SUBSCRIPTION_MONTHLY_STATES: _not_negative("ending_arr, ending_mrr"),
    FCT_REVENUE_RECOGNITION: [
        *_not_negative("recognised_gbp"),
        rule("customer is known", "NOT orphan_customer"),
    ],
    receivables.FCT_BILLING_INVOICES: [
        rule(
            "total adds up",
            "is_defect OR greatest(abs(rounding_delta_local), abs(rounding_delta_gbp)) <= 0.01",
        ),
        rule("dates are in order", "NOT (due_before_invoice OR invalid_period)"),
        _calendar_relationship("invoice_date_hk"),
        _CUSTOMER_FK,
        _ACCEPTED_CURRENCY,
    ],
    receivables.FCT_BILLING_INVOICE_LINES: [
        rule(
            "amount is quantity times price",
            "is_defect OR abs(rounding_delta_gbp) <= 0.01",
        ),
        rule("service period is in order", "NOT invalid_service_period"),
        rule("invoice is known", "NOT is_orphan"),
    ],
    receivables.FCT_BILLING_PAYMENTS: [
        rule(
            "realised cash is positive",
            "is_defect OR NOT (is_cash_realised AND (is_negative OR is_zero))",
        ),
        _CUSTOMER_FK,
        _ACCEPTED_CURRENCY,
    ],
    receivables.FCT_PAYMENT_ALLOCATIONS: [
        rule("amount is positive", "allocated_amount_gbp > 0"),
        rule("invoice and receipt are known", "NOT (orphan_invoice OR orphan_payment)"),
    ],
    payables.FCT_VENDOR_INVOICES: [
        rule(
            "total adds up", "greatest(abs(variance_local), abs(variance_gbp)) <= 0.01"
        ),
        rule("total is positive", "NOT is_not_positive"),
        _ACCEPTED_CURRENCY,
    ],
    payables.FCT_VENDOR_INVOICE_LINES: [
        rule(
            "lines add up to the subtotal",
            "header_defect OR abs(subtotal_variance_gbp) <= 0.01",
        ),
        rule("service period is in order", "NOT invalid_service_period"),
        _ACCOUNT_FK,
    ],
    payables.FCT_VENDOR_PAYMENTS: [
        rule("invoice is known and not overpaid", "NOT (is_orphan OR is_overpaid)"),
        rule("amount is positive", "payment_amount_gbp > 0"),
        _VENDOR_FK,
    ],
    ageing.FCT_AP_AGEING_SNAPSHOT: [
        *_not_negative("open_gbp"),
        rule("all payments have cleared", "abs(payment_variance_gbp) <= 0.01"),
    ],
    headcount.FCT_HEADCOUNT_SNAPSHOT: [
        rule("leavers are off the books", "NOT is_ghost"),
        rule("salary is positive", "monthly_salary_gbp > 0"),
    ],
    headcount.FCT_HEADCOUNT_PLAN: [
        rule(
            "salary band is in order",
            "salary_mid_local BETWEEN salary_low_local AND salary_high_local",
        )
    ],
    MART_ARR_MOVEMENT: [
        rule("all movement is explained", "abs(waterfall_variance) <= 0.01")
    ],
    MART_REVENUE_WATERFALL: [rule("all billing is scheduled", "unscheduled_lines = 0")],
    MART_DEFERRED_REVENUE_CONTROL: [
        rule("reported balance rolls forward", "NOT has_exception")
    ],
    MART_AP_WORKING_CAPITAL: [
        rule(
            "shares are percentages",
            "least(spend_share_pct, open_share_pct) >= 0 AND spend_share_pct <= 100",
        )
    ],
    MART_OPENING_BALANCE_SHEET: [rule("opening position balances", "is_balanced")],
}
