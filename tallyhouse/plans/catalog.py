"""Catalog of warehouse tables by layer, and of the reports that can be published alongside them."""

from tallyhouse.dimensions import dates, organisation, parties
from tallyhouse.executive import command_center, readiness
from tallyhouse.ledger import (
    actuals,
    balances,
    close,
    controls,
    reconciliation,
    rematching,
    reversals,
    statements,
)
from tallyhouse.payables import ageing as payables_ageing
from tallyhouse.payables import facts as payables
from tallyhouse.payables import working_capital
from tallyhouse.planning import budget, forecast, variance
from tallyhouse.plans.tables import Table
from tallyhouse.prediction import churn, late_payment
from tallyhouse.quality import agreement, exceptions, source_tests, tieouts
from tallyhouse.receivables import ageing as receivables_ageing
from tallyhouse.receivables import application, audit, collections, disputes, exchange
from tallyhouse.receivables import facts as receivables
from tallyhouse.revenue import assurance, deferred, recognition, waterfall
from tallyhouse.serving import slices, tiles, trends
from tallyhouse.subscriptions import (
    arr,
    billing,
    cohorts,
    events,
    mrr,
    pricing,
    replay,
    states,
    vintages,
)
from tallyhouse.workforce import headcount, payroll

DIMENSIONS = (
    parties.DIM_CUSTOMER,
    parties.DIM_VENDOR,
    parties.DIM_EMPLOYEE,
    organisation.DIM_REGION,
    organisation.DIM_DEPARTMENT,
    organisation.DIM_GL_ACCOUNT,
    organisation.DIM_PLAN_VERSION,
)

FACTS = (
    actuals.FCT_GL_ACTUALS,
    budget.FCT_BUDGET,
    forecast.FCT_FORECAST,
    events.FCT_SUBSCRIPTION_EVENTS,
    states.FCT_SUBSCRIPTION_MONTHLY_STATES,
    recognition.FCT_REVENUE_RECOGNITION,
    receivables.FCT_BILLING_INVOICES,
    receivables.FCT_BILLING_INVOICE_LINES,
    receivables.FCT_BILLING_PAYMENTS,
    receivables.FCT_PAYMENT_ALLOCATIONS,
    payables.FCT_VENDOR_INVOICES,
    payables.FCT_VENDOR_INVOICE_LINES,
    payables.FCT_VENDOR_PAYMENTS,
    payables_ageing.FCT_AP_AGEING_SNAPSHOT,
    headcount.FCT_HEADCOUNT_SNAPSHOT,
    headcount.FCT_HEADCOUNT_PLAN,
    payroll.FCT_EMPLOYEE_COMPENSATION,
    payroll.FCT_PAYROLL_EXPENSE_LINES,
)

MARTS = (
    arr.MART_ARR_MOVEMENT,
    arr.MART_CUSTOMER_RETENTION,
    collections.MART_CUSTOMER_COLLECTIONS,
    waterfall.MART_REVENUE_WATERFALL,
    deferred.MART_DEFERRED_REVENUE_CONTROL,
    working_capital.MART_AP_WORKING_CAPITAL,
    payroll.MART_WORKFORCE_COST,
    variance.MART_FINANCIAL_PERFORMANCE,
    balances.MART_OPENING_BALANCE_SHEET,
    command_center.MART_EXECUTIVE_COMMAND_CENTER,
    readiness.MART_MODEL_ACTUALS_FEED,
)

LAYER_BY_TABLE = (
    dict.fromkeys(DIMENSIONS, "dimension")
    | dict.fromkeys(FACTS, "fact")
    | dict.fromkeys(MARTS, "mart")
)

# Maps each report to the additional tables published with it.
REPORTS: dict[Table, list[Table]] = {
    replay.SUBSCRIPTION_TIMELINE_REPLAY: [replay.UNREPLAYED_EVENTS],
    billing.BILLING_RUN: [billing.BILLING_RUN_LINES],
    events.SUBSCRIPTION_CONTINUITY_BREAKS: [],
    states.EVENTS_WITHOUT_STATE: [],
    arr.ARR_WALK: [],
    mrr.MRR_MOVEMENT: [],
    cohorts.COHORT_RETENTION: [],
    vintages.VINTAGE_RETENTION: [],
    pricing.SUBSCRIPTION_PRICES: [],
    recognition.REVENUE_RECOGNITION_SCHEDULE: [recognition.UNSCHEDULED_LINES],
    deferred.DEFERRED_REVENUE_ROLLFORWARD: [],
    deferred.DEFERRED_REVENUE_LOCAL_CONTROL: [],
    assurance.REVENUE_ASSURANCE: [],
    receivables_ageing.AR_AGEING_SNAPSHOTS: [],
    receivables_ageing.AR_COLLECTION_STATUS: [],
    collections.PAYMENT_DELAY_PERCENTILES: [],
    disputes.DISPUTES_AND_WRITE_OFFS: [],
    audit.BILLING_AUDIT: [],
    application.CASH_APPLICATION_PROPOSALS: [],
    exchange.CONVERTED_RECEIPTS: [exchange.MISSING_RATES],
    payables.DUPLICATE_VENDOR_INVOICES: [],
    close.JOURNAL: [close.REJECTED_DOCUMENTS, close.JOURNAL_SUMMARY],
    balances.TRIAL_BALANCE: [balances.LINES_WITHOUT_PERIOD],
    statements.INCOME_STATEMENT: [],
    statements.BALANCE_SHEET: [],
    statements.FINANCIAL_STATEMENT_EXTRACT: [],
    controls.SUBLEDGER_TIEOUT: [],
    reconciliation.DOCUMENT_LEDGER_RECONCILIATION: [],
    rematching.REMATCHED_JOURNALS: [],
    reversals.JOURNAL_REVERSALS: [],
    controls.FINANCIAL_CONTROLS: [],
    controls.CONTROL_FINDINGS_REGISTER: [controls.FINANCIAL_CONTROLS],
    actuals.UNBALANCED_JOURNALS: [],
    actuals.LEDGER_ACTIVITY_PROFILE: [],
    dates.FISCAL_CALENDAR: [],
    dates.LEDGER_BY_FISCAL_PERIOD: [dates.CALENDAR_DAYS],
    headcount.MANAGEMENT_CHAIN_COST: [],
    budget.OPERATING_PLAN: [budget.OPERATING_PLAN_VERSION],
    variance.TOP_ACCOUNT_VARIANCES: [],
    variance.VARIANCE_BY_CAUSE: [],
    command_center.EXECUTIVE_KPIS: [],
    readiness.CONTROL_HISTORY: [],
    readiness.MODEL_READINESS: [readiness.CONTROL_POLICY],
    source_tests.SOURCE_CONTRACT_TESTS: [],
    tieouts.SOURCE_TO_MART_TIEOUTS: [],
    agreement.CROSS_TABLE_ASSERTIONS: [agreement.FAILING_UNITS],
    exceptions.GRAIN_DUPLICATES: [],
    exceptions.ORPHAN_RECORDS: [],
    exceptions.BUSINESS_RULE_VIOLATIONS: [],
    exceptions.INVOICE_LINE_RECONCILIATION: [],
    exceptions.PAYMENT_OVER_ALLOCATION: [],
    slices.TOP_OVERDUE_VENDORS: [],
    tiles.DASHBOARD_TILES: [],
    trends.RECURRING_REVENUE_TREND: [],
    trends.PAYABLES_TREND: [],
    trends.WORKFORCE_TREND: [],
    trends.DEPARTMENT_COST_VARIANCE: [],
    trends.AP_AGEING_PROFILE: [],
    trends.AR_AGEING_PROFILE: [],
    churn.CHURN_RISK: [churn.CHURN_BACK_TEST],
    late_payment.LATE_PAYMENT_RISK: [late_payment.LATE_PAYMENT_BACK_TEST],
}


def named(name: str) -> Table:
    for table in (*LAYER_BY_TABLE, *REPORTS):
        if table.name == name:
            return table
    raise ValueError(f"The warehouse has no table {name}")
