"""Compare reports and dashboard queries for the small company dataset with hand-calculated expected values."""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from tallyhouse.dimensions.dates import FISCAL_CALENDAR, LEDGER_BY_FISCAL_PERIOD
from tallyhouse.executive import domains
from tallyhouse.executive.command_center import MART_EXECUTIVE_COMMAND_CENTER
from tallyhouse.ledger.balances import LEDGER_MOVEMENTS, TRIAL_BALANCE
from tallyhouse.ledger.controls import SUBLEDGER_TIEOUT
from tallyhouse.ledger.statements import FINANCIAL_STATEMENT_EXTRACT, INCOME_STATEMENT
from tallyhouse.operators.frames import assign
from tallyhouse.operators.gauges import ObservedMetrics
from tallyhouse.payables.working_capital import MART_AP_WORKING_CAPITAL
from tallyhouse.planning.variance import MART_FINANCIAL_PERFORMANCE, VARIANCE_BY_CAUSE
from tallyhouse.plans.warehouse import ValidationError, Warehouse
from tallyhouse.receivables.disputes import DISPUTES_AND_WRITE_OFFS
from tallyhouse.revenue.assurance import REVENUE_ASSURANCE
from tallyhouse.revenue.deferred import DEFERRED_REVENUE_LOCAL_CONTROL
from tallyhouse.revenue.waterfall import MART_REVENUE_WATERFALL
from tallyhouse.serving import dashboard, exports, slices, trends
from tallyhouse.serving.tiles import DASHBOARD_TILES
from tallyhouse.subscriptions.arr import ARR_WALK
from tallyhouse.subscriptions.cohorts import COHORT_RETENTION
from tallyhouse.subscriptions.mrr import MRR_MOVEMENT
from tallyhouse.workforce.payroll import MART_WORKFORCE_COST
from tests.small_company import SMALL_COMPANY
from tests.support import collect_sorted_tuples, write_extracts

DEC = date(2025, 12, 1)
JAN, FEB, MAR, APR, MAY, JUN, JUL = (date(2026, month, 1) for month in range(1, 8))
NOV = date(2026, 11, 1)

# Monthly payroll cost is 1000 + 138 + 80 + 30 for the junior sales employee and 2000 + 153 + 240 + 100 for the engineer.
JUNIOR, ENGINEER = 1248, 2493


class ExpectedResult(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"


EXPECTED_REPORTS = {
    INCOME_STATEMENT: ExpectedResult(
        """month revenue_gbp cost_of_sales_gbp gross_profit_gbp operating_expense_gbp operating_profit_gbp
        other_expense_gbp net_income_gbp accumulated_earnings_gbp""",
        [
            (JAN, 61, 0, 61, 0, 61, 0, 61, 61),
            (FEB, 0, 0, 0, 0, 0, 0, 0, 61),
            (MAR, 490, 300, 190, 100, 90, 5, 85, 146),
        ],
    ),
    FINANCIAL_STATEMENT_EXTRACT: ExpectedResult(
        "line amount_gbp",
        [
            *[
                ("1100", 620),
                ("2100", 69),
                ("2300", 405),
                ("4100", 490),
                ("5100", 300),
                ("6200", 100),
                ("6800", 5),
            ],
            *[
                ("Accumulated Earnings", 146),
                ("Balance Sheet Check", 0),
                ("Gross Profit", 190),
                ("Net Income", 85),
            ],
            *[
                ("Operating Profit", 90),
                ("Total Assets", 620),
                ("Total Equity", 146),
                ("Total Liabilities", 474),
            ],
            ("Total Liabilities and Equity", 620),
        ],
        "month = '2026-03-01'",
    ),
    SUBLEDGER_TIEOUT: ExpectedResult(
        "ledger_gbp subledger_gbp variance_gbp status",
        [
            (69, 78, -9, "FAIL"),
            (405, 440 - 100, 65, "FAIL"),
            (620, 470 - 255, 405, "FAIL"),
        ],
    ),
    # 15 January is a Thursday and 15 March a Sunday. Both fall in Q4 of a fiscal year that starts in April.
    LEDGER_BY_FISCAL_PERIOD: ExpectedResult(
        "year_to_date_gbp net_gbp fiscal_quarter line_count weekend_lines month_end_lines",
        [(-551, -490, 4, 1, 1, 0), (-61, -61, 4, 1, 0, 0)],
        "account_code = '4100'",
    ),
    MART_REVENUE_WATERFALL: ExpectedResult(
        "customer_id month billed_gbp leakage_gbp recognised_actual_gbp recognised_scheduled_gbp lifecycle is_backlog",
        [
            ("C1", JAN, 120, 0, 31 + 30, 0, "Both", False),
            ("C1", FEB, 0, 0, 28, 0, "Recognition Only", False),
            ("C1", MAR, 60, 0, 31 + 60, 0, "Both", False),
            ("C2", MAR, 200, 47, 31, 0, "Both", False),
            ("C2", APR, 0, 0, 30, 0, "Recognition Only", False),
            ("C2", MAY, 0, 0, 31, 0, "Recognition Only", False),
            ("C2", JUN, 0, 0, 30, 0, "Recognition Only", False),
            ("C2", JUL, 0, 0, 0, 31, "Recognition Only", True),
        ],
    ),
    REVENUE_ASSURANCE: ExpectedResult(
        """month scheduled_lines variance_lines schedule_gbp ledger_gbp tieout_variance_local rollforward_variance_gbp
        has_exception""",
        [
            (JAN, 2, 0, 61, 61, 0, 0, False),
            (FEB, 0, 0, 28, 0, 28, 0, True),
            (MAR, 2, 0, 122, 0, 122, -10, True),
            (JUN, 0, 0, 30, 0, 30, 0, True),
            (JUL, 0, 0, 31, 0, None, 0, False),
        ],
        "month(month) NOT IN (4, 5)",
    ),
    DEFERRED_REVENUE_LOCAL_CONTROL: ExpectedResult(
        "month opening_local billings_local recognised_local closing_local rollforward_variance continuity_variance",
        [(JAN, 0, 120, 61, 59, 0, 0), (MAR, 59, 0, 0, 69, -10, 0)],
    ),
    DISPUTES_AND_WRITE_OFFS: ExpectedResult(
        "month region_id disputed_count disputed_gbp disputed_open_gbp written_off_count written_off_gbp",
        [(MAR, "UK", 1, 60, 0, 0, 0), (JUN, "UK", 0, 0, 0, 1, 10)],
    ),
    FISCAL_CALENDAR: ExpectedResult(
        "date_key day_name is_quarter_end fiscal_label fiscal_quarter ledger_rows invoice_rows budget_rows",
        [
            (-1, "Unassigned", False, "Unassigned", None, 0, 0, 0),
            (20260315, "Sunday", False, "FY2026-M12", 4, 7, 0, 0),
            (20260331, "Tuesday", True, "FY2026-M12", 4, 0, 0, 0),
            (20260401, "Wednesday", False, "FY2027-M01", 1, 0, 0, 2),
            (20260601, "Monday", False, "FY2027-M03", 1, 0, 1, 0),
        ],
        "date_key IN (-1, 20260315, 20260331, 20260401, 20260601)",
    ),
    # March has exceptions in four controls, two of them in the order-to-cash domain.
    DASHBOARD_TILES: ExpectedResult(
        """month active_mrr active_customers recognised_actual_gbp open_exposure_gbp over_applied_gbp disputed_count
        duplicate_gbp exception_count flagged_domains is_latest_saas is_latest_revenue is_latest_working_capital""",
        [
            (JAN, 350, 2, 61, 0, 0, 0, 0, 0, 0, False, False, False),
            (MAR, 270, 2, 122, 150, 70, 1, 0, 4, 3, True, False, False),
            (JUN, 0, 0, 30, 80, 15, 0, 40, 2, 2, False, True, True),
            (NOV, 0, 0, 0, 0, 0, 0, 0, 0, 0, False, False, False),
        ],
        "month(month) IN (1, 3, 6, 11)",
    ),
    # Only Acme's first subscription was active in December.
    COHORT_RETENTION: ExpectedResult(
        "month customer_segment opening_arr closing_arr nrr grr logo_retention",
        [
            (JAN, "SMB", 1200, 1200, 1, 1, 1),
            (FEB, "SMB", 1200, 1440, 1.2, 1, 1),
            (MAR, "SMB", 1200, 1440, 1.2, 1, 1),
        ],
    ),
    MART_AP_WORKING_CAPITAL: ExpectedResult(
        """vendor_id month spend_gbp duplicate_gbp paid_gbp open_ap_gbp overdue_ap_gbp avg_cycle_days dpo_days
        spend_share_pct open_share_pct has_exception""",
        [
            ("X", MAR, 300, 0, 100, 0, 0, 20, 0, 75, 0, False),
            (
                "X",
                JUN,
                40,
                40,
                0,
                240,
                240,
                None,
                240 / 40 * 30,
                100,
                24000 / 340,
                True,
            ),
            ("Y", MAR, 100, 0, 0, 0, 0, None, 0, 25, 0, False),
            ("Y", JUN, 0, 0, 0, 100, 0, None, None, 0, 10000 / 340, False),
        ],
    ),
    MART_WORKFORCE_COST: ExpectedResult(
        """department_id payroll_gbp employer_tax_gbp headcount open_positions cost_per_head payroll_share
        headcount_share""",
        [
            ("DEPT_PRODUCT", ENGINEER, 153, 1, 0, ENGINEER, 2493 / 4989, 1 / 3),
            ("DEPT_SALES", 2 * JUNIOR, 276, 2, 1, JUNIOR, 2496 / 4989, 2 / 3),
        ],
        "month = '2026-11-01'",
    ),
    MART_FINANCIAL_PERFORMANCE: ExpectedResult(
        "budget_line_id actual_gbp forecast_gbp actual_vs_budget actual_vs_budget_pct forecast_vs_budget category",
        [
            ("B1", 490, 490, 90, 0.225, 90, "Revenue Outperformance"),
            ("B2", 300, 300, 50, 0.2, 50, "Cost Overspend"),
            ("B3", 1000, 1000, -100, -1 / 11, -100, "Cost Underspend"),
            ("B4", 0, 300, None, None, -300, "Revenue Shortfall"),
            ("B5", 0, 200 * 0.8 * 0.82, None, None, -68.8, "Cost Underspend"),
        ],
        "scenario = 'FC_DOWNSIDE_CASE'",
    ),
    VARIANCE_BY_CAUSE: ExpectedResult(
        "month driver_group adverse_lines profit_effect_gbp",
        [
            (MAR, "Hosting", 1, -50),
            (MAR, "Payroll", 0, 100),
            (MAR, "Revenue", 0, 90),
            (APR, "Revenue", 0, 0),
            (APR, "Travel", 0, 200 - 153),
        ],
        "scenario = 'FC_BASE_CASE'",
    ),
    MART_EXECUTIVE_COMMAND_CENTER: ExpectedResult(
        """member actual_revenue actual_expense budget_expense payroll_gbp headcount billed_gbp allocated_gbp
        open_exposure_gbp recognised_actual_gbp net_arr ending_arr deferred_gbp""",
        [
            (
                "ALL",
                490,
                1300,
                1350,
                JUNIOR + ENGINEER,
                2,
                260,
                120,
                150,
                122,
                -600,
                3240,
                169,
            ),
            ("PRODUCT_ENGINEERING", 0, 300, 250, ENGINEER, 1, 0, 0, 0, 0, 0, 0, 0),
            ("SALES_MARKETING", 490, 1000, 1100, JUNIOR, 1, 0, 0, 0, 0, 0, 0, 0),
            ("UK", 0, 0, 0, 0, 0, 60, 70, 0, 91, 0, 1440, 0),
            ("US", 0, 0, 0, 0, 0, 200, 50, 150, 31, -600, 1800, 0),
        ],
        "month = '2026-03-01' AND member NOT IN ('CUSTOMER_SUCCESS', 'G_AND_A', 'UNKNOWN')",
    ),
    ARR_WALK: ExpectedResult(
        "region_id opening_arr new_arr expansion_arr contraction_arr churn_arr unexplained_arr closing_arr",
        [
            ("ALL", 1200, 3000, 240, 600, 600, 0, 3240),
            ("UK", 1200, 600, 240, 0, 600, 0, 1440),
            ("US", 0, 2400, 0, 600, 0, 0, 1800),
        ],
    ),
    MRR_MOVEMENT: ExpectedResult(
        "month member beginning_mrr net_mrr ending_mrr active_mrr subscription_count active_count active_customers",
        [
            (JAN, "100", 100, 200, 300, 300, 2, 2, 2),
            (JAN, "103", 0, 50, 50, 50, 1, 1, 1),
            (JAN, "ALL", 100, 250, 350, 350, 3, 3, 2),
            (JAN, "Enterprise", 0, 250, 250, 250, 2, 2, 2),
            (JAN, "UK", 100, 50, 150, 150, 2, 2, 1),
            (FEB, "100", 300, 20, 320, 320, 2, 2, 2),
            (FEB, "103", 50, -50, 0, 0, 1, 0, 0),
            (FEB, "ALL", 350, -30, 320, 320, 3, 2, 2),
            (FEB, "Enterprise", 250, -50, 200, 200, 2, 1, 1),
            (FEB, "UK", 150, -30, 120, 120, 2, 1, 1),
        ],
        "month(month) IN (1, 2) AND member NOT IN ('US', 'SMB')",
    ),
    # Acme is counted once in January despite being in two segments, and does not churn when it leaves one in February.
    trends.RECURRING_REVENUE_TREND: ExpectedResult(
        "month beginning_customers new_customers churned_customers active_customers logo_retention grr nrr ending_mrr",
        [
            (DEC, 0, 1, 0, 1, None, None, None, 100),
            (JAN, 1, 1, 0, 2, 1, 1, 1, 350),
            (FEB, 2, 0, 0, 2, 1, 3600 / 4200, 3840 / 4200, 320),
            (MAR, 2, 0, 0, 2, 1, 3240 / 3840, 3240 / 3840, 270),
        ],
    ),
    trends.PAYABLES_TREND: ExpectedResult(
        "month spend_gbp paid_gbp duplicate_gbp open_ap_gbp overdue_ap_gbp exception_count",
        [(MAR, 400, 100, 0, 0, 0, 0), (JUN, 40, 0, 40, 340, 240, 1)],
    ),
    trends.WORKFORCE_TREND: ExpectedResult(
        "month period_type payroll_gbp headcount cost_per_head open_positions open_monthly_salary_gbp",
        [
            (FEB, "Actual", JUNIOR, 1, JUNIOR, 0, 0),
            (JUN, "Actual", 3741, 2, 1870.5, 0, 0),
            (JUL, "Plan", 3741, 2, 1870.5, 0, 0),
            (NOV, "Plan", 4989, 3, 1663, 1, 1000),
        ],
        "month(month) IN (2, 6, 7, 11)",
    ),
    trends.DEPARTMENT_COST_VARIANCE: ExpectedResult(
        "month department_id period_status budget_gbp variance_gbp",
        [
            (MAR, "DEPT_PRODUCT", "Actual", 250, 50),
            (MAR, "DEPT_SALES", "Actual", 1100, -100),
            (APR, "DEPT_SALES", "Forecast", 200, -47),
        ],
    ),
    trends.AP_AGEING_PROFILE: ExpectedResult(
        "currency open_ap_gbp overdue_ap_gbp current_gbp days_1_30_gbp days_31_60_gbp days_61_90_gbp max_days_past_due",
        [("GBP", 340, 240, 100, 40, 0, 200, 64)],
    ),
    trends.AR_AGEING_PROFILE: ExpectedResult(
        "snapshot_date bucket invoice_count open_gbp",
        [
            (date(2026, 1, 31), "Current", 1, 120),
            (date(2026, 3, 31), "Current", 1, 200),
            (date(2026, 3, 31), "Overpaid", 1, -10),
            (date(2026, 4, 30), "1-30", 1, 150),
            (date(2026, 4, 30), "Overpaid", 1, -10),
            (date(2026, 5, 31), "31-60", 1, 150),
            (date(2026, 5, 31), "Overpaid", 1, -10),
            (date(2026, 6, 3), "1-30", 1, 80),
            (date(2026, 6, 3), "31-60", 1, 150),
            (date(2026, 6, 3), "Overpaid", 2, -15),
        ],
    ),
    slices.SLICE_TOP_AR_CUSTOMERS: ExpectedResult(
        "position customer_name month open_exposure_gbp overdue_count collection_status",
        [(1, "Bolt", JUN, 80, 1, "No Collections")],
    ),
    slices.SLICE_CASH_CONVERSION: ExpectedResult(
        "month region_id customer_segment billed_gbp allocated_gbp over_applied_gbp open_exposure_gbp collection_rate",
        [
            (JAN, "UK", "SMB", 120, 120, 0, 0, 1),
            (MAR, "UK", "SMB", 60, 70, 70, 0, 7 / 6),
            (MAR, "US", "Enterprise", 200, 50, 0, 150, 0.25),
            (JUN, "UK", "SMB", 10, 15, 15, 0, 1.5),
            (JUN, "US", "Enterprise", 80, 0, 0, 80, 0),
        ],
    ),
    slices.SLICE_ARR_BY_PRODUCT_SEGMENT: ExpectedResult(
        "product_family customer_segment active_count active_arr gain_arr loss_arr net_arr",
        [
            ("Analytics", "Enterprise", 0, 0, 0, 600, -600),
            ("Core", "Enterprise", 1, 2400, 0, 0, 0),
            ("Core", "SMB", 1, 1440, 240, 0, 240),
        ],
        "month = '2026-02-01'",
    ),
    slices.SLICE_RETENTION_BY_SEGMENT: ExpectedResult(
        "customer_segment beginning_arr beginning_customers churned_customers grr nrr logo_retention logo_churn",
        [
            ("Enterprise", 3000, 2, 1, 0.8, 0.8, 0.5, 0.5),
            ("SMB", 1200, 1, 0, 1, 1.2, 1, 0),
        ],
        "month = '2026-02-01'",
    ),
    slices.SLICE_REVENUE_QUALITY: ExpectedResult(
        "month period_status billed_gbp recognised_actual_gbp leakage_gbp deferred_gbp backlog_count",
        [
            (JAN, "Actual", 120, 61, 0, 59, 0),
            (FEB, "Actual", 0, 28, 0, 31, 0),
            (MAR, "Actual", 260, 122, 47, 169, 0),
            (APR, "Actual", 0, 30, 0, 139, 0),
            (MAY, "Actual", 0, 31, 0, 108, 0),
            (JUN, "Actual", 0, 30, 0, 78, 0),
            (JUL, "Scheduled", 0, 0, 0, 47, 1),
        ],
    ),
}

EXPECTED_QUERY_RESULTS = {
    "reporting_months": ExpectedResult(
        "month label has_actuals has_subscriptions",
        [
            (FEB, "Feb 2026", False, True),
            (MAR, "Mar 2026", True, True),
            (APR, "Apr 2026", False, False),
        ],
        "month(month) BETWEEN 2 AND 4",
    ),
    "headline_tiles": ExpectedResult(
        """month operating_result budget_result operating_margin active_arr active_mrr active_customers nrr
        cash_pressure headcount controls_with_exceptions flagged_domains""",
        [
            (
                MAR,
                -810,
                -950,
                -810 / 490,
                3240,
                270,
                2,
                3240 / 3840,
                150 + 3741 - 120,
                2,
                4,
                3,
            )
        ],
    ),
    "revenue_trend": ExpectedResult(
        "month actual_revenue budget_revenue forecast_revenue",
        [(FEB, None, 0, 0), (MAR, 490, 400, 490), (APR, None, 600, 600)],
        "month(month) BETWEEN 2 AND 4",
    ),
    "profit_and_loss": ExpectedResult(
        "month actual_revenue budget_revenue actual_expense budget_expense forecast_expense",
        [(MAR, 490, 400, 1300, 1350, 1300)],
    ),
    "department_variances": ExpectedResult(
        "department_id variance_gbp", [("DEPT_PRODUCT", 50), ("DEPT_SALES", -100)]
    ),
    "account_variances": ExpectedResult(
        "position account_code variance_gbp",
        [(1, "6100", -100), (2, "4100", 90), (3, "5100", 50)],
    ),
    "subscription_tiles": ExpectedResult(
        "month active_arr net_arr beginning_mrr net_mrr active_mrr active_count active_customers",
        [(MAR, 3240, -600, 320, -50, 270, 2, 2)],
    ),
    "subscription_trend": ExpectedResult(
        "month ending_arr net_mrr gross_churn_rate",
        [
            (DEC, 1200, 100, None),
            (JAN, 4200, 250, 0),
            (FEB, 3840, -30, 1 / 7),
            (MAR, 3240, -50, 0),
        ],
    ),
    "arr_walk": ExpectedResult(
        "opening_arr new_arr churn_arr closing_arr", [(1200, 3000, 600, 3240)]
    ),
    "arr_by_region": ExpectedResult(
        "region_name active_arr nrr",
        [("United Kingdom", 1440, 1), ("United States", 1800, 0.75)],
    ),
    "arr_by_product_and_segment": ExpectedResult(
        "product_family customer_segment active_arr",
        [
            ("Analytics", "Enterprise", 0),
            ("Core", "Enterprise", 1800),
            ("Core", "SMB", 1440),
        ],
    ),
    "arr_movement_by_product": ExpectedResult(
        "product_family gain_arr loss_arr net_arr",
        [("Analytics", 600, 600, 0), ("Core", 2640, 600, 2040)],
    ),
    "product_trend": ExpectedResult(
        "month active_arr gain_arr loss_arr net_arr",
        [
            (DEC, 1200, 1200, 0, 1200),
            (JAN, 3600, 2400, 0, 2400),
            (FEB, 3840, 240, 0, 240),
            (MAR, 3240, 0, 600, -600),
        ],
        "product_family = 'Core'",
    ),
    "retention_by_segment": ExpectedResult(
        """customer_segment beginning_arr gross_retained_arr net_retained_arr beginning_customers retained_customers
        churned_customers""",
        [("Enterprise", 5400, 4200, 4200, 3, 2, 1), ("SMB", 3840, 3840, 4080, 3, 3, 0)],
    ),
    "retention_of_the_year": ExpectedResult(
        "month customer_segment opening_customers nrr", [(MAR, "SMB", 1, 1.2)]
    ),
    "segment_trend": ExpectedResult(
        "month beginning_arr nrr logo_retention churned_customers",
        [(JAN, 0, None, None, 0), (FEB, 3000, 0.8, 0.5, 1), (MAR, 2400, 0.75, 1, 0)],
        "customer_segment = 'Enterprise'",
    ),
    "revenue_tiles": ExpectedResult(
        """month opening_deferred_gbp billed_gbp recognised_actual_gbp deferred_gbp leakage_gbp recognition_variance_gbp
        deferred_exceptions""",
        [(JUN, 108, 0, 30, 78, 0, 0, 0)],
    ),
    "revenue_quality_trend": ExpectedResult(
        "month recognised_gbp",
        [(JAN, 61), (FEB, 28), (MAR, 122), (APR, 30), (MAY, 31), (JUN, 30), (JUL, 31)],
    ),
    "working_capital_tiles": ExpectedResult(
        """month open_exposure_gbp open_ap_gbp net_working_capital cash_pressure collection_rate over_applied_gbp
        overdue_count disputed_count duplicate_ap_gbp""",
        [(JUN, 80, 340, -260, 80 + 240 + 3741 - 15, 15 / 90, 15, 1, 0, 40)],
    ),
    "cash_conversion_trend": ExpectedResult(
        "month billed_gbp allocated_gbp open_exposure_gbp overdue_count defective_count collection_rate",
        [
            (JAN, 120, 120, 0, 0, 0, 1),
            (MAR, 260, 120, 150, 1, 1, 120 / 260),
            (JUN, 90, 15, 80, 1, 0, 15 / 90),
        ],
    ),
    "collections_by_region_and_segment": ExpectedResult(
        "region_id customer_segment billed_gbp allocated_gbp",
        [("UK", "SMB", 190, 205), ("US", "Enterprise", 280, 50)],
    ),
    "top_debtors": EXPECTED_REPORTS[slices.SLICE_TOP_AR_CUSTOMERS],
    "top_creditors": ExpectedResult(
        "position vendor_name open_ap_gbp overdue_ap_gbp max_days_past_due",
        [(1, "Xeno", 240, 240, 64), (2, "Yarn", 100, 0, -27)],
    ),
    "payables_ageing": EXPECTED_REPORTS[trends.AP_AGEING_PROFILE],
    "workforce_trend": EXPECTED_REPORTS[trends.WORKFORCE_TREND],
    "workforce_departments": ExpectedResult(
        "department_id payroll_gbp headcount has_control_issue",
        [("DEPT_PRODUCT", ENGINEER, 1, False), ("DEPT_SALES", JUNIOR, 1, False)],
    ),
    "control_summary": ExpectedResult(
        "control_key exception_count months_flagged",
        [
            ("ap_control_exceptions", 1, 1),
            ("deferred_revenue_control_exceptions", 1, 1),
            ("o2c_collection_defects", 1, 1),
            ("o2c_over_applied_cash", 2, 2),
            ("revenue_governance_exceptions", 1, 1),
        ],
        "exception_count > 0",
    ),
    "control_trend": ExpectedResult(
        "month exception_count",
        [(JAN, 0), (MAR, 1), (JUN, 1)],
        "control_key = 'o2c_over_applied_cash'",
    ),
    "scope_counts": ExpectedResult(
        "scope row_count",
        [("Business Unit Total", 60), ("Company Total", 12), ("Region Total", 24)],
    ),
    "data_as_at": ExpectedResult(
        "latest_actuals_month latest_reporting_month", [(MAR, date(2026, 12, 1))]
    ),
    "provenance": ExpectedResult(
        "table_name format row_count column_count",
        [("arr_walk", "parquet", 3, 13), ("workforce_trend", "csv", 12, 9)],
        "table_name IN ('arr_walk', 'workforce_trend')",
    ),
}


def assert_rows_match(df: DataFrame, expected: ExpectedResult) -> None:
    def round_row(row: tuple) -> tuple:
        return tuple(
            round(float(value), 9) if isinstance(value, float | Decimal) else value
            for value in row
        )

    assert list(
        map(
            round_row,
            collect_sorted_tuples(df.filter(expected.where), expected.columns),
        )
    ) == list(map(round_row, expected.rows))


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("company"), **SMALL_COMPANY)


@pytest.fixture(scope="module")
def company(spark, source_dir):
    warehouse = Warehouse(spark, source_dir)
    warehouse.frames(*EXPECTED_REPORTS, keep=EXPECTED_REPORTS)
    return warehouse


@pytest.fixture(scope="module")
def export_dir(company, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("dashboard"))
    exports.export_tables(company, output_dir, dashboard.DATASETS_BY_FORMAT)
    dashboard.register_views(company.spark, output_dir)
    return output_dir


@pytest.mark.parametrize("table", EXPECTED_REPORTS, ids=repr)
def test_report_matches_expected_rows(company, table):
    assert_rows_match(company.frame(table), EXPECTED_REPORTS[table])


@pytest.mark.parametrize("name", dashboard.DASHBOARD_QUERIES)
def test_dashboard_query_matches_expected_rows(spark, export_dir, name):
    assert_rows_match(
        dashboard.run_dashboard_query(spark, name), EXPECTED_QUERY_RESULTS[name]
    )


@pytest.mark.parametrize(
    ("table", "summary", "measure"),
    [
        (MART_EXECUTIVE_COMMAND_CENTER, domains.COLLECTIONS_BY_REGION, "billed_gbp"),
        (MART_EXECUTIVE_COMMAND_CENTER, domains.PLAN_BY_UNIT, "budget_expense"),
        (TRIAL_BALANCE, LEDGER_MOVEMENTS, "debits_gbp"),
    ],
    ids=["collections", "plan", "ledger"],
)
def test_table_built_on_corrupted_summary_is_not_published(
    spark, source_dir, company, table, summary, measure
):
    warehouse = Warehouse(spark, source_dir)
    warehouse.provide(
        summary, assign(company.frame(summary), **{measure: f"2 * {measure}"})
    )
    with pytest.raises(ValidationError, match="tie"):
        warehouse.publish(table)


def test_trial_balance_with_correct_totals_in_wrong_months_is_not_published(
    spark, source_dir, company
):
    warehouse = Warehouse(spark, source_dir)
    warehouse.provide(
        LEDGER_MOVEMENTS,
        assign(company.frame(LEDGER_MOVEMENTS), month="add_months(month, 1)"),
    )
    with pytest.raises(ValidationError, match="ties to the ledger's lines"):
        warehouse.publish(TRIAL_BALANCE)


def test_trial_balance_tolerates_metrics_double_counted_by_task_retry(
    spark, source_dir, monkeypatch
):
    def read_double_counted(observation, original_read=ObservedMetrics.read):
        metrics = original_read(observation)
        if "control" in metrics:
            return {
                "count": 2 * metrics["count"],
                "control": [2 * amount for amount in metrics["control"]],
            }
        return metrics

    monkeypatch.setattr(ObservedMetrics, "read", read_double_counted)
    assert Warehouse(spark, source_dir).publish(TRIAL_BALANCE).count() == 3 * 7
