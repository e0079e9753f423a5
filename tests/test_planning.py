from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from tallyhouse.dimensions.dates import add_date_attributes, list_days
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import constant_rows
from tallyhouse.periods import Calendar
from tallyhouse.planning.budget import (
    PlanAssumptions,
    build_operating_plan,
    find_missed_target,
)
from tallyhouse.planning.forecast import FCT_FORECAST
from tallyhouse.planning.variance import (
    IS_BASE_CASE,
    MART_FINANCIAL_PERFORMANCE,
    VARIANCE_BY_CAUSE,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.workforce.headcount import FCT_HEADCOUNT_SNAPSHOT
from tallyhouse.workforce.payroll import FCT_PAYROLL_EXPENSE_LINES
from tests.support import records, sample_dir, collect_sorted_tuples


def test_terminated_employee_with_active_flag_stays_in_snapshot_as_ghost_employee(
    warehouse_of,
):
    employees = records(
        "employee_id active_flag",
        ("GHOST", "y"),
        ("LEAVER", "n"),
        hire_date="2026-10-31",
        termination_date="2026-11-30",
    )
    snapshot_df = warehouse_of(hr_employees=employees).frame(FCT_HEADCOUNT_SNAPSHOT)
    assert collect_sorted_tuples(snapshot_df, "employee_id snapshot_date is_ghost") == [
        ("GHOST", date(2026, 10, 31), False),
        ("GHOST", date(2026, 11, 30), True),
        ("GHOST", date(2026, 12, 31), True),
        ("LEAVER", date(2026, 10, 31), False),
    ]


def test_forecasts_use_allocated_actuals_then_exact_multipliers(warehouse_of):
    warehouse = warehouse_of(
        budget_lines=records(
            "budget_line_id posting_period budget_amount_*",
            ("B1", "2026-03", "100"),
            ("B2", "2026-03", "200"),
            ("B3", "2026-02", "7.7777"),
            ("B4", "2026-04", "145"),
            budget_version_code="aop_fy2026_board_approved",
            account_code="5100",
            planning_driver="HOSTING_COGS_PERCENT_OF_REVENUE",
        ),
        gl_journal_lines=records(
            "journal_line_id posting_period account_code account_class debit_*",
            ("J1", "2026-03", "5100", "Expense", "100"),
        ),
    )
    upside_df = warehouse.publish(FCT_FORECAST).filter("scenario = 'FC_UPSIDE_CASE'")
    assert dict(collect_sorted_tuples(upside_df, "budget_line_id forecast_gbp")) == {
        "B1": Decimal("33.33"),
        "B2": Decimal("66.67"),
        "B3": Decimal("7.7777"),
        "B4": Decimal("156.25"),
    }


def test_operating_plan_uses_custom_assumptions(warehouse_of):
    flat_assumptions = PlanAssumptions(
        revenue_target=1200,
        seasonality=[1] * 12,
        revenue_mix={"4100": "1"},
        revenue_linked_costs=(),
    )
    plan_df = build_operating_plan(
        warehouse_of().frame(FCT_PAYROLL_EXPENSE_LINES), Calendar(), flat_assumptions
    )
    assert collect_sorted_tuples(plan_df, "budget_gbp") == [(100,)] * 12
    assert find_missed_target(plan_df, flat_assumptions).isEmpty()
    assert not find_missed_target(plan_df).isEmpty()


def test_date_dimension_matches_python_datetime(spark):
    rows_by_date = {row.date_day: row for row in list_days(spark, Calendar()).collect()}
    unassigned_row = rows_by_date.pop(None)
    assert (
        unassigned_row.date_key,
        unassigned_row.month_name,
        unassigned_row.is_weekend,
    ) == (-1, "Unassigned", False)
    assert (min(rows_by_date), max(rows_by_date), len(rows_by_date)) == (
        date(2018, 1, 1),
        date(2027, 12, 31),
        3652,
    )
    for day, row in rows_by_date.items():
        next_day = day + timedelta(1)
        assert (
            f"{row.date_key} {row.month_name} {row.day_abbreviation} {row.day_of_week}"
            == f"{day:%Y%m%d %B %a %u}"
        )
        assert row.week_start == day - timedelta(day.weekday())
        assert (
            row.fiscal_period
            == f"FY{day.year + (day.month > 3)}-M{(day.month - 4) % 12 + 1:02d}"
        )
        assert row.is_quarter_end == (
            next_day.day == 1 and next_day.month in (1, 4, 7, 10)
        )
        assert row.is_fiscal_year_end == ((next_day.month, next_day.day) == (4, 1))


def test_fiscal_year_starting_in_january_matches_calendar_year(spark):
    dates_df = constant_rows(spark, "date_day date", [(date(2026, 12, 31),)])
    assert (
        add_date_attributes(dates_df, fiscal_start_month=1).first().fiscal_period
        == "FY2026-M12"
    )


def test_planning_drivers_map_to_expected_driver_groups(warehouse_of):
    group_by_cost_driver = {
        "HOSTING_COGS_PERCENT_OF_REVENUE": "Hosting",
        "PRODUCT_CLOUD_COGS_PERCENT_OF_REVENUE": "Product cloud",
        "CUSTOMER_SUPPORT_COGS_PERCENT_OF_REVENUE": "Customer support",
        "MARKETING_SPEND_PERCENT_OF_REVENUE": "Marketing",
        "PAYROLL_BASE_SALARY": "Payroll",
        "PAYROLL_BENEFITS": "Payroll",
        "PAYROLL_BONUS_ACCRUAL": "Payroll",
        "PAYROLL_EMPLOYER_TAX": "Payroll",
        "SOFTWARE_TOOLS_PERCENT_OF_PAYROLL": "Software tools",
        "OFFICE_COST_PERCENT_OF_PAYROLL": "Office",
        "PROFESSIONAL_FEES_PERCENT_OF_PAYROLL": "Professional fees",
        "TRAVEL_PERCENT_OF_PAYROLL": "Travel",
        "DEPRECIATION_PERCENT_OF_PAYROLL": "Depreciation",
        "MANUAL_PROVISION": "Manual provision",
        "REVENUE": "Other",
        None: "Other",
    }
    lines = [
        ("Expense", driver, group) for driver, group in group_by_cost_driver.items()
    ]
    lines += [
        ("Revenue", "SUBSCRIPTION_REVENUE_TARGET", "Revenue"),
        ("Revenue", None, "Revenue"),
    ]
    # With no actuals, each line's variance is its full budget. Powers of two identify the lines in each group total.
    budget_lines = records(
        "budget_line_id account_class planning_driver budget_amount_*",
        *(
            (f"B{i}", account_class, driver, str(2**i))
            for i, (account_class, driver, _) in enumerate(lines)
        ),
        budget_version_code=Calendar().approved_budget,
        posting_period="2026-01",
    )
    expected = Counter()
    for i, (account_class, _, group) in enumerate(lines):
        expected[group] += 2**i if account_class == "Expense" else -(2**i)
    causes_df = (
        warehouse_of(budget_lines=budget_lines)
        .frame(VARIANCE_BY_CAUSE)
        .filter(IS_BASE_CASE)
    )
    assert (
        dict(collect_sorted_tuples(causes_df, "driver_group profit_effect_gbp"))
        == expected
    )


def test_variance_by_cause_reconciles_to_performance_mart(spark):
    causes_df, mart_df = Warehouse(spark, sample_dir("sf0.01")).frames(
        VARIANCE_BY_CAUSE, MART_FINANCIAL_PERFORMANCE
    )
    variance_expr = "coalesce(actual_vs_budget, forecast_vs_budget)"
    measures = {
        "profit_effect_gbp": f"if(account_class = 'Expense', -1, 1) * {variance_expr}",
        "if(driver_group = 'Revenue', line_count, 0)": "int(account_class <=> 'Revenue')",
    }
    assert reconcile_totals(
        causes_df, mart_df, measures, by="scenario, month"
    ).isEmpty()
