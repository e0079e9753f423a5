"""Build the income statement and balance sheet by month and currency."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, map_lookup, is_in
from tallyhouse.ledger import accounts
from tallyhouse.ledger.balances import LEDGER_MOVEMENTS
from tallyhouse.operators.frames import fan_out
from tallyhouse.operators.months import fill_months, running_aggregate
from tallyhouse.plans.tables import Materialization, Table, zero_sum_check, same_rows
from tallyhouse.plans.warehouse import Warehouse

CALCULATED = "Calculated"

# The calculated lines of each statement, as SQL expressions over the statement figures.
CALCULATED_LINES = {
    accounts.INCOME_STATEMENT: {
        "Gross Profit": "gross_profit_gbp",
        "Operating Profit": "operating_profit_gbp",
        "Net Income": "net_income_gbp",
    },
    accounts.BALANCE_SHEET: {
        "Accumulated Earnings": "accumulated_earnings_gbp",
        "Total Assets": "assets_gbp",
        "Total Liabilities": "liabilities_gbp",
        "Total Equity": "equity_gbp",
        "Total Liabilities and Equity": "liabilities_gbp + equity_gbp",
        "Balance Sheet Check": "check_gbp",
    },
}


def draw_up_statements(movements: DataFrame) -> DataFrame:
    """Compute the figures of both statements per currency and month. Imbalances are reported, never adjusted away."""

    def net_debit_expr(*conditions: str, suffix: str = "gbp") -> str:
        return f"if({' AND '.join(conditions)}, debits_{suffix} - credits_{suffix}, 0)"

    def is_in_class(*classes: str) -> str:
        return is_in("account_class", classes)

    is_cost_of_sales = (
        f"startswith(account_code, {literal(accounts.COST_OF_SALES_PREFIX)})"
    )
    is_other_expense = f"account_code = {literal(accounts.EXCHANGE_DIFFERENCES)}"
    monthly_measures = {
        "line_count": "line_count",
        "revenue_gbp": "-" + net_debit_expr(is_in_class("Revenue")),
        "cost_of_sales_gbp": net_debit_expr(is_in_class("Expense"), is_cost_of_sales),
        "operating_expense_gbp": net_debit_expr(
            is_in_class("Expense"), f"NOT ({is_cost_of_sales} OR {is_other_expense})"
        ),
        "other_expense_gbp": net_debit_expr(is_in_class("Expense"), is_other_expense),
        "net_income_local": "-"
        + net_debit_expr(is_in_class("Revenue", "Expense"), suffix="local"),
        "net_income_gbp": "-" + net_debit_expr(is_in_class("Revenue", "Expense")),
        "asset_change": net_debit_expr(is_in_class("Asset")),
        "liability_change": "-" + net_debit_expr(is_in_class("Liability")),
        "capital_change": "-" + net_debit_expr(is_in_class("Equity")),
        "imbalance_local": net_debit_expr(
            is_in_class(*accounts.STATEMENT_BY_CLASS), suffix="local"
        ),
    }
    classified_df = movements.selectExpr(
        "month",
        "currency",
        *(f"{expr} AS {name}" for name, expr in monthly_measures.items()),
    )
    cumulative_measures = {
        "accumulated_earnings_gbp": "net_income_gbp",
        "assets_gbp": "asset_change",
        "liabilities_gbp": "liability_change",
        "equity_gbp": "capital_change + net_income_gbp",
        "check_local": "imbalance_local",
    }
    return fill_months(classified_df, "currency", list(monthly_measures)).selectExpr(
        "*",
        "revenue_gbp - cost_of_sales_gbp AS gross_profit_gbp",
        "gross_profit_gbp - operating_expense_gbp AS operating_profit_gbp",
        *(
            f"{running_aggregate(f'sum({expr})', 'currency')} AS {name}"
            for name, expr in cumulative_measures.items()
        ),
        "assets_gbp - liabilities_gbp - equity_gbp AS check_gbp",
    )


STATEMENT_FIGURES = Table(
    "statement_figures",
    draw_up_statements,
    [LEDGER_MOVEMENTS],
    key="month, currency",
    keep=Materialization.IF_SHARED,
)

INCOME_STATEMENT = Table(
    "income_statement",
    same_rows,
    [STATEMENT_FIGURES],
    key="month, currency",
    columns="""month date, currency string, revenue_gbp money, cost_of_sales_gbp money, gross_profit_gbp money,
        operating_expense_gbp money, operating_profit_gbp money, other_expense_gbp money, net_income_gbp money,
        net_income_local money, accumulated_earnings_gbp money""",
)

BALANCE_SHEET = Table(
    "balance_sheet",
    same_rows,
    [STATEMENT_FIGURES],
    key="month, currency",
    columns="""month date, currency string, assets_gbp money, liabilities_gbp money, accumulated_earnings_gbp money,
        equity_gbp money, check_gbp money, check_local money""",
)


def list_statement_lines(movements: DataFrame, figures: DataFrame) -> DataFrame:
    """Return both statements in long format: account lines with their presentation sign, plus calculated lines."""
    is_debit_side = is_in("account_class", accounts.DEBIT_CLASSES)
    signed_df = movements.selectExpr(
        "month",
        "currency",
        "account_class AS section",
        "account_code AS line",
        f"if({is_debit_side}, debits_gbp - credits_gbp, credits_gbp - debits_gbp) AS movement",
    )
    monthly_df = fill_months(
        signed_df, "section, line", ["movement"], in_every="currency"
    )
    balance_expr = running_aggregate("sum(movement)", "currency, section, line")
    account_lines_df = monthly_df.filter(
        is_in("section", accounts.STATEMENT_BY_CLASS)
    ).selectExpr(
        "month",
        "currency",
        "section",
        "line",
        f"{map_lookup('section', accounts.STATEMENT_BY_CLASS)} AS statement",
        f"if(statement = {literal(accounts.BALANCE_SHEET)}, {balance_expr}, movement) AS amount_gbp",
    )
    calculated_rows = (
        [literal(CALCULATED), literal(line), literal(statement), amount_expr]
        for statement, lines in CALCULATED_LINES.items()
        for line, amount_expr in lines.items()
    )
    return account_lines_df.unionByName(
        figures.selectExpr(
            "month",
            "currency",
            fan_out("section, line, statement, amount_gbp", *calculated_rows),
        )
    )


def calculated_line_variance(line: str, **section_signs: int) -> str:
    """Build SQL that, summed over statement lines, gives a calculated line minus its signed account lines."""
    signed_amount_expr = f"{map_lookup('section', section_signs, 0)} * amount_gbp"
    return f"if(section = {literal(CALCULATED)} AND line = {literal(line)}, amount_gbp, -{signed_amount_expr})"


FINANCIAL_STATEMENT_EXTRACT = Table(
    "financial_statement_extract",
    list_statement_lines,
    [LEDGER_MOVEMENTS, STATEMENT_FIGURES],
    key="month, currency, section, line",
    columns="month date, currency string, section string, line string, statement string, amount_gbp money",
    checks=[
        zero_sum_check(
            "calculated lines agree with account lines",
            "month, currency",
            [
                calculated_line_variance("Net Income", Revenue=1, Expense=-1),
                calculated_line_variance("Total Assets", Asset=1),
                calculated_line_variance("Total Liabilities", Liability=1),
                f"{calculated_line_variance('Total Equity', Equity=1)} - {calculated_line_variance('Accumulated Earnings', Equity=0)}",
            ],
        )
    ],
)


def income_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly profit and loss per currency, from revenue down to accumulated earnings."""
    return Warehouse(spark, source_dir).frame(INCOME_STATEMENT)


def balance_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly balance sheet per currency, with the accounting-equation check."""
    return Warehouse(spark, source_dir).frame(BALANCE_SHEET)


def financial_statement_extract(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish both statements as one long-format table of account lines and calculated lines."""
    return Warehouse(spark, source_dir, target_dir).publish(FINANCIAL_STATEMENT_EXTRACT)
