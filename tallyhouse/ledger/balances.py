"""Monthly account movements, the trial balance and the opening balance sheet."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import PENNY, both
from tallyhouse.functions.sql import holds, concat_distinct, literal, is_in, total
from tallyhouse.ledger import accounts
from tallyhouse.ledger.actuals import LEDGER_AMOUNTS
from tallyhouse.operators.checks import reconcile_totals
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.operators.gauges import ObservedMetrics
from tallyhouse.operators.months import fill_months, running_aggregate
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import (
    Check,
    Materialization,
    Table,
    balance_continuity_check,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import LEDGER
from tallyhouse.sources.masters import OPENING_BALANCES
from tallyhouse.sources.scratch import materialise

_DEBIT_CREDIT_COLUMNS = both("debits_*", "credits_*")
_ACCOUNT_KEY = "account_code, currency"

# Account codes for each line item of the opening balance sheet.
OPENING_ASSET_ACCOUNTS = {
    "cash_gbp": tuple(accounts.CASH_BY_CURRENCY.values()),
    "receivables_gbp": (accounts.RECEIVABLES,),
    "prepaids_gbp": (accounts.PREPAIDS,),
    "net_equipment_gbp": (accounts.EQUIPMENT, accounts.ACCUMULATED_DEPRECIATION),
}
OPENING_LIABILITY_ACCOUNTS = {
    "payables_gbp": (
        accounts.UNAPPLIED_CASH,
        accounts.PAYABLES,
        accounts.ACCRUALS,
        accounts.TAX,
    ),
    "deferred_revenue_gbp": (accounts.DEFERRED_REVENUE,),
    "debt_gbp": (accounts.DEBT,),
}
# Capital accounts, plus the revenue and expense accounts that close into retained earnings.
OPENING_EQUITY_PREFIXES = ("3", "4", "5", "6")


def _aggregate_movements(lines: DataFrame, *extra_keys: str) -> DataFrame:
    keys = [
        "posting_period AS month",
        "account_code",
        "account_class",
        "currency",
        "is_defect_flag",
        "defect_type",
    ]
    amount_exprs = both("sum(debit_*) AS debits_*", "sum(credit_*) AS credits_*")
    return aggregate_by(
        lines, [*keys, *extra_keys], "count(*) AS line_count", *amount_exprs
    )


def aggregate_ledger_movements(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger in one pass into the small monthly movements table used by all balances and statements."""
    return _aggregate_movements(ledger.filter("posting_period IS NOT NULL"))


def _control_total_exprs(
    debit_prefix: str, credit_prefix: str, month_column: str
) -> list[str]:
    """Return debit and credit expressions, plus month-weighted GBP amounts that detect postings in the wrong month."""
    weighted_exprs = (
        f"{side}_gbp * smallint({month_index(month_column)} % 251 + 1)"
        for side in (debit_prefix, credit_prefix)
    )
    return [*both(f"{debit_prefix}_*", f"{credit_prefix}_*"), *weighted_exprs]


def digest_ledger(ledger: DataFrame) -> DataFrame:
    """Compute the movements, one row per ``undated`` line, and a row of ``control`` totals in a single pass.

    The control totals are observed before aggregation, so they are independent of the movements. If tasks ran twice,
    the line counts observed before and after aggregation differ, and the totals are recomputed with a second scan.
    """
    amount_exprs = _control_total_exprs("debit", "credit", "posting_period")
    control_expr = f"array({', '.join(total(f'if(posting_period IS NULL, NULL, {amount})') for amount in amount_exprs)})"
    line_metrics = ObservedMetrics(
        ledger, {"count": "count(*)", "control": control_expr}
    )
    undated_expr = "if(posting_period IS NULL, struct(journal_line_id, journal_id, journal_date), NULL) AS undated"
    movement_metrics = ObservedMetrics(
        _aggregate_movements(line_metrics.rows, undated_expr),
        {"count": total("line_count")},
    )
    movements = materialise(movement_metrics.rows, "ledger_movements")
    if (line_count := movement_metrics.read()["count"]) and (
        observed := line_metrics.read()
    )["count"] == line_count:
        control_literals = ", ".join(map(literal, observed["control"]))
        return stack(
            movements,
            ledger.sparkSession.sql(f"SELECT array({control_literals}) AS control"),
        )
    return stack(movements, ledger.selectExpr(f"{control_expr} AS control"))


LEDGER_DIGEST = Table(
    "ledger_digest", digest_ledger, [LEDGER_AMOUNTS], keep=Materialization.ALWAYS
)


def select_movements(digest: DataFrame) -> DataFrame:
    return digest.filter("month IS NOT NULL").drop("undated", "control")


LEDGER_MOVEMENTS = Table("ledger_movements", select_movements, [LEDGER_DIGEST])


def strike_trial_balance(movements: DataFrame) -> DataFrame:
    """Compute the opening balance, debits, credits and closing balance for every account, currency and month."""
    monthly_movements = fill_months(
        movements,
        "account_code",
        _DEBIT_CREDIT_COLUMNS,
        f"{holds('bool_or(is_defect_flag)')} AS has_defect",
        f"{concat_distinct('defect_type', ' | ')} AS defect_types",
        in_every="currency",
    )
    return monthly_movements.selectExpr(
        "*",
        *both(
            f"{running_aggregate('sum(debits_* - credits_*)', _ACCOUNT_KEY)} AS closing_*"
        ),
        *both("closing_* - debits_* + credits_* AS opening_*"),
    )


def define_trial_balance(name: str, movements: Table, ledger_check: Check) -> Table:
    """Define a trial balance table over any ledger's movements, with a check that reconciles it to the ledger lines."""
    return Table(
        name,
        strike_trial_balance,
        [movements],
        key=f"month, {_ACCOUNT_KEY}",
        columns="""month date, account_code string, currency string, opening_local money, debits_local money,
            credits_local money, closing_local money, opening_gbp money, debits_gbp money, credits_gbp money,
            closing_gbp money, has_defect boolean, defect_types string""",
        checks=[
            ledger_check,
            balance_continuity_check(
                _ACCOUNT_KEY,
                {"opening_local": "closing_local", "opening_gbp": "closing_gbp"},
            ),
        ],
        keep=Materialization.IF_SHARED,
    )


def find_untied_totals(balance: DataFrame, digest: DataFrame) -> DataFrame:
    indexed_exprs = enumerate(_control_total_exprs("debits", "credits", "month"))
    return reconcile_totals(
        balance,
        digest,
        {amount: f"control[{index}]" for index, amount in indexed_exprs},
    )


TRIAL_BALANCE = define_trial_balance(
    "trial_balance",
    LEDGER_MOVEMENTS,
    Check("ties to the ledger's lines", find_untied_totals, [LEDGER_DIGEST]),
)


def list_lines_without_period(digest: DataFrame) -> DataFrame:
    return digest.filter("undated IS NOT NULL").selectExpr(
        "undated.*",
        "account_code",
        "debits_gbp AS debit_gbp",
        "credits_gbp AS credit_gbp",
    )


LINES_WITHOUT_PERIOD = Table(
    "ledger_lines_without_period",
    list_lines_without_period,
    [LEDGER_DIGEST],
    key="journal_line_id",
)


def read_opening_position(ledger: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the ledger balances at the prior year end, in GBP across all currencies."""
    as_of = literal(calendar.prior_year_end)
    is_equity = is_in("left(account_code, 1)", OPENING_EQUITY_PREFIXES)
    balances = aggregate_by(
        ledger.filter(f"posting_period <= {as_of}"),
        "account_code",
        "sum(debit_gbp - credit_gbp) AS net",
    )
    return balances.selectExpr(
        f"{as_of} AS as_of_date",
        *(
            f"{total('net', is_in('account_code', codes))} AS {column}"
            for column, codes in OPENING_ASSET_ACCOUNTS.items()
        ),
        *(
            f"{total('-net', is_in('account_code', codes))} AS {column}"
            for column, codes in OPENING_LIABILITY_ACCOUNTS.items()
        ),
        f"{total('-net', is_equity)} AS total_equity_gbp",
    )


OPENING_POSITION = Table(
    "opening_position",
    read_opening_position,
    [LEDGER.only("posting_period, account_code, debit_gbp, credit_gbp"), Calendar],
    key="as_of_date",
    stands_in_for=OPENING_BALANCES,
)


def prove_opening_position(position: DataFrame) -> DataFrame:
    """Add asset and liability totals to an opening position and check the accounting equation."""
    return position.selectExpr(
        "*",
        f"{' + '.join(OPENING_ASSET_ACCOUNTS)} AS total_assets_gbp",
        f"{' + '.join(OPENING_LIABILITY_ACCOUNTS)} AS total_liabilities_gbp",
        "total_assets_gbp - total_liabilities_gbp - total_equity_gbp AS variance_gbp",
        f"abs(variance_gbp) < {PENNY} AS is_balanced",
    )


MART_OPENING_BALANCE_SHEET = Table(
    "mart_opening_balance_sheet",
    prove_opening_position,
    [OPENING_POSITION],
    key="as_of_date",
    columns="""as_of_date date, cash_gbp money, receivables_gbp money, prepaids_gbp money, net_equipment_gbp money,
        total_assets_gbp money, payables_gbp money, deferred_revenue_gbp money, debt_gbp money,
        total_liabilities_gbp money, total_equity_gbp money, variance_gbp money, is_balanced boolean""",
)


def trial_balance(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the monthly trial balance and the ledger lines excluded from it for having no posting period."""
    return Warehouse(spark, source_dir, target_dir).publish(
        TRIAL_BALANCE, LINES_WITHOUT_PERIOD
    )


def mart_opening_balance_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the opening balance sheet for the year's financial model, with a flag for whether it balances."""
    return Warehouse(spark, source_dir).frame(MART_OPENING_BALANCE_SHEET)
