"""Exception reports listing source rows that need correction. An empty report means the check passes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import trunc_to_month, format_period
from tallyhouse.functions.money import PENNY, beyond, both, any_currency_matches
from tallyhouse.functions.sql import literal, names
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.frames import stack, aggregate_by, unpivot
from tallyhouse.operators.joins import orphans
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import (
    ALLOCATIONS,
    BUDGET_LINES,
    CUSTOMERS,
    EVENTS,
    INVOICE_LINES,
    INVOICES,
    LEDGER,
    PAYMENTS,
    SUBSCRIPTIONS,
    VENDOR_INVOICES,
    VENDOR_PAYMENTS,
)
from tallyhouse.sources.staging import ColumnKind

# Business keys by grain name: (extract, filter for the rows the key applies to, key columns).
GRAINS = {
    "event_sequence": (
        EVENTS.only("subscription_id, event_sequence"),
        "true",
        "subscription_id, event_sequence",
    ),
    "active_subscription": (
        SUBSCRIPTIONS,
        "contract_status = 'Active'",
        "customer_id, product_id",
    ),
    "budget_line": (
        BUDGET_LINES,
        "true",
        "budget_version_code, posting_period, department_id, account_code, currency, planning_driver",
    ),
}

# (child, parent) pairs. The child's foreign key has the same name as the parent's id column.
FOREIGN_KEYS = (
    (SUBSCRIPTIONS, CUSTOMERS),
    (INVOICES, CUSTOMERS),
    (PAYMENTS, CUSTOMERS),
    (EVENTS, SUBSCRIPTIONS),
    (INVOICE_LINES, SUBSCRIPTIONS),
    (INVOICE_LINES, INVOICES),
    (ALLOCATIONS, INVOICES),
    (ALLOCATIONS, PAYMENTS),
    (VENDOR_PAYMENTS, VENDOR_INVOICES),
)

# Rule names and violation predicates per extract. Null dates and strings do not count as violations.
BUSINESS_RULES = {
    INVOICES: {
        "invoice_arithmetic": beyond("subtotal_gbp + tax_amount_gbp - total_gbp"),
        "due_before_invoice": "due_date < invoice_date",
    },
    INVOICE_LINES: {
        "line_arithmetic": beyond("quantity * unit_price_gbp - line_amount_gbp"),
        "service_period_order": "service_period_end < service_period_start",
    },
    ALLOCATIONS: {"allocation_not_positive": "allocated_amount_gbp <= 0"},
    EVENTS: {"terminal_not_zero": "is_terminal_event AND new_arr_gbp <> 0"},
    LEDGER: {
        "wrong_side": "(dc_indicator = 'D' AND credit_gbp <> 0) OR (dc_indicator = 'C' AND debit_gbp <> 0)",
        "period_mismatch": f"posting_period <> {trunc_to_month('journal_date')}",
    },
    VENDOR_INVOICES: {
        "vendor_arithmetic": beyond("subtotal_gbp + tax_amount_gbp - total_gbp")
    },
}


def find_grain_duplicates(*tables: DataFrame) -> DataFrame:
    """Find duplicate business keys. Expects the conformed tables in ``GRAINS`` order."""
    duplicate_dfs = []
    for df, (grain, (extract, row_filter, key)) in zip(
        tables, GRAINS.items(), strict=True
    ):
        filtered_df = df.filter(
            " AND ".join(
                [row_filter, *(f"{column} IS NOT NULL" for column in names(key))]
            )
        )
        id_aggs = (
            f"min({extract.id_column}) AS first_id",
            f"max({extract.id_column}) AS last_id",
        )
        key_exprs = (
            (
                format_period(c)
                if extract.columns[c] is ColumnKind.PERIOD
                else f"string({c})"
            )
            for c in names(key)
        )
        duplicate_dfs.append(
            find_duplicate_keys(filtered_df, key, *id_aggs).selectExpr(
                f"{literal(grain)} AS grain",
                f"concat_ws('|', {', '.join(key_exprs)}) AS grain_key",
                "row_count",
                "first_id",
                "last_id",
            )
        )
    return stack(*duplicate_dfs)


GRAIN_DUPLICATES = Table(
    "grain_duplicates",
    find_grain_duplicates,
    [extract for extract, _, _ in GRAINS.values()],
    key="grain, first_id",
    columns="grain string, first_id string, grain_key string, row_count bigint, last_id string",
)


def find_orphans(*tables: DataFrame) -> DataFrame:
    """Find unflagged child rows with no matching parent.

    Expects alternating child and parent tables in ``FOREIGN_KEYS`` order. Deduplicates last, when few rows remain.
    """
    orphan_dfs = []
    for (child, parent), child_df, parent_df in zip(
        FOREIGN_KEYS, tables[::2], tables[1::2], strict=True
    ):
        join_key = parent.id_column
        orphan_dfs.append(
            orphans(
                child_df.filter("NOT is_defect_flag"), join_key, parent_df, join_key
            ).selectExpr(
                f"{literal(child.name)} AS child_table",
                f"{child.id_column} AS child_id",
                f"{literal(join_key)} AS link_column",
                f"{join_key} AS missing_value",
            )
        )
    return stack(*orphan_dfs).distinct()


ORPHAN_RECORDS = Table(
    "orphan_records",
    find_orphans,
    [
        extract
        for child, parent in FOREIGN_KEYS
        for extract in (
            child.only(f"{parent.id_column}, is_defect_flag").loose(),
            parent.only(""),
        )
    ],
    key="child_table, child_id, link_column",
    columns="child_table string, child_id string, link_column string, missing_value string",
)


def find_rule_violations(*tables: DataFrame) -> DataFrame:
    """Find rows that violate a business rule.

    Expects the tables in ``BUSINESS_RULES`` order. Each is scanned once, and only violations are shuffled.
    """
    rule_result_dfs = (
        df.selectExpr(
            f"{extract.id_column} AS row_id",
            "is_defect_flag AS is_flagged",
            unpivot("rule", "is_broken", rules),
        )
        for df, (extract, rules) in zip(tables, BUSINESS_RULES.items(), strict=True)
    )
    return stack(*rule_result_dfs).filter("is_broken").distinct()


BUSINESS_RULE_VIOLATIONS = Table(
    "business_rule_violations",
    find_rule_violations,
    [extract.loose() for extract in BUSINESS_RULES],
    key="rule, row_id",
    columns="rule string, row_id string, is_flagged boolean",
)


def reconcile_invoice_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Find invoices with no lines, or whose lines do not sum to the subtotal.

    Invoices with a flagged header or line are known defects and are excluded.
    """
    line_totals = aggregate_by(
        lines,
        "invoice_id",
        "count(*) AS lines",
        "bool_or(is_defect_flag) AS has_defective_line",
        *both("sum(line_amount_*) AS lines_*"),
    )
    joined_df = invoices.filter("NOT is_defect_flag").join(
        line_totals, "invoice_id", "left"
    )
    variance_df = joined_df.selectExpr(
        "*",
        "coalesce(lines, 0) AS line_count",
        *both("subtotal_* - lines_* AS variance_*"),
    )
    return variance_df.filter(
        f"line_count = 0 OR (NOT has_defective_line AND {any_currency_matches(beyond('variance_*'))})"
    )


INVOICE_LINE_RECONCILIATION = Table(
    "invoice_line_reconciliation",
    reconcile_invoice_lines,
    [
        INVOICES.only("subtotal_local, subtotal_gbp, is_defect_flag"),
        INVOICE_LINES.only(
            "invoice_id, line_amount_local, line_amount_gbp, is_defect_flag"
        ),
    ],
    key="invoice_id",
    columns="""invoice_id string, line_count bigint, subtotal_gbp decimal(18,4), lines_gbp money,
        variance_local money, variance_gbp money""",
)


def find_over_allocations(payments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Find payments whose allocations exceed the amount received.

    A single 'Over Applied' allocation accounts for the excess on the whole payment, so such payments are excluded.
    """
    unmarked_totals = aggregate_by(
        allocations,
        "payment_id",
        "count(*) AS allocation_count",
        "count_if(allocation_status = 'Over Applied') AS marked",
        *both("sum(allocated_amount_*) AS allocated_*"),
    ).filter("marked = 0")
    excess_df = payments.join(unmarked_totals, "payment_id").selectExpr(
        "*", *both("allocated_* - payment_amount_* AS excess_*")
    )
    return excess_df.filter(any_currency_matches(f"excess_* > {PENNY}"))


PAYMENT_OVER_ALLOCATION = Table(
    "payment_over_allocation",
    find_over_allocations,
    [
        PAYMENTS.only("payment_status, payment_amount_local, payment_amount_gbp"),
        ALLOCATIONS.only(
            "payment_id, allocation_status, allocated_amount_local, allocated_amount_gbp"
        ),
    ],
    key="payment_id",
    columns="""payment_id string, payment_status string, allocation_count bigint, payment_amount_gbp decimal(18,4),
        allocated_gbp money, excess_local money, excess_gbp money""",
)


def grain_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return business keys shared by multiple rows with different ids."""
    return Warehouse(spark, source_dir).frame(GRAIN_DUPLICATES)


def orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unflagged billing and purchasing rows whose parent record is missing."""
    return Warehouse(spark, source_dir).frame(ORPHAN_RECORDS)


def business_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows that violate an arithmetic, sign, date-order or status rule, with their source defect flag."""
    return Warehouse(spark, source_dir).frame(BUSINESS_RULE_VIOLATIONS)


def invoice_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unflagged invoices whose lines are missing or do not sum to the subtotal."""
    return Warehouse(spark, source_dir).frame(INVOICE_LINE_RECONCILIATION)


def payment_over_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payments whose allocations exceed the cash received and are not marked as over-applied."""
    return Warehouse(spark, source_dir).frame(PAYMENT_OVER_ALLOCATION)
