"""Write-audit-publish for the ledger: stage each month, audit it during the write, and commit it only if it passes."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from itertools import accumulate, batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_in_months, format_period_or_undated
from tallyhouse.functions.sql import holds, literal, coalesce_zero, quoted, total
from tallyhouse.ledger import accounts
from tallyhouse.operators.expectations import (
    Expectation,
    accepted_values,
    any_failure,
    failed_tests,
    not_null,
    rule,
)
from tallyhouse.operators.frames import assign, constant_rows, stack, aggregate_by
from tallyhouse.operators.gauges import ObservedMetrics
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import LEDGER
from tallyhouse.sources.store import StagedWrite, TableStore

PUBLISHED_LEDGER_TABLE = "published_ledger"
REJECTED_LINES_TABLE = "refused_ledger_lines"
PUBLISH_AUDIT_TABLE = "ledger_publish_audit"

# The audit metrics compare every line with every month in a pass, so longer histories are written in several passes.
MONTHS_PER_PASS = 64

# Approximate maximum number of lines per task, since each task sorts all of its lines before writing them.
LINES_PER_TASK = 2**19

_PERIOD_COLUMN = "posting_period"
_IS_ON_WRONG_SIDE = holds(
    "(dc_indicator = 'D' AND credit_gbp <> 0) OR (dc_indicator = 'C' AND debit_gbp <> 0)"
)

ValidationRules = Mapping[str, Sequence[Expectation]]

# Row-level expectations, keyed by the audit column that counts the lines failing any of them.
VALIDATION_RULES: ValidationRules = {
    "null_rows": not_null(
        """journal_id, posting_period, account_code, currency, dc_indicator, debit_local, credit_local, debit_gbp,
        credit_gbp"""
    ),
    "unaccepted_rows": [
        accepted_values("dc_indicator", ["D", "C"]),
        accepted_values("currency", accounts.CASH_BY_CURRENCY),
        accepted_values("account_class", accounts.STATEMENT_BY_CLASS),
    ],
    "wrong_side_rows": [
        rule("amount is on the side of its indicator", f"NOT {_IS_ON_WRONG_SIDE}")
    ],
}


def _count_by_month(lines: DataFrame) -> list[tuple[date | None, int]]:
    """Return (month, line count) pairs sorted by month, with None last. Safe to collect: there is one row per month."""
    return sorted(
        map(tuple, aggregate_by(lines, _PERIOD_COLUMN, "count(*)").collect()),
        key=lambda pair: pair[0] or date.max,
    )


def _repartition_by_month(
    lines: DataFrame, month_counts: Mapping[date | None, int]
) -> DataFrame:
    """Split the given months into equal-sized, contiguous partitions so each month is written as a few large files.

    Adaptive query execution cannot split a single scan task's output for one month. When the input is sorted by date,
    that is the task's entire output.
    """

    def case_by_month(values: Iterable[int]) -> str:
        cases = (
            f"WHEN {_PERIOD_COLUMN} <=> {literal(month)} THEN {value}"
            for month, value in zip(month_counts, values, strict=True)
        )
        return f"CASE {' '.join(cases)} END"

    *offsets, line_count = accumulate(month_counts.values(), initial=0)
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        line_count // LINES_PER_TASK + 1,
    )
    position_expr = f"{case_by_month(offsets)} + pmod(xxhash64({', '.join(map(quoted, lines.columns))}), {case_by_month(month_counts.values())})"
    partition_id = F.expr(f"int(({position_expr}) * {num_partitions} DIV {line_count})")
    return lines.filter(is_in_months(_PERIOD_COLUMN, month_counts)).repartitionById(
        num_partitions, partition_id
    )


def _write_staged_partitions(
    store: TableStore,
    lines: DataFrame,
    month_counts: Mapping[date | None, int],
    rules: ValidationRules,
) -> tuple[StagedWrite, dict[date | None, Row]]:
    """Stage one partition for each month in ``month_counts``, collecting its audit metrics in the same pass."""
    failure_conditions = {name: name for name in rules} | {
        "failing_rows": " OR ".join(rules)
    }

    def build_metrics_expr(month: date | None) -> str:
        in_month = f"{_PERIOD_COLUMN} <=> {literal(month)}"
        amount_totals = (
            total(f"if({in_month}, {side}_gbp, NULL)") for side in ("debit", "credit")
        )
        failure_counts = (
            f"count_if({in_month} AND ({condition})) AS {name}"
            for name, condition in failure_conditions.items()
        )
        return f"struct(count_if({in_month}), {', '.join([*amount_totals, *failure_counts])})"

    repartitioned = _repartition_by_month(lines, month_counts)
    flagged = assign(
        repartitioned,
        **{name: any_failure(expectations) for name, expectations in rules.items()},
    )
    metrics = ObservedMetrics(
        flagged, {month: build_metrics_expr(month) for month in month_counts}
    )
    return (
        store.draft(PUBLISHED_LEDGER_TABLE, metrics.rows.drop(*rules), _PERIOD_COLUMN),
        metrics.read(),
    )


def publish_ledger(
    store: TableStore,
    lines: DataFrame,
    rules: ValidationRules = VALIDATION_RULES,
    months_per_pass: int = MONTHS_PER_PASS,
) -> DataFrame:
    """Publish each month in which every line passes validation, and return this run's audit records for all months.

    ``lines`` must already be typed and deduplicated. Publishing a month overwrites its whole partition. A rejected
    month keeps any previously published version and does not block other months. Only the staged data of rejected
    months is re-read, to quarantine the failing lines along with the expectations they failed.
    """
    if not store.exists(PUBLISHED_LEDGER_TABLE):
        store.commit(
            store.draft(PUBLISHED_LEDGER_TABLE, lines.limit(0), _PERIOD_COLUMN)
        )
    audit_rows, rejected_dfs = [], [lines.limit(0)]
    for month_counts in map(dict, batched(_count_by_month(lines), months_per_pass)):
        staged, metrics = _write_staged_partitions(store, lines, month_counts, rules)
        valid_months = [
            month for month in month_counts if not metrics[month].failing_rows
        ]
        store.commit_months(staged, _PERIOD_COLUMN, valid_months)
        rejected_dfs.append(
            staged.rows.filter(f"NOT {is_in_months(_PERIOD_COLUMN, valid_months)}")
        )
        audit_rows += [
            (
                month,
                *metrics[month],
                "PUBLISHED" if month in valid_months else "REFUSED",
            )
            for month in month_counts
        ]

    audited_at_expr = f"{literal(datetime.now(UTC))} AS audited_at"
    expectations = [expectation for group in rules.values() for expectation in group]
    failing_lines = stack(*rejected_dfs).filter(any_failure(expectations))
    store.append(
        REJECTED_LINES_TABLE,
        failing_lines.selectExpr(
            "*", f"{failed_tests(expectations)} AS broken_rules", audited_at_expr
        ),
    )

    count_fields = ", ".join(f"{name} bigint" for name in [*rules, "failing_rows"])
    schema = f"""month date, row_count bigint, debits_gbp decimal(38,4), credits_gbp decimal(38,4), {count_fields},
        status string"""
    audit = constant_rows(store.spark, schema, audit_rows).selectExpr(
        f"{format_period_or_undated('month')} AS period", "*"
    )
    published_counts = aggregate_by(
        store.read(PUBLISHED_LEDGER_TABLE),
        [f"{format_period_or_undated(_PERIOD_COLUMN)} AS period"],
        "count(*) AS published_rows",
    )
    audit_with_counts = audit.drop("month").join(published_counts, "period", "left")
    return store.append(
        PUBLISH_AUDIT_TABLE,
        audit_with_counts.selectExpr(
            "* EXCEPT (published_rows)",
            *coalesce_zero("published_rows"),
            audited_at_expr,
        ),
    )


def audited_ledger_publish(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the ledger months that pass their audit, and return each month's totals, failure counts and status."""
    warehouse = Warehouse(spark, source_dir, target_dir)
    return publish_ledger(warehouse.store, warehouse.frame(LEDGER.stated())).drop(
        "audited_at"
    )
