"""Run all declared data quality tests against staging tables, dimensions, facts and marts."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dimensions.dates import CALENDAR_DAYS
from tallyhouse.functions.sql import case_when, literal, sum_columns
from tallyhouse.ledger.actuals import UNBALANCED_JOURNALS
from tallyhouse.operators.checks import overall_verdict
from tallyhouse.operators.expectations import (
    Expectation,
    find_failures,
    not_null,
    rule,
    unique,
)
from tallyhouse.operators.frames import (
    constant_rows,
    stack,
    aggregate_by,
    with_global_aggregates,
)
from tallyhouse.operators.screening import screen_expectations
from tallyhouse.payables.facts import DUPLICATE_VENDOR_INVOICES
from tallyhouse.plans.catalog import LAYER_BY_TABLE
from tallyhouse.plans.tables import Check, Materialization, Table
from tallyhouse.plans.warehouse import PARSED_TABLES, STAGING_TABLES, Warehouse
from tallyhouse.quality import exceptions
from tallyhouse.quality.assertions import CROSS_TABLE_CHECKS
from tallyhouse.quality.declarations import WARNING_EXPECTATIONS, ERROR_EXPECTATIONS
from tallyhouse.quality.source_tests import SOURCE_EXPECTATIONS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import CUSTOMERS
from tallyhouse.sources.staging import Extract
from tallyhouse.subscriptions.events import SUBSCRIPTION_CONTINUITY_BREAKS
from tallyhouse.subscriptions.states import EVENTS_WITHOUT_STATE

ERROR, WARNING = "error", "warning"
ASSERTION = "assertion"

TESTED_TABLES = (*LAYER_BY_TABLE, CALENDAR_DAYS)

_PARENT_TABLES = {table.name: table for table in TESTED_TABLES} | {
    CUSTOMERS.name: CUSTOMERS.only("")
}
_FAILURES_SCHEMA = "table_name string, test string, subject string, failing_rows bigint, evidence string"
_EXPECT_EMPTY = rule("list is empty", "false")

# Source exception reports, each mapped to the expectation it meets when the source data is clean.
EXCEPTION_TABLES = {
    UNBALANCED_JOURNALS: _EXPECT_EMPTY,
    EVENTS_WITHOUT_STATE: _EXPECT_EMPTY,
    exceptions.GRAIN_DUPLICATES: _EXPECT_EMPTY,
    exceptions.ORPHAN_RECORDS: _EXPECT_EMPTY,
    exceptions.INVOICE_LINE_RECONCILIATION: _EXPECT_EMPTY,
    exceptions.PAYMENT_OVER_ALLOCATION: _EXPECT_EMPTY,
    exceptions.BUSINESS_RULE_VIOLATIONS: rule("violations are flagged", "is_flagged"),
    DUPLICATE_VENDOR_INVOICES: rule("duplicates are flagged", "is_fully_flagged"),
    SUBSCRIPTION_CONTINUITY_BREAKS: rule(
        "breaks are explained by a defect", "NOT is_clean_break"
    ),
}


@dataclass(frozen=True)
class TableTestSpec:
    """The tests for one table. ``required`` and ``checks`` have error severity; ``desired`` has warning severity."""

    layer: str
    source: Table | Extract
    key: str
    required: Sequence[Expectation] = ()
    desired: Sequence[Expectation] = ()
    checks: Sequence[Check] = ()

    def declared(self) -> list[tuple[str, ...]]:
        tests = [(exp.test, exp.subject, ERROR) for exp in self.required]
        tests += [(exp.test, exp.subject, WARNING) for exp in self.desired]
        tests += [(ASSERTION, check.name, ERROR) for check in self.checks]
        return [(self.layer, self.source.name, *test) for test in tests]


def _with_table_name(spec: TableTestSpec, failures: DataFrame) -> DataFrame:
    return failures.selectExpr(f"{literal(spec.source.name)} AS table_name", "*")


def _expectation_failures_table(
    name: str, specs: Sequence[TableTestSpec], screen: bool
) -> Table:
    """Define the table of rows that fail the specs' expectations.

    With ``screen``, a pre-check runs first and failing rows are only looked up for expectations that may fail.
    """
    specs_by_name = {spec.source.name: spec for spec in specs}
    expectations_by_table = {
        table_name: [*spec.required, *spec.desired]
        for table_name, spec in specs_by_name.items()
    }
    parent_names = sorted(
        {
            exp.parent[0]
            for expectations in expectations_by_table.values()
            for exp in expectations
            if exp.parent
        }
    )
    inputs = {parent: _PARENT_TABLES[parent] for parent in parent_names}
    inputs |= {table_name: spec.source for table_name, spec in specs_by_name.items()}

    def find_expectation_failures(
        spark: SparkSession, *input_dfs: DataFrame
    ) -> DataFrame:
        tables = dict(zip(inputs, input_dfs, strict=True))
        candidates = (
            screen_expectations(tables, expectations_by_table)
            if screen
            else expectations_by_table
        )

        def find_table_failures(table_name: str) -> DataFrame:
            spec = specs_by_name[table_name]
            return _with_table_name(
                spec,
                find_failures(
                    tables[table_name], spec.key, candidates[table_name], tables
                ),
            )

        return (
            stack(*run_concurrently(spark, find_table_failures, candidates))
            if candidates
            else constant_rows(spark, _FAILURES_SCHEMA, [])
        )

    return Table(
        f"failures_of_{name}",
        find_expectation_failures,
        [SparkSession, *inputs.values()],
        keep=Materialization.ALWAYS,
    )


def _assertion_failures_table(spec: TableTestSpec) -> Table:
    """Define the table of rows that fail the spec's checks."""
    inputs = [source for check in spec.checks for source in check.inputs]

    def find_assertion_failures(df: DataFrame, *input_dfs: DataFrame) -> DataFrame:
        dfs_by_source = dict(zip(inputs, input_dfs, strict=True))
        failure_dfs = (
            check.find(
                df, *(dfs_by_source[source] for source in check.inputs)
            ).selectExpr(
                f"'{ASSERTION}' AS test",
                f"{literal(check.name)} AS subject",
                "1L AS failing_rows",
                "to_json(struct(*)) AS evidence",
            )
            for check in spec.checks
        )
        return _with_table_name(spec, stack(*failure_dfs))

    return Table(
        f"assertions_of_{spec.source.name}",
        find_assertion_failures,
        [spec.source, *inputs],
        keep=Materialization.ALWAYS,
    )


def _failure_tables(specs: Sequence[TableTestSpec]) -> Iterator[Table]:
    """Yield the failure tables for the given specs.

    Tables with required expectations are screened in one batch per layer. The others skip screening, because they
    contain source defects and their failing rows are needed anyway.
    """
    specs_by_layer = defaultdict(list)
    for spec in specs:
        if spec.checks:
            yield _assertion_failures_table(spec)
        if spec.required:
            specs_by_layer[spec.layer].append(spec)
        elif spec.desired:
            yield _expectation_failures_table(spec.source.name, [spec], screen=False)
    yield from (
        _expectation_failures_table(layer, layer_specs, screen=True)
        for layer, layer_specs in specs_by_layer.items()
    )


TABLE_TEST_SPECS = (
    *(
        TableTestSpec(
            "staging", extract.typed(), extract.id_column, desired=expectations
        )
        for extract, expectations in SOURCE_EXPECTATIONS.items()
    ),
    *(
        TableTestSpec("staging", table, table.key, desired=[expectation])
        for table, expectation in EXCEPTION_TABLES.items()
    ),
    *(
        TableTestSpec(
            LAYER_BY_TABLE.get(table, "dimension"),
            table,
            table.key,
            [
                unique(table.key),
                *not_null(table.key),
                *ERROR_EXPECTATIONS.get(table, ()),
            ],
            WARNING_EXPECTATIONS.get(table, ()),
            [*table.checks, *CROSS_TABLE_CHECKS.get(table, ())],
        )
        for table in TESTED_TABLES
    ),
)


def run_suite(
    warehouse: Warehouse, specs: Sequence[TableTestSpec] = TABLE_TEST_SPECS
) -> DataFrame:
    """Publish the failing rows, one result per test and the overall verdict. Test failures do not stop the run.

    Tables that the warehouse has already published are tested as stored; the others are computed first.
    Each extract is parsed and deduplicated only once, regardless of how many tests read it.
    """

    def summarise_results(failures: DataFrame) -> DataFrame:
        declared_tests = constant_rows(
            warehouse.spark,
            "layer string, table_name string, test string, subject string, severity string",
            [test for spec in specs for test in spec.declared()],
        )
        status_expr = case_when(
            {"PASS": "failing_rows = 0", "WARN": f"severity = '{WARNING}'"}, "FAIL"
        )
        return aggregate_by(
            stack(declared_tests, failures),
            "table_name, test, subject",
            "max(layer) AS layer",
            "max(severity) AS severity",
            *sum_columns("failing_rows"),
        ).selectExpr("*", f"{status_expr} AS status")

    failures_table = Table("test_failures", stack, list(_failure_tables(specs)))
    results_table = Table(
        "test_results",
        summarise_results,
        [failures_table],
        key="table_name, test, subject",
    )
    verdict_table = Table("test_verdict", overall_verdict, [results_table])
    warehouse.attach([*STAGING_TABLES.values(), *TESTED_TABLES])
    results_df = warehouse.publish(
        results_table,
        failures_table,
        verdict_table,
        keep=[*PARSED_TABLES.values(), *TESTED_TABLES],
    )
    return with_global_aggregates(
        results_df, warehouse.frame(verdict_table), overall_verdict="max(verdict)"
    )


def warehouse_test_suite(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Test the whole warehouse and return each test's severity, failure count and status with the overall verdict."""
    return run_suite(Warehouse(spark, source_dir, target_dir))
