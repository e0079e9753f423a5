"""Column-level data contract tests that every delivery of the source extracts is expected to pass."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import verdict
from tallyhouse.functions.sql import literal, sum_columns
from tallyhouse.operators.expectations import (
    Expectation,
    accepted_values,
    find_failures,
    not_null,
    relationship,
    unique,
)
from tallyhouse.operators.frames import constant_rows, stack, aggregate_by
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import CUSTOMERS, EXTRACTS
from tallyhouse.sources.staging import Extract, ColumnKind

CURRENCIES = ("GBP", "USD", "EUR", "SGD", "AUD", "CAD")
SEGMENTS = ("SMB", "Mid-Market", "Enterprise", "Strategic")

ACCEPTED_VALUES = {
    "currency": CURRENCIES,
    "currency_code": CURRENCIES,
    "customer_segment": SEGMENTS,
}
OPTIONAL_COLUMNS = ("termination_date",)


def build_source_expectations(extract: Extract) -> list[Expectation]:
    """Build tests for a unique id, parseable dates and amounts, and valid currencies, segments and customer ids."""
    required_columns = [
        name
        for name in extract.columns_of(
            ColumnKind.DAY, ColumnKind.PERIOD, ColumnKind.NUMBER
        )
        if name not in OPTIONAL_COLUMNS
    ]
    has_customer_fk = (
        "customer_id" in extract.columns and extract.name != CUSTOMERS.name
    )
    return [
        unique(extract.id_column),
        *not_null(", ".join([extract.id_column, *required_columns])),
        *(
            accepted_values(name, values)
            for name, values in ACCEPTED_VALUES.items()
            if name in extract.columns
        ),
        *([relationship("customer_id", CUSTOMERS.name)] if has_customer_fk else []),
    ]


SOURCE_EXPECTATIONS = {
    extract: build_source_expectations(extract) for extract in EXTRACTS
}


def _failure_counts_table(extract: Extract) -> Table:
    def count_failing_rows(df: DataFrame, customers: DataFrame) -> DataFrame:
        failures = find_failures(
            df, "", SOURCE_EXPECTATIONS[extract], {CUSTOMERS.name: customers}
        )
        counts = aggregate_by(
            failures, ["subject AS column_name", "test"], *sum_columns("failing_rows")
        )
        return counts.selectExpr(f"{literal(extract.name)} AS table_name", "*")

    return Table(
        f"failures_of_{extract.name}",
        count_failing_rows,
        [extract.typed(), CUSTOMERS.only("").typed()],
        keep=Materialization.ALWAYS,
    )


def report_source_tests(*failure_counts: DataFrame) -> DataFrame:
    """Return one result row per declared test, including tests with no failures."""
    declared_tests = constant_rows(
        failure_counts[0].sparkSession,
        "table_name string, column_name string, test string",
        [
            (extract.name, exp.subject, exp.test)
            for extract, expectations in SOURCE_EXPECTATIONS.items()
            for exp in expectations
        ],
    )
    results = aggregate_by(
        stack(declared_tests, *failure_counts),
        "table_name, column_name, test",
        *sum_columns("failing_rows"),
    )
    return results.selectExpr("*", f"{verdict('failing_rows > 0')} AS status")


SOURCE_CONTRACT_TESTS = Table(
    "source_contract_tests",
    report_source_tests,
    [_failure_counts_table(extract) for extract in EXTRACTS],
    key="table_name, column_name, test",
    columns="table_name string, column_name string, test string, failing_rows bigint, status string",
)


def source_contract_tests(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run every declared test against the typed extracts and publish the results."""
    return Warehouse(spark, source_dir, target_dir).publish(SOURCE_CONTRACT_TESTS)
