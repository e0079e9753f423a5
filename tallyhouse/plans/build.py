"""Build the staging, dimension, fact and mart layers, validating each table before it is published."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dimensions.dates import CALENDAR_DAYS
from tallyhouse.functions.sql import names, is_in, total
from tallyhouse.operators.expectations import Expectation, any_failure, failed_tests
from tallyhouse.operators.frames import constant_rows, aggregate_by
from tallyhouse.plans.catalog import LAYER_BY_TABLE
from tallyhouse.plans.tables import Table, collect_upstream
from tallyhouse.plans.warehouse import (
    STAGING_TABLES,
    TableValidator,
    SkippedError,
    ValidationError,
    Warehouse,
)
from tallyhouse.session import format_error
from tallyhouse.sources.staging import Extract
from tallyhouse.sources.store import TableStore

RUN_REPORT = "build_runs"
_REPORT_COLUMNS = """run_id string, table_name string, layer string, status string, row_count bigint,
    duplicate_keys bigint, built_at timestamp, error string"""


class BuildError(Exception):
    """Raised when any table fails or is skipped. ``report`` has one row for every table in the run."""

    def __init__(self, message: str, report: DataFrame) -> None:
        super().__init__(message)
        self.report = report


def measure_key(rows: DataFrame, key: str) -> tuple[int, int, int]:
    """Return the counts of all rows, duplicate rows (beyond the first per key) and rows with a null key column."""
    has_null_key = " OR ".join(f"{column} IS NULL" for column in names(key))
    key_counts = aggregate_by(rows, key, "count(*) AS copies")
    return tuple(
        key_counts.selectExpr(
            total("copies"), total("copies - 1"), total("copies", has_null_key)
        ).first()
    )


class BuildValidator(TableValidator):
    """Validates each table's key and rows using metrics collected during the write, rescanning only when necessary.

    Checking key uniqueness requires a shuffle. A table with the same row count and key checksum as an already validated
    table has the same keys, so the check is skipped, e.g. for a fact table that is one-to-one with its extract.
    """

    def __init__(
        self, store: TableStore, expectations: Mapping[Table, Sequence[Expectation]]
    ) -> None:
        self._store = store
        self._row_tests = {
            table: [test for test in tests if test.fails_if]
            for table, tests in expectations.items()
        }
        self._unique_keys: set[tuple] = set()
        self.counts: dict[Table, tuple[int, int, datetime]] = {}

    def measures(self, table: Table) -> Mapping[str, str]:
        return {
            "row_count": "count(*)",
            "filled_keys": f"count({table.key})",
            "key_checksum": f"bit_xor(xxhash64({table.key}))",
            "failing_rows": f"count_if({any_failure(self._row_tests.get(table, ()))})",
        }

    def judge(self, table: Table, df: DataFrame, metrics: Mapping[str, object]) -> None:
        row_count = metrics["row_count"]
        key_fingerprint = row_count, metrics["key_checksum"]
        if metrics["filled_keys"] == row_count and key_fingerprint in self._unique_keys:
            self.counts[table] = row_count, 0, datetime.now(UTC)
        else:
            self.test_key(table, df)
            self._unique_keys.add(key_fingerprint)
        if metrics["failing_rows"]:
            tests = self._row_tests[table]
            failing_rows = df.filter(any_failure(tests)).selectExpr(
                "*", f"{failed_tests(tests)} AS failed_tests"
            )
            self._store.replace(quarantine := f"refused_{table.name}", failing_rows)
            raise ValidationError(
                f"{table.name} has {metrics['failing_rows']} failing rows, which are kept in {quarantine}"
            )

    def test_key(self, table: Table, df: DataFrame) -> None:
        row_count, duplicates, null_keys = measure_key(df, table.key)
        self.counts[table] = row_count, duplicates, datetime.now(UTC)
        if duplicates or null_keys:
            raise ValidationError(
                f"{table.name} has {duplicates} repeated and {null_keys} unfilled keys"
            )


def build_warehouse(
    warehouse: Warehouse,
    targets: Iterable[Table] = LAYER_BY_TABLE,
    expectations: Mapping[Table, Sequence[Expectation]] | None = None,
) -> DataFrame:
    """Publish the target tables and their upstream dependencies, and append the results to the run report.

    Only the staging layer reads raw text. A table that fails key validation, a declared check or any of its row-level
    ``expectations`` keeps its previous contents, and its downstream tables are skipped. All other tables are still
    built before :class:`BuildError` is raised.
    """
    needed = collect_upstream(targets)
    extract_names = {source.name for source in needed if isinstance(source, Extract)}
    layers = {
        table: "staging"
        for name, table in STAGING_TABLES.items()
        if name in extract_names
    }
    layers |= {CALENDAR_DAYS: "calendar"} | {
        table: layer for table, layer in LAYER_BY_TABLE.items() if table in needed
    }
    validator = BuildValidator(warehouse.store, expectations or {})
    errors = warehouse.run(publish=list(layers), inspect=validator)

    def build_report_row(table: Table) -> tuple:
        error = errors.get(table)
        if table not in errors:
            status = "REUSED"
            validator.test_key(table, warehouse.frame(table))
        elif error is None:
            status = "BUILT"
        else:
            status = "SKIPPED" if isinstance(error, SkippedError) else "FAILED"
        counts = validator.counts.get(table, (None, None, None))
        return (
            warehouse.run_id,
            table.name,
            layers.get(table, "step"),
            status,
            *counts,
            error and format_error(error),
        )

    failed_tables = [table for table, error in errors.items() if error]
    report_rows = map(build_report_row, dict.fromkeys([*layers, *failed_tables]))
    report = warehouse.store.append(
        RUN_REPORT, constant_rows(warehouse.spark, _REPORT_COLUMNS, report_rows)
    )
    if failed_tables:
        cause = errors[failed_tables[0]]
        message = f"Not built: {', '.join(table.name for table in failed_tables)}. {format_error(cause)}"
        raise BuildError(message, report) from cause
    return report


def warehouse_build(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the whole warehouse and return the build metrics for each dimension, fact and mart."""
    report = build_warehouse(Warehouse(spark, source_dir, target_dir))
    return report.filter(is_in("layer", set(LAYER_BY_TABLE.values()))).select(
        "table_name", "layer", "row_count", "duplicate_keys", "built_at"
    )
