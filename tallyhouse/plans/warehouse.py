"""Build tables from a folder of extracts and publish them once their checks pass."""

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from functools import cached_property
from time import monotonic

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import holds
from tallyhouse.operators.checks import count_failures
from tallyhouse.operators.frames import repartition_for_write
from tallyhouse.operators.gauges import ObservedMetrics
from tallyhouse.periods import Calendar
from tallyhouse.plans.tables import (
    Input,
    Materialization,
    Table,
    same_rows,
    collect_upstream,
)
from tallyhouse.session import with_thread_context, run_concurrently
from tallyhouse.sources.extracts import EXTRACTS, LEDGER
from tallyhouse.sources.folder import SourceFolder
from tallyhouse.sources.scratch import materialise, new_scratch_path
from tallyhouse.sources.staging import Extract, CleaningLevel
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

# Once one of these tables is materialised, the warehouse reads it instead of the raw extract.
PARSED_TABLES = {
    extract.name: Table(f"parsed_{extract.name}", same_rows, [extract.counted()])
    for extract in EXTRACTS
}
STAGING_TABLES = {
    extract.name: Table(
        f"stg_{extract.name}",
        same_rows,
        [extract.stated()],
        key=extract.id_column,
        partition_by="posting_period" if extract is LEDGER else "",
    )
    for extract in EXTRACTS
}


class TableValidator:
    """Validation applied to every table in a run before publishing, in addition to the table's own checks."""

    def measures(self, table: Table) -> Mapping[str, str]:
        """Return the aggregate expressions to collect as metrics while the table is written."""
        return {}

    def judge(
        self, table: Table, draft_df: DataFrame, metrics: Mapping[str, object]
    ) -> None:
        """Validate the draft, raising an exception to block publication."""


class ValidationError(Exception):
    """A table failed its checks and was not published."""


class SkippedError(Exception):
    """A table was not built because one of its inputs failed."""


class Warehouse:
    """A single pipeline run over one set of extracts.

    Tables are published to ``target_dir``, which defaults to a new folder in the shared scratch space.
    Reusing a ``run_id`` resumes that run: tables it has already published are read instead of rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        target_dir: str | None = None,
        calendar: Calendar = Calendar(),
        run_id: str = "",
    ) -> None:
        self.spark = spark
        self.calendar = calendar
        self.run_id = run_id
        self.source = SourceFolder(spark, source_dir)
        self._target_dir = target_dir
        self._stored: dict[Table, DataFrame] = {}
        self._published: set[Table] = set()

    @cached_property
    def store(self) -> TableStore:
        return TableStore(
            self.spark, self._target_dir or new_scratch_path(self.spark, "warehouse")
        )

    def frame(self, source: Input) -> DataFrame:
        """Return the DataFrame for a table or extract without publishing anything."""
        return self.frames(source)[0]

    def frames(self, *sources: Input, keep: Collection[Table] = ()) -> list[DataFrame]:
        """Return one DataFrame per source, computing shared dependencies and the tables in ``keep`` only once."""
        _raise_first_error(self.run(read=sources, keep=keep))
        return [self._compose(source) for source in sources]

    def publish(
        self, table: Table, *other_tables: Table, keep: Collection[Table] = ()
    ) -> DataFrame:
        """Write, validate and publish the tables, and return the stored DataFrame of the first."""
        _raise_first_error(self.run(publish=[table, *other_tables], keep=keep))
        return self._stored[table]

    def provide(self, table: Table, df: DataFrame) -> None:
        """Use ``df`` wherever the table is an input, instead of computing it."""
        self._stored[table] = df

    def attach(self, tables: Iterable[Table]) -> None:
        """Load any of the given tables that an earlier run published, so they are not recomputed."""
        existing = [table for table in tables if self.store.exists(table.name)]
        self._stored.update(
            zip(
                existing,
                run_concurrently(
                    self.spark, lambda table: self.store.read(table.name), existing
                ),
            )
        )
        self._published.update(existing)

    def run(
        self,
        publish: Sequence[Table] = (),
        read: Sequence[Input] = (),
        keep: Collection[Table] = (),
        inspect: TableValidator = TableValidator(),
    ) -> dict[Table, BaseException | None]:
        """Write everything the given tables require, and return each scheduled table's exception, or None on success.

        A table starts as soon as its inputs are written, and a failure skips only its downstream tables.
        """
        if self.run_id:
            self.attach(table for table in publish if self._is_from_this_run(table))
        pending = [table for table in publish if table not in self._published]
        self._open_sources(collect_upstream([*pending, *read]))
        dependencies = self._trace([*pending, *read], pending, keep)
        tables_to_write = _select_tables_to_materialize(
            dependencies, read, {*pending, *keep}
        )
        store = self.store if pending else None

        def write_table(table: Table, input_futures: dict[Table, Future]) -> None:
            failed_inputs = sorted(
                source.name
                for source, future in input_futures.items()
                if future.exception()
            )
            if failed_inputs:
                raise SkippedError(f"{table.name} needs {', '.join(failed_inputs)}")
            start_time = monotonic()
            if table in pending:
                self._publish(table, store, inspect)
            else:
                self._stored[table] = materialise(self._compose(table), table.name)
            log.info("Finished %s in %.1f s", table.name, monotonic() - start_time)

        futures: dict[Table, Future] = {}
        blocking_futures: dict[Table, dict[Table, Future]] = {}
        with ThreadPoolExecutor(len(tables_to_write) or 1) as pool:
            for table, sources in dependencies.items():
                blocking_futures[table] = {
                    upstream: future
                    for source in sources
                    for upstream, future in blocking_futures[source].items()
                }
                if table in tables_to_write:
                    futures[table] = pool.submit(
                        with_thread_context(self.spark, write_table),
                        table,
                        blocking_futures[table],
                    )
                    blocking_futures[table] = {table: futures[table]}
        return {table: future.exception() for table, future in futures.items()}

    def _open_sources(self, required_inputs: Collection[Input]) -> None:
        """Open the extracts concurrently, since each triggers a Spark job, and register any supplied master data."""

        def try_open(extract: Extract) -> None:
            # Safe to suppress: the error is raised again and reported for each table that reads the extract.
            with suppress(FileNotFoundError, PySparkException, Py4JJavaError):
                self.source.read(extract)

        extracts = {
            source.name: source
            for source in required_inputs
            if isinstance(source, Extract)
        }
        run_concurrently(self.spark, try_open, extracts.values())
        for table in required_inputs:
            master_extract = (
                isinstance(table, Table)
                and table not in self._stored
                and table.stands_in_for
            )
            if master_extract and self.source.holds(master_extract):
                self.provide(table, self._compose(master_extract))

    def _trace(
        self,
        targets: Sequence[Input],
        pending: Collection[Table],
        keep: Collection[Table],
    ) -> dict[Table, list[Table]]:
        """Return the dependency graph of the tables still to be computed, in topological order."""
        dependencies: dict[Table, list[Table]] = {}
        available = {*pending, *keep, *self._stored}

        def resolve_dependency(source: Input, consumer: Table | None) -> Table | None:
            if isinstance(source, Extract):
                source = next(
                    (
                        table
                        for table in _substitute_tables(source)
                        if table in available - {consumer}
                    ),
                    None,
                )
            return (
                source
                if isinstance(source, Table)
                and (source in pending or source not in self._stored)
                else None
            )

        def visit(sources: Sequence[Input], consumer: Table | None) -> list[Table]:
            tables = [
                table
                for source in sources
                if (table := resolve_dependency(source, consumer))
                not in (None, consumer)
            ]
            for table in tables:
                if table not in dependencies:
                    check_inputs = [
                        source
                        for check in table.checks
                        for source in check.inputs
                        if table in pending
                    ]
                    dependencies[table] = visit([*table.inputs, *check_inputs], table)
            return tables

        visit(targets, None)
        return dependencies

    def _compose(self, source: Input) -> DataFrame | Calendar | SparkSession:
        if source is Calendar:
            return self.calendar
        if source is SparkSession:
            return self.spark
        if isinstance(source, Extract):
            staging_table = self._staged(source)
            return (
                source.restage(self._stored[staging_table])
                if staging_table
                else self.source.stage(source)
            )
        if source in self._stored:
            return self._stored[source]
        return source(*map(self._compose, source.inputs))

    def _staged(self, extract: Extract) -> Table | None:
        return next(
            (table for table in _substitute_tables(extract) if table in self._stored),
            None,
        )

    def _laid_out(self, table: Table) -> DataFrame:
        """Repartition a partitioned table by month, unless its only input is a staging table partitioned the same way."""
        if not table.partition_by:
            return self._compose(table)
        first_input, *other_inputs = table.inputs
        staging_table = (
            not other_inputs
            and isinstance(first_input, Extract)
            and self._staged(first_input)
        )
        if (
            staging_table in self._published
            and staging_table.partition_by == table.partition_by
            and table not in self._stored
        ):
            # The writer needs each task's rows sorted by month. Sort before the hash keys double the row size.
            return table(
                self._compose(first_input).sortWithinPartitions(table.partition_by)
            )
        return repartition_for_write(self._compose(table), table.partition_by)

    def _publish(
        self, table: Table, store: TableStore, inspect: TableValidator
    ) -> None:
        rule_exprs = {
            check.name: f"count_if(NOT {holds(check.rule)})"
            for check in table.checks
            if check.rule
        }
        observation = ObservedMetrics(
            self._laid_out(table), {**rule_exprs, **inspect.measures(table)}
        )
        draft = store.draft(table.name, observation.rows, table.partition_by)
        metrics = observation.read()
        failure_counts = {name: metrics[name] for name in rule_exprs}
        if table_level_checks := [check for check in table.checks if not check.rule]:
            violations = {
                check.name: check.find(draft.rows, *map(self._compose, check.inputs))
                for check in table_level_checks
            }
            failure_counts.update(count_failures(violations).collect())
        if failed_checks := [
            f"{name} ({count})" for name, count in failure_counts.items() if count
        ]:
            raise ValidationError(
                f"{table.name} failed its checks: {', '.join(failed_checks)}"
            )
        inspect.judge(table, draft.rows, metrics)
        self._stored[table] = store.commit(draft, label=self.run_id)
        self._published.add(table)

    def _is_from_this_run(self, table: Table) -> bool:
        return [commit.label for commit in self.store.history(table.name)[-1:]] == [
            self.run_id
        ]


def _select_tables_to_materialize(
    dependencies: dict[Table, list[Table]],
    outputs: Sequence[Input],
    required: set[Table],
) -> set[Table]:
    """Return the tables to materialise. Any other table is recomputed, along with its inputs, for every consumer."""
    read_counts = Counter(outputs)
    selected = set()
    for table in reversed(dependencies):
        is_shared = table.keep is Materialization.IF_SHARED and read_counts[table] > 1
        if (
            table in required
            or table.keep in (Materialization.ALWAYS, Materialization.IF_DEEP)
            or is_shared
        ):
            selected.add(table)
        for source in dependencies[table]:
            read_counts[source] += 1 if table in selected else read_counts[table]
    shallow_tables = {
        table
        for table in selected - required
        if table.keep is Materialization.IF_DEEP
        and selected.issuperset(dependencies[table])
    }
    return selected - shallow_tables


def _substitute_tables(extract: Extract) -> list[Table]:
    """Return the tables that can supply the extract at its cleaning level without reparsing, in order of preference."""
    candidates_by_level = {
        CleaningLevel.RAW: [],
        CleaningLevel.COUNTED: [],
        CleaningLevel.TYPED: [PARSED_TABLES],
    }
    candidates = candidates_by_level.get(extract.form, [STAGING_TABLES, PARSED_TABLES])
    return [tables[extract.name] for tables in candidates if extract.name in tables]


def _raise_first_error(errors: dict[Table, BaseException | None]) -> None:
    for error in errors.values():
        if error:
            raise error
