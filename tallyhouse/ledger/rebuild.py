"""Incrementally maintain the ledger fact table by rebuilding only the monthly partitions with new or late lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import is_in_months, format_period_or_undated
from tallyhouse.functions.sql import total, sum_columns
from tallyhouse.ledger.actuals import FCT_GL_ACTUALS
from tallyhouse.operators.frames import (
    constant_rows,
    repartition_for_write,
    aggregate_by,
)
from tallyhouse.operators.months import list_months
from tallyhouse.sources.scratch import materialise, temporary_scratch
from tallyhouse.sources.store import APPEND, OVERLAY, StagedWrite, TableStore

REBUILD_LOG_TABLE = "ledger_rebuild_log"

_LOG_COLUMNS = """delivery int, period string, rows_added bigint, row_count bigint, journal_count bigint,
    net_debits_gbp decimal(38,4), net_gbp decimal(38,4), is_restated boolean"""

_FACT = FCT_GL_ACTUALS.name
_MONTH = FCT_GL_ACTUALS.partition_by
_ID = FCT_GL_ACTUALS.key
_PERIOD_GROUP_KEYS = [f"{format_period_or_undated(_MONTH)} AS period"]


class MonthlyLedger:
    """Incremental loader for ``fct_gl_actuals``. The stored table always equals a full build of all lines.

    The target directory must be empty or contain a full build. A delivery processes only its own lines and the monthly
    partitions they fall in, however late they arrive. Files in other partitions are neither read nor modified.
    """

    (reads,) = FCT_GL_ACTUALS.inputs

    def __init__(self, spark: SparkSession, target_dir: str) -> None:
        self.store = TableStore(spark, target_dir)

    def apply(self, lines_df: DataFrame, delivery_id: int) -> None:
        """Insert conformed lines, skipping those already stored regardless of which delivery resends them.

        All rebuilt partitions are committed atomically, so a delivery can safely be retried after a failure.
        """
        if not self.store.exists(_FACT):
            self.store.commit(
                self.store.draft(_FACT, FCT_GL_ACTUALS(lines_df).limit(0), _MONTH)
            )
        self._complete_log()
        with temporary_scratch(self.store.spark):
            # Duplicates of a line are identical, so an existing copy can only be in the same monthly partition.
            existing_df = self.current().filter(
                is_in_months(_MONTH, list_months(lines_df, _MONTH))
            )
            new_lines_df = materialise(
                lines_df.join(existing_df, _ID, "left_anti"), "fresh_lines"
            )
            if months := list_months(new_lines_df, _MONTH):
                # The hash keys are larger than the lines, so they are added only after the shuffle.
                rebuilt_df = existing_df.filter(
                    is_in_months(_MONTH, months)
                ).unionByName(
                    FCT_GL_ACTUALS(repartition_for_write(new_lines_df, _MONTH))
                )
                staged_fact = self.store.draft(_FACT, rebuilt_df, _MONTH)
                staged_log = self.store.draft(
                    REBUILD_LOG_TABLE,
                    self._describe(staged_fact.rows, new_lines_df, delivery_id),
                )
                self.store.commit_months(
                    staged_fact, _MONTH, months, label=staged_log.version
                )
                self._complete_log()

    def current(self) -> DataFrame:
        return self.store.read(_FACT)

    def log(self) -> DataFrame:
        """Return each month's totals after each delivery that rebuilt it, and whether the month was restated."""
        return (
            self.store.read(REBUILD_LOG_TABLE, _LOG_COLUMNS)
            if self.store.exists(REBUILD_LOG_TABLE)
            else self._no_entries()
        )

    def _no_entries(self) -> DataFrame:
        return constant_rows(self.store.spark, _LOG_COLUMNS, [])

    def _describe(
        self, rebuilt_df: DataFrame, new_lines_df: DataFrame, delivery_id: int
    ) -> DataFrame:
        monthly_totals_df = aggregate_by(
            rebuilt_df,
            _PERIOD_GROUP_KEYS,
            "count(*) AS row_count",
            "count(DISTINCT journal_id) AS journal_count",
            f"{total('greatest(net_gbp, 0)')} AS net_debits_gbp",
            *sum_columns("net_gbp"),
        )
        log_entries_df = monthly_totals_df.join(
            aggregate_by(new_lines_df, _PERIOD_GROUP_KEYS, "count(*) AS rows_added"),
            "period",
        ).selectExpr(
            "*", f"{delivery_id:d} AS delivery", "row_count > rows_added AS is_restated"
        )
        return log_entries_df.to(self._no_entries().schema)

    def _complete_log(self) -> None:
        """Commit pending log entries.

        Each rebuild commit is labelled with its staged log version, so a failure between the two commits loses nothing.
        """
        logged_versions = {
            commit.version for commit in self.store.history(REBUILD_LOG_TABLE)
        }
        for commit in self.store.history(_FACT):
            if commit.mode == OVERLAY and commit.label not in logged_versions:
                self.store.commit(
                    StagedWrite(REBUILD_LOG_TABLE, commit.label, self._no_entries()),
                    APPEND,
                )
