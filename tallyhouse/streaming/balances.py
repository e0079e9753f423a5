"""Incrementally update account balances from ledger batches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.sql import is_in, sum_columns
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.operators.months import running_aggregate
from tallyhouse.sources.extracts import LEDGER
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.sinks import UpsertTable, SnapshotTable

_ACCOUNT_KEY = "account_code, currency"


class RunningBalances:
    """Maintains monthly balances. Each batch reads only its own lines, the stored totals and the affected months' line ids."""

    reads = LEDGER.only("posting_period, account_code, currency, debit_gbp, credit_gbp")

    def __init__(self, spark: SparkSession, target_dir: str) -> None:
        store = TableStore(spark, target_dir)
        self._counted = UpsertTable(
            store,
            "counted_lines",
            "journal_line_id",
            "journal_line_id string, month date, last_batch int",
            month_index("month"),
        )
        self._table = SnapshotTable(
            store,
            "running_balances",
            """month date, account_code string, currency string, line_count bigint, debits_gbp decimal(38,4),
            credits_gbp decimal(38,4), closing_gbp decimal(38,4), last_batch int""",
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of conformed ledger lines. A late posting restates all later months for its account.

        This is idempotent: replayed batches and lines redelivered in another batch are ignored.
        """
        batch_label = f"batch-{batch_id}"
        if not self._table.is_new(batch_label):
            return
        posted_df = lines_df.filter("posting_period IS NOT NULL").selectExpr(
            "journal_line_id",
            "posting_period AS month",
            "account_code",
            "currency",
            "1 AS line_count",
            "debit_gbp AS debits_gbp",
            "credit_gbp AS credits_gbp",
            f"{batch_id:d} AS last_batch",
        )
        new_lines_df = self._not_yet_counted(materialise(posted_df, "posted"))
        self._counted.upsert(new_lines_df, batch_label)

        def recompute_balances(existing_df: DataFrame) -> DataFrame:
            return aggregate_by(
                stack(new_lines_df, existing_df),
                f"month, {_ACCOUNT_KEY}",
                *sum_columns("line_count", "debits_gbp", "credits_gbp"),
                "max(last_batch) AS last_batch",
            ).selectExpr(
                "*",
                f"{running_aggregate('sum(debits_gbp - credits_gbp)', _ACCOUNT_KEY)} AS closing_gbp",
            )

        self._table.update(batch_label, recompute_balances)

    def _not_yet_counted(self, lines_df: DataFrame) -> DataFrame:
        """Return unprocessed lines. Ids are committed before amounts, so ignore ids from batches that failed in between."""
        started_batches, completed_batches = (
            {commit.label for commit in sink.history()}
            for sink in (self._counted, self._table)
        )
        is_incomplete = is_in(
            "'batch-' || last_batch", ["", *started_batches - completed_batches]
        )
        processed_df = self._counted.rows_for(lines_df).filter(f"NOT ({is_incomplete})")
        return materialise(
            lines_df.join(processed_df, "journal_line_id", "left_anti"), "arrived"
        )

    def current(self) -> DataFrame:
        return self._table.read()
