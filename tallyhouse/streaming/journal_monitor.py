"""Monitor the ledger stream for unbalanced journals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import format_period
from tallyhouse.functions.money import beyond
from tallyhouse.functions.sql import total, sum_columns
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.sources.extracts import LEDGER
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.arrivals import read_extract_stream, start_stream
from tallyhouse.streaming.sinks import UpsertTable, SnapshotTable

_IS_UNBALANCED = beyond("net_gbp")


class JournalMonitor:
    """Maintains per-journal totals and a snapshot of the currently unbalanced journals.

    Totals are accumulated in Spark's state store, so each batch updates only the journals it has lines for.
    """

    def __init__(self, spark: SparkSession, target_dir: str) -> None:
        self.store = TableStore(spark, target_dir, sole_writer=True)
        self._journals = UpsertTable(
            self.store,
            "journal_totals",
            "journal_id",
            "journal_id string, first_period date, line_count bigint, net_gbp decimal(38,4)",
        )
        self._open = SnapshotTable(
            self.store, "open_journals", "journal_id string, net_gbp decimal(38,4)"
        )

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        ledger_extract = LEDGER.only(
            "journal_id, posting_period, debit_gbp, credit_gbp"
        )
        journals_df = aggregate_by(
            read_extract_stream(
                self.store.spark, ledger_extract, input_dir, files_per_batch
            ).filter("journal_id IS NOT NULL"),
            "journal_id",
            "min(posting_period) AS first_period",
            "count(*) AS line_count",
            "sum(debit_gbp - credit_gbp) AS net_gbp",
        )
        return start_stream(
            journals_df,
            f"{self.store.root}/_checkpoints/journal_monitor",
            self._record,
            every,
        )

    def unbalanced(self) -> DataFrame:
        """Return the journals whose debits and credits currently differ by more than a penny."""
        return self._open.read()

    def by_period(self) -> DataFrame:
        """Aggregate journal counts, line counts and imbalances by each journal's first posting period. Scans all journals."""
        return aggregate_by(
            self._journals.read(),
            [f"coalesce({format_period('first_period')}, 'NONE') AS period"],
            "count(*) AS journal_count",
            *sum_columns("line_count"),
            f"count_if({_IS_UNBALANCED}) AS unbalanced_count",
            f"{total('abs(net_gbp)', _IS_UNBALANCED)} AS gap_gbp",
        )

    def _record(self, updates_df: DataFrame, batch_label: str) -> None:
        def refresh_unbalanced(existing_df: DataFrame) -> DataFrame:
            return stack(
                existing_df.join(updates_df, "journal_id", "left_anti"),
                updates_df.filter(_IS_UNBALANCED),
            )

        self._open.update(batch_label, refresh_unbalanced)
        self._journals.upsert(updates_df, batch_label)
