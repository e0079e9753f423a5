"""Exactly-once streaming ingestion of subscription events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import format_period
from tallyhouse.functions.sql import sum_columns
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.sources.extracts import EVENTS
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.arrivals import read_extract_stream, start_stream
from tallyhouse.streaming.sinks import SnapshotTable, append_batch
from tallyhouse.subscriptions.replay import REJECTION_REASON

ACCEPTED = "accepted_events"
QUARANTINE_TABLE = "quarantined_events"


class EventIntake:
    """Stores valid events, quarantines invalid ones with a rejection reason, and maintains monthly ARR movement."""

    def __init__(self, spark: SparkSession, target_dir: str) -> None:
        self.store = TableStore(spark, target_dir, sole_writer=True)
        self._movement = SnapshotTable(
            self.store,
            "event_intake_totals",
            "outcome string, period string, event_type string, event_count bigint, arr_delta_gbp decimal(38,4)",
        )

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        events_df = read_extract_stream(
            self.store.spark, EVENTS, input_dir, files_per_batch
        )
        validated_df = events_df.selectExpr("*", f"{REJECTION_REASON} AS reason")
        return start_stream(
            validated_df,
            f"{self.store.root}/_checkpoints/event_intake",
            self._take_in,
            every,
        )

    def movement(self) -> DataFrame:
        """Return cumulative event counts and ARR change by outcome and, for accepted events, by month and type."""
        return self._movement.read()

    def _take_in(self, events_df: DataFrame, batch_label: str) -> None:
        dfs_by_table = {
            ACCEPTED: events_df.filter("reason IS NULL").drop("reason"),
            QUARANTINE_TABLE: events_df.filter("reason IS NOT NULL"),
        }
        for table, df in dfs_by_table.items():
            append_batch(self.store, table, df, batch_label)
        increments_df = events_df.selectExpr(
            "coalesce(reason, 'ACCEPTED') AS outcome",
            f"if(reason IS NULL, {format_period('event_date')}, 'NONE') AS period",
            "if(reason IS NULL, lower(event_type), 'NONE') AS event_type",
            "1 AS event_count",
            "arr_delta_gbp",
        )
        self._movement.update(
            batch_label,
            lambda existing_df: aggregate_by(
                stack(increments_df, existing_df),
                "outcome, period, event_type",
                *sum_columns("event_count", "arr_delta_gbp"),
            ),
        )
