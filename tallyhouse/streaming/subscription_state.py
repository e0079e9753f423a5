"""Current state of each subscription, upserted from event micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import map_lookup
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.sources.extracts import EVENTS
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.sinks import UpsertTable
from tallyhouse.subscriptions.events import HAS_SUBSCRIPTION_AND_DATE

_EVENT_ORDER = "struct(event_date, event_sequence, event_id)"


class SubscriptionStates:
    """Track the latest state of each subscription by event order, regardless of arrival order.

    The latest record is resolved on compaction or read, so the cost of a batch depends only on its own size,
    not on the length of the history.
    """

    reads = EVENTS.loose()

    def __init__(self, spark: SparkSession, target_dir: str) -> None:
        self._table = UpsertTable(
            TableStore(spark, target_dir),
            "subscription_states",
            "subscription_id",
            """subscription_id string, event_id string, event_date date, event_sequence int, customer_id string,
            event_type string, state string, arr_gbp decimal(18,4)""",
            recency=_EVENT_ORDER,
        )

    def apply(self, events: DataFrame, batch_number: int) -> None:
        """Upsert conformed events. Committed batches are skipped, and stale or duplicate events have no effect."""
        latest_events = aggregate_by(
            events.filter(f"NOT is_defect_flag AND {HAS_SUBSCRIPTION_AND_DATE}"),
            "subscription_id",
            """max(struct(event_date, coalesce(event_sequence, 0) AS event_sequence, event_id, customer_id,
                lower(event_type) AS event_type, new_arr_gbp AS arr_gbp)) AS latest""",
        )
        state_expr = map_lookup(
            "latest.event_type", {"churn": "Churned", "pause": "Paused"}, "Active"
        )
        updates = latest_events.selectExpr(
            "subscription_id", "latest.*", f"{state_expr} AS state"
        )
        self._table.upsert(updates, f"batch-{batch_number}")

    def current(self) -> DataFrame:
        return self._table.read().drop("event_sequence")
