"""Rebuild subscription histories by replaying events in order of date, sequence and ID."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.money import both
from tallyhouse.functions.sql import case_when, holds, is_in
from tallyhouse.operators.frames import assign, stack, aggregate_by
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.plans.tables import Materialization, Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import EVENTS
from tallyhouse.sources.scratch import materialise
from tallyhouse.subscriptions.events import EVENT_TYPES

# SQL expression for the reason an event cannot be replayed; null for valid events.
REJECTION_REASON = case_when(
    {
        "NO_SUBSCRIPTION": "subscription_id IS NULL",
        "BAD_DATE": "event_date IS NULL",
        "BAD_TYPE": f"NOT {holds(is_in('lower(event_type)', EVENT_TYPES))}",
    }
)

# Events are grouped into chunks, and chunks into segments. A task holds at most one segment in memory at a time.
EVENTS_PER_CHUNK = 256
CHUNKS_PER_SEGMENT = 256

_RESET_EVENT_TYPES = ("new", "churn", "pause")
_SEGMENT_KEY = ["subscription_id", "segment"]

_ACCUMULATOR_TYPE = "decimal(36,4)"
_ZERO_MRR = f"cast(struct(0, 0) AS struct<mrr_local: {_ACCUMULATOR_TYPE}, mrr_gbp: {_ACCUMULATOR_TYPE}>)"


def _scale_mrr_sql(mrr: str, times: str, divisor: str) -> str:
    """Return SQL for ``mrr * times / divisor`` rounded to two decimal places, or null on decimal overflow.

    ``times`` and ``divisor`` must be integers. The exactly divisible part of ``mrr`` is divided first, so that no
    intermediate product exceeds 38 digits of precision.
    """
    remainder = f"({mrr} % ({divisor} * 0.01))"
    exact_part = f"try_multiply(cast(({mrr} - {remainder}) / {divisor} AS decimal(34,2)), {times})"
    numerator = f"(cast({remainder} * 10000 AS decimal(20,0)) * {times})"
    denominator = f"({divisor} * 100)"
    rounded_part = f"({numerator} DIV {denominator} + {numerator} % {denominator} * 2 DIV {denominator}) * 0.01"
    return f"try_cast(try_add({exact_part}, {rounded_part}) AS {_ACCUMULATOR_TYPE})"


# SQL expression that applies one ``event`` to the MRR accumulator, ``carried``.
_NEXT_MRR = "struct({})".format(
    ", ".join(
        both(
            f"""CASE WHEN event.event_type = 'new' THEN event.new_mrr_*
                WHEN {is_in("event.event_type", _RESET_EVENT_TYPES)} THEN 0
                WHEN event.event_type = 'renewal' THEN carried.mrr_*
                ELSE {_scale_mrr_sql("carried.mrr_*", "event.times_*", "event.over_*")} END AS mrr_*"""
        )
    )
)


def _fold_events_sql(events: str, opening: str) -> str:
    return f"aggregate({events}, {opening}, (carried, event) -> {_NEXT_MRR})"


def _running_mrr_sql(chunks: str, opening: str) -> str:
    """Return SQL for an array containing ``opening`` followed by the running MRR after each chunk of events."""
    next_mrr_expr = _fold_events_sql("events", "element_at(so_far, -1)")
    return f"aggregate({chunks}, array({opening}), (so_far, events) -> array_append(so_far, {next_mrr_expr}))"


def _split_into_segments(events: DataFrame) -> DataFrame:
    valid_events = assign(
        events.filter(f"{REJECTION_REASON} IS NULL"),
        event_type="lower(event_type)",
        event_sequence="coalesce(event_sequence, 0)",
    )
    order_by = ["event_date", "event_sequence", "event_id"]
    indexed_events = with_preceding_aggregates(
        valid_events, "subscription_id", order_by, earlier=("sum", "1")
    )
    mrr_fields = both(
        "new_mrr_*",
        "cast(if(previous_mrr_* > 0, new_mrr_* * 10000, 1) AS decimal(18,0)) AS times_*",
        "cast(if(previous_mrr_* > 0, previous_mrr_* * 10000, 1) AS decimal(18,0)) AS over_*",
    )
    chunks = aggregate_by(
        indexed_events,
        ["subscription_id", f"earlier DIV {EVENTS_PER_CHUNK} AS chunk"],
        f"sort_array(collect_list(struct(earlier, event_id, event_date, event_type, {', '.join(mrr_fields)}))) AS events",
        f"bool_or({is_in('event_type', _RESET_EVENT_TYPES)}) AS sets_mrr",
    )
    return aggregate_by(
        chunks,
        ["subscription_id", f"chunk DIV {CHUNKS_PER_SEGMENT} AS segment"],
        "sort_array(collect_list(struct(chunk, events))).events AS chunks",
        "bool_or(sets_mrr) AS sets_mrr",
        f"sum(size(events)) = {EVENTS_PER_CHUNK * CHUNKS_PER_SEGMENT} AS is_full",
    )


def _add_opening_mrr(segments: DataFrame) -> DataFrame:
    """Add the opening MRR to each segment.

    The first segment opens at zero, and the closing MRR of a segment with a reset event does not depend on its opening
    MRR, so the segments that follow these are resolved in the first pass. Only consecutive segments without a reset
    event need one iteration each.
    """

    def compute_next_openings(resolved_segments: DataFrame) -> DataFrame:
        closing_expr = _fold_events_sql("flatten(chunks)", "opening")
        next_openings = resolved_segments.selectExpr(
            "subscription_id", "segment + 1 AS segment", f"{closing_expr} AS opening"
        )
        return materialise(next_openings, "openings")

    full_segments = segments.filter("is_full")
    is_independent = "segment = 0 OR sets_mrr"
    openings = [
        compute_next_openings(
            assign(full_segments.filter(is_independent), opening=_ZERO_MRR)
        )
    ]
    while not openings[-1].isEmpty():
        openings.append(
            compute_next_openings(
                full_segments.filter(f"NOT ({is_independent})").join(
                    openings[-1], _SEGMENT_KEY
                )
            )
        )
    later_segments = segments.filter("segment > 0").join(stack(*openings), _SEGMENT_KEY)
    return stack(
        assign(segments.filter("segment = 0"), opening=_ZERO_MRR), later_segments
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Recompute running MRR per subscription, so that each event's opening MRR is the previous event's closing MRR.

    A change event scales the running MRR by its recorded ratio and rounds to two decimal places, so each step depends
    on the previous one. Histories are folded in parallel, in segments of bounded size. An MRR of 10^32 or more
    overflows and stays null until the next reset event.
    """
    segments = _add_opening_mrr(materialise(_split_into_segments(events), "segments"))
    zip_lambda = "(events, opening) -> struct(events, opening)"
    chunks = segments.selectExpr(
        "subscription_id",
        f"inline(zip_with(chunks, {_running_mrr_sql('chunks', 'opening')}, {zip_lambda}))",
    )
    running_mrr_expr = _running_mrr_sql(
        "transform(events, event -> array(event))", "opening"
    )
    transitions = chunks.filter("events IS NOT NULL").selectExpr(
        "subscription_id",
        f"""inline(transform(array({running_mrr_expr}), trail ->
            transform(events, (event, n) -> struct(event, trail[n] AS before, trail[n + 1] AS after)))[0])""",
    )
    return transitions.selectExpr(
        "event.event_id",
        "subscription_id",
        "int(event.earlier + 1) AS position",
        "event.event_date",
        "event.event_type",
        *both("before.mrr_* AS previous_mrr_*", "after.mrr_* AS new_mrr_*"),
        "(after.mrr_gbp - before.mrr_gbp) * 12 AS arr_delta_gbp",
    )


SUBSCRIPTION_TIMELINE_REPLAY = Table(
    "subscription_timeline_replay",
    replay_events,
    [
        EVENTS.only(
            """subscription_id, event_date, event_sequence, event_type, previous_mrr_local, new_mrr_local,
            previous_mrr_gbp, new_mrr_gbp"""
        )
    ],
    key="event_id",
    columns="""event_id string, subscription_id string, position int, event_date date, event_type string,
        previous_mrr_local money, new_mrr_local money, previous_mrr_gbp money, new_mrr_gbp money,
        arr_delta_gbp money""",
    keep=Materialization.IF_SHARED,
)


def list_unreplayed_events(events: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return rejected events and events whose replayed MRR overflowed, each with a reason code."""
    rejected_events = events.selectExpr("*", f"{REJECTION_REASON} AS reason").filter(
        "reason IS NOT NULL"
    )
    overflow_events = replayed.filter("new_mrr_local IS NULL OR new_mrr_gbp IS NULL")
    return stack(
        rejected_events,
        overflow_events.selectExpr(*events.columns, "'MRR_OVERFLOW' AS reason"),
    )


UNREPLAYED_EVENTS = Table(
    "unreplayed_events",
    list_unreplayed_events,
    [
        EVENTS.only("subscription_id, event_date, event_type"),
        SUBSCRIPTION_TIMELINE_REPLAY,
    ],
    key="event_id",
)


def subscription_timeline_replay(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the replayed event ledger and the events that could not be replayed."""
    return Warehouse(spark, source_dir, target_dir).publish(
        SUBSCRIPTION_TIMELINE_REPLAY, UNREPLAYED_EVENTS
    )
