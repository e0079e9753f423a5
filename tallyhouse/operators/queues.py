"""First-in, first-out (FIFO) matching of two queues, with any number of entries per key.

Each entry covers an interval of its queue's cumulative amount, and two entries match where their intervals overlap.
Every overlap begins at the start of one of the two intervals, so one ordered sweep over all starts finds every match.
This avoids a range join and yields fewer matches than entries. Both passes distribute hot keys across tasks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import assign, stack
from tallyhouse.operators.ordered import with_preceding_aggregates


class Queue(NamedTuple):
    """One side of a FIFO match, ordered by ``day`` (nulls last) and then ``entry_id``, which must be unique per key."""

    rows: DataFrame
    day: str
    entry_id: str
    amount: str = "1"
    """The amount an entry supplies or demands. With 1 on both sides, entries are matched one to one."""


def match_fifo(by: str, supply: Queue, demand: Queue) -> DataFrame:
    """Allocate the oldest supply to the oldest demand within each key until either queue is exhausted.

    Returns one row per match: the key, both entries as the structs ``supply`` and ``demand``, the allocated
    ``amount``, and the remaining ``supply_left`` and ``demand_left``. Entries without a positive amount are ignored,
    and null keys match each other.
    """
    sides = {"supply": supply, "demand": demand}
    entries_df = stack(
        *(
            df.filter(f"{amount} > 0").selectExpr(
                f"struct(struct({by}) AS key, '{side}' AS side) AS queue",
                f"struct({day} IS NULL AS is_undated, {day} AS day, {entry_id} AS id) AS place",
                f"{amount} AS size",
                f"struct(*) AS {side}",
            )
            for side, (df, day, entry_id, amount) in sides.items()
        )
    )
    intervals_df = with_preceding_aggregates(
        entries_df, "queue", ["place"], start=("sum", "size")
    ).selectExpr(
        "queue.*",
        "start",
        *(
            f"if({side} IS NULL, NULL, struct(start + size AS stop, {side} AS entry)) AS {side}"
            for side in sides
        ),
    )
    with_previous_df = with_preceding_aggregates(
        intervals_df,
        "key",
        ["start", "side"],
        **{f"last_{side}": ("max", side) for side in sides},
    )
    candidates_df = assign(
        with_previous_df, **{side: f"coalesce({side}, last_{side})" for side in sides}
    )
    overlap_end = "least(supply.stop, demand.stop)"
    return candidates_df.filter(
        "supply.stop > start AND demand.stop > start"
    ).selectExpr(
        "key.*",
        *(f"{side}.entry AS {side}" for side in sides),
        f"{overlap_end} - start AS amount",
        *(f"{side}.stop - {overlap_end} AS {side}_left" for side in sides),
    )
