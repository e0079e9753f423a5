"""Format conversations into training windows of whole turns that fit a token budget.

A window contains the conversation's system turn, a limited history of turns from earlier windows, and as many new turns
as fit. Loss is computed only on new assistant turns, so each response is trained on exactly once.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sized
from itertools import batched, chain, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import literal
from tallyhouse.llm.chat_template import END, opening, render_turn
from tallyhouse.llm.encoding import TextEncoder
from tallyhouse.llm.workers import decode_texts, prepare_workers
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.session import get_parallelism
from tallyhouse.sources.scratch import materialise

SYSTEM, ASSISTANT = "system", "assistant"

# Conversations are split into sections of this many turns and formatted in parallel. Each section starts a new window.
TURNS_PER_SECTION = 1024

_WINDOWS_PER_BATCH = 256
_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "text"]


class Budget(NamedTuple):
    """Token limit per window, including template markers, and the limits on history repeated from earlier windows."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4


class _TurnRow(NamedTuple):
    """An input row. ``position`` and ``turn_count`` are None for single-section conversations."""

    conv_id: object
    section: int
    position: int | None
    turn_count: int | None
    role: str
    text: str


class _Turn(NamedTuple):
    """A rendered turn. ``start`` and ``end`` are the cumulative token counts before and after it."""

    position: int
    role: str
    formatted: str
    start: int
    end: int


def _count_turn_tokens(
    rows: Iterable[_TurnRow], encode: Callable[[str], Sized]
) -> Iterator[_Turn]:
    tokens = 0
    for index, row in enumerate(rows):
        formatted = render_turn(row.role, row.text)
        start = tokens
        tokens = tokens + len(encode(formatted))
        yield _Turn(
            index if row.position is None else row.position,
            row.role,
            formatted,
            start,
            tokens,
        )


def _choose_window_bounds(
    turns: list[_Turn], first_new: int, capacity: int, budget: Budget, has_more: bool
) -> tuple[int, int]:
    """Return the bounds of the window whose first new turn is ``turns[first_new]``, trimming history to fit it."""
    history_tokens = min(
        budget.history_tokens,
        capacity - (turns[first_new].end - turns[first_new].start),
    )
    oldest = max(first_new - budget.history_turns, 0)
    begin = bisect_left(
        turns,
        turns[first_new].start - history_tokens,
        oldest,
        first_new,
        key=attrgetter("start"),
    )
    end = bisect_right(
        turns, turns[begin].start + capacity, first_new + 1, key=attrgetter("end")
    )
    if has_more or end < len(turns):
        # End on an assistant turn if possible, so a trailing prompt moves to the next window with its response.
        end = next(
            (
                stop
                for stop in range(end, first_new, -1)
                if turns[stop - 1].role == ASSISTANT
            ),
            end,
        )
    return begin, end


def _iter_window_spans(
    turns: Iterable[_Turn], section_start: int, capacity: int, budget: Budget
) -> Iterator[tuple[list, list, bool]]:
    """Yield ``(history, new_turns, is_last)`` for each window, buffering only one window's turns at a time.

    Turns before position ``section_start`` belong to an earlier section and are used only as history.
    """
    buffer, first_new = [], 0
    for turn in chain(turns, [None]):
        while first_new < len(buffer) and (
            turn is None or turn.end - buffer[first_new].start > capacity
        ):
            begin, end = _choose_window_bounds(
                buffer, first_new, capacity, budget, has_more=turn is not None
            )
            yield buffer[begin:first_new], buffer[
                first_new:end
            ], turn is None and end == len(buffer)
            num_evicted = max(end - budget.history_turns, 0)
            buffer = buffer[num_evicted:]
            first_new = end - num_evicted
        if turn is not None:
            buffer.append(turn)
            first_new += turn.position < section_start


def _build_window(
    repeated_turns: list[_Turn], new_turns: list[_Turn], budget: Budget
) -> dict:
    offset = sum(len(turn.formatted) for turn in repeated_turns)
    loss_spans = []
    for turn in new_turns:
        if turn.role == ASSISTANT:
            loss_spans.append(
                (
                    offset + len(opening(ASSISTANT)),
                    offset + len(turn.formatted) - len(END),
                )
            )
        offset += len(turn.formatted)
    tokens = sum(turn.end - turn.start for turn in repeated_turns + new_turns)
    return {
        "first_turn": new_turns[0].position,
        "repeated_turns": len(repeated_turns),
        "text": "".join(turn.formatted for turn in repeated_turns + new_turns),
        "loss_spans": loss_spans,
        "n_tokens": tokens,
        "is_over_budget": tokens > budget.tokens,
    }


def _format_section(
    rows: Iterator[_TurnRow], encode: TextEncoder, budget: Budget, section_turns: int
) -> Iterator[dict]:
    head = next(rows)
    turns = _count_turn_tokens(chain([head], rows), encode)
    system = [next(turns)] if head.role == SYSTEM and not head.position else []
    # A system turn that exhausts the budget is still kept. Fall back to the full budget so it isn't repeated per turn.
    capacity = max(budget.tokens - sum(turn.end for turn in system), 0) or budget.tokens
    is_last_section = (head.section + 1) * section_turns >= (head.turn_count or 0)
    spans = _iter_window_spans(turns, head.section * section_turns, capacity, budget)
    repeated_system, new_system = (system, []) if head.section else ([], system)
    for history, new_turns, is_last in chain([next(spans, ([], [], True))], spans):
        window = _build_window(
            repeated_system + history, new_system + new_turns, budget
        )
        yield {
            "conv_id": head.conv_id,
            "is_last": is_last and is_last_section,
            **window,
        }
        repeated_system, new_system = system, []


def _read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[_TurnRow]:
    for batch in batches:
        metadata_columns = (batch[name].to_pylist() for name in _TurnRow._fields[:-2])
        yield from map(
            _TurnRow,
            *metadata_columns,
            decode_texts(batch["role"]),
            decode_texts(batch["text"]),
        )


def _assign_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn a ``section`` and replicate it to the later sections that may repeat it.

    Only conversations longer than one section need their turns numbered, and each is numbered across multiple tasks.
    """
    turn_counts = aggregate_by(turns, "conversation", "count(*) AS turn_count")
    large_convs = materialise(
        turn_counts.where(f"turn_count > {section_turns}"), "large_conversations"
    )
    unsplit = turns.selectExpr(
        "*", "0L AS section", "bigint(NULL) AS position", "bigint(NULL) AS turn_count"
    )
    if large_convs.isEmpty():
        return unsplit
    to_split = lookup(turns, large_convs, "conversation", "inner").selectExpr(
        "*", "monotonically_increasing_id() AS serial"
    )
    order = [*_TURN_SORT_COLUMNS, "serial"]
    numbered = with_preceding_aggregates(
        materialise(to_split, "turns"), "conversation", order, position=("sum", "1")
    )
    is_system = f"position = 0 AND role = {literal(SYSTEM)}"
    last_needed_at = f"least(if({is_system}, turn_count, position + {history_turns}), turn_count - 1)"
    section_expr = f"explode(sequence(position DIV {section_turns}, {last_needed_at} DIV {section_turns})) AS section"
    return stack(
        lookup(unsplit, large_convs, "conversation", "left_anti"),
        numbered.selectExpr("*", section_expr),
    )


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    budget: Budget = Budget(),
    section_turns: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows.

    Returns one row per window: ``conv_id``, ``first_turn`` (zero-based position of its first new turn, which orders the
    windows), ``is_last``, ``text`` (see :mod:`tallyhouse.llm.chat_template`), ``repeated_turns`` (number of leading
    turns repeated from earlier windows), ``loss_spans`` (``start`` and ``end`` of each new response, in code points),
    ``n_tokens`` and ``is_over_budget``. A system turn is retained in every window only if it is the conversation's
    first turn. Turns are never truncated or dropped: one that does not fit, however long, gets an over-budget window.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null id form one conversation. Extra columns are ignored, and
    empty input returns no rows. The text of single-section conversations is shuffled once.
    """
    if min(budget.tokens, section_turns) < 1 or min(budget) < 0:
        raise ValueError(
            f"A window and a section need room, and history cannot be negative: {budget}"
        )
    spark = conversations.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    schema = StructType.fromDDL(
        f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, first_turn long, is_last boolean, "
        "text string, repeated_turns int, loss_spans array<struct<start: long, end: long>>, n_tokens long, "
        "is_over_budget boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def format_sections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = groupby(_read_rows(batches), attrgetter("conv_id", "section"))
        formatted = (
            _format_section(rows, encoder.value, budget, section_turns)
            for _, rows in sections
        )
        windows = chain.from_iterable(formatted)
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(windows, _WINDOWS_PER_BATCH)
        )

    turns = conversations.selectExpr(
        # Wrap the id in a struct to make joins and grouping null-safe.
        "struct(conv_id) AS conversation",
        "turn IS NULL AS is_unnumbered",
        "turn",
        *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
    )
    sectioned = _assign_sections(turns, section_turns, budget.history_turns)
    partitioned = sectioned.repartition(
        get_parallelism(spark), "conversation", "section"
    )
    ordered = partitioned.sortWithinPartitions(
        "conversation", "section", "position", *_TURN_SORT_COLUMNS
    )
    return ordered.select("conversation.conv_id", *_TurnRow._fields[1:]).mapInArrow(
        format_sections, schema
    )
