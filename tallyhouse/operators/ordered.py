"""Running aggregates and top-N queries that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.sources.scratch import materialise

ROWS_PER_BLOCK = 2**13

# SQL templates that merge the aggregate over preceding blocks with the aggregate within the current block.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
}


def with_preceding_aggregates(
    rows: DataFrame, key: str, order: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Add aggregates over all preceding rows of the same key, without forcing a whole key into one task.

    Each aggregate is ``("sum" | "max", expression)``. Summing 1 numbers the rows; the maximum of a
    struct that starts with the ``order`` columns gives the previous row. ``order`` must be unique
    within a key, and keys must not be null.

    Rows are sorted and split into small blocks, so a hot key spans many blocks. Windows run within each
    block, and the result is combined with the aggregate over the key's preceding blocks.
    """
    sorted_df = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    numbered_df = sorted_df.selectExpr(
        "*", f"monotonically_increasing_id() DIV {ROWS_PER_BLOCK} AS _block"
    )
    # Range partition boundaries are sampled, so materialise the blocks to keep both reads below consistent.
    blocks_df = materialise(numbered_df, "blocks")

    def build_preceding_window(partition_by: str, order_by: str) -> str:
        return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    per_block_df = aggregate_by(
        blocks_df,
        [key, "_block"],
        *(
            f"{function}({value}) AS {name}"
            for name, (function, value) in aggregates.items()
        ),
    )
    preceding_blocks_df = per_block_df.selectExpr(
        key,
        "_block",
        *(
            f"{function}({name}) {build_preceding_window(key, '_block')} AS _{name}"
            for name, (function, _) in aggregates.items()
        ),
    )
    window = build_preceding_window(f"{key}, _block", ", ".join(order))
    combined_exprs = {
        name: _COMBINE_TEMPLATES[function].format(
            f"_{name}", f"{function}({value}) {window}"
        )
        for name, (function, value) in aggregates.items()
    }
    joined_df = blocks_df.join(preceding_blocks_df, [key, "_block"], "left")
    return assign(joined_df, **combined_exprs).drop(
        "_block", *(f"_{name}" for name in aggregates)
    )


def top(
    rows: DataFrame, count: int, *order: Column | str, per: str | None = None
) -> DataFrame:
    """Return the top ``count`` rows overall or per group, ranked from 1 in ``position``.

    Each task keeps only its local top ``count`` rows before the shuffle.
    """
    if per is None:
        rows = rows.orderBy(*order).limit(count)
    window = Window.partitionBy(*([per] if per else [])).orderBy(*order)
    return rows.withColumn("position", F.row_number().over(window)).filter(
        f"position <= {count}"
    )
