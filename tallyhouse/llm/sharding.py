"""Partition ordered, indivisible groups into shards, minimizing the size of the largest shard. Uses no UDFs.

The groups occupy consecutive byte ranges, and a cut (shard boundary) is valid unless it falls inside a group. The
minimum capacity is found by binary search with a greedy feasibility check. That check is sequential, but only groups
near the cuts matter. It therefore runs against the groups known so far, allowing cuts anywhere else, and one scan of
all groups then finds those split by a cut. These and their neighbours are added to the known set, and the search
repeats until no group is split. Omitting groups can only lower the capacity, so the final result is optimal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import quoted
from tallyhouse.llm.documents import (
    DEDUP_PRIORITY,
    join_documents,
    select_with_row_hash,
)
from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.sources.scratch import materialise

ROWS_PER_PAGE = 128


def _long_array_sql(values: Sequence[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _binary_search_sql(sorted_array: str, max_length: int, value: str) -> str:
    """Return SQL that binary searches up to ``max_length`` elements for the last index below ``value``, or 0 if none."""
    strides = ", ".join(
        str(2**power) for power in reversed(range(max_length.bit_length()))
    )
    step = f"if(get({sorted_array}, found + stride) < {value}, found + stride, found)"
    return f"aggregate(array({strides}), 0, (found, stride) -> {step})"


def _find_optimal_cuts(
    known: DataFrame, max_known_groups: int, total: int, num_shards: int
) -> list[int]:
    """Return shard boundary offsets from 0 to ``total``, treating only the ``known`` groups as indivisible."""

    def snap_to_boundary(offset: str, boundary: str) -> str:
        """Return SQL that yields ``boundary`` if ``offset`` falls inside a known group ``n``, and ``offset`` otherwise."""
        is_inside_group = f"starts[n] < {offset} AND {offset} < ends[n]"
        group_index = _binary_search_sql("starts", max_known_groups + 1, offset)
        return f"transform(array({group_index}), n -> if({is_inside_group}, {boundary}, {offset}))[0]"

    shard_numbers = f"sequence(1, {num_shards})"
    midpoint = "((bounds.low + bounds.high) DIV 2)"
    greedy_end = f"aggregate({shard_numbers}, 0L, (cut, shard) -> {snap_to_boundary(f'cut + {midpoint}', 'starts[n]')})"
    capacity = f"""aggregate(sequence(0, {total.bit_length()}), named_struct('low', 0L, 'high', {total}L),
        (bounds, halving) -> if({greedy_end} >= {total},
            named_struct('low', bounds.low, 'high', {midpoint}), named_struct('low', {midpoint} + 1, 'high', bounds.high)),
        bounds -> bounds.high)"""

    # Filling every shard to capacity would leave the last ones underfilled. Each cut can fall anywhere between its
    # position in a backward greedy pass and the capacity limit, so pick the offset in that range closest to an even split.
    earliest_cuts = f"""aggregate({shard_numbers}, array({total}L),
        (later, shard) -> array_prepend(later, {snap_to_boundary("later[0] - capacity", "ends[n]")}))"""
    prev_cut = "cuts[shard - 1]"
    even_cut = f"({prev_cut} + ({total} - {prev_cut}) DIV ({num_shards + 1} - shard))"
    nearest_cut = snap_to_boundary(
        even_cut,
        f"if({even_cut} - starts[n] < ends[n] - {even_cut}, starts[n], ends[n])",
    )
    target_cut = f"greatest({nearest_cut}, {snap_to_boundary(f'{prev_cut} + 1', 'ends[n]')}, earliest[shard])"
    max_cut = snap_to_boundary(f"{prev_cut} + capacity", "starts[n]")
    cuts = f"aggregate({shard_numbers}, array(0L), (cuts, shard) -> array_append(cuts, least({target_cut}, {max_cut}, {total}L)))"

    boundaries_df = known.selectExpr(
        "array_prepend(sort_array(collect_list(start)), 0L) AS starts",
        "array_prepend(sort_array(collect_list(end)), 0L) AS ends",
    )
    # explode() stops the optimizer from inlining one aggregate() into the loop of the next.
    capacity_df = boundaries_df.selectExpr(
        "*", f"explode(array({capacity})) AS capacity"
    )
    return (
        capacity_df.selectExpr("*", f"explode(array({earliest_cuts})) AS earliest")
        .selectExpr(cuts)
        .first()[0]
    )


def minimax_cuts(groups: DataFrame, num_shards: int) -> list[int]:
    """Return the ``num_shards + 1`` boundary offsets. ``groups`` has ``start``, ``end``, ``page`` and ``last_page``.

    Each iteration adds at most four pages per cut to the known set. Only cuts and page numbers are collected to the driver.
    """
    total = groups.selectExpr("coalesce(max(end), 0)").first()[0]
    cuts = [total * shard // num_shards for shard in range(num_shards + 1)]
    known_pages: set[int] = set()
    while True:
        cut_before_end = f"{_long_array_sql(cuts)}[{_binary_search_sql(_long_array_sql(cuts), len(cuts), 'end')}]"
        split_groups = (
            groups.filter(f"start < {cut_before_end}")
            .select("page", "last_page")
            .collect()
        )
        if not split_groups:
            return cuts
        known_pages.update(
            page
            for first, last in split_groups
            for page in (first - 1, first, last, last + 1)
        )
        known_df = groups.filter(
            f"start < end AND page IN ({', '.join(map(str, sorted(known_pages)))})"
        )
        cuts = _find_optimal_cuts(
            known_df, len(known_pages) * ROWS_PER_PAGE, total, num_shards
        )


def assign_shards(
    rows: DataFrame, num_shards: int, size: str, group: str, order: str
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the consecutive row index within the shard), minimizing the largest shard's size.

    ``size``, ``group`` and ``order`` are SQL expressions. Rows of a ``group`` stay together, sorted by ``order``, and
    each shard is a contiguous range of sorted groups. All columns pass through the sort, so drop wide ones first.

    Null or negative sizes count as 0, and null group keys form one group that sorts first. An oversized group is never
    split and determines the capacity; its rows are still numbered in parallel. Tied and duplicate rows get distinct
    slots. With too few groups, the trailing shards are empty. Existing ``shard`` and ``slot`` columns are replaced, all
    others are preserved, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    passthrough_cols = ", ".join(
        quoted(name) for name in rows.columns if name.lower() not in ("shard", "slot")
    )
    items_df = rows.selectExpr(
        f"struct({passthrough_cols}) AS row",
        f"greatest(bigint({size}), 0) AS size",
        f"{group} AS unit",
        f"{order} AS place",
        "monotonically_increasing_id() AS serial",
        "0 AS line",
    )
    prefix_sums_df = with_preceding_aggregates(
        materialise(items_df, "items"),
        "line",
        ["unit", "place", "serial"],
        start=("sum", "size"),
        rank=("sum", "1"),
    )
    offsets_df = materialise(
        prefix_sums_df.select("row", "unit", "size", "start", "rank"), "offsets"
    )
    group_ranges_df = aggregate_by(
        offsets_df,
        "unit",
        "min(start) AS start",
        "max(start + size) AS end",
        "min(rank) AS rank",
        f"min(rank) DIV {ROWS_PER_PAGE} AS page",
        f"max(rank) DIV {ROWS_PER_PAGE} AS last_page",
    )
    groups_df = materialise(group_ranges_df.drop("unit"), "groups")
    cuts = minimax_cuts(groups_df, num_shards)

    sharded_groups_df = assign(
        groups_df,
        shard=_binary_search_sql(_long_array_sql(cuts[:-1]), num_shards, "start + 1"),
    )
    first_ranks = sorted(
        row.rank
        for row in aggregate_by(
            sharded_groups_df, "shard", "min(rank) AS rank"
        ).collect()
    ) or [0]
    sharded_rows_df = assign(
        offsets_df,
        shard=_binary_search_sql(_long_array_sql(first_ranks), num_shards, "rank + 1"),
    )
    return sharded_rows_df.selectExpr(
        "row.*", "shard", f"rank - {_long_array_sql(first_ranks)}[shard] AS slot"
    )


def shard_documents(
    docs: DataFrame, num_shards: int, record_overhead: int = 0, *digest_exprs: str
) -> DataFrame:
    """Assign each document a ``shard`` and ``slot``, keeping identical texts together. Null text is treated as empty.

    A document's ``size`` is its UTF-8 byte length plus ``record_overhead``. Texts are sorted by SHA-256, which also
    randomizes their order. Returns ``doc_id``, ``row_hash``, ``size``, ``shard``, ``slot`` and any ``digest_exprs``
    computed from ``text``.
    """
    sized_df = select_with_row_hash(docs).selectExpr(
        "doc_id",
        "row_hash",
        f"bigint(octet_length(text)) + {record_overhead} AS size",
        "unhex(sha2(text, 256)) AS content",
        *digest_exprs,
    )
    return assign_shards(
        sized_df, num_shards, size="size", group="content", order=DEDUP_PRIORITY
    ).drop("content")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write full rows as one Parquet file per shard under ``<path>/_shard=<number>``, sorted by slot.

    Rows are written unchanged, including nulls and duplicates. If ``docs`` already has a ``_shard`` column, the partition
    column is prefixed with extra underscores. Each shard is written by its own task, and empty shards get no directory.
    """
    partition_col = "_shard"
    while partition_col in map(str.lower, docs.columns):
        partition_col = f"_{partition_col}"
    assigned_df = join_documents(
        docs, assignments.select("doc_id", "row_hash", "shard", "slot")
    )
    # Hash partitioning would give some tasks several shards and others none.
    partitioned_df = assigned_df.repartitionById(
        assignments.selectExpr("coalesce(max(shard), 0) + 1").first()[0], "shard"
    )
    sorted_df = partitioned_df.withColumnRenamed(
        "shard", partition_col
    ).sortWithinPartitions(partition_col, "slot")
    sorted_df.select("document.*", partition_col).write.partitionBy(
        partition_col
    ).parquet(path)
