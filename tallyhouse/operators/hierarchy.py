"""Compute roots, depths and subtree totals for a parent-child hierarchy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import sum_columns
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialise


def roll_up(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Resolve each ``node`` to its root through ``parent``, and sum the measures over each subtree.

    Returns ``node``, ``root``, ``depth``, ``is_broken`` (the root references a parent that does not exist)
    and the totals. All columns except ``node`` are null for nodes in or below a cycle.

    Pointer jumping needs about log2(depth) iterations and one row per node, regardless of chain length.
    After iteration k, ``ancestor`` is the node 2**k levels up, if there is one, and the measures cover the
    descendants fewer than 2**k levels down.
    """
    parents_df = nodes_df.selectExpr("node AS parent", "node AS ancestor")
    state_df = lookup(nodes_df, parents_df, "parent").selectExpr(
        "node",
        "ancestor",
        "if(ancestor IS NULL, node, NULL) AS root",
        "if(ancestor IS NULL, parent IS NOT NULL, NULL) AS is_broken",
        "if(ancestor IS NULL, 0L, 1L) AS depth",
        *measures,
    )
    state_df = materialise(state_df, "hierarchy")
    unresolved_count = state_df.filter("ancestor IS NOT NULL").count()
    previous_count = None
    # If an iteration resolves no nodes, all remaining nodes are in or below a cycle.
    while unresolved_count and unresolved_count != previous_count:
        state_df = materialise(_pointer_jump(state_df, measures), "hierarchy")
        unresolved_count, previous_count = (
            state_df.filter("ancestor IS NOT NULL").count(),
            unresolved_count,
        )
    result_exprs = (
        f"if(root IS NULL, NULL, {column}) AS {column}"
        for column in ["depth", *measures]
    )
    return state_df.selectExpr("node", "root", "is_broken", *result_exprs)


def _pointer_jump(state_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    totals_df = aggregate_by(
        state_df.filter("ancestor IS NOT NULL"),
        ["ancestor AS node"],
        *sum_columns(*measures),
    )
    descendants_df = totals_df.selectExpr(
        "node", f"struct({', '.join(measures)}) AS below"
    )
    ancestors_df = state_df.selectExpr(
        "node AS ancestor", "struct(ancestor, root, is_broken, depth) AS above"
    )
    return lookup(
        state_df.join(descendants_df, "node", "left"), ancestors_df, "ancestor"
    ).selectExpr(
        "node",
        "above.ancestor AS ancestor",
        "coalesce(root, above.root) AS root",
        "coalesce(is_broken, above.is_broken) AS is_broken",
        "depth + coalesce(above.depth, 0) AS depth",
        *(
            f"{measure} + coalesce(below.{measure}, 0) AS {measure}"
            for measure in measures
        ),
    )
