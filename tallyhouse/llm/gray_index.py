"""A hierarchical index over 64-bit fingerprints in Gray code order, with a Hamming distance self-join.

Fingerprints that are adjacent in Gray code order differ in few bits. Each run of ``FAN_OUT`` fingerprints forms a node
that stores their common bits as a pattern and a mask. Nodes are grouped into parents the same way, up to a single root.
The join traverses the tree top-down, one table per level, and prunes a node pair and its subtrees as soon as their
common bits differ in too many positions.

Higher nodes share only leading bits, so a tighter bound on the prefix prunes more. If k differing bits are spread over
k + 1 blocks in cyclic order, there is always a starting block from which the first i blocks contain fewer than i of
them. The index is therefore built for all k + 1 rotations and applies this prefix bound, with no false negatives.
"""

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import assign, aggregate_by
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_preceding_aggregates
from tallyhouse.sources.scratch import materialise

FAN_OUT = 32


def _rotate_left(bits_expr: str, shift_expr: str) -> str:
    return f"shiftleft({bits_expr}, {shift_expr}) | shiftrightunsigned({bits_expr}, 64 - ({shift_expr}))"


def with_gray_rank(df: DataFrame, bits_expr: str) -> DataFrame:
    """Add ``gray_rank``, the index of ``bits_expr`` in the reflected Gray code, offset to sort as a signed long."""
    ranked = assign(df, gray_rank=bits_expr)
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = assign(
            ranked, gray_rank=f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})"
        )
    return assign(ranked, gray_rank="gray_rank ^ shiftleft(1L, 63)")


def build_index(
    fingerprints: DataFrame, max_distance: int, fan_out: int = FAN_OUT
) -> list[DataFrame]:
    """Build the index levels, roots first, with columns ``rotation``, ``node``, ``pattern``, ``mask`` and ``children``.

    Nodes are split by rank rather than by value, so they stay balanced even when the fingerprints are skewed.
    """
    rotations = ", ".join(
        str(block * 64 // (max_distance + 1)) for block in range(max_distance + 1)
    )
    rotated = fingerprints.selectExpr(
        "fingerprint", f"explode(array({rotations})) AS rotation"
    ).selectExpr("rotation", f"{_rotate_left('fingerprint', 'rotation')} AS pattern")
    ranked = with_preceding_aggregates(
        with_gray_rank(rotated, "pattern"), "rotation", ["gray_rank"], node=("sum", "1")
    )
    nodes = assign(ranked, mask="-1L")
    num_nodes = fingerprints.count()
    levels = []
    while num_nodes > 1 or not levels:
        parents = aggregate_by(
            nodes,
            ["rotation", f"node DIV {fan_out} AS parent"],
            "bit_and(pattern) AS pattern",
            "bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask",
            "collect_list(struct(node, pattern, mask)) AS children",
        )
        nodes = materialise(parents.withColumnRenamed("parent", "node"), "index")
        num_nodes = -(-num_nodes // fan_out)
        levels.insert(0, nodes)
    return levels


def _may_be_within_distance(left: str, right: str, max_distance: int) -> str:
    """Return a SQL predicate that is false when all fingerprint pairs under the two nodes can be pruned."""
    diff_bits = f"(({left}.pattern ^ {right}.pattern) & {left}.mask & {right}.mask)"
    block_bits = 64 // (max_distance + 1)
    prefix_conditions = (
        f"bit_count(shiftrightunsigned({diff_bits}, {64 - num_blocks * block_bits})) < {num_blocks}"
        for num_blocks in range(1, max_distance + 1)
    )
    return " AND ".join(
        [*prefix_conditions, f"bit_count({diff_bits}) <= {max_distance}"]
    )


def _expand_candidate_pairs(
    pairs: DataFrame, level: DataFrame, max_distance: int
) -> DataFrame:
    """Expand this level's node pairs into the child pairs that may still be within ``max_distance``."""
    for side in ("left", "right"):
        children = level.selectExpr("rotation", "node", f"children AS {side}_children")
        pairs = lookup(
            assign(pairs, node=f"{side}.node"), children, "rotation, node", "inner"
        )
    return (
        pairs.selectExpr(
            "rotation", "explode(left_children) AS left", "right", "right_children"
        )
        .filter(_may_be_within_distance("left", "right", max_distance))
        .selectExpr("rotation", "left", "explode(right_children) AS right")
        .filter(
            f"left.node <= right.node AND {_may_be_within_distance('left', 'right', max_distance)}"
        )
    )


def find_pairs_within_distance(
    fingerprints: DataFrame, max_distance: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return all pairs ``left < right`` within Hamming distance ``max_distance``. ``fingerprint`` must be unique."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    levels = build_index(fingerprints, max_distance, fan_out)
    pairs = (
        levels[0]
        .selectExpr("rotation", "struct(node, pattern, mask) AS left")
        .selectExpr("*", "left AS right")
    )
    for level in levels:
        pairs = _expand_candidate_pairs(pairs, level, max_distance)
    unrotated_exprs = ", ".join(
        _rotate_left(f"{side}.pattern", "64 - rotation") for side in ("left", "right")
    )
    matches = pairs.filter("left.node < right.node").selectExpr(
        f"least({unrotated_exprs}) AS left", f"greatest({unrotated_exprs}) AS right"
    )
    return matches.distinct()
