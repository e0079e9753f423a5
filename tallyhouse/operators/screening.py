"""Screen the expectations of many tables in one aggregation, so evidence is collected only for those that may fail.

Each expectation becomes a limit on a value's occurrence count. A unique key has a limit of 1. A foreign key value has
a limit of 0 unless it exists in the parent table. A row that violates a rule also has a limit of 0. The limits of all
tables have the same schema, so they share one shuffle of a few columns, in which partial aggregation reduces a hot
value to one row per task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.expectations import Expectation, any_failure
from tallyhouse.operators.frames import fan_out, stack, aggregate_by

_UNLIMITED = f"{2**63 - 1}L"
_VALUE_COLUMNS = "claim, reference, long_hash, short_hash"


def _count_limit_exprs(
    group_id: int, max_count: str, reference: str = "NULL", key: str = ""
) -> list[str]:
    """Build the expressions for one count limit. Keys are hashed to 96 bits; a collision only causes a recheck."""
    hashes = [f"xxhash64({key})", f"hash({key})"] if key else ["0L", "0"]
    return [str(group_id), f"string({reference})", *hashes, max_count]


def _group_expectations(expectations: Sequence[Expectation]) -> list[list[Expectation]]:
    """Group expectations for screening: one group for all row-level expectations, and one for each of the others."""
    row_level = [exp for exp in expectations if exp.fails_if]
    return [
        *([exp] for exp in expectations if not exp.fails_if),
        *([row_level] if row_level else []),
    ]


def screen_expectations(
    tables: Mapping[str, DataFrame], expectations: Mapping[str, Sequence[Expectation]]
) -> dict[str, list[Expectation]]:
    """Return the expectations that may fail, by table name. Any omitted expectation or table has passed.

    ``tables`` contains the tables under test and their parents. Each is scanned once for its own expectations, and
    once if it is a parent. Only the IDs of the flagged expectation groups are collected to the driver.
    """
    groups = [
        (name, group)
        for name, declared in expectations.items()
        for group in _group_expectations(declared)
    ]
    if not groups:
        return {}
    table_limits = defaultdict(list)
    parent_overrides = defaultdict(list)
    for group_id, (name, group) in enumerate(groups):
        first = group[0]
        if first.fails_if:
            table_limits[name].append(
                _count_limit_exprs(group_id, f"if({any_failure(group)}, 0L, NULL)")
            )
        elif first.parent:
            parent, parent_key = first.parent
            table_limits[name].append(
                _count_limit_exprs(
                    group_id,
                    f"if({first.subject} IS NULL, NULL, 0L)",
                    reference=first.subject,
                )
            )
            parent_overrides[parent].append(
                _count_limit_exprs(group_id, _UNLIMITED, reference=parent_key)
            )
        else:
            table_limits[name].append(
                _count_limit_exprs(group_id, "1L", key=first.subject)
            )

    limit_dfs = (
        tables[name].selectExpr(fan_out(f"{_VALUE_COLUMNS}, allowed", *limits))
        for name, limits in [*table_limits.items(), *parent_overrides.items()]
    )
    values_df = aggregate_by(
        stack(*limit_dfs).filter("allowed IS NOT NULL"),
        _VALUE_COLUMNS,
        "count(*) > max(allowed) AS is_exceeded",
    )
    flagged_by_table = defaultdict(list)
    for (group_id,) in sorted(
        values_df.filter("is_exceeded").select("claim").distinct().collect()
    ):
        name, group = groups[group_id]
        flagged_by_table[name] += group
    return dict(flagged_by_table)
