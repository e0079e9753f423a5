"""Table definitions: the transform, inputs, schema, key and the checks that must pass before publishing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators import checks
from tallyhouse.periods import Calendar
from tallyhouse.sources.staging import Extract


class Materialization(Enum):
    """Policy for when an intermediate table is written to scratch storage instead of recomputed."""

    NEVER = "cheap to recompute, or much larger than its inputs"
    IF_SHARED = "when several tables of one run read it"
    IF_DEEP = "unless its inputs are written: a small result that ends a long plan"
    ALWAYS = "its readers scan it more than once, or it sums up whole extracts"


@dataclass(frozen=True)
class Check:
    """A data quality check. ``find`` takes the table followed by the ``inputs`` and returns the failing rows."""

    name: str
    find: Callable[..., DataFrame]
    inputs: Sequence[Input] = ()
    rule: str = ""
    """For row-level checks, the SQL predicate every row must satisfy. Failures are counted during the write."""


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition. Call it with input DataFrames to compute the table from them."""

    name: str
    build: Callable[..., DataFrame]
    inputs: Sequence[Input]
    """One per argument of ``build``. The ``Calendar`` and ``SparkSession`` classes resolve to the run's instances."""
    key: str = ""
    columns: str = ""
    """The published schema as DDL, with ``money`` as an alias for decimal(38,4). If empty, all columns are kept."""
    checks: Sequence[Check] = ()
    """Invariants of the transform. Source data defects are flagged in columns and never fail these checks."""
    keep: Materialization = Materialization.NEVER
    stands_in_for: Extract | None = None
    """Master data extract that is read instead of this table when present in the source folder."""
    partition_by: str = ""
    """The month column used to partition a large table, so queries on a few months benefit from partition pruning."""

    def __call__(self, *args: DataFrame | Calendar | SparkSession) -> DataFrame:
        df = self.build(*args)
        return df.to(self.schema()) if self.columns else df

    def schema(self) -> StructType:
        return StructType.fromDDL(re.sub(r"\bmoney\b", "decimal(38,4)", self.columns))

    def __repr__(self) -> str:
        return f"Table({self.name})"


Input = Table | Extract | type[Calendar] | type[SparkSession]


def collect_upstream(sources: Iterable[Input]) -> set[Input]:
    """Return the given inputs and all their transitive dependencies."""
    unique_sources = set(sources)
    return unique_sources.union(
        *(
            collect_upstream(source.inputs)
            for source in unique_sources
            if isinstance(source, Table)
        )
    )


def same_rows(rows: DataFrame) -> DataFrame:
    """Return the input unchanged, for tables that only publish a projection of their input."""
    return rows


def row_rule_check(name: str, rule: str) -> Check:
    return Check(name, lambda rows: checks.violations(rows, rule), rule=rule)


def zero_sum_check(
    name: str, by: str, amounts: Sequence[str], tolerance: str = "0"
) -> Check:
    return Check(
        name, lambda rows: checks.find_nonzero_groups(rows, by, amounts, tolerance)
    )


def reconciliation_check(
    source: Table | Extract,
    amounts: Mapping[str, str],
    by: str = "",
    where: str = "true",
) -> Check:
    """Build a check that the table's totals equal those of the source rows matching ``where``."""
    return Check(
        f"ties to {source.name}",
        lambda rows, source_df: checks.reconcile_totals(
            rows, source_df.filter(where), amounts, by
        ),
        [source],
    )


def balance_continuity_check(keys: str, balances: Mapping[str, str]) -> Check:
    return Check(
        "opens at the previous close",
        lambda rows: checks.find_continuity_breaks(rows, keys, balances),
    )
