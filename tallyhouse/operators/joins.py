"""Joins that tolerate skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import names, coalesce_zero
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.session import get_parallelism

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 256


def _with_join_key_hash(
    df: DataFrame, lookup_df: DataFrame, on: str
) -> list[DataFrame]:
    if any(
        df.schema[key].dataType.simpleString()
        != lookup_df.schema[key].dataType.simpleString()
        for key in names(on)
    ):
        raise TypeError(f"Both sides of a lookup must have the same types for {on}")
    return [
        side_df.selectExpr("*", f"hash({on}) AS _route") for side_df in (df, lookup_df)
    ]


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join to a lookup table that has at most one row per key.

    Neither side is assumed to be small: Spark broadcasts ``lookup_df`` only when its measured size allows.
    Otherwise adaptive query execution (AQE) splits the skewed partition of a hot or null key across tasks.
    It can do so only if the join has its own shuffle on both sides and no later step relies on that
    partitioning. Adding the key's hash to the join keys stops Spark from sharing the shuffle with an
    adjacent aggregation, so the skew join optimisation can always apply.

    One-to-one joins have no skew, so prefer a plain join for those.
    """
    left_df, right_df = _with_join_key_hash(df, lookup_df, on)
    return left_df.join(right_df, [*names(on), "_route"], how).drop("_route")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    salt_by: str,
    how: str = "left",
    repeats: bool = False,
) -> DataFrame:
    """Perform a :func:`lookup` with explicit salting, for join keys that are expected to be skewed.

    Rows of the ``MAX_HOT_KEYS`` most frequent keys are salted by hashing the ``salt_by`` expression, and the
    matching ``lookup_df`` row is replicated for each salt. Only that bounded list of keys is broadcast, and
    any other key accounts for under 0.1% of the rows. ``df`` is scanned twice, so it should be cheap to read.
    Set ``repeats`` to deduplicate ``lookup_df`` when it may contain duplicate rows.
    """
    left_df, right_df = _with_join_key_hash(df, lookup_df, on)
    key_counts_df = aggregate_by(left_df, "_route", "count(*) AS size").filter(
        f"size > {ROWS_PER_SALT}"
    )
    salt_count_expr = f"int(least(size DIV {ROWS_PER_SALT} + 1, {get_parallelism(df.sparkSession)})) AS _salts"
    hot_keys_df = F.broadcast(
        key_counts_df.orderBy(F.desc("size"), "_route")
        .limit(MAX_HOT_KEYS)
        .selectExpr("_route", salt_count_expr)
    )

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            side_df.join(hot_keys_df, "_route", "left")
            .selectExpr("*", f"{salt_expr} AS _salt")
            .drop("_route", "_salts")
        )

    join_keys = [*names(on), "_salt"]
    replicated_df = add_salt(right_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    salted_df = add_salt(left_df, f"pmod(hash({salt_by}), coalesce(_salts, 1))")
    return salted_df.join(
        replicated_df.dropDuplicates(join_keys) if repeats else replicated_df,
        join_keys,
        how,
    ).drop("_salt")


def orphans(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the rows whose ``column`` is null or has no matching parent key."""
    return lookup(
        df, parent_df.selectExpr(f"{parent_key} AS {column}"), column, "left_anti"
    )


def with_group_totals(df: DataFrame, by: str, **amounts: str) -> DataFrame:
    """Add group totals to each row. Unlike a window function, this does not force a whole group into one task."""
    group_totals_df = aggregate_by(
        df, by, *(f"sum({amount}) AS {name}" for name, amount in amounts.items())
    )
    return lookup(df, group_totals_df, by)


def count_rows_by(key: str, **sources: DataFrame) -> DataFrame:
    """Count the rows per key in each source, using a single aggregation."""
    tagged_dfs = (
        df.selectExpr(key, f"{index} AS _source")
        for index, df in enumerate(sources.values())
    )
    count_exprs = (
        f"count_if(_source = {index}) AS {name}" for index, name in enumerate(sources)
    )
    return aggregate_by(stack(*tagged_dfs), key, *count_exprs)


def with_row_counts(dim_df: DataFrame, key: str, **sources: DataFrame) -> DataFrame:
    """Add the number of matching rows in each source to every dimension row."""
    return dim_df.join(count_rows_by(key, **sources), key, "left").selectExpr(
        *dim_df.columns, *coalesce_zero(*sources)
    )
