"""Last-in, first-out (LIFO) matching, as in bracket matching, with any number of entries per key.

Stack depth is computed as a prefix sum. Pushes and pops alternate at any given depth, so each pop matches the latest
preceding push at the same depth. The stack is never held in memory, and both passes distribute hot keys across
tasks.
"""

from pyspark.sql import DataFrame

from tallyhouse.operators.ordered import with_preceding_aggregates


def match_lifo(df: DataFrame, by: str, order_by: str, closes: str) -> DataFrame:
    """Pair each row that ``closes`` with the latest earlier row of its key that does not, and is still unpaired.

    ``place`` orders a key's rows and must be unique among them. Returns one row per closing row, with both rows as the
    structs ``closing`` and ``opening``; the latter is null if nothing was open. Null keys match each other, and a row
    for which ``closes`` is null opens.
    """
    entries_df = df.selectExpr(
        f"struct({by}) AS key",
        f"{order_by} AS place",
        f"if({closes}, -1, 1) AS step",
        "struct(*) AS entry",
    )
    depths_df = with_preceding_aggregates(
        entries_df, "key", ["place"], height=("sum", "step")
    ).selectExpr(
        "struct(key, height + least(step, 0) AS height) AS level",
        "place",
        "step",
        "entry",
    )
    matched_df = with_preceding_aggregates(
        depths_df,
        "level",
        ["place"],
        latest=("max", "if(step > 0, struct(place, entry), NULL)"),
    )
    return matched_df.filter("step < 0").selectExpr(
        "entry AS closing", "latest.entry AS opening"
    )
