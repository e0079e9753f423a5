"""DataFrame helpers that accept SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import literal, names
from tallyhouse.session import get_parallelism


def aggregate_by(rows: DataFrame, by: str | Sequence[str], *measures: str) -> DataFrame:
    """Group by comma-separated column names or a list of expressions, and compute the measures."""
    keys = names(by) if isinstance(by, str) else by
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, measures))


def assign(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on derived columns without evaluating them twice.

    Predicate pushdown inlines the expression behind each referenced column into the filter.
    For complex expressions, that costs far more than it saves.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def spread(rows: DataFrame, key: str | Column) -> DataFrame:
    """Repartition across the whole cluster before a step that multiplies rows. Each key must have few rows.

    Adaptive query execution (AQE) sizes partitions by input bytes, so it would give such a step too few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), key)


def repartition_for_write(rows: DataFrame, key: str | Column) -> DataFrame:
    """Rebalance by key before a write so each key produces a few large files. Hot keys are split into more files."""
    return rows.hint("rebalance", key)


def stack(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def fan_out(columns: str, *rows: Sequence[str]) -> str:
    """Build SQL that explodes each input row into several output rows, each given as one expression per column."""
    structs = (
        "struct("
        + ", ".join(
            f"{value} AS {name}"
            for name, value in zip(names(columns), row, strict=True)
        )
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def unpivot(label_col: str, value_col: str, expressions: Mapping[str, str]) -> str:
    """Build SQL that unpivots each input row into one row per labelled expression."""
    return fan_out(
        f"{label_col}, {value_col}",
        *((literal(name), sql) for name, sql in expressions.items()),
    )


def constant_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literals inlined in the query plan, so it needs no Python worker."""
    fields = StructType.fromDDL(schema).fields
    values = ["(" + ", ".join(map(literal, row)) + ")" for row in rows]
    columns = (
        f"cast(col{n} AS {field.dataType.simpleString()}) AS {field.name}"
        for n, field in enumerate(fields, 1)
    )
    source = ", ".join(values) or f"({', '.join('NULL' for _ in fields)}) LIMIT 0"
    return spark.sql(f"SELECT {', '.join(columns)} FROM VALUES {source}").coalesce(1)


def append_constant_row(rows: DataFrame, **values: object) -> DataFrame:
    """Append one row of literals, with null in any unspecified column."""
    constant_df = rows.sparkSession.sql(
        "SELECT " + ", ".join(f"{literal(v)} AS {name}" for name, v in values.items())
    )
    return stack(rows, constant_df)


def with_global_aggregates(
    rows: DataFrame, source: DataFrame, **aggregates: str
) -> DataFrame:
    """Add aggregates over all of ``source`` to every row, using one scalar subquery instead of a join."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in aggregates.items()
    )
    subquery = source.selectExpr(f"struct({fields})").scalar()
    return (
        rows.withColumn("_overall", subquery)
        .selectExpr("*", "_overall.*")
        .drop("_overall")
    )
