"""Publish typed staging tables and report values that failed to cast."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import literal, total
from tallyhouse.operators.frames import constant_rows, fan_out
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import EXTRACTS
from tallyhouse.sources.staging import CASTS, Extract, ColumnKind

_REPORT_COLUMNS = """table_name string, column_name string, row_count bigint, blank_count bigint,
    unreadable_count bigint, value_sum decimal(38,4), min_date date, max_date date"""


def build_typing_report(raw_df: DataFrame, extract: Extract) -> DataFrame:
    """Compute blank counts, cast failure counts and control totals for every non-string column in a single scan."""
    column_kinds = {
        name: extract.columns[name]
        for name in extract.columns_of(
            ColumnKind.DAY,
            ColumnKind.PERIOD,
            ColumnKind.NUMBER,
            ColumnKind.INTEGER,
            ColumnKind.FLAG,
        )
    }
    typed_df = raw_df.selectExpr(
        *(f"{CASTS[kind](name)} AS {name}" for name, kind in column_kinds.items()),
        *(f"trim({name}) <> '' AS has_{name}" for name in column_kinds),
    )

    def build_metric_exprs(name: str, kind: ColumnKind) -> list[str]:
        is_date = kind in (ColumnKind.DAY, ColumnKind.PERIOD)
        value_sum = (
            "NULL"
            if is_date
            else f"count_if({name})" if kind is ColumnKind.FLAG else total(name)
        )
        return [
            literal(extract.name),
            literal(name),
            "count(*)",
            f"count(*) - count_if(has_{name})",
            f"count_if(has_{name}) - count({name})",
            f"cast({value_sum} AS decimal(38,4))",
            *(
                f"{agg_func}({name})" if is_date else "date(NULL)"
                for agg_func in ("min", "max")
            ),
        ]

    columns = "table_name, column_name, row_count, blank_count, unreadable_count, value_sum, min_date, max_date"
    return typed_df.selectExpr(
        fan_out(
            columns,
            *(build_metric_exprs(name, kind) for name, kind in column_kinds.items()),
        )
    )


def build_staging(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Cast each extract and publish it as the temp view ``typed_<extract>``, keeping all rows and lineage columns.

    If ``target_dir`` is set, the tables are also written there. Returns the combined typing report for all extracts.
    """
    warehouse = Warehouse(spark, source_dir, target_dir)

    def stage_extract(extract: Extract) -> list[tuple]:
        raw_df = warehouse.frame(extract.raw())
        name = f"typed_{extract.name}"
        typed_df = extract.typed().stage(raw_df)
        (
            warehouse.store.replace(name, typed_df) if target_dir else typed_df
        ).createOrReplaceTempView(name)
        return build_typing_report(raw_df, extract).collect()

    reports = run_concurrently(spark, stage_extract, EXTRACTS)
    return constant_rows(
        spark, _REPORT_COLUMNS, [row for report in reports for row in report]
    )
