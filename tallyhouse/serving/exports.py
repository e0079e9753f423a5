"""File exports for reporting tools and dashboards.

New files are written to a staging directory, read back and validated. They replace the previous exports, at the
same paths, only after all of them pass validation.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.executive.command_center import MART_EXECUTIVE_COMMAND_CENTER
from tallyhouse.executive.readiness import CONTROL_HISTORY, MART_MODEL_ACTUALS_FEED
from tallyhouse.operators.checks import checksum, compare_rows
from tallyhouse.operators.frames import constant_rows
from tallyhouse.plans.catalog import DIMENSIONS, MARTS
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import ValidationError, Warehouse
from tallyhouse.serving.folders import replacing
from tallyhouse.serving.slices import SLICES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import FileSystemClient
from tallyhouse.sources.formats import CSV, PARQUET
from tallyhouse.sources.scratch import new_scratch_path

FORMATS = {"parquet": PARQUET, "csv": CSV}

# Spreadsheet models read these tables by row position, so sort order is part of the export contract.
SORT_KEYS = {MART_MODEL_ACTUALS_FEED: "month"}

REPORTING_TABLES = (*DIMENSIONS, *MARTS)
DASHBOARD_SLICES = (MART_EXECUTIVE_COMMAND_CENTER, CONTROL_HISTORY, *SLICES)

# The manifest lists each exported table and its output directory.
MANIFEST = "manifest"
SLICE_MANIFEST = "manifest_of_slices"
MANIFEST_COLUMNS = """table_name string, format string, row_count bigint, column_count int, differing_rows bigint,
    size_bytes bigint, exported_on date, path string"""


def read_export(
    spark: SparkSession, output_dir: str, format_name: str, table: Table
) -> DataFrame:
    return FORMATS[format_name].read(
        spark, [f"{output_dir}/{format_name}/{table.name}"], table.schema()
    )


def count_differences(
    exported: DataFrame, source: DataFrame, source_checksum: Row
) -> tuple[int, int]:
    """Return the exported row count and the number of rows present in only one of the two DataFrames.

    The row-level comparison runs only if the export's checksum differs from ``source_checksum``.
    """
    export_checksum = checksum(exported).first()
    return (
        (export_checksum.row_count, 0)
        if export_checksum == source_checksum
        else tuple(compare_rows(exported, source).first())
    )


def export_tables(
    warehouse: Warehouse,
    output_dir: str,
    tables_by_format: Mapping[str, Sequence[Table]],
) -> DataFrame:
    """Export tables to ``<output_dir>/<format>/<name>``, reading each back to validate it against its source."""
    spark = warehouse.spark
    jobs = [
        (table, format_name)
        for format_name, tables in tables_by_format.items()
        for table in tables
    ]
    tables = list(dict.fromkeys(table for table, _ in jobs))
    source_dfs = dict(zip(tables, warehouse.frames(*tables, keep=tables)))
    checksums = dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda table: checksum(source_dfs[table]).first(), tables
            ),
        )
    )

    def export_table(job: tuple[Table, str]) -> tuple:
        table, format_name = job
        df = source_dfs[table]
        file_format = FORMATS[format_name]
        name = f"{format_name}/{table.name}"
        staging_path = get_staging_path(name)
        file_format.write(
            df.orderBy(SORT_KEYS[table]) if table in SORT_KEYS else df, staging_path
        )
        # Read without a schema so that the column names come from the files themselves.
        columns = file_format.read(spark, [staging_path]).columns
        row_count, diff_count = count_differences(
            file_format.read(spark, [staging_path], df.schema), df, checksums[table]
        )
        if diff_count or columns != df.columns:
            raise ValidationError(
                f"The {format_name} export of {table.name} does not read back as it was written"
            )
        size_bytes = FileSystemClient(spark).size(staging_path)
        return (
            table.name,
            format_name,
            row_count,
            len(columns),
            diff_count,
            size_bytes,
            date.today(),
            f"{output_dir}/{name}",
        )

    with replacing(spark, output_dir) as get_staging_path:
        manifest = constant_rows(
            spark, MANIFEST_COLUMNS, run_concurrently(spark, export_table, jobs)
        )
        CSV.write(manifest, get_staging_path(MANIFEST))
    return manifest


def refresh_slices(
    warehouse: Warehouse, output_dir: str, slices: Sequence[Table] = DASHBOARD_SLICES
) -> DataFrame:
    """Write each slice as the single file ``<output_dir>/<name>/<name>.parquet``.

    Slices are aggregated by month and a few low-cardinality attributes, so each fits in one file at any source size.
    """
    spark = warehouse.spark
    fs = FileSystemClient(spark)

    def write_slice(job: tuple[Table, DataFrame]) -> tuple:
        table, df = job
        staging_path = get_staging_path(table.name)
        file_name = f"{table.name}.parquet"
        PARQUET.write(df.repartition(1), staging_path)
        part_files = [
            entry
            for entry in fs.entries(staging_path)
            if entry.name.endswith(".parquet")
        ]
        if len(part_files) != 1:
            raise ValidationError(
                f"Slice {table.name} was written as {len(part_files)} files"
            )
        fs.move(part_files[0].path, f"{staging_path}/{file_name}")
        stats = (
            spark.read.parquet(f"{staging_path}/{file_name}")
            .selectExpr("count(*)", "min(month)", "max(month)")
            .first()
        )
        return (
            table.name,
            *stats,
            part_files[0].size,
            f"{output_dir}/{table.name}/{file_name}",
        )

    schema = "slice_name string, row_count bigint, first_month date, last_month date, size_bytes bigint, path string"
    with replacing(spark, output_dir) as get_staging_path:
        manifest = constant_rows(
            spark,
            schema,
            run_concurrently(
                spark, write_slice, zip(slices, warehouse.frames(*slices))
            ),
        )
        CSV.write(manifest, get_staging_path(SLICE_MANIFEST))
    return manifest


def reporting_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every dimension and mart as Parquet and CSV, and return statistics for each export."""
    output_dir = output_dir or new_scratch_path(spark, "exports")
    manifest = export_tables(
        Warehouse(spark, source_dir),
        output_dir,
        dict.fromkeys(FORMATS, REPORTING_TABLES),
    )
    return manifest.drop("exported_on", "path")


def dashboard_slice_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the dashboard's slice files, and return statistics for each file."""
    return refresh_slices(
        Warehouse(spark, source_dir), output_dir or new_scratch_path(spark, "slices")
    ).drop("path")
