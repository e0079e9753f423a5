"""Register the warehouse in the Spark SQL catalog and build its data dictionary.

``silver`` holds a typed view of each extract, and ``gold`` each stored dimension, fact and mart. The tables are
external and point at the store's directories, so replacing a catalog entry never modifies data files. No metastore
server is required.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table as Entry
from pyspark.sql.types import DecimalType, StructField

from tallyhouse.dimensions.parties import DIM_CUSTOMER
from tallyhouse.functions.money import round_money
from tallyhouse.functions.sql import literal, quoted, total
from tallyhouse.operators.frames import (
    assign,
    constant_rows,
    fan_out,
    repartition_for_write,
)
from tallyhouse.plans.build import build_warehouse
from tallyhouse.plans.catalog import LAYER_BY_TABLE
from tallyhouse.plans.tables import Table
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.receivables.collections import MART_CUSTOMER_COLLECTIONS
from tallyhouse.receivables.facts import (
    FCT_BILLING_INVOICE_LINES,
    FCT_BILLING_INVOICES,
    FCT_PAYMENT_ALLOCATIONS,
)
from tallyhouse.session import run_concurrently, get_parallelism
from tallyhouse.sources.extracts import EXTRACTS
from tallyhouse.sources.folder import SourceFolder
from tallyhouse.sources.formats import PARQUET
from tallyhouse.sources.staging import Extract
from tallyhouse.sources.store import TableStore

SILVER, GOLD = "silver", "gold"
DATA_DICTIONARY = "data_dictionary"

# The billing facts are bucketed identically on this key, so joins and aggregations on it avoid a shuffle.
JOIN_KEY = "invoice_id"
BILLING_FACTS = (
    FCT_BILLING_INVOICES,
    FCT_BILLING_INVOICE_LINES,
    FCT_PAYMENT_ALLOCATIONS,
)

# Marker file that stores a directory's bucket count, which later sessions need to register the table.
_BUCKETS_FILE = "_buckets"

_DICTIONARY_COLUMNS = """schema_name string, table_name string, column_name string, kind string, data_type string,
    row_count bigint, null_count bigint, total_gbp decimal(38,4)"""


class BucketedTableStore(TableStore):
    """Table store that buckets the billing facts. A skewed bucket is written by several tasks, but joined by one."""

    def __init__(self, spark: SparkSession, root: str, buckets: int) -> None:
        super().__init__(spark, root)
        self.buckets = buckets

    def write_folder(
        self, table_name: str, df: DataFrame, path: str, partition_by: str
    ) -> None:
        if table_name not in (fact.name for fact in BILLING_FACTS):
            return super().write_folder(table_name, df, path, partition_by)
        with_bucket_id = assign(df, _bucket=f"pmod(hash({JOIN_KEY}), {self.buckets})")
        writer = (
            repartition_for_write(with_bucket_id, "_bucket")
            .drop("_bucket")
            .write.options(**PARQUET.options)
        )
        # Bucketed writes require saveAsTable. The temporary table is external, so dropping it keeps its files.
        temp_table = f"draft_{uuid4().hex}"
        writer.bucketBy(self.buckets, JOIN_KEY).sortBy(JOIN_KEY).saveAsTable(
            temp_table, "parquet", path=self.files.uri(path)
        )
        self.spark.sql(f"DROP TABLE {temp_table}")
        self.record_schema(path, df.schema)
        self.files.create(f"{path}/{_BUCKETS_FILE}", b"%d" % self.buckets)


def _register_view(source: SourceFolder, extract: Extract) -> None:
    raw_df = source.read(extract)
    union_sql = " UNION ALL ".join(
        f"SELECT * FROM parquet.{quoted(path)}" for path in source.paths(extract)
    )
    raw_df.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {SILVER}.{extract.name} AS {extract.typing_sql(union_sql, raw_df.schema)}"
    )


def _register_table(store: TableStore, table: Table) -> DataFrame:
    """Register an external table over the table's current directories, with their partitioning or bucketing."""
    spark = store.spark
    files = store.files
    name = f"{GOLD}.{table.name}"
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise FileExistsError(
            f"{name} is not an entry of this warehouse, and replacing it could destroy data"
        )
    table_dir = store.current_paths(table.name)[-1]
    layout_clause = (
        f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
    )
    if files.exists(marker_path := f"{table_dir}/{_BUCKETS_FILE}"):
        layout_clause = f"CLUSTERED BY ({JOIN_KEY}) SORTED BY ({JOIN_KEY}) INTO {int(files.read(marker_path))} BUCKETS"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = literal(files.uri(table_dir))
    spark.sql(
        f"CREATE TABLE {name} ({table.schema().toDDL()}) USING parquet {layout_clause} LOCATION {location}"
    )
    if table.partition_by and (partition_paths := store.month_paths(table.name)):
        partition_specs = (
            f"PARTITION ({table.partition_by} = {literal(month)}) LOCATION {literal(files.uri(path))}"
            for month, path in partition_paths.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")
    return spark.table(name)


def register_warehouse(warehouse: Warehouse) -> None:
    """Register every extract and published table in the session catalog, replacing existing entries.

    No rows are read. Without a metastore the catalog is lost when the session ends, so a new session calls this to
    restore it.
    """
    spark, store = warehouse.spark, warehouse.store
    for schema in (SILVER, GOLD):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    run_concurrently(
        spark, lambda extract: _register_view(warehouse.source, extract), EXTRACTS
    )
    published_tables = [table for table in LAYER_BY_TABLE if store.exists(table.name)]
    run_concurrently(
        spark, lambda table: _register_table(store, table), published_tables
    )


def build_collections_from_catalog(store: TableStore) -> DataFrame:
    """Build the collections mart from the published facts. The first shuffle is of totals by customer and month."""
    store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {GOLD}")
    invoices, *other_inputs = (
        _register_table(store, table) for table in (*BILLING_FACTS, DIM_CUSTOMER)
    )
    return MART_CUSTOMER_COLLECTIONS(
        invoices.withColumnRenamed("is_defect", "is_defect_flag"), *other_inputs
    )


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """Return one row of statistics per column in ``silver`` and ``gold``, scanning each table or view once."""

    def build_profile_exprs(field: StructField) -> list[str]:
        name = quoted(field.name)
        is_money = isinstance(field.dataType, DecimalType) and field.name.endswith(
            "_gbp"
        )
        total_expr = (
            f"cast({round_money(total(name)) if is_money else 'NULL'} AS decimal(38,4))"
        )
        return [
            literal(field.name),
            literal(field.dataType.simpleString()),
            f"count(*) - count({name})",
            total_expr,
        ]

    def profile_table(entry: Entry) -> list[tuple]:
        df = spark.table(f"{entry.database}.{quoted(entry.name)}")
        kind = "VIEW" if entry.tableType == "VIEW" else "TABLE"
        stats_df = df.selectExpr(
            "count(*)",
            fan_out(
                "name, data_type, nulls, amount", *map(build_profile_exprs, df.schema)
            ),
        )
        return [
            (
                entry.database,
                entry.name,
                column_name,
                kind,
                data_type,
                row_count,
                null_count,
                total_gbp,
            )
            for row_count, column_name, data_type, null_count, total_gbp in stats_df.collect()
        ]

    entries = [
        entry for schema in (SILVER, GOLD) for entry in spark.catalog.listTables(schema)
    ]
    profiles = run_concurrently(
        spark, profile_table, (entry for entry in entries if not entry.isTemporary)
    )
    return constant_rows(
        spark, _DICTIONARY_COLUMNS, [row for profile in profiles for row in profile]
    )


def publish_catalog(warehouse: Warehouse, buckets: int | None = None) -> DataFrame:
    """Build the warehouse with bucketed billing facts, register it in the catalog and publish the data dictionary.

    ``buckets`` defaults to the session's shuffle parallelism.
    """
    spark = warehouse.spark
    warehouse.store = BucketedTableStore(
        spark, warehouse.store.root, buckets or get_parallelism(spark)
    )
    build_warehouse(warehouse, [*BILLING_FACTS, DIM_CUSTOMER])
    warehouse.provide(
        MART_CUSTOMER_COLLECTIONS, build_collections_from_catalog(warehouse.store)
    )
    build_warehouse(warehouse)
    register_warehouse(warehouse)
    return warehouse.store.replace(DATA_DICTIONARY, build_data_dictionary(spark))


def warehouse_catalog(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish staging views and warehouse tables to the catalog; return each column's type, null count and total."""
    return publish_catalog(Warehouse(spark, source_dir, target_dir))
