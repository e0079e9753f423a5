"""Match streaming allocations to streaming invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import PENNY
from tallyhouse.functions.sql import case_when, total
from tallyhouse.operators.frames import stack, aggregate_by
from tallyhouse.sources.extracts import ALLOCATIONS, INVOICES
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.arrivals import read_extract_stream, start_stream
from tallyhouse.streaming.sinks import UpsertTable


def settle_invoices(invoices_df: DataFrame, allocations_df: DataFrame) -> DataFrame:
    """Compute each invoice's settlement status from batch or streaming DataFrames.

    The inputs are unioned and aggregated by invoice. Unlike a stream-stream join, this buffers no
    rows, is independent of arrival order, and needs no watermark.
    """
    status_conditions = {
        "No Invoice": "total_gbp IS NULL",
        "No Allocation": "allocated_gbp = 0",
        "Partial": f"total_gbp - allocated_gbp > {PENNY}",
        "Over": f"allocated_gbp - total_gbp > {PENNY}",
    }
    return aggregate_by(
        stack(invoices_df, allocations_df.filter("invoice_id IS NOT NULL")),
        "invoice_id",
        "max(total_gbp) AS total_gbp",
        "count(allocation_id) AS allocation_count",
        f"{total('allocated_amount_gbp')} AS allocated_gbp",
    ).selectExpr(
        "*",
        "if(total_gbp < allocated_gbp, 0, total_gbp - allocated_gbp) AS open_gbp",
        f"{case_when(status_conditions, 'Full')} AS settlement",
    )


class InvoiceSettlement:
    """Upserts the latest settlement status for each invoice."""

    def __init__(self, spark: SparkSession, target_dir: str) -> None:
        self.store = TableStore(spark, target_dir, sole_writer=True)
        self.invoices = UpsertTable(
            self.store,
            "invoice_settlement",
            "invoice_id",
            """invoice_id string, total_gbp decimal(18,4), allocation_count bigint, allocated_gbp decimal(38,4),
            open_gbp decimal(38,4), settlement string""",
        )

    def start(
        self,
        invoices_dir: str,
        allocations_dir: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        spark = self.store.spark
        invoices_extract = INVOICES.only("total_gbp").loose()
        allocations_extract = ALLOCATIONS.only("invoice_id, allocated_amount_gbp")
        updates_df = settle_invoices(
            read_extract_stream(spark, invoices_extract, invoices_dir, files_per_batch),
            read_extract_stream(
                spark, allocations_extract, allocations_dir, files_per_batch
            ),
        )
        return start_stream(
            updates_df,
            f"{self.store.root}/_checkpoints/invoice_settlement",
            self.invoices.upsert,
            every,
        )
