"""Read extracts as file streams and process them with a micro-batch handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import default_settings, get_parallelism
from tallyhouse.sources.staging import Extract, CleaningLevel

# Finance rows can arrive months late and must still be counted exactly once, so there is no watermark and
# state never expires. RocksDB keeps that state on disk, and each batch checkpoints only its changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_extract_stream(
    spark: SparkSession,
    extract: Extract,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream conformed rows from all-string Parquet files under ``input_dir``. Deduplication state stores only ids."""
    reader = spark.readStream.schema(extract.text_schema).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw_df = reader.parquet(input_dir)
    return extract.loose().stage(
        raw_df
        if extract.form is CleaningLevel.LOOSE
        else raw_df.dropDuplicates([extract.id_column])
    )


def start_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``batch_handler``, with a label that is stable across retries.

    The stream stops after processing all available data, unless ``trigger_interval`` is set, e.g. to '1 minute'.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # State is committed only for partitions that are read, so read them all even if a retry has nothing to write.
            batch_df.count()
            batch_handler(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    spark = stream_df.sparkSession
    with default_settings(
        spark,
        STATE_STORE_SETTINGS
        | {"spark.sql.shuffle.partitions": str(get_parallelism(spark))},
    ):
        return writer.foreachBatch(process_batch).start()
