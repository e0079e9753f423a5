"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached, so they survive executor loss.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import FileSystemClient
from tallyhouse.sources.formats import PARQUET

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# A SparkContext local property, inherited by the job's threads.
_SCRATCH_DIR_KEY = "tallyhouse.scratchFolder"

_SCRATCH_DIR_LOCK = Lock()


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted when the process exits."""
    return TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    with _SCRATCH_DIR_LOCK:
        return Path(_get_local_temp_dir().name).as_uri()


def get_application_dir(spark: SparkSession) -> str:
    """Return this Spark application's subdirectory of the scratch root."""
    return f"{_get_scratch_root(spark)}/tallyhouse-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the active scratch directory, which defaults to the application's directory."""
    scratch_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_DIR_KEY
    ) or get_application_dir(spark)
    return f"{scratch_dir}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    DataFrames are lazy, so any created in the block must be consumed or published before it exits.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    with FileSystemClient(spark).temporary_folder(
        _get_scratch_root(spark)
    ) as scratch_dir:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_DIR_KEY, previous_dir)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to scratch Parquet and read it back, computing it once and truncating its lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    PARQUET.write(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
