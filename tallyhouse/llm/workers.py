"""Utilities for running Python text models on Spark executors."""

import re
from collections.abc import Callable, Iterator, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.sources.files import FileSystemClient
from tallyhouse.sources.scratch import get_application_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_UPLOAD_LOCK = Lock()

# Several copies of each Arrow batch are held off-heap, so use a smaller limit than Spark's default of 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_TEXT_BATCH_SIZE = 1024


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _UPLOAD_LOCK:
        # If the package is not a directory, it was already submitted as an archive.
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(f"/{_ARCHIVE_NAME}") for path in sc.listFiles
        ):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{get_application_dir(spark)}/{_ARCHIVE_NAME}"
        FileSystemClient(spark).create(path, buffer.getvalue())
        sc.addPyFile(path)


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text in an Arrow array. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def chunk_text(text: str, separators: str, chunk_size: int) -> Iterator[str]:
    """Split text into chunks of about ``chunk_size`` characters, breaking where one of ``separators`` follows a word."""
    start = 0
    while len(text) - start > chunk_size and (
        boundary := re.compile(rf"(?<=\S)[{separators}]").search(
            text, start + chunk_size
        )
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def apply_text_model(
    spark: SparkSession,
    model: Callable[[list[str]], Sequence],
    text_col: Column,
    return_type: str,
) -> Column:
    """Apply ``model`` to each full text, returning a column of the SQL type ``return_type``.

    The model must be bounded in size. It is broadcast, so each worker deserialises it once for all its tasks.
    """
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _TEXT_BATCH_SIZE)
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        return pa.array(
            [
                value
                for batch in batches
                for value in broadcast_model.value(list(decode_texts(batch)))
            ],
            arrow_type,
        )

    return apply(text_col)
