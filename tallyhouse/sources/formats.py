"""File formats for table storage and data exchange."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the read/write options needed to round-trip data."""

    name: str
    options: Mapping[str, str]
    rows_per_file: int = 0
    """Maximum number of rows per output file, for non-splittable formats."""

    def write(self, df: DataFrame, path: str, partition_by: str = "") -> None:
        """Write to a new directory, failing if it already exists.

        With ``partition_by``, each partition directory gets a file from every task that has rows for that partition.
        """
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        writer.format(self.name).options(**self.options).save(path)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        return spark.read.load(
            list(paths), format=self.name, schema=schema, **self.options
        )


# Hash keys make up much of a stored table. Zstandard compresses their hex digits by half; Snappy cannot compress them.
PARQUET = FileFormat("parquet", {"compression": "zstd"})

# A multiline CSV file is not splittable and is parsed by a single task, so write large tables as many part files.
CSV_ROWS_PER_FILE = 100_000

# RFC 4180: quotes are escaped by doubling, values may span lines, and surrounding whitespace is preserved.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    CSV_ROWS_PER_FILE,
)
