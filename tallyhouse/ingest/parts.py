"""Load an extract delivered as thousands of part files, with per-file lineage and audit records.

Spark lists the part files and reads them in a single scan that tags each row with its source file. The job count is
therefore independent of the number of files, and this module does no directory traversal itself.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.keys import ROW_HASH_RULE, row_hash
from tallyhouse.functions.sql import case_when, literal, coalesce_zero, quoted
from tallyhouse.ingest.landing import (
    UNREADABLE,
    ExtractError,
    literal_path,
    read_header,
)
from tallyhouse.ingest.load import LoadError
from tallyhouse.operators.frames import aggregate_by
from tallyhouse.sources.files import FileSystemClient
from tallyhouse.sources.formats import CSV
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.staging import LINEAGE_COLUMNS
from tallyhouse.sources.store import TableStore

PART_AUDIT_TABLE = "part_load_audit"

_FILE_PATH_COLUMN = "_metadata.file_path"
_CORRUPT_RECORD_COLUMN = "_malformed_record"


def _recursive_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]")


def discover_parts(spark: SparkSession, parts_dir: str) -> DataFrame:
    """Recursively list ``*.csv`` files, returning ``source_file`` and ``size_bytes`` for each."""
    if not FileSystemClient(spark).exists(parts_dir):
        raise FileNotFoundError(f"The folder {parts_dir} does not exist")
    listing_df = _recursive_csv_reader(spark).load(
        literal_path(parts_dir), "binaryFile"
    )
    if not (input_files := listing_df.inputFiles()):
        raise FileNotFoundError(f"The folder {parts_dir} holds no CSV part")
    # The scan skips zero-byte files, but the file index includes them. The two format hostless URIs differently.
    paths_df = spark.createDataFrame(pa.table({"uri": input_files})).selectExpr(
        "regexp_replace(uri, '^([^:/]+):///', '$1:/') AS source_file"
    )
    sizes_df = listing_df.selectExpr(
        f"{_FILE_PATH_COLUMN} AS source_file", "length AS size_bytes"
    )
    return paths_df.join(sizes_df, "source_file", "left").selectExpr(
        "source_file", *coalesce_zero("size_bytes")
    )


def _detect_line_ending(parts_df: DataFrame, columns: Sequence[str]) -> str:
    """Return the line ending of the first part file with the expected header. All part files must use the same one."""
    fs = FileSystemClient(parts_df.sparkSession)
    for (uri,) in (
        parts_df.filter("size_bytes > 0")
        .select("source_file")
        .orderBy("source_file")
        .toLocalIterator()
    ):
        try:
            header = read_header(fs, unquote(uri))
        except UNREADABLE:
            continue
        if header.columns == list(columns) and header.line_ending:
            return header.line_ending
    return "\n"


def _read_csv_parts(
    spark: SparkSession, parts_dir: str, columns: Sequence[str], **options: object
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in columns])
    reader = (
        _recursive_csv_reader(spark)
        .options(**CSV.options, columnPruning=False)
        .options(**options)
    )
    return reader.csv(literal_path(parts_dir), schema)


def inspect_parts(
    parts_df: DataFrame, parts_dir: str, columns: Sequence[str], line_ending: str
) -> DataFrame:
    """Validate each part file, adding its ``records`` count and an ``error`` if it cannot be loaded.

    Headers are read as data rows and corrupt input never raises, so one invalid file cannot mask the other results.
    """
    read_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "ignoreCorruptFiles": True,
    }
    fields = [*columns, _CORRUPT_RECORD_COLUMN]
    records_df = _read_csv_parts(
        parts_df.sparkSession,
        parts_dir,
        fields,
        header=False,
        lineSep=line_ending,
        **read_options,
    )
    is_header = " AND ".join(f"{quoted(name)} <=> {literal(name)}" for name in columns)
    numbered_df = records_df.selectExpr(
        f"{_FILE_PATH_COLUMN} AS source_file",
        "monotonically_increasing_id() AS place",
        f"{is_header} AS is_header",
        _CORRUPT_RECORD_COLUMN,
    )
    file_stats_df = aggregate_by(
        numbered_df,
        "source_file",
        "count(*) - 1 AS records",
        "min_by(is_header, place) AS has_header",
        f"count({_CORRUPT_RECORD_COLUMN}) AS malformed",
    )
    error_conditions = {
        "empty or unreadable": "records IS NULL",
        "unexpected header": "NOT has_header",
        "a record has too many or too few fields": "malformed > 0",
    }
    inspected_df = parts_df.join(file_stats_df, "source_file", "left")
    return inspected_df.selectExpr(
        *parts_df.columns, "records", f"{case_when(error_conditions)} AS error"
    )


def _compute_file_stats(stored: DataFrame) -> DataFrame:
    """Compute row counts and row hash statistics for each source file in the stored data.

    Each row is reduced to 24 bytes in memory and in the shuffle: its path hash plus its binary row hash. If two path
    hashes collide, the loaded row counts no longer match the files' record counts and the load is rejected.
    """
    hash_counts_df = aggregate_by(
        stored,
        ["xxhash64(_source_file) AS file_key", "unhex(_row_hash) AS row_hash"],
        "count(*) AS copies",
    )
    stats_df = aggregate_by(
        hash_counts_df,
        "file_key",
        "sum(copies) AS rows_loaded",
        "count(*) AS distinct_hashes",
        "lower(hex(min(row_hash))) AS least_hash",
        "lower(hex(max(row_hash))) AS greatest_hash",
    )
    paths_df = stored.selectExpr("_source_file AS source_file").distinct()
    return (
        paths_df.selectExpr("*", "xxhash64(source_file) AS file_key")
        .join(stats_df, "file_key")
        .drop("file_key")
    )


def _build_part_audit(inspected_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Build per-file audit rows from the stored data. ``is_unsettled`` flags row counts changed since inspection."""
    return inspected_df.join(
        _compute_file_stats(stored), "source_file", "full"
    ).selectExpr(
        "source_file",
        "size_bytes",
        *coalesce_zero("rows_loaded", "distinct_hashes"),
        "least_hash",
        "greatest_hash",
        f"{case_when({'FAIL': 'error IS NOT NULL', 'WARN': 'records = 0'}, 'PASS')} AS status",
        "error",
        "error IS NULL AND NOT records <=> coalesce(rows_loaded, 0) AS is_unsettled",
    )


def load_parts(
    spark: SparkSession,
    parts_dir: str,
    target_dir: str,
    table: str,
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite the raw ``table`` with all valid part files, then append and return one audit row per file.

    Every file's header must match ``columns``. Values are kept as raw strings, and each row gets a row hash, ingestion
    timestamp and source file. A file's status is PASS, WARN (header only) or FAIL (none of its rows are loaded). If no
    file is valid, or the files change during the load, the table is left unchanged and :class:`LoadError` is raised.
    """
    if reserved := [
        name
        for name in columns
        if name.lower() in (*LINEAGE_COLUMNS, _CORRUPT_RECORD_COLUMN, "_metadata")
    ]:
        raise ExtractError(
            f"{table} already has the reserved column(s) {', '.join(reserved)}"
        )
    store = TableStore(spark, target_dir)
    ingested_at = literal(datetime.now(UTC))
    parts_df = materialise(discover_parts(spark, parts_dir), "parts")
    line_ending = _detect_line_ending(parts_df, columns)
    inspected_df = materialise(
        inspect_parts(parts_df, parts_dir, columns, line_ending), "inspected_parts"
    )

    # The path filter is pushed down to the file listing, so failed files are never opened.
    failed_uris = [
        uri
        for (uri,) in inspected_df.filter("error IS NOT NULL AND size_bytes > 0")
        .select("source_file")
        .collect()
    ]
    valid_df = _read_csv_parts(spark, parts_dir, columns, lineSep=line_ending).filter(
        ~F.col(_FILE_PATH_COLUMN).isin(failed_uris)
    )
    raw_df = valid_df.selectExpr(
        *(f"coalesce({name}, '') AS {name}" for name in map(quoted, columns)),
        _FILE_PATH_COLUMN,
    )
    lineage_exprs = (
        f"{row_hash(columns)} AS _row_hash",
        f"{ingested_at} AS _ingested_at",
        "_source_file",
    )
    draft = store.draft(
        table,
        raw_df.toDF(*columns, "_source_file").selectExpr(
            *map(quoted, columns), *lineage_exprs
        ),
    )

    part_audit_df = materialise(
        _build_part_audit(inspected_df, draft.rows), "part_audit"
    )
    should_commit = part_audit_df.selectExpr(
        "bool_or(status <> 'FAIL') AND NOT bool_or(is_unsettled)"
    ).first()[0]
    if should_commit:
        store.commit(draft)
    audit_df = store.append(
        PART_AUDIT_TABLE,
        part_audit_df.selectExpr(
            f"{literal(table)} AS target_table",
            "*",
            f"{literal(should_commit)} AS is_committed",
            f"{ingested_at} AS ingested_at",
            f"{literal(ROW_HASH_RULE)} AS hash_rule",
        ),
    )
    if not should_commit:
        raise LoadError(
            f"Not loaded: {table} has no sound part, or its parts changed during the load",
            audit_df,
        )
    return audit_df
