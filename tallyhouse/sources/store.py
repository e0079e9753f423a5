"""Versioned table storage built on immutable files and a commit log.

Data is written to a new version directory under the table and becomes visible once an empty commit marker
references that directory. Commits are atomic: a failed job leaves the previous contents in place, readers never
see a partial write, and no files need to be renamed or deleted.

    <root>/<table>/<version>/part-*
    <root>/<table>/_commits/<sequence>.<mode>.<version>.<label>.commit

The mode determines what the new version supersedes: all current versions (``replace``), none (``append``), the latest
``count`` versions (``merge<count>``) or, in a table partitioned by month, the partitions it lists (``overlay``).
Assumes a single writer per table.
"""

import json
from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.files import FileSystemClient
from tallyhouse.sources.formats import PARQUET

REPLACE = "replace"
APPEND = "append"
MERGE = "merge"
OVERLAY = "overlay"

# Partitioned writes omit the partition column from data files and write no files when empty, so store the schema too.
_SCHEMA_FILE = "_schema.json"
_MONTHS_FILE = "_months"

# Spark's partition directory value for rows with a null month.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Commit(NamedTuple):
    sequence: int
    mode: str
    version: str
    label: str


class StagedWrite(NamedTuple):
    """A table version that is written but not yet committed. ``rows`` reads the staged data."""

    table: str
    version: str
    rows: DataFrame


def _get_version_dir(path: str) -> str:
    """Return the parent of a partition directory, or the path itself if it is a version directory."""
    parent, _, name = path.rpartition("/")
    return parent if "=" in name else path


class TableStore:
    """A store of versioned tables. With ``sole_writer``, commits to tables it has written are cached instead of listed."""

    def __init__(
        self, spark: SparkSession, root: str, sole_writer: bool = False
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystemClient(spark)
        self._sole_writer = sole_writer
        self._written: set[str] = set()
        self._histories: dict[str, list[Commit]] = {}

    def draft(self, table: str, df: DataFrame, partition_by: str = "") -> StagedWrite:
        """Stage a write that can be inspected before :meth:`commit` publishes it."""
        version = uuid4().hex[:16]
        path = self._path(table, version)
        self.write_folder(table, df, path, partition_by)
        written_df = PARQUET.read(self.spark, [path], df.schema)
        return StagedWrite(
            table,
            version,
            written_df.select(df.columns) if partition_by else written_df,
        )

    def write_folder(
        self, table: str, df: DataFrame, path: str, partition_by: str
    ) -> None:
        PARQUET.write(df, path, partition_by)
        if partition_by:
            self.record_schema(path, df.schema)

    def record_schema(self, path: str, schema: StructType) -> None:
        self.files.create(f"{path}/{_SCHEMA_FILE}", schema.json().encode())

    def commit(
        self, staged: StagedWrite, mode: str = REPLACE, label: str = ""
    ) -> DataFrame:
        """Publish a staged write. ``label`` identifies the run or batch, so a restart can detect completed work."""
        history = self.history(staged.table)
        commit = Commit(len(history) + 1, mode, staged.version, label)
        marker = f"{commit.sequence:08d}.{mode}.{staged.version}.{quote(label, safe='')}.commit"
        self._written.discard(staged.table)
        self.files.create(f"{self._path(staged.table, '_commits')}/{marker}")
        self._histories[staged.table] = [*history, commit]
        self._written.add(staged.table)
        return staged.rows

    def commit_months(
        self,
        staged: StagedWrite,
        partition_column: str,
        months: Collection[date | None],
        label: str = "",
    ) -> None:
        """Atomically overwrite the given month partitions from a staged write, leaving other partitions unchanged."""
        if months:
            partition_names = " ".join(
                f"{partition_column}={month or _NULL_PARTITION}" for month in months
            )
            self.files.create(
                f"{self._path(staged.table, staged.version)}/{_MONTHS_FILE}",
                partition_names.encode(),
            )
            self.commit(staged, OVERLAY, label)

    def replace(self, table: str, df: DataFrame, label: str = "") -> DataFrame:
        return self.commit(self.draft(table, df), REPLACE, label)

    def append(
        self, table: str, df: DataFrame, label: str = "", partition_by: str = ""
    ) -> DataFrame:
        return self.commit(self.draft(table, df, partition_by), APPEND, label)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        paths = self.current_paths(table)
        if not paths:
            raise FileNotFoundError(
                f"No table {table} has been published in {self.root}"
            )
        return self.read_folders(paths, schema)

    def read_folders(
        self, paths: list[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given version or partition directories of a single table."""
        if not self.files.exists(
            schema_file := f"{_get_version_dir(paths[-1])}/{_SCHEMA_FILE}"
        ):
            return PARQUET.read(self.spark, paths, schema)
        stored_schema = StructType.fromJson(json.loads(self.files.read(schema_file)))
        version_dfs = (
            self.spark.read.schema(stored_schema)
            .option("basePath", version_dir)
            .parquet(*version_paths)
            .select(stored_schema.names)
            for version_dir, version_paths in groupby(paths, _get_version_dir)
        )
        return reduce(DataFrame.union, version_dfs)

    def tables(self) -> list[str]:
        return [
            entry.name
            for entry in self.files.entries(self.root)
            if self.exists(entry.name)
        ]

    def exists(self, table: str) -> bool:
        return bool(self.history(table))

    def history(self, table: str) -> list[Commit]:
        """Return a table's commits, oldest first. The cache is refreshed only when there are new commits."""
        if self._sole_writer and table in self._written:
            return self._histories[table]
        commits_dir = self._path(table, "_commits")
        if self.files.count(commits_dir) != len(self._histories.setdefault(table, [])):
            markers = (
                entry.name.removesuffix(".commit").split(".", 3)
                for entry in self.files.entries(commits_dir)
            )
            self._histories[table] = [
                Commit(int(sequence), mode, version, unquote(label))
                for sequence, mode, version, label in markers
            ]
        return self._histories[table]

    def has_applied(self, table: str, label: str) -> bool:
        return any(commit.label == label for commit in self.history(table))

    def current_paths(self, table: str) -> list[str]:
        """Return the directories in the table's current snapshot, oldest first."""
        paths: list[str] = []
        for commit in self.history(table):
            version_dir = self._path(table, commit.version)
            if commit.mode == REPLACE:
                paths.clear()
            elif commit.mode.startswith(MERGE):
                del paths[-int(commit.mode.removeprefix(MERGE)) :]
            paths = (
                self._overlay(paths, version_dir)
                if commit.mode == OVERLAY
                else [*paths, version_dir]
            )
        return paths

    def month_paths(self, table: str) -> dict[date | None, str]:
        """Map each month to its current partition directory, for a table partitioned by month."""
        paths_by_month = {
            path.rpartition("=")[2]: path
            for path in self._month_folders(self.current_paths(table))
        }
        return {
            None if month == _NULL_PARTITION else date.fromisoformat(month): path
            for month, path in paths_by_month.items()
        }

    def superseded_paths(self, table: str) -> list[str]:
        """Return the superseded version and partition directories, which a retention policy may delete."""
        active_paths = set(self.current_paths(table))
        partially_active_dirs = set(map(_get_version_dir, active_paths)) - active_paths
        version_dirs = (
            self._path(table, commit.version) for commit in self.history(table)
        )
        path_groups = (
            (
                self._month_folders([version_dir])
                if version_dir in partially_active_dirs
                else [version_dir]
            )
            for version_dir in version_dirs
        )
        return [
            path for paths in path_groups for path in paths if path not in active_paths
        ]

    def _overlay(self, paths: list[str], version_dir: str) -> list[str]:
        # Retention may have deleted this version, but only after later commits overwrote all of its partitions.
        manifest_path = f"{version_dir}/{_MONTHS_FILE}"
        partition_names = (
            self.files.read(manifest_path).decode().split()
            if self.files.exists(manifest_path)
            else []
        )
        unchanged_paths = [
            path
            for path in self._month_folders(paths)
            if path.rpartition("/")[2] not in partition_names
        ]
        return [
            *unchanged_paths,
            *(f"{version_dir}/{partition_name}" for partition_name in partition_names),
        ]

    def _month_folders(self, paths: list[str]) -> list[str]:
        version_dirs = [path for path in paths if path == _get_version_dir(path)]
        partition_dirs = [
            entry.path
            for path in version_dirs
            for entry in self.files.entries(path)
            if "=" in entry.name
        ]
        return [*partition_dirs, *(path for path in paths if path not in version_dirs)]

    def _path(self, table: str, child: str) -> str:
        return f"{self.root}/{table}/{child}"
