"""Idempotent table sinks that apply each batch exactly once.

A batch's data and its completion marker are committed atomically, so a failure cannot separate them.
Redelivered or retried batches are detected by their label.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import is_in
from tallyhouse.operators.frames import constant_rows, repartition_for_write
from tallyhouse.sources.store import APPEND, MERGE, Commit, TableStore

# Tiered compaction: this many batches are merged into one directory, this many of those into a larger one, and so on.
# Both the number of active directories and the write amplification grow logarithmically with the batch count.
MERGE_FAN_IN = 4


class _Sink:
    def __init__(self, store: TableStore, name: str, columns: str) -> None:
        self.store = store
        self.name = name
        self.columns = columns

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        return self._read(self.columns)

    def history(self) -> list[Commit]:
        return self.store.history(self.name)

    def is_new(self, batch: str) -> bool:
        return not self.store.has_applied(self.name, batch)

    def _read(self, columns: str) -> DataFrame:
        if not self.store.exists(self.name):
            return constant_rows(self.store.spark, columns, [])
        return self.store.read(self.name, columns)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.columns))


class SnapshotTable(_Sink):
    """A small table that is fully overwritten by each batch."""

    def update(self, batch: str, update_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with ``update_fn(current_rows)``, unless the batch was already applied."""
        if self.is_new(batch):
            self.store.replace(self.name, self._conform(update_fn(self.read())), batch)


def append_batch(
    store: TableStore,
    table: str,
    rows: DataFrame,
    batch: str,
    partition_by: str = "",
    compact_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Idempotently append a batch and, when compaction is due, merge the latest directories using ``compact_fn``."""

    def repartition_if_needed(df: DataFrame) -> DataFrame:
        return repartition_for_write(df, partition_by) if partition_by else df

    if not store.has_applied(table, batch):
        store.append(table, repartition_if_needed(rows), batch, partition_by)
    # The target number of directories is the digit sum of the batch count in base MERGE_FAN_IN.
    batch_count = sum(commit.mode == APPEND for commit in store.history(table))
    target_dir_count = 0
    while batch_count:
        batch_count, digit = divmod(batch_count, MERGE_FAN_IN)
        target_dir_count += digit
    paths_to_compact = store.current_paths(table)[target_dir_count - 1 :]
    if len(paths_to_compact) > 1:
        staged = store.draft(
            table,
            repartition_if_needed(
                compact_fn(store.read_folders(paths_to_compact, rows.schema))
            ),
            partition_by,
        )
        store.commit(staged, f"{MERGE}{len(paths_to_compact)}")


class UpsertTable(_Sink):
    """A large merge-on-read table with one current row per key. Batches are appended without looking up existing rows.

    For each key, the row that sorts last by ``recency`` is current; by default, the one from the latest batch.
    ``bucket_expr`` is an integer expression that must be equal for all rows of a key and must not change during the
    table's lifetime. Rows are partitioned by it, so key lookups scan only the matching buckets.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        key: str,
        columns: str,
        bucket_expr: str = "0",
        recency: str = "_revision",
    ) -> None:
        super().__init__(store, name, columns)
        self.key = key
        self._bucket = f"int({bucket_expr})"
        self._recency = recency

    def upsert(self, updates_df: DataFrame, batch: str) -> None:
        """Upsert rows by key. An existing row takes precedence if it is more recent."""
        revision = len(self.history()) + 1
        rows = self._conform(updates_df).selectExpr(
            "*", f"{revision} AS _revision", f"{self._bucket} AS bucket"
        )
        append_batch(self.store, self.name, rows, batch, "bucket", self._latest)

    def read(self) -> DataFrame:
        return self._conform(self._latest(self._revisions()))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, which is evaluated twice and should be cheap to read."""
        buckets = [
            bucket
            for (bucket,) in keys_df.selectExpr(self._bucket).distinct().collect()
        ]
        pruned_df = self._revisions().filter(is_in("bucket", buckets or [None]))
        return self._conform(
            self._latest(
                pruned_df.join(keys_df.select(self.key), self.key, "left_semi")
            )
        )

    def _revisions(self) -> DataFrame:
        return self._read(f"{self.columns}, _revision int, bucket int")

    def _latest(self, revisions_df: DataFrame) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {self.key} ORDER BY {self._recency} DESC) AS _recency"
        return (
            revisions_df.selectExpr("*", row_number_expr)
            .filter("_recency = 1")
            .drop("_recency")
        )
