"""Read raw extracts from a source directory."""

from collections import defaultdict
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.frames import aggregate_by
from tallyhouse.session import get_parallelism
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.staging import Extract
from tallyhouse.sources.store import TableStore

# Below this size, shuffling the whole extract is cheaper than running a job to find duplicate ids.
SMALL_EXTRACT_BYTES = 2**23

# Broadcast up to this many duplicate ids. Above the threshold, shuffle all rows into partitions of bounded size.
BROADCAST_IDS = 2**21
ROWS_PER_TASK = 2**19


def _estimate_partition_count(rows: DataFrame) -> int:
    return max(get_parallelism(rows.sparkSession), rows.count() // ROWS_PER_TASK + 1)


class SourceFolder:
    """A directory containing either ``<extract>.parquet`` files or the CSV loader's raw tables.

    Each extract is opened once, so all tables in a run see the same files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = TableStore(spark, path)
        self._opened: dict[str, DataFrame] = {}
        self._opening: dict[str, Lock] = defaultdict(Lock)
        self._repeated: dict[str, tuple[DataFrame, int]] = {}
        self._searching: dict[str, Lock] = defaultdict(Lock)

    def holds(self, extract: Extract) -> bool:
        return bool(self.paths(extract))

    def read(self, extract: Extract) -> DataFrame:
        with self._opening[extract.name]:
            if extract.name not in self._opened:
                self._opened[extract.name] = self._open(extract)
            return self._opened[extract.name]

    def stage(self, extract: Extract) -> DataFrame:
        """Return the extract's rows at its configured cleaning level.

        Deduplication buffers and shuffles every input row. Since duplicates share an id, a large extract is first
        scanned for duplicate ids, and only the rows with those ids are compared in full.
        """
        raw_df = self.read(extract)
        if (
            not extract.merges_repeats
            or sum(map(self._store.files.size, self.paths(extract)))
            < SMALL_EXTRACT_BYTES
        ):
            return extract.stage(raw_df)
        duplicate_ids_df, duplicate_id_count = self._repeated_ids(extract)
        if duplicate_id_count > BROADCAST_IDS:
            return extract.stage(
                raw_df.repartition(
                    _estimate_partition_count(raw_df), F.expr(extract.typed_id)
                )
            )
        join_condition = F.expr(f"xxhash64({extract.typed_id}) = _id_hash")
        unique_df, candidates_df = (
            raw_df.join(F.broadcast(duplicate_ids_df), join_condition, how)
            for how in ("left_anti", "left_semi")
        )
        return extract.stage_apart(unique_df, candidates_df)

    def paths(self, extract: Extract) -> list[str]:
        parquet_path = f"{self._store.root}/{extract.name}.parquet"
        return (
            [parquet_path]
            if self._store.files.exists(parquet_path)
            else self._store.current_paths(extract.raw_table)
        )

    def _repeated_ids(self, extract: Extract) -> tuple[DataFrame, int]:
        """Return the duplicated ``_id_hash`` values and their count. A hash collision only adds rows to compare."""
        with self._searching[extract.name]:
            if extract.name not in self._repeated:
                ids_df = extract.only("").typed().stage(self.read(extract))
                hashes_df = ids_df.selectExpr(
                    f"xxhash64({extract.id_column}) AS _id_hash"
                )
                # Nearly all ids are unique, so map-side aggregation would buffer a whole split without shrinking the shuffle.
                counts_df = aggregate_by(
                    hashes_df.repartition(
                        _estimate_partition_count(ids_df), "_id_hash"
                    ),
                    "_id_hash",
                    "count(*) AS copies",
                )
                duplicate_ids_df = materialise(
                    counts_df.filter("copies > 1").drop("copies"), "repeated_ids"
                )
                self._repeated[extract.name] = (
                    duplicate_ids_df,
                    duplicate_ids_df.count(),
                )
            return self._repeated[extract.name]

    def _open(self, extract: Extract) -> DataFrame:
        store, paths = self._store, self.paths(extract)
        if not paths:
            raise FileNotFoundError(f"{store.root} holds no extract {extract.name}")
        return store.spark.read.parquet(*paths)
