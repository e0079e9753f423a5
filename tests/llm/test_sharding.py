import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import sharding
from tallyhouse.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.support import EDGE_CASE_ROWS, frame, sort_nulls_first
from tests.support import collect_dicts, collect_sorted_tuples

ITEM_SCHEMA = "id long, unit long, bytes long"


def reference_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard, using dynamic programming over all split points."""
    prefix_sums = np.cumsum([0, *sizes])
    range_sums = np.where(
        prefix_sums >= prefix_sums[:, None],
        prefix_sums - prefix_sums[:, None],
        prefix_sums[-1],
    )
    min_capacity = prefix_sums
    for _ in range(num_shards - 1):
        min_capacity = np.maximum(min_capacity[:, None], range_sums).min(axis=0)
    return int(min_capacity[-1])


def shard_items(spark, items, num_shards):
    return assign_shards(
        frame(spark, items, ITEM_SCHEMA),
        num_shards,
        size="bytes",
        group="unit",
        order="id",
    )


def test_assigns_expected_shards_and_slots(spark):
    items = [(i, i, size) for i, size in enumerate([7, 2, 5, 10, 8])]
    sharded_df = shard_items(spark, items, 2)
    assert collect_sorted_tuples(sharded_df, "id shard slot") == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 0),
        (4, 1, 1),
    ]


@pytest.mark.parametrize(
    ("seed", "shards", "hot_share"), [(1, 7, 0), (2, 40, 0), (3, 12, 1 / 3), (4, 1, 0)]
)
def test_minimizes_largest_shard_size(spark, monkeypatch, seed, shards, hot_share):
    # A small page size leaves most groups unloaded, so the search takes several iterations as it does on a large table.
    monkeypatch.setattr(sharding, "ROWS_PER_PAGE", 4)
    rng = random.Random(seed)
    items = [
        (
            item_id,
            300 if rng.random() < hot_share else rng.randrange(900),
            int(rng.lognormvariate(4, 1.3)),
        )
        for item_id in range(2000)
    ]
    rows = sorted(
        collect_dicts(shard_items(spark, items, shards)),
        key=lambda row: (row["unit"], row["id"]),
    )

    rows_per_shard = Counter(row["shard"] for row in rows)
    expected_positions = [
        (shard, slot)
        for shard in range(shards)
        for slot in range(rows_per_shard[shard])
    ]
    assert [(row["shard"], row["slot"]) for row in rows] == expected_positions
    assert len(rows) == len(items) and len(rows_per_shard) == shards
    assert len({(row["unit"], row["shard"]) for row in rows}) == len(
        {row["unit"] for row in rows}
    )
    group_bytes = defaultdict(int)
    shard_bytes = defaultdict(int)
    for row in rows:
        group_bytes[row["unit"]] += row["bytes"]
        shard_bytes[row["shard"]] += row["bytes"]
    assert max(shard_bytes.values()) == reference_min_capacity(
        list(group_bytes.values()), shards
    )


def test_excess_shards_stay_empty_and_nulls_sort_first(spark):
    items = [
        (1, None, 5),
        (2, None, None),
        (3, 1, 9),
        (3, 1, 9),
        (4, 2, -3),
        (None, 3, 4),
    ]
    assert collect_sorted_tuples(
        shard_items(spark, items, 40), "id shard slot"
    ) == sort_nulls_first(
        [(1, 0, 0), (2, 0, 1), (3, 1, 0), (3, 1, 1), (4, 2, 0), (None, 2, 1)]
    )


def test_preserves_columns_of_edge_case_rows(odd_docs):
    sharded_df = assign_shards(
        odd_docs, 3, size="octet_length(text)", group="md5(text)", order="doc_id"
    )
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns)
    assert collect_sorted_tuples(
        sharded_df, "doc_id text source size"
    ) == sort_nulls_first((*row, "mine") for row in EDGE_CASE_ROWS)
    assert len(set(collect_sorted_tuples(sharded_df, "shard slot"))) == len(
        EDGE_CASE_ROWS
    )


def test_writes_one_file_per_shard_in_slot_order(spark, odd_docs, tmp_path):
    assignment_df = shard_documents(odd_docs, 3)
    path = tmp_path / "shards"
    write_shards(odd_docs, assignment_df, str(path))
    written_rows = []
    for shard in range(3):
        (part_file,) = (path / f"_shard={shard}").glob("*.parquet")
        assert part_file.name.startswith(
            f"part-{shard:05d}"
        ), "written by the task of that number"
        written_rows += [
            (shard, slot, row["doc_id"])
            for slot, row in enumerate(pq.ParquetFile(part_file).read().to_pylist())
        ]
    assert written_rows == collect_sorted_tuples(assignment_df, "shard slot doc_id")
    assert collect_sorted_tuples(
        spark.read.parquet(str(path)), "doc_id text source"
    ) == sort_nulls_first(EDGE_CASE_ROWS)


def test_preserves_column_that_collides_with_partition_column(spark, tmp_path):
    docs_df = frame(
        spark, [(1, "a", "mine")], "doc_id long, text string, _shard string"
    )
    write_shards(docs_df, shard_documents(docs_df, 1), str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "shards")), "_shard __shard"
    ) == [("mine", 0)]


def test_empty_input_returns_no_rows(spark):
    assert shard_items(spark, [], 4).collect() == []
