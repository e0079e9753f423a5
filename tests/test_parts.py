"""Tests for loading an extract from multiple part files. The malformed files are synthetic test data."""

import re
from pathlib import Path

import pytest

from tallyhouse.ingest import parts
from tallyhouse.operators.frames import assign
from tallyhouse.sources.store import TableStore
from tests.support import collect_sorted_tuples


@pytest.fixture
def raw(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "raw"))


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "sales [new]"


@pytest.fixture
def load(spark, folder, raw):
    def write_and_load(files: dict[str, str]):
        for name, content in files.items():
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(content.encode())
        audit_df = parts.load_parts(
            spark, str(folder), raw.root, "sales", ["id", "note"]
        )
        return assign(audit_df, name="substring_index(source_file, '/', -1)")

    return write_and_load


def test_tracks_source_file_of_each_row_across_many_part_files(load, raw):
    audit_df = load(
        {
            f"{n % 7}/day={n % 30}/{n}.csv": f"id,note\n{n},a\n{n},b\n{n},a\n"
            for n in range(1000)
        }
    )
    assert (
        set(collect_sorted_tuples(audit_df, "rows_loaded distinct_hashes status"))
        == {(3, 2, "PASS")}
        and audit_df.count() == 1000
    )
    loaded_rows = collect_sorted_tuples(raw.read("sales"), "id _source_file")
    assert len(loaded_rows) == 3000 and all(
        Path(source_file).stem == row_id for row_id, source_file in loaded_rows
    )


def test_reports_each_malformed_file_and_still_loads_valid_files(load, raw):
    audit_df = load(
        {
            "a_empty.csv": "",
            "b_foreign.csv": "note,id\nid,note\n",
            "c_long.csv": "id,note\n1,x\n2,y,z",
            "d_short.csv": "id,note\n1\n2,y\n",
            "e_header.csv": "id,note",
            "f_good.CSV": '﻿id,note\n 1 ,"a, ""b""\r\nc"\nid,note\nNA,\n',
            "notes.txt": "not a part",
        }
    )
    assert collect_sorted_tuples(
        audit_df, "name size_bytes rows_loaded status error"
    ) == [
        ("a_empty.csv", 0, 0, "FAIL", "empty or unreadable"),
        ("b_foreign.csv", 16, 0, "FAIL", "unexpected header"),
        ("c_long.csv", 17, 0, "FAIL", "a record has too many or too few fields"),
        ("d_short.csv", 14, 0, "FAIL", "a record has too many or too few fields"),
        ("e_header.csv", 7, 0, "WARN", None),
        ("f_good.CSV", 41, 3, "PASS", None),
    ]
    assert collect_sorted_tuples(raw.read("sales"), "id note") == [
        (" 1 ", 'a, "b"\r\nc'),
        ("NA", ""),
        ("id", "note"),
    ]


def test_reload_overwrites_rows_and_appends_to_audit_table(load, raw):
    load({"first.csv": 'id,note\r\n1,"x\ny"\r\n'})
    load({"second.csv": "id,note\r\n2,z\r\n"})
    assert collect_sorted_tuples(raw.read("sales"), "id note") == [
        ("1", "x\ny"),
        ("2", "z"),
    ]
    assert raw.read(parts.PART_AUDIT_TABLE).count() == 3


def test_audit_computes_min_and_max_hash_without_shuffling_hash_strings(
    load, raw, monkeypatch
):
    captured_dfs = {}
    original_materialise = parts.materialise
    monkeypatch.setattr(
        parts,
        "materialise",
        lambda df, name: original_materialise(captured_dfs.setdefault(name, df), name),
    )
    audit_df = load(
        {"a.csv": "id,note\n" + "".join(f"{i % 300},x\n" for i in range(400))}
    )
    hashes = [
        row_hash
        for (row_hash,) in collect_sorted_tuples(raw.read("sales"), "_row_hash")
    ]
    assert collect_sorted_tuples(
        audit_df, "rows_loaded distinct_hashes least_hash greatest_hash"
    ) == [(400, 300, hashes[0], hashes[-1])]
    plan = captured_dfs["part_audit"]._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange .*_row_hash", plan)
