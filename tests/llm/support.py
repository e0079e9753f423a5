"""Test data, helpers and brute-force reference implementations for the corpus operator tests."""

import os
import random
import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tests.support import sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

LONG_TEXT = " ".join(f"w{i % 9973}" for i in range(60_000))

# Covers nulls in every column, empty and very long texts, duplicate rows, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (1, "alpha beta gamma delta", "a"),
    (1, "alpha beta gamma delta", "a"),
    (2, "alpha \t beta\r\ngamma delta", "b"),
    (3, None, "a"),
    (4, "", None),
    (5, " \n ", "b"),
    (6, "one text of this id", None),
    (6, "and quite another thing", "b"),
    (None, "alpha beta gamma delta", "a"),
    (None, "nobody has named this row", None),
    (None, None, None),
    (-7, "Ünïcode 漢字 \U0001f600 no\xa0break", "é"),
    (8, LONG_TEXT, "a"),
    (9, LONG_TEXT + " end", "b"),
]

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """row row_hash row_key document repeat size serial shard slot score fingerprint digest salt kept
    position phase prompt matches spans node content n_tokens toxic target start _route _salt query block rank line
    vector weight whitened section conversation turn_count""".split()


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit("key"), F.lit(1))}
    )


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text of ``num_words`` words built from random syllables."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
