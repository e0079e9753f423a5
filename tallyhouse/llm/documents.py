"""Read corpus tables, project documents to narrow rows, and join per-document decisions back to the full rows.

Operators work on narrow rows to avoid shuffling text. A decision identifies its row by ``doc_id`` and ``row_hash``,
a hash of all the row's columns, so the join key stays unambiguous when ids are null or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import quoted

# Word separators: space and the ASCII control characters from tab to carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Deduplication sort key. The row to keep sorts first: smallest id, with null ids last.
DEDUP_PRIORITY = "struct(doc_id IS NULL AS is_unnamed, doc_id, row_hash)"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def _row_hash(docs: DataFrame) -> str:
    other_columns = ", ".join(quoted(name) for name in docs.columns if name != "text")
    return f"xxhash64(text, to_json(struct({other_columns})))"


def select_with_row_hash(docs: DataFrame, *columns: str) -> DataFrame:
    """Select only ``doc_id``, ``row_hash``, ``text`` (null replaced with an empty string) and the given columns."""
    return docs.selectExpr(
        "doc_id",
        f"{_row_hash(docs)} AS row_hash",
        "coalesce(text, '') AS text",
        *columns,
    )


def join_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each decision to its row in ``docs``, added as the struct column ``document``.

    Text is shuffled once. Identical rows are deduplicated within each task before the shuffle to avoid hot keys.
    """
    keyed_docs = docs.selectExpr(
        "struct(*) AS document", f"concat_ws(':', {_row_hash(docs)}, doc_id) AS row_key"
    )
    numbered = keyed_docs.selectExpr(
        "*", "row_number() OVER (PARTITION BY row_key ORDER BY row_key) AS repeat"
    )
    keyed_decisions = decisions.selectExpr(
        "*", "concat_ws(':', row_hash, doc_id) AS row_key"
    )
    return (
        numbered.filter("repeat = 1")
        .join(keyed_decisions, "row_key")
        .drop("row_key", "repeat")
    )
