"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the directory of the
corpus tables. Its output is written to Parquet and read back, so losing an executor recomputes at most part of one
stage. Every stage except the last preserves its input columns, regardless of their names, and returns an empty
DataFrame for empty input. Null text is treated as empty throughout, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.curriculum import mix_documents
from tallyhouse.llm.documents import read_table
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.queries import (
    build_curriculum,
    train_corpus_toxicity_model,
    build_training_sequences,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.scratch import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and drop those it flags. Empty texts and duplicate rows are kept."""
    return drop_toxic(docs, train_corpus_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the curriculum, and return the rows in training order.

    Texts with no words are never sampled, and a null source is treated like any other source. Duplicate rows count
    as separate documents, and ordering ties are broken by id.
    """
    return mix_documents(docs, build_curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into padded sequences, one per row, with ``ids``, ``doc_ids`` and ``segments``.

    Each occurrence of a document is a separate example. Sorting by ``phase`` and ``sequence_id`` reproduces the
    curriculum order to within one packing window.
    """
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
