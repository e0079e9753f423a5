import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import EDGE_CASE_ROWS, frame, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    add_conflicting_columns(frame(spark, EDGE_CASE_ROWS)).coalesce(2).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    frame(spark, []).write.parquet(path)
    return spark.read.parquet(path)
