from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import create_session
from tests.messy import generate_messy_extracts
from tests.support import write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = create_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("messy"), **generate_messy_extracts(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that creates a warehouse from raw extract rows."""

    def create_warehouse(**rows_by_extract) -> Warehouse:
        base_dir = tmp_path_factory.mktemp("case")
        return Warehouse(
            spark,
            write_extracts(base_dir / "source", **rows_by_extract),
            str(base_dir / "target"),
        )

    return create_warehouse
