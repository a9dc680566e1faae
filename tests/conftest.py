import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadproof.land.layout import SCHEMAS, open_staging
from loadproof.session import build_session
from loadproof.sources.staging import Staging
from tests.hostile import write_adversarial_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def hostile_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture
def land(spark: SparkSession, tmp_path: Path) -> Callable[..., Staging]:
    """Return a factory that builds a land staging area from dict rows. Columns default to null, tables to empty."""
    counter = count()
    return lambda **tables: open_staging(
        spark, write_tables(tmp_path / f"in{next(counter)}", SCHEMAS, tables)
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
