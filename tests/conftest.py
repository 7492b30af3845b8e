import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from farelake import Lake
from farelake.session import session_builder
from tests.rows import write_edge_case_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to expose time zone bugs."""
    session = (
        session_builder("farelake-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def ordinary_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(data_root, tmp_path_factory) -> str:
    return str(
        write_edge_case_dataset(
            tmp_path_factory.mktemp("awkward"), data_root / "sf0.001"
        )
    )


@pytest.fixture(scope="session")
def empty_folder(data_root, tmp_path_factory) -> str:
    return str(
        write_empty_dataset(tmp_path_factory.mktemp("empty"), data_root / "sf0.001")
    )


@pytest.fixture(params=["ordinary", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    """Return an empty lake whose tables and namespaces do not exist yet."""
    suffix = uuid4().hex
    return Lake(
        spark, str(tmp_path / "landing"), f"raw_{suffix}.trips", f"clean_{suffix}.trips"
    )


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides Spark config values until the end of the test."""
    original = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original.items():
        spark.conf.set(key, value)
