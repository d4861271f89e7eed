import os
from pathlib import Path

import pytest

from ratehouse.session import start_session
from ratehouse.sources.store import Store
from ratehouse.sources.warehouse import Warehouse
from tests.building import STANDARD_CODES, add_currencies
from tests.odd_dataset import write_empty_dataset, write_edge_case_dataset


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return dataset paths by name: two provided datasets, the smaller with edge cases added, and an empty one."""
    source = Path(os.environ["TEST_DATA_DIR"])
    tmp_dir = tmp_path_factory.mktemp("datasets")
    write_edge_case_dataset(source / "sf0.001", tmp_dir / "odd")
    write_empty_dataset(source / "sf0.001", tmp_dir / "empty")
    paths = {
        "small": source / "sf0.001",
        "medium": source / "sf0.01",
        "odd": tmp_dir / "odd",
        "empty": tmp_dir / "empty",
    }
    return {name: str(path) for name, path in paths.items()}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def empty_warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(empty_warehouse) -> Warehouse:
    """Return a warehouse seeded with the standard currencies (IDs starting at 1) and no dates."""
    add_currencies(empty_warehouse, STANDARD_CODES)
    return empty_warehouse


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def jobs(spark):
    """Return a function that counts the Spark jobs the test has started so far."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    return lambda: scheduler.numTotalJobs() - initial_job_count
