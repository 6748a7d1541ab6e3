from __future__ import annotations

import os
from pathlib import Path

import pytest

from motormart.session import build_session
from motormart.storage.store import Store
from motormart.warehouse.exports import Exports
from tests.damaging import write_dirty_copy

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "motormart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            # On tables this small, the C2 JIT compiler and per-session class loaders are not worth their overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_root() -> Path:
    """Return the directory containing the input tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(tables_root) -> str:
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def damaged_tables(medium_tables, tmp_path_factory) -> str:
    return write_dirty_copy(medium_tables, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(params=["medium_tables", "damaged_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def exports(spark, tmp_path) -> Exports:
    return Exports(spark, tmp_path / "exports")
