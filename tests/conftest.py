"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from fieldops.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fieldops-tests-")
    session = build_session(
        "local[4]",
        "fieldops-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
