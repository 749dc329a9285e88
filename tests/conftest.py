"""Shared fixtures: one local Spark session, a scratch warehouse, and the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from pricebook.session import local_session
from pricebook.sources.warehouse import Warehouse


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricebook-tests-")
    session = local_session(
        "*",
        8,
        **{
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoint"),
        },
    )
    yield session
    session.stop()


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
