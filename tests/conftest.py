"""Fixtures shared by all tests."""

import os

import pytest

from roundcast.operators import lookup
from roundcast.session import build_session
from roundcast.sources import tables
from tests.made_up import generate_messy_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    session = build_session(4, {"spark.sql.warehouse.dir": warehouse_dir})
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_folder():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_folder():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input code paths on small data: shuffles, many partitions and salted keys."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(tables, "MAX_LISTED_MATCHES", 1)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)
