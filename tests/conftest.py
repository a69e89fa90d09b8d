import os
from functools import partial
from pathlib import Path

import pytest

from studbook.operators import collapse, joins, windows
from studbook.session import build_session
from tests.made_up_tables import write_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The tests run many small query plans, so compilation dominates their runtime.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the test datasets. The edge-case dataset uses the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def setting(spark, request):
    """Return a function that overrides a Spark config value for the duration of one test."""

    def set_conf(name, value):
        request.addfinalizer(partial(spark.conf.set, name, spark.conf.get(name)))
        spark.conf.set(name, value)

    return set_conf


@pytest.fixture
def own_catalog(spark):
    """Drop the default namespaces around a test, as permanent destinations never release them."""

    def drop_namespaces():
        for (name,) in spark.sql("SHOW SCHEMAS LIKE 'dog_breeds*'").collect():
            spark.sql(f"DROP SCHEMA {name} CASCADE")

    drop_namespaces()
    yield
    drop_namespaces()


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the large-table code paths on small inputs: salted joins, sliced scans and windows."""
    monkeypatch.setattr(collapse, "SLICE_BYTES", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(windows, "MIN_SLICE_ROWS", 1)
