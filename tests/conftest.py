import os
from pathlib import Path

import pytest

from gradeloom.operators.distribution import BROADCAST_LIMIT
from gradeloom.session import session_builder, temporary_settings
from tests.awkward_tables import build_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("gradeloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the path to a dataset of about a thousand essays."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    """Return the path to a dataset large enough to evaluate trained models."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a dataset of a few hundred edge-case rows and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_tables())


@pytest.fixture(
    params=[
        "awkward",
        pytest.param("sample", marks=pytest.mark.thorough),
        pytest.param("awkward as if huge", marks=pytest.mark.thorough),
    ]
)
def data_dir(request) -> str:
    """Parametrize over the input datasets, also running the edge-case one through the large-table code paths."""
    if "huge" in request.param:
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param.split()[0])


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small inputs by disabling broadcasts and partition coalescing."""
    overrides = {
        BROADCAST_LIMIT: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, overrides):
        yield
