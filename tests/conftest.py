from __future__ import annotations

import os
from pathlib import Path

import hypothesis
import pytest

from quayside.session import build_session
from tests.sample_tables import build_edge_case_rows, write_tables

# Each example runs a Spark job over many rows, so a few examples give enough coverage.
hypothesis.settings.register_profile(
    "spark",
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_tables(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["generated", "odd", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")
