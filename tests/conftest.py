"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tallyfleet.session import build_session
from tests import awkward_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny plans, which the optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=512m"
        " -XX:TieredStopAtLevel=1 -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a half-hour offset and DST, since no result may depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that holds the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    """Generate the synthetic edge-case tables and return their directory."""
    out_dir = tmp_path_factory.mktemp("awkward")
    awkward_fleet.write(out_dir, seed=1)
    return out_dir


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request) -> Path:
    """Parametrize tests over the sample and edge-case data directories."""
    if request.param == "sample":
        return request.getfixturevalue("samples") / "sf0.01"
    return request.getfixturevalue("awkward")
