from __future__ import annotations

import os

import pytest

from laborlake.operators import joins
from laborlake.session import build_session
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark():
    # Use a small memory page size because the suite runs thousands of tiny jobs.
    settings = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(params=os.environ.get("TEST_SCALES", "sf0.01").split())
def folder(request):
    """Return the sample data folder. Set ``TEST_SCALES`` to select one or more other scale factors."""
    return data_folder(request.param)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_strategy(request, settings, monkeypatch):
    """Run a test twice: with broadcast joins enabled, then with them disabled to force shuffle joins."""
    if request.param == "shuffled":
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
