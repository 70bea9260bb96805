import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from quarterbell.runtime import build_session
from tests.support import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def folder(tmp_path):
    """Return an empty data directory for a test to populate with its own rows."""
    return Folder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Force multiple partitions and shuffle joins so small data is processed like large data."""
    monkeypatch.setattr("quarterbell.operators.skew.BROADCAST_ROWS", 10)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture(scope="session")
def outcomes():
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run the cases of a test parametrised by job name concurrently.

    The returned function takes ``check`` and returns ``check(name)`` for the current case. A job on
    small data leaves most cores idle, so the first case runs the check for all selected names in a
    thread pool. Each case still gets its own result or exception.
    """

    def get_result(check):
        if request.function not in outcomes:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                outcomes[request.function] = {
                    name: pool.submit(check, name) for name in names
                }
        return outcomes[request.function][request.node.callspec.params["name"]].result()

    return get_result
