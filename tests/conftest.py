import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_data
from tillstream.session import get_session
from tillstream.sources.archive import Archive
from tillstream.sources.warehouse import Warehouse

_OUTCOMES = {}
# These fixtures mutate shared state, so tests that use them must run serially.
_SERIAL_FIXTURES = {"monkeypatch", "settings", "capsys"}


def _can_run_concurrently(case):
    return case.get_closest_marker("side_by_side") and _SERIAL_FIXTURES.isdisjoint(
        case.fixturenames
    )


def _create_sinks(spark, base_dir):
    return {
        "warehouse": Warehouse(spark, str(base_dir / "warehouse")),
        "archive": Archive(spark, str(base_dir / "json archive+1")),
    }


def _resolve_test_arguments(case, get_fixture):
    tmp_dir = get_fixture("tmp_path_factory").mktemp("case")
    parameters = case.callspec.params if hasattr(case, "callspec") else {}
    overrides = {
        "tmp_path": tmp_dir,
        **_create_sinks(get_fixture("spark"), tmp_dir),
        **parameters,
    }
    return {
        name: overrides[name] if name in overrides else get_fixture(name)
        for name in inspect.signature(case.function).parameters
    }


def pytest_pyfunc_call(pyfuncitem):
    """Run a module's selected `side_by_side` tests concurrently when pytest reaches the first one.

    On small tables, a single Spark job leaves most cores idle. Each test gets its own `tmp_path`,
    `warehouse` and `archive`; any other fixtures it uses must be safe to share between tests.
    """
    if not _can_run_concurrently(pyfuncitem):
        return None
    if pyfuncitem not in _OUTCOMES:
        with ThreadPoolExecutor(7) as pool:
            for case in filter(_can_run_concurrently, pyfuncitem.session.items):
                if case.module is pyfuncitem.module:
                    arguments = _resolve_test_arguments(
                        case, pyfuncitem._request.getfixturevalue
                    )
                    _OUTCOMES[case] = pool.submit(case.function, **arguments)
    _OUTCOMES[pyfuncitem].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # Tests run many small plans once each, so the optimizing JIT compiler would only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample exports, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return _create_sinks(spark, tmp_path)["warehouse"]


@pytest.fixture
def archive(spark, tmp_path):
    return _create_sinks(spark, tmp_path)["archive"]


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
