"""Shared fixtures: a local Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up_tables
from tests.support import CLUSTER_PLAN_CONF
from tritally.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_options(options: dict) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def cluster_plans(configure):
    configure(CLUSTER_PLAN_CONF)


@pytest.fixture(params=["default limits", "cluster plans"])
def both_plans(request):
    """Run a test once with the default config and once with the cluster plan config."""
    if request.param == "cluster plans":
        request.getfixturevalue("cluster_plans")


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("hostile"), made_up_tables.hostile()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("empty"), made_up_tables.parameters()
    )


@pytest.fixture(scope="session")
def open_scenario(spark, small_dir, hostile_dir, empty_dir):
    """Return a factory that maps a scenario name to an isolated session and its data directory."""
    scenarios = {
        "sample": (small_dir, {}),
        "hostile": (hostile_dir, {"spark.sql.session.timeZone": "America/St_Johns"}),
        "cluster plans": (hostile_dir, CLUSTER_PLAN_CONF),
        "empty": (empty_dir, {}),
    }

    def create_scenario(name: str):
        data_dir, options = scenarios[name]
        session = spark.newSession()
        for key, value in options.items():
            session.conf.set(key, value)
        return session, data_dir

    return create_scenario


@pytest.fixture(scope="session")
def started_checks(spark):
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, started_checks):
    """Run a check with this test's parameters in a thread pool and propagate any failure.

    Small Spark jobs leave most cores idle, so the first parametrized case submits all selected
    cases of the same test. The remaining cases only wait on their futures.
    """
    pool, futures = started_checks

    def run_check(check, *args) -> None:
        if request.node.nodeid not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item.nodeid] = pool.submit(
                        check, *args, **item.callspec.params
                    )
        futures[request.node.nodeid].result()

    return run_check
