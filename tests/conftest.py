"""Shared fixtures for the Spark session and the test store datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.helpers import LARGE_DATA_CONF, assert_matches_sql, settings, write_store
from tests.stores import make_edge_case_tables, make_skewed_tables
from tunetally.expected import get_expected_sql
from tunetally.plans.exports import export_database_to_csv
from tunetally.schema import STORE_TABLES
from tunetally.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a local session in a time zone with daylight saving time to expose time zone dependencies."""
    session_dir = tmp_path_factory.mktemp("session")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={session_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_store():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample store sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def skewed_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("skewed"), **make_skewed_tables())


@pytest.fixture(scope="session")
def empty_store(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_export(spark, odd_store, tmp_path_factory):
    """Export the edge-case store as CSV datasets and return the output directory."""
    export_dir = str(tmp_path_factory.mktemp("export"))
    export_database_to_csv(spark, odd_store, export_dir, STORE_TABLES)
    return export_dir


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["sample", "odd", "empty", "skewed"])
def any_store(request):
    """Parametrize a test over all stores. The skewed store runs with broadcast joins disabled to simulate large data."""
    if request.param == "skewed":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_store")


@pytest.fixture(scope="session")
def check_on_every_store(spark, sample_store, odd_store, empty_store, skewed_store):
    """Return a function that checks a job against its DuckDB query on all four stores in parallel, one session each."""
    sessions = {
        store: spark.newSession()
        for store in (sample_store, odd_store, empty_store, skewed_store)
    }
    for name, value in LARGE_DATA_CONF.items():
        sessions[skewed_store].conf.set(name, value)

    def check(job, sql=None, ordered=False):
        def check_store(store):
            assert_matches_sql(
                job(sessions[store], store),
                sql or get_expected_sql(job),
                store,
                ordered,
            )

        with ThreadPoolExecutor(len(sessions)) as pool:
            list(pool.map(check_store, sessions))

    return check
