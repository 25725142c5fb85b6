"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_fleet import generate_edge_case_tables
from tests.support import write_input_tables
from wattledger import Store
from wattledger.operators.joins import BROADCAST_LIMIT_SETTING
from wattledger.session import build_session


def pytest_collection_modifyitems(items):
    """Run tests that wait on the ``results`` fixture last, when most queries have finished."""
    items.sort(key=lambda test: "query" in test.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Reduce per-job overhead, which dominates runtime on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use Spark's default to match sessions created outside this library.
            "spark.sql.icu.caseMappings.enabled": "true",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Map each dataset name to its directory of input tables."""
    root = os.environ["TEST_DATA_DIR"]
    return {
        **{scale: f"{root}/{scale}" for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_input_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session", autouse=True)
def results(request):
    """Map each ``(query, dataset)`` in the selected tests to a future for its Arrow table.

    Planning dominates small queries, so running them concurrently with other tests saves minutes.
    """
    cases = [
        test.callspec.params
        for test in request.session.items
        if "query" in test.fixturenames
    ]
    keys = dict.fromkeys((case["query"], case["dataset"]) for case in cases)
    if not keys:
        yield {}
        return
    spark, datasets = map(request.getfixturevalue, ("spark", "datasets"))

    def run_query(query, dataset):
        return query(spark, datasets[dataset]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {key: pool.submit(run_query, *key) for key in keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def unbroadcast(spark):
    """Return a session with broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session
