from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.shops import make_edge_case_shop, write_shop
from trailset.queries.catalogue import all_queries


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        SparkSession.builder.master("local[8]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


class DatasetPaths(dict):
    def __missing__(self, name: str) -> None:
        pytest.skip("TEST_DATA_DIR does not name the sample data")


@pytest.fixture(scope="session")
def shops(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to directories: generated edge-case logs, empty logs and, if configured, the sample logs."""
    data_dirs = DatasetPaths(
        awkward=write_shop(
            tmp_path_factory.mktemp("awkward"), make_edge_case_shop(), files=3
        ),
        empty=write_shop(tmp_path_factory.mktemp("empty"), {}),
    )
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return data_dirs


@pytest.fixture(scope="module")
def result_of(
    request: pytest.FixtureRequest, spark: SparkSession, shops: dict[str, str]
) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a function that returns the result of a query on a shop dataset.

    Planning dominates the runtime of small queries, so the module's selected ``(query, shop)`` cases are submitted
    to a thread pool up front, each with its own Spark session.
    """
    queries = all_queries()

    def run_query(query: str, shop: str) -> pa.Table:
        return queries[query](spark.newSession(), shops[shop]).toArrow()

    selected = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    param_sets = [item.callspec.params for item in selected]
    cases = [
        (params["query"], params["shop"])
        for params in param_sets
        if {"query", "shop"} <= set(params)
    ]
    pool = ThreadPoolExecutor(4)
    futures = {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    yield lambda *case: futures[case].result() if case in futures else run_query(*case)
    pool.shutdown(cancel_futures=True)
