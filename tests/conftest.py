"""Shared fixtures for the Spark session and input table directories."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.support.compare import data_folder
from tests.support.odd_tables import write_edge_case_tables
from wakeline.operators import gap_routes, similarity
from wakeline.operators.core import graphs, joins, spatial
from wakeline.plans.catalog import get_all_queries
from wakeline.session import build_session

SPARK_CONF = {
    "spark.driver.memory": "4g",
    # On tables this small, the overhead of the JVM's optimising JIT compiler outweighs its benefit.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    "spark.sql.shuffle.partitions": "8",
    # Results must not depend on the session time zone, so run the tests in an unusual one.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.log.level": "ERROR",
    "spark.buffer.pageSize": "1m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session, using a temporary checkpoint directory unless one is configured."""
    session = build_session("local[*]", SPARK_CONF)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of realistic sample input tables."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables covering edge cases."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty(odd: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(odd).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


@pytest.fixture(params=["sample", "odd"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results(
    spark: SparkSession, request: pytest.FixtureRequest
) -> dict[tuple[str, str], Future]:
    """Precompute each selected test's ``result`` concurrently, since a single query leaves most cores idle."""

    def run_query(folder: str, query: str) -> pa.Table:
        return get_all_queries()[query](spark.newSession(), folder).toArrow()

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (request.getfixturevalue(params["folder"]), params["query"])
        for params in test_params
    )
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.fixture
def result(results: dict[tuple[str, str], Future], folder: str, query: str) -> pa.Table:
    """Return the output of the catalog query named by the test's ``query`` parameter, run on ``folder``."""
    return results[folder, query].result()


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small test inputs still span multiple tasks after a shuffle."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the broadcast and shard thresholds so small inputs exercise the large-table and hot-key code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "LOOKUP_SHARD_ROWS", 50)
    for module in (gap_routes, graphs, similarity, spatial):
        monkeypatch.setattr(module, "PAIR_SHARD_ROWS", 2)
