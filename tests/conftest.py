from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from loanloom.months import month_starts
from loanloom.plans.backfill import backfill, build_layers
from loanloom.runtime import TUNING_SETTINGS
from loanloom.sources.inputs import Deliveries
from loanloom.sources.mart import Mart
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import TABLE_COLUMNS, deliver, sample_folder

_SUBMITTED_FUTURES: dict[Callable, dict[str, Future]] = {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        **TUNING_SETTINGS,
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with SparkSession.builder.master("local[*]").config(
        map=settings
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[SparkSession]:
    """Spark session parametrized with ANSI mode enabled and disabled."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[SparkSession]:
    """Spark session with partition coalescing and auto-broadcast disabled, so small inputs shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def side_by_side(spark: SparkSession, request: pytest.FixtureRequest) -> Callable:
    """Provide a function that returns `job(name)` for the test's `name` parameter.

    The first test case runs the jobs for all selected cases concurrently. Small Spark jobs are dominated by
    single-threaded query planning, so this is several times faster than running them sequentially.
    """

    def get_result(job: Callable[[str], object]) -> object:
        if request.function not in _SUBMITTED_FUTURES:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                futures = [
                    pool.submit(inheritable_thread_target(spark)(job), name)
                    for name in names
                ]
            _SUBMITTED_FUTURES[request.function] = dict(
                zip(names, futures, strict=True)
            )
        return _SUBMITTED_FUTURES[request.function][
            request.node.callspec.params["name"]
        ].result()

    return get_result


@pytest.fixture(scope="session")
def delivered_rows() -> dict[str, list[dict]]:
    """Rows from the smallest sample of each input table, plus the edge-case rows."""
    sample_dir = Path(sample_folder("sf0.001"))
    return {
        name: pq.read_table(sample_dir / f"{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS[name]
        for name in TABLE_COLUMNS
    }


@pytest.fixture(scope="session")
def delivered(
    tmp_path_factory: pytest.TempPathFactory, delivered_rows: dict[str, list[dict]]
) -> str:
    """Path to an input directory containing `delivered_rows`."""
    return deliver(tmp_path_factory.mktemp("deliveries"), **delivered_rows)


@pytest.fixture(scope="session")
def built(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, delivered: str
) -> Mart:
    """Full mart built from `delivered`, including snapshots before the default months. Tests must not modify it."""
    mart = Mart(spark, str(tmp_path_factory.mktemp("mart")))
    build_layers(
        Deliveries(spark, delivered), mart, month_starts("2022-11-01", "2022-12-01")
    )
    backfill(Deliveries(spark, delivered), mart)
    return mart


@pytest.fixture
def mart(spark: SparkSession, tmp_path: Path) -> Mart:
    """An empty mart."""
    return Mart(spark, str(tmp_path / "mart"))
