"""Shared fixtures for the local Spark session and the test studies."""

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from methweave.plans.study import Study
from methweave.session import start_session
from tests.awkward_study import write_edge_case_study

# Each Hypothesis example runs a Spark job, so use a few large examples.
settings.register_profile(
    "spark", max_examples=4, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny stages, so tune for startup time over peak throughput.
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Study:
    """Return a small synthetic study that covers edge cases."""
    study_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_study(study_dir)
    return Study(spark, str(study_dir))


@pytest.fixture(scope="session")
def realistic(spark: SparkSession) -> Study:
    """Return a study large enough for model training."""
    return Study(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def side_by_side() -> Callable:
    """Return a function that runs queries on a study concurrently, since each is too small to use more than one core.

    A failed query raises only when the result of its future is requested.
    """

    def run_queries(
        study: Study, queries: Iterable[Callable]
    ) -> dict[Callable, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {
                query: pool.submit(
                    lambda q: q(study.spark, study.folder).toArrow(), query
                )
                for query in queries
            }

    return run_queries
