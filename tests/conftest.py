import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from shelfpick.session import DEFAULT_SETTINGS, run_concurrently
from tests.made_up_shop import make_edge_case_tables, write_shop
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # A time zone with DST exposes unintended time zone conversions of shop timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> Tables:
    return Tables(f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    return Tables(write_shop(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Tables:
    return Tables(write_shop(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def results(spark, sample, odd, empty) -> Callable:
    """Run a job on the sample and edge-case datasets, returning (tables, pandas result) for each.

    The job also runs on the empty dataset, where it must return no rows.
    """

    def run(job: Callable, **options) -> list:
        def run_on_dataset(tables: Tables):
            return job(spark, tables.path, **options).toArrow().to_pandas()

        tasks = (partial(run_on_dataset, tables) for tables in (sample, odd, empty))
        *frames, empty_result = run_concurrently(spark, *tasks)
        assert empty_result.empty
        return list(zip((sample, odd), frames))

    return run


@pytest.fixture
def settings(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(name: str, value: object) -> None:
        overridden_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def no_broadcast(settings) -> None:
    """Disable automatic broadcast joins."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def preferred_settings(settings) -> None:
    """Apply the CLI's default session settings for one test."""
    for name, value in DEFAULT_SETTINGS.items():
        settings(name, value)
