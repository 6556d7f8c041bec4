import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallyloom.session import ensure_checkpoint_dir
from tallyloom.sources import filesystem
from tests.warehouse import generate_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tallyloom tests")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny jobs, which are fastest with only the C1 JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "2")
        # A zone with daylight saving exposes any code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    ensure_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def planned_as_large(configure):
    """Disable AQE and automatic broadcast joins, so queries are planned as for large tables."""
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject and expect a failure just before or after the next commit to a stored table."""
    original_publish = filesystem.publish_small_file

    @contextmanager
    def inject_commit_failure(after_publishing: bool = False):
        def failing_publish(*args):
            if after_publishing:
                original_publish(*args)
            raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(filesystem, "publish_small_file", failing_publish)
            yield

    return inject_commit_failure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest sample warehouse."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of sample warehouses")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[tuple]]:
    """Return rows for a small synthetic warehouse with nulls, duplicates, ties and dirty text."""
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("awkward"), awkward)
