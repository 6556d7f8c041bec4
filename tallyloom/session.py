"""SparkSession configuration. Library functions work with any session passed to them."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def open_session(app_name: str) -> SparkSession:
    """Get or create a session for the CLI. In local mode, tune it for small inputs."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    if is_local(spark):
        local_defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            # Opening a local file is cheap, so even one of a few megabytes is worth splitting.
            "spark.sql.files.openCostInBytes": "256k",
        }
        for key, value in filter_unset_configs(spark, local_defaults).items():
            spark.conf.set(key, value)
        ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set a temporary checkpoint directory in local mode if none is configured."""
    existing = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if is_local(spark) and not existing:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))


def filter_unset_configs(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings whose keys are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for compute-heavy stages with little data.

    Without an explicit count, adaptive query execution would coalesce such a stage into a few tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
