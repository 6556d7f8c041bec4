"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor. Results may still refer to it after a function
has returned, so the library never deletes from it: give the folder an expiry rule.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyloom.session import get_shuffle_partitions, temporary_settings


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the scratch directory, truncating its lineage."""
    _get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in the scratch directory.

    This has slightly more overhead than :func:`materialize`, but enables column pruning and lets
    Spark plan joins with the actual size instead of an estimate.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize a DataFrame as a bucketed scratch table, so joins on ``key`` don't shuffle it.

    Spark only gets bucketing metadata from a catalog. The catalog entry is dropped as soon as the
    table has been resolved, which leaves the data files in place.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.bucketBy(min(get_shuffle_partitions(spark), max_buckets), key)
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    if df.is_cached:
        yield df
        return
    # Without this setting AQE can't coalesce a cached plan's shuffle partitions, however small.
    coalesce_config = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with temporary_settings(df.sparkSession, coalesce_config):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
