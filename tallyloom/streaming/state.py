"""State store settings for streaming queries. They can't be changed after a query's first run."""

from pyspark.sql import SparkSession

from tallyloom.session import is_local, filter_unset_configs, get_shuffle_partitions

_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SMALL_STATE_PARTITIONS = 2


def get_small_state_config(
    num_partitions: int = SMALL_STATE_PARTITIONS,
) -> dict[str, str]:
    """Return settings for a small state of thousands of keys.

    Few partitions are used, as each one is checkpointed in every micro-batch.
    """
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def get_unbounded_state_config(spark: SparkSession) -> dict[str, str]:
    """Return settings that keep unbounded state, such as every word seen, off-heap in RocksDB."""
    num_partitions = get_shuffle_partitions(spark)
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return filter_unset_configs(spark, _ROCKSDB_CONFIG) | {
        "spark.sql.shuffle.partitions": str(num_partitions)
    }
