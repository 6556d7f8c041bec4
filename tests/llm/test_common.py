import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyloom.llm.common import arrays
from tallyloom.llm.common.batches import Texts, rebatch_by_group, split_batches_by_size
from tallyloom.llm.common.groups import with_group_rank, with_group_aggregates
from tests.llm.corpus import collect_row_counts


def test_words_split_on_ascii_whitespace_and_text_boundaries():
    column = pa.array(["skipped", "a b", "c", None, "", " \t\v", "d e\x1cf\r\ng "])[1:]
    texts = Texts.of(column)
    words = texts.words()
    actual = [
        texts.data[start:end].tobytes().decode() for start, end in zip(*words[:2])
    ]
    assert actual == ["a", "b", "c", "d e\x1cf", "g"]
    assert words.bounds.tolist() == [0, 2, 3, 3, 3, 3, 5]


def test_slice_hashes_match_only_for_equal_slices():
    rng = random.Random(1)
    slices = [
        bytes(rng.choices(b"\0a", [9, 1], k=rng.randint(1, 26))) for _ in range(3000)
    ]
    data, bounds = Texts.of(pa.array(slices))
    hashes = arrays.hash_slices(data, bounds[:-1], np.diff(bounds)).tolist()
    assert len(set(slices)) == len(set(hashes)) == len(set(zip(slices, hashes)))


def test_sliding_windows_span_chunks():
    values = np.random.default_rng(0).integers(0, 2, 2 * arrays.CHUNK_SIZE + 5)
    windows = np.lib.stride_tricks.sliding_window_view(values, 13)
    assert arrays.sliding_min(values, 13).tolist() == windows.min(axis=1).tolist()
    pairs = set(
        zip(
            map(bytes, windows), arrays.sliding_hashes(values, 13).tolist(), strict=True
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_rebatching_preserves_rows_and_does_not_split_groups():
    keys = sorted(random.Random(2).choices(range(30), k=200))
    batches = pa.table({"key": keys, "text": ["x" * 36] * 200}).to_batches(
        max_chunksize=17
    )
    assert max(map(len, split_batches_by_size(batches, 500))) == 5
    batch_keys = [
        table["key"].to_pylist() for table in rebatch_by_group(batches, "key", 1000)
    ]
    assert sum(batch_keys, []) == keys and len(batch_keys) > 10
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(batch_keys, batch_keys[1:])
    )


def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(6000).withColumn("key", F.greatest(F.col("id") - 2999, F.lit(0)))
    aggregated_df = with_group_aggregates(
        df, ["key"], [F.count("*").alias("value")], salt="id"
    )
    ranked_df = with_group_rank(df, "key", F.xxhash64("id")).withColumnRenamed(
        "rank", "value"
    )
    for result_df, expected in (
        (aggregated_df, [3000] * 3000),
        (ranked_df, list(range(3000))),
    ):
        rows = collect_row_counts(
            result_df.select("key", "id", "value", F.spark_partition_id())
        )
        partition_ids = [partition_id for key, _, _, partition_id in rows if key == 0]
        assert sorted(value for key, _, value, _ in rows if key == 0) == expected
        assert (
            len(rows) == 6000
            and max(map(partition_ids.count, set(partition_ids))) < 600
        )
