"""Test StoredTable and the incremental batch jobs that use it."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyloom.jobs import deliveries
from tallyloom.plans.broadcast import Lookups
from tallyloom.sources import schemas
from tallyloom.sources.stored import StoredTable
from tests.compare import assert_rows, count_rows_written
from tests.warehouse import log, table

SCHEMA = "day int, key string, n int"


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    keyed_table = StoredTable(spark, str(tmp_path / "table"), ["day", "key"])
    keyed_table.append(
        table(spark, [(1, "a", 1), (1, None, 1), (-2, "a", 1)], SCHEMA),
        delivery="first",
    )
    return keyed_table


def test_upsert_writes_only_incoming_rows(spark, stored):
    before = stored.read()
    stored.append(table(spark, [(1, None, 5), (None, "b", 5)], SCHEMA))
    expected = [(1, "a", 1), (1, None, 5), (-2, "a", 1), (None, "b", 5)]
    assert_rows(StoredTable(spark, stored.path).read(), expected)
    assert count_rows_written(stored.path, version=2) == 2
    assert_rows(before, [(1, "a", 1), (1, None, 1), (-2, "a", 1)])


def test_sparse_updates_avoid_write_amplification(spark, tmp_path):
    def make_batch(ids, day):
        null_cols = (
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in schemas.BROADCAST_LOG.items()
        )
        received_at = F.lit(f"2023-07-0{day}").cast("timestamp_ntz")
        df = ids.select("id", *null_cols).withColumn("ReceivedAt", received_at)
        return df.withColumn("BroadcastLogID", F.col("id")).drop("id")

    path = str(tmp_path / "table")
    deliveries.upsert_log_batch(make_batch(spark.range(100_000), 1), path)
    merged = deliveries.upsert_log_batch(
        make_batch(spark.range(7, 100_000, 1000), 2), path
    )
    assert count_rows_written(path, version=2) == 100
    assert_rows(merged.groupBy(F.day("ReceivedAt")).count(), [(1, 99_900), (2, 100)])


def test_deleting_all_rows_preserves_schema(spark, stored):
    stored.append(table(spark, [], SCHEMA), removed=stored.read().drop("n"))
    assert stored.read().dtypes == [("day", "int"), ("key", "string"), ("n", "int")]
    assert_rows(stored.read(), [])


def test_rejects_update_from_stale_snapshot(spark, stored):
    stale_snapshot = stored.snapshot()
    stored.append(table(spark, [(1, "a", 2)], SCHEMA), base=stale_snapshot)
    with pytest.raises(RuntimeError, match="another writer"):
        stored.append(table(spark, [(1, "a", 3)], SCHEMA), base=stale_snapshot)
    assert_rows(stored.read(), [(1, "a", 2), (1, None, 1), (-2, "a", 1)])


def test_small_updates_are_compacted_without_rewriting_large_update(
    spark, stored, monkeypatch
):
    monkeypatch.setattr("tallyloom.sources.stored._FOLDERS_PER_MERGE", 3)
    stored.append(table(spark, [(9, f"key {n}", n) for n in range(5000)], SCHEMA))
    stored.append(
        table(spark, [], SCHEMA), removed=table(spark, [(-2, "a", 0)], SCHEMA)
    )
    for n in (2, 3):
        stored.append(table(spark, [(1, None, n)], SCHEMA))
    assert (
        len(stored.snapshot().folders) == 3
        and count_rows_written(stored.path, version=5) == 3
    )
    assert_rows(stored.read().filter("day < 9"), [(1, "a", 1), (1, None, 3)])


def test_deleting_superseded_paths_preserves_rows_and_idempotency(
    spark, stored, monkeypatch
):
    monkeypatch.setattr("tallyloom.sources.stored._FOLDERS_PER_MERGE", 2)
    stored.append(table(spark, [(1, "a", 2)], SCHEMA))
    *folders, commit_path = stored.superseded_paths()
    Path(commit_path).unlink()
    for folder in folders:
        shutil.rmtree(folder)
    stored.append(table(spark, [(1, "a", 1)], SCHEMA), delivery="first")
    assert len(folders) == 2 and stored.snapshot().version == 2
    assert_rows(stored.read(), [(1, "a", 2), (1, None, 1), (-2, "a", 1)])


def test_rejects_schema_mismatch(spark, stored):
    with pytest.raises(ValueError, match="has columns"):
        stored.append(table(spark, [(1, "a")], "day int, key string"))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "nothing")).read()


def test_log_upsert_handles_out_of_order_versions(spark, tmp_path, stop_at_commit):
    def make_record(log_id, day, title, duration=None):
        received_at = day and datetime(2023, 7, day)
        fields = {
            "ReceivedAt": received_at,
            "ProgramTitle": title,
            "Duration": duration,
        }
        return {"BroadcastLogID": log_id, **fields}

    first_batch = log(
        spark,
        [
            make_record(1, 2, "new"),
            make_record(2, 1, "b"),
            make_record(2**40, None, "undated"),
        ],
    )
    ties = [make_record(2, 1, None), make_record(2, 1, "a")]
    second_batch = log(
        spark, [make_record(1, 1, "old", "x"), *ties, make_record(2**40, 1, "z")]
    )
    path = str(tmp_path / "table")
    deliveries.upsert_log_batch(first_batch, path)
    with stop_at_commit():
        deliveries.upsert_log_batch(second_batch, path)
    assert_rows(StoredTable(spark, path).read(), first_batch.collect())

    deliveries.upsert_log_batch(second_batch, path)
    actual = deliveries.upsert_log_batch(first_batch, path)
    assert_rows(
        actual.select("BroadcastLogID", "ProgramTitle", "Duration"),
        [(1, "new", None), (2, "a", None), (2**40, "z", None)],
    )


def test_daily_ratios_count_each_batch_exactly_once(spark, tmp_path, stop_at_commit):
    def make_record(day, class_id):
        return {
            "LogServiceID": 1,
            "LogDate": day,
            "ProgramClassID": class_id,
            "Duration": "00:00:30",
        }

    july, august = date(2023, 7, 1), date(2023, 8, 1)
    lookups = Lookups(
        table(spark, [(1, "A", 1)], schemas.CHANNELS),
        table(spark, [], schemas.CATEGORIES),
        table(spark, [(1, "COM", None)], schemas.PROGRAM_CLASSES),
    )
    path = str(tmp_path / "table")
    first_batch = log(spark, [make_record(july, 2), make_record(None, 1)])
    second_batch = log(
        spark, [make_record(august, 1), make_record(august, 1), make_record(july, 1)]
    )
    deliveries.refresh_daily_ratios(first_batch, "week 1/a", lookups, path)
    with stop_at_commit():
        deliveries.refresh_daily_ratios(second_batch, "week 2", lookups, path)
    for _ in range(2):
        actual = deliveries.refresh_daily_ratios(second_batch, "week 2", lookups, path)
    expected = [
        ("A", july, 30, 60, 0.5),
        ("A", august, 60, 60, 1.0),
        ("A", None, 30, 30, 1.0),
    ]
    assert_rows(actual, expected)


def test_airport_upsert_keeps_latest_valid_record(spark, tmp_path, stop_at_commit):
    def make_batch(*numbered_lines):
        return table(
            spark,
            [(line_id, "f", value) for line_id, value in numbered_lines],
            schemas.LINES,
        )

    # Synthetic lines; ids 11 to 13 are intentionally malformed.
    newer = make_batch(
        (10, '1,"New",,,,,,,,,'), (11, '1,"Cut, short,,,,,,,,,,'), (14, " ")
    )
    older = make_batch(
        (1, '1,"Old","Town",,,,,,,,'), (2, '2,"Wide",,,,,5N,,,,,"extra"')
    )
    older = older.union(
        make_batch((12, 'x,"No id",,,,,,,,,'), (13, '3,"Ten, only",,,,,,,,'))
    )
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    deliveries.upsert_airport_batch(newer, *paths)
    with stop_at_commit(after_publishing=True):
        deliveries.upsert_airport_batch(older, *paths)
    actual = deliveries.upsert_airport_batch(older, *paths)
    current = actual.select("Id", "Name", "City", "line_id")
    assert_rows(current, [(1, "New", None, 10), (2, "Wide", None, 2)])
    assert_rows(
        StoredTable(spark, paths[1]).read().select("line_id"), [(11,), (12,), (13,)]
    )
