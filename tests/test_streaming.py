"""Test that streams of synthetic data recover from mid-batch failures without loss or duplicates."""

import os
import time
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyloom.plans.broadcast import Lookups
from tallyloom.sources import schemas
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming import distinct, sessions, totals
from tallyloom.streaming.folders import watch_csv, watch_parquet, read_text_stream
from tests.compare import (
    assert_rows,
    count_rows_scanned,
    count_rows_shuffled,
    count_rows_written,
)
from tests.warehouse import WEBLOG_HEADER, log, make_weblog_line, table

LOG_HEADER = ",".join(schemas.BROADCAST_LOG)


class StreamInputFolder:
    """A streaming source folder that receives sequentially numbered files."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder, self.path = folder, str(folder)

    def receive(self, *lines: str) -> None:
        file_index = len(list(self.folder.iterdir()))
        (self.folder / f"{file_index}.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )


@pytest.fixture
def inbox(tmp_path) -> StreamInputFolder:
    return StreamInputFolder(tmp_path / "inbox")


@pytest.fixture
def replay(spark, tmp_path, stop_at_commit):
    """Run a stream, add input files, inject a failure at the next commit, then restart it."""

    def run(start_query, add_input, *, after_publishing):
        path = str(tmp_path / "table")
        start_query(path).awaitTermination()
        add_input()
        with stop_at_commit(after_publishing=after_publishing):
            start_query(path).awaitTermination()
        start_query(path).awaitTermination()
        return StoredTable(spark, path).read()

    return run


def test_word_counts(spark, inbox, replay):
    inbox.receive("The cat", "", "the CAT's hat")
    counts = replay(
        lambda path: totals.maintain_word_counts(
            read_text_stream(spark, inbox.path), path
        ),
        lambda: inbox.receive("the end"),
        after_publishing=True,
    )
    assert_rows(counts, Counter("the the the cat cat's hat end".split()).items())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_color_totals(spark, inbox, replay):
    inbox.receive("State,Color,Count", "CA,Red,5", ",Red,1", "NV,Blue,")
    actual = replay(
        lambda path: totals.maintain_color_totals(
            watch_csv(spark, inbox.path, schemas.COLOR_COUNTS), path
        ),
        lambda: inbox.receive("State,Color,Count", "CA,Red,-2", '"",Red,2147483647'),
        after_publishing=False,
    )
    assert_rows(
        actual, [("CA", "Red", 2, 3), (None, "Red", 2, 2**31), ("NV", "Blue", 1, None)]
    )


def test_stream_fails_on_header_mismatch(spark, inbox, tmp_path):
    inbox.receive("Color,State,Count", "Red,CA,5")
    color_counts = watch_csv(spark, inbox.path, schemas.COLOR_COUNTS)
    with pytest.raises(Exception, match="header does not conform"):
        totals.maintain_color_totals(
            color_counts, str(tmp_path / "table")
        ).awaitTermination()


def test_commercial_ratios(spark, inbox, replay):
    lookups = Lookups(
        table(spark, [(1, "A", 1), (2, None, 1), (3, "Old", 0)], schemas.CHANNELS),
        table(spark, [], schemas.CATEGORIES),
        table(spark, [(1, "COM ", None)], schemas.PROGRAM_CLASSES),
    )
    logs = watch_csv(spark, inbox.path, schemas.BROADCAST_LOG)
    inbox.receive(
        LOG_HEADER, "1,,1,,1,,,00:00:30", "2,,2,,1,,,bad", "3,,3,,1,,,00:00:30"
    )
    actual = replay(
        lambda path: totals.maintain_commercial_ratios(logs, lookups, path),
        lambda: inbox.receive(LOG_HEADER, "4,,1,,9,,,00:01:30"),
        after_publishing=True,
    )
    assert_rows(actual, [("A", 30, 120, 0.25), (None, 0, 0, 0.0)])


def test_late_event_updates_its_hourly_window(spark, inbox, replay):
    next_year = 365 * 86400
    inbox.receive(
        WEBLOG_HEADER,
        make_weblog_line("a", 10),
        make_weblog_line("a", next_year, size="-"),
        "cut\t-",
    )
    actual = replay(
        lambda path: totals.maintain_hourly_traffic(
            read_text_stream(spark, inbox.path), path
        ),
        lambda: inbox.receive(make_weblog_line("b", 3599, response="404", size="9")),
        after_publishing=False,
    )
    assert_rows(
        actual, [(datetime(1970, 1, 1), 2, 1, 10), (datetime(1971, 1, 1), 1, 0, 0)]
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_late_event_merges_two_sessions_across_midnight(
    spark, inbox, replay, after_publishing
):
    midnight = 86400
    inbox.receive(
        make_weblog_line("a", midnight - 1000),
        make_weblog_line("a", midnight + 2600),
        make_weblog_line("b", 0),
    )
    actual = replay(
        lambda path: sessions.maintain_sessions(
            read_text_stream(spark, inbox.path), path
        ),
        lambda: inbox.receive(
            make_weblog_line("a", midnight + 800),
            make_weblog_line("a", midnight + 4401),
        ),
        after_publishing=after_publishing,
    )
    assert_rows(
        actual,
        [
            (
                "a",
                datetime(1970, 1, 1, 23, 43, 20),
                datetime(1970, 1, 2, 0, 43, 20),
                3,
                3,
            ),
            (
                "a",
                datetime(1970, 1, 2, 1, 13, 21),
                datetime(1970, 1, 2, 1, 13, 21),
                1,
                1,
            ),
            ("b", datetime(1970, 1, 1), datetime(1970, 1, 1), 1, 1),
        ],
    )


def test_common_host_is_reported_once(spark, tmp_path, inbox, replay):
    other_inbox = StreamInputFolder(tmp_path / "other")
    inbox.receive(WEBLOG_HEADER, "early\tx", "late\tx", "lonely\tx", "")
    other_inbox.receive(WEBLOG_HEADER, "early\ty")
    streams = read_text_stream(spark, inbox.path), read_text_stream(
        spark, other_inbox.path
    )
    actual = replay(
        lambda path: distinct.report_common_hosts(*streams, path),
        lambda: other_inbox.receive("early\tz", "late\tz", "late", "Lonely", "\tz"),
        after_publishing=True,
    )
    assert_rows(actual, [("early",), ("late",), ("",)])


def test_log_deduplication_drops_duplicates_and_keeps_corrections(spark, inbox, replay):
    logs = watch_csv(spark, inbox.path, schemas.BROADCAST_LOG)
    inbox.receive(LOG_HEADER, "1,1", "1,1", "2,")
    actual = replay(
        lambda path: distinct.ingest_deduplicated_logs(logs, path),
        lambda: inbox.receive(LOG_HEADER, "1,1", "1,2", "2,", "3,1"),
        after_publishing=True,
    )
    assert_rows(
        actual.select("BroadcastLogID", "SequenceNO"),
        [(1, 1), (1, 2), (2, None), (3, 1)],
    )


@pytest.mark.parametrize("kind", ["text", "csv", "parquet"])
def test_file_with_month_old_mtime_is_processed(spark, inbox, tmp_path, kind):
    reader = {"csv": watch_csv, "parquet": watch_parquet}.get(kind)
    schema = {"value": "string"}
    lines = (
        reader(spark, inbox.path, schema)
        if reader
        else read_text_stream(spark, inbox.path)
    )
    path = str(tmp_path / "table")
    for word, age_days in (("fresh", 0), ("late", 30)):
        file = inbox.folder / word
        if kind == "parquet":
            pq.write_table(pa.table({"value": [word]}), file)
        else:
            file.write_text(f"value\n{word}\n" if kind == "csv" else f"{word}\n")
        os.utime(file, (time.time() - age_days * 86400,) * 2)
        totals.maintain_word_counts(lines, path).awaitTermination()
    assert_rows(StoredTable(spark, path).read(), [("fresh", 1), ("late", 1)])


@pytest.fixture
def grow(spark, tmp_path, inbox, configure):
    """Run a stream on a large batch followed by a small one, and return its output table."""

    def run(start_query, large_batch, small_batch) -> StoredTable:
        path = str(tmp_path / "table")
        for lines in (large_batch, small_batch):
            inbox.receive(*lines)
            start_query(path).awaitTermination()
        configure({"spark.sql.adaptive.enabled": False})
        return StoredTable(spark, path)

    return run


def test_small_batch_writes_only_changed_counts(spark, inbox, grow):
    words = [
        str(n).translate(str.maketrans("0123456789", "abcdefghij"))
        for n in range(20_000)
    ]
    lines = read_text_stream(spark, inbox.path)
    stored = grow(
        lambda path: totals.maintain_word_counts(lines, path), words, ["bc new"]
    )
    assert count_rows_written(stored.path, version=2) == 2


def test_small_batch_writes_only_new_common_hosts(spark, inbox, grow, monkeypatch):
    monkeypatch.delattr(StoredTable, "_scan")
    lines = read_text_stream(spark, inbox.path)
    streams = lines.filter("value LIKE '%1'"), lines.filter("value LIKE '%2'")
    large_batch = [f"h{n}\t{side}" for n in range(10_000) for side in (1, 2)] + [
        "new\t1"
    ]
    small_batch = ["h7\t2", "new\t2"]
    stored = grow(
        lambda path: distinct.report_common_hosts(*streams, path),
        large_batch,
        small_batch,
    )
    assert [count_rows_written(stored.path, version) for version in (1, 2)] == [
        10_000,
        1,
    ]


def test_small_log_batch_avoids_full_scan_and_rewrite(spark, inbox, grow):
    logs = watch_csv(spark, inbox.path, schemas.BROADCAST_LOG)
    large_batch = [LOG_HEADER, *(f"{n},1,,,,,,,,,," for n in range(200_000))]
    small_batch = [LOG_HEADER, "5,1", "5,2", "199999,2"]
    stored = grow(
        lambda path: distinct.ingest_deduplicated_logs(logs, path),
        large_batch,
        small_batch,
    )
    assert count_rows_written(stored.path, version=2) == 2
    incoming = log(spark, [{"BroadcastLogID": 5}, {"BroadcastLogID": 199_999}])
    assert (
        0
        < count_rows_scanned(
            distinct.find_rows_with_matching_ids(stored.read(), incoming)
        )
        < 20_000
    )


def test_deduplication_shuffles_incoming_rows_once_and_stored_rows_only_on_id_match(
    spark, inbox, grow, planned_as_large, monkeypatch
):
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path):
        shuffled_row_counts.append(count_rows_shuffled(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    logs = watch_csv(spark, inbox.path, schemas.BROADCAST_LOG)
    even, odd = (
        [LOG_HEADER, ",1", *(f"{n},1" for n in range(start, 2000, 2))]
        for start in (0, 1)
    )
    stored = grow(
        lambda path: distinct.ingest_deduplicated_logs(logs, path),
        even,
        [*odd, "4,1", "6,2"],
    )
    assert [count_rows_written(stored.path, version) for version in (1, 2)] == [
        1001,
        1001,
    ]
    assert len(shuffled_row_counts) == 2 and 1000 < max(shuffled_row_counts) < 1010


def test_small_request_batch_avoids_full_scan_and_rewrite(spark, inbox, grow):
    lines = read_text_stream(spark, inbox.path)
    large_batch = [make_weblog_line(f"h{n}", n) for n in range(100_000)]
    stored = grow(
        lambda path: sessions.maintain_sessions(lines, path),
        large_batch,
        [make_weblog_line("h9", 500)],
    )
    assert count_rows_written(stored.path, version=2) == 2
    (extended_session,) = stored.read().filter("host = 'h9'").collect()
    incoming = table(spark, [extended_session], dict(stored.read().dtypes))
    merge_candidates = sessions.sessions_in_reach(
        spark.read.parquet(f"{stored.path}/data/*"), incoming, 1800
    )
    assert (
        extended_session.requests == 2
        and 0 < count_rows_scanned(merge_candidates) < 10_000
    )
