"""Test reports against hand-calculated results for small, synthetic edge cases."""

from datetime import date, datetime, timedelta

import pytest

from tallyloom.queries.catalog import all_queries
from tallyloom.sources.schemas import BROADCAST_LOG
from tests.compare import assert_rows
from tests.warehouse import make_weblog_line, write_warehouse

SPOT, SHOW = 1, 2
LOOKUPS = {
    "log_identifiers": [(1, "A", 1), (1, "Old name", 0)],
    "cd_program_class": [(SPOT, "COM ", None), (SHOW, "SHW", None)],
    "cd_closed_caption": [(1, "ON", 1, None, None)] * 2 + [(2, "OFF", 0, None, None)],
}


def july(day: int, *time_parts: int) -> date:
    return datetime(2023, 7, day, *time_parts) if time_parts else date(2023, 7, day)


def at(seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def make_log_entry(class_id: int, seconds: int | None, **overrides) -> dict:
    duration = None if seconds is None else f"00:{seconds // 60:02}:{seconds % 60:02}"
    defaults = {
        "LogServiceID": 1,
        "LogFileID": 9,
        "ProgramClassID": class_id,
        "Duration": duration,
    }
    return defaults | overrides


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, entries=(), requests=(), **tables):
        log_rows = (
            {"BroadcastLogID": log_id} | row for log_id, row in enumerate(entries)
        )
        tables["broadcast_logs"] = [
            tuple(map(row.get, BROADCAST_LOG)) for row in log_rows
        ]
        tables["weblog_july"] = [
            (line_id, "log", line) for line_id, line in enumerate(requests)
        ]
        return all_queries()[name](spark, write_warehouse(tmp_path, LOOKUPS | tables))

    return run_report


def test_totals_are_sorted_descending_with_nulls_last(report):
    counts = {"A": None, "B": -1, None: 5, "C": 5, "D": 9}
    rows = [(state, "Red", count) for state, count in counts.items()]
    assert report("sorted_color_totals", candy_counts=rows).collect() == rows[::-1]


VISITS = [
    make_weblog_line("a", 0, "/in"),
    make_weblog_line("a", 1800, "/on"),
    make_weblog_line("a", 3601, "/in"),
    make_weblog_line("a", 3601, "/in"),
    make_weblog_line("b", 7, "/z"),
    make_weblog_line("b", 7, "/y"),
]


def test_session_ends_only_when_gap_exceeds_1800_seconds(report):
    expected = [
        ("a", at(0), at(1800), "/in", "/on", 2, 2),
        ("a", at(3601), at(3601), "/in", "/in", 2, 1),
        ("b", at(7), at(7), "/y", "/z", 2, 2),
    ]
    assert_rows(report("host_sessions", requests=VISITS), expected)


def test_reloading_the_landing_page_is_still_a_bounce(report):
    assert_rows(
        report("landing_pages", requests=VISITS),
        [("/in", 2, 1, 0.5), ("/y", 1, 0, 0.0)],
    )


def test_link_is_broken_only_if_latest_request_failed(report):
    requests = [
        make_weblog_line("a", 1, "/mended", "/", "404"),
        make_weblog_line("a", 2, "/mended", "/", "200"),
        make_weblog_line("a", 3, "/gone", "/", "200"),
        make_weblog_line("a", 4, "/gone", "/", "404"),
        make_weblog_line("a", 5, "/gone", "/", "410"),
        make_weblog_line("a", 6, "/busy", "/", "503"),
        make_weblog_line("a", 7, "/typed", "-", "404"),
    ]
    assert_rows(
        report("broken_links", requests=requests), [("/", "/gone", 3, 2, at(5))]
    )


def test_show_or_sequence_gap_ends_commercial_break(report):
    slots = [(1, SPOT, 10), (2, SPOT, 20), (2, SHOW, 25), (4, SPOT, None)]
    slots += [(5, SHOW, 9), (6, SPOT, 7)]
    entries = [
        make_log_entry(class_id, seconds, SequenceNO=seq)
        for seq, class_id, seconds in slots
    ]
    assert_rows(
        report("commercial_breaks", entries),
        [(9, 1, 2, 35), (9, 4, 1, 0), (9, 6, 1, 7)],
    )


def test_commercial_limit_is_breached_only_above_720_seconds(report):
    entries = [
        *[make_log_entry(SPOT, 720, BroadcastLogID=50, StartTime=july(1, 6, 0))] * 2,
        make_log_entry(SPOT, 61, StartTime=july(1, 7, 59)),
        make_log_entry(SPOT, 720, StartTime=july(1, 8, 10)),
        make_log_entry(SHOW, 900, StartTime=july(1, 8, 30)),
    ]
    assert_rows(
        report("commercial_limit_breaches", entries), [(9, july(1, 8, 0), 721, 1621, 1)]
    )


def test_hourly_feed_totals_aggregate_across_log_files(report):
    spots = [(1, 0, 400), (2, 30, 321), (3, 0, 720), (4, 0, 900)]
    entries = [
        make_log_entry(SPOT, seconds, LogFileID=n, StartTime=july(1, 6, minute))
        for n, minute, seconds in spots
    ]
    result_df = report(
        "feed_limit_breaches", entries, log_feeds=[(1, 70), (2, 70), (3, 71)]
    )
    assert_rows(result_df, [(70, july(1, 6, 0), 721, 721, 1)])


def test_rolling_week_window_spans_seven_days(report):
    airings = [(1, SPOT, 10), (7, SHOW, 30), (8, SPOT, 30), (22, SHOW, 0)]
    entries = [
        make_log_entry(class_id, seconds, LogDate=july(day))
        for day, class_id, seconds in airings
    ]
    expected = [
        (1, july(1), 10, 10, 1.0, None),
        (1, july(7), 10, 40, 0.25, None),
        (1, july(8), 30, 60, 0.5, 1.0),
        (1, july(22), 0, 0, 0.0, None),
    ]
    assert_rows(report("commercial_ratio_rolling_week", entries), expected)


def test_caption_share_counts_only_active_services_without_duplicates(report):
    captions = [(1, 10), (2, 10), (3, 10), (None, 10), (1, None)]
    entries = [
        make_log_entry(SHOW, seconds, LogDate=july(31), ClosedCaptionID=n)
        for n, seconds in captions
    ]
    entries.append(make_log_entry(SHOW, 0, LogDate=date(2023, 8, 1), ClosedCaptionID=1))
    expected = [("A", july(1), 10, 40, 0.25), ("A", date(2023, 8, 1), 0, 0, 0.0)]
    assert_rows(report("caption_share_by_channel", entries), expected)


def test_airtime_is_split_between_producers_and_credits_are_deduplicated(report):
    entries = [make_log_entry(SHOW, 60), make_log_entry(SHOW, 10, LogServiceID=2)]
    credits = [(1, 0, 7), (2, 0, 7), (3, 0, 8), (4, 0, None), (5, 1, 7), (6, 99, 6)]
    result_df = report("producer_airtime", entries, broadcast_producers=credits)
    assert_rows(result_df, [(7, 2, 2, 70, 40.0), (8, 1, 1, 60, 30.0)])


def test_correction_impact_compares_raw_and_latest_records(report):
    entries = [
        *[make_log_entry(SPOT, 20, BroadcastLogID=1, ReceivedAt=july(2, 0))] * 2,
        make_log_entry(SPOT, 20, BroadcastLogID=2, ReceivedAt=None),
        make_log_entry(SHOW, 60, BroadcastLogID=2, ReceivedAt=july(1, 0)),
    ]
    assert_rows(
        report("correction_impact", entries), [("A", 120, 80, 0.5, 0.25, -0.25)]
    )


def test_lateness_counts_calendar_days(report):
    received_times = (
        [july(1, 23, 59, 59)] * 50 + [july(2, 0)] * 49 + [july(31, 0), None]
    )
    entries = [
        make_log_entry(SHOW, 1, LogDate=july(1), ReceivedAt=ts) for ts in received_times
    ]
    assert_rows(report("delivery_lateness", entries), [(1, 100, 0, 0, 1, 30)])
