import fnmatch
import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import clock, fields, numbers, words
from tests.warehouse import table


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a helper that evaluates an expression per input value, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, values, data_type="string"):
        df = table(spark, ((value,) for value in values), f"x {data_type}")
        return dict(
            zip(values, (row[0] for row in df.select(expression("x")).collect()))
        )

    return evaluate_expression


def test_durations_are_parsed_by_position_without_range_check(evaluate):
    expected = {
        "01:02:03": 3723,
        "25:61:61": 93721,
        "00:01:00.9": 60,
        "00.01.00": 60,
        " 0:00:45": 45,
        "00:00:5": 5,
        "00:00:-5": -5,
        **dict.fromkeys(["0:00:30", "00:00", "00:xx:15", "00:00:5.", "", None]),
    }
    assert evaluate(clock.duration_seconds, expected) == expected


def test_timestamp_conversions_ignore_session_time_zone(evaluate):
    seconds = {
        datetime(2023, 3, 12, 2, 30): 1678588200,
        datetime(1969, 12, 31, 23, 59, 58): -2,
        datetime(2286, 11, 20, 17, 46, 39): 9999999999,
    }
    assert evaluate(clock.epoch_seconds, seconds, "timestamp_ntz") == seconds
    timestamps = {epoch: timestamp for timestamp, epoch in seconds.items()}
    assert evaluate(clock.clock_reading, timestamps, "bigint") == timestamps
    days = {-1: date(1969, 12, 31), 86399: date(1970, 1, 1), 86400: date(1970, 1, 2)}
    assert evaluate(clock.utc_day, days, "bigint") == days


def test_fractional_seconds_are_floored_before_1970(evaluate):
    expected = {datetime(1969, 12, 31, 23, 59, 58, 700000): -2}
    assert evaluate(clock.epoch_seconds, expected, "timestamp_ntz") == expected


def test_parse_wide_int(evaluate):
    expected = {" 7 ": 7, "+007": 7, "-" + "9" * 24: Decimal("-" + "9" * 24)}
    expected |= dict.fromkeys(
        ["1" * 25, "1.0", "1e3", "1_000", " ", "\t1", "1\n", "٣", None]
    )
    assert evaluate(numbers.parse_wide_int, expected) == expected


def test_parse_decimal(evaluate):
    expected = {" -1.5e2 ": -150.0, ".5": 0.5, "5.": 5.0}
    expected |= dict.fromkeys(["NaN", "inf", "1d", "0x10", "1,000", ".", "", None])
    assert evaluate(numbers.parse_decimal, expected) == expected


def test_safe_ratio_handles_zero_and_null_denominators(evaluate):
    def evaluate_with_default(default):
        return evaluate(
            lambda x: numbers.safe_ratio(F.lit(1), x, default), [4, 0, None], "int"
        )

    assert evaluate_with_default(None) == {4: 0.25, 0: None, None: None}
    assert evaluate_with_default(0) == {4: 0.25, 0: 0.0, None: 0.0}


def test_split_quoted_matches_reference_on_all_short_lines(evaluate):
    def reference_split(line):
        offsets = [
            i
            for i, char in enumerate(line)
            if char == "," and line[i:].count('"') % 2 == 0
        ]
        return [line[a + 1 : b] for a, b in zip([-1, *offsets], [*offsets, len(line)])]

    lines = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product(',"é', repeat=size)
    ]
    assert evaluate(fields.split_quoted, lines) == {
        line: reference_split(line) for line in lines
    }


def test_split_quoted_handles_very_long_lines(evaluate):
    many_fields = ",".join(['"a,b"'] * 100_000)
    long_field = '"a"' * 100_000
    field_counts = evaluate(
        lambda x: F.size(fields.split_quoted(x)), [many_fields, long_field]
    )
    assert list(field_counts.values()) == [100_000, 1]


@pytest.mark.parametrize("separator", ["|", " ", "\t", "."])
def test_separators_are_literal(evaluate, separator):
    line = separator.join(["", "a", "", "b", ""])
    actual = evaluate(lambda x: fields.split_text(x, separator), [line])
    assert actual == {line: ["", "a", "", "b", ""]}


@pytest.mark.parametrize("pattern", ["*.txt", "a_?.txt", "100%*"])
def test_glob_patterns(evaluate, pattern):
    names = ["a.txt", "a.TXT", "a.txt.bak", "a_1.txt", "ab1.txt", "100%.md", "1000.md"]
    expected = {name: fnmatch.fnmatchcase(name, pattern) for name in names}
    assert evaluate(lambda x: fields.matches_glob(x, pattern), names) == expected


def test_tokenizer_extracts_leading_letters_of_each_token(evaluate):
    text = "The cat,  CAT's\r\n(hidden) well-known 42 café été 'tis a\tb c’d"
    letters_only = ["the", "cat", "cat", "well", "caf", "a", "c"]
    assert evaluate(lambda x: words.words_in(x, words.LETTERS), [text]) == {
        text: letters_only
    }
    with_apostrophes = ["the", "cat", "cat's", "well", "caf", "'tis", "a", "c"]
    assert evaluate(words.words_in, [text, ""]) == {text: with_apostrophes, "": []}
