"""Parse web access log lines into requests.

A valid request has exactly eight tab-separated fields, a non-empty host, and a time of 1 to 10
digits (Unix epoch seconds). Every other line is either a header or malformed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import prevent_filter_pushdown
from tallyloom.functions.clock import clock_reading, utc_day
from tallyloom.functions.fields import split_text
from tallyloom.functions.numbers import parse_digits

FIELDS = ("host", "logname", "time", "method", "url", "response", "bytes", "referer")


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "_fields", prevent_filter_pushdown(split_text("value", "\t"))
    )


def _field(name: str) -> Column:
    return F.get("_fields", FIELDS.index(name))


def _is_request() -> Column:
    has_valid_time = _field("time").rlike(r"\A[0-9]{1,10}\z")
    return (F.size("_fields") == len(FIELDS)) & (_field("host") != "") & has_valid_time


def parse_requests(lines: DataFrame) -> DataFrame:
    """Filter to valid requests and replace ``value`` with the parsed fields.

    ``time`` and ``bytes`` are numeric, with ``bytes`` null if it cannot be parsed. The other fields
    remain raw strings.
    """
    fields = {name: _field(name) for name in FIELDS}
    fields["time"] = fields["time"].try_cast("bigint")
    fields["bytes"] = parse_digits(fields["bytes"], 1, 12)
    return (
        _split(lines).filter(_is_request()).withColumns(fields).drop("_fields", "value")
    )


def request_day() -> Column:
    """Return the UTC date of a parsed request, regardless of its source file."""
    return utc_day("time").alias("request_day")


def typed_requests(lines: DataFrame) -> DataFrame:
    """Parse requests into the storage schema: timestamps, numbers and nulls for missing values."""

    def null_if_missing(name: str) -> Column:
        return F.when(~F.col(name).isin("", "-"), F.col(name)).alias(name)

    return parse_requests(lines).select(
        *(name for name in lines.columns if name != "value"),
        "host",
        null_if_missing("logname"),
        clock_reading("time").alias("request_time"),
        "method",
        "url",
        parse_digits("response", 3, 3).cast("int").alias("response"),
        "bytes",
        null_if_missing("referer"),
        request_day(),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither valid requests nor headers."""
    is_header = (_field("host") == "host") & _field("bytes").eqNullSafe("bytes")
    return _split(lines).filter(~_is_request() & ~is_header).drop("_fields")
