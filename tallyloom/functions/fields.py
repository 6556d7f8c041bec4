"""Expressions for parsing and formatting raw delimited lines."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName, as_column

# A field is any mix of unquoted text and complete quoted segments, terminated by a comma. The
# second pattern handles lines with an odd number of quotes, treating the first as unmatched.
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_UNBALANCED_QUOTE_FIELD_PATTERN = r'((?:\A[^"]*+")?+(?:[^",]++|"[^"]*+")*+),'

# A field as the CSV parser reads it: an optional quoted segment with escapes, then text to a comma.
CSV_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|(?!"))[^,]*+'

# The CSV parser fails on lines with more fields than this. Such lines have at least as many bytes.
_MAX_PARSER_COLUMNS = 20_480


def parse_csv(
    line: ColumnOrName, schema: str, num_fields: int, **options: str
) -> Column:
    """Parse the first ``num_fields`` fields of a CSV line, tolerating any number of extra fields.

    Very long lines have their extra fields replaced with a single placeholder before parsing, so
    they are still detected as having too many fields.
    """
    line = as_column(line)
    truncated = F.regexp_replace(
        line, rf"(?s)\A((?:{CSV_FIELD_PATTERN},){{{num_fields}}}).*", "$1surplus"
    )
    is_within_limit = F.octet_length(line) < _MAX_PARSER_COLUMNS - 1
    return F.from_csv(
        F.when(is_within_limit, line).otherwise(truncated), schema, options
    )


def split_text(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator, keeping empty tokens."""
    return F.split(text, re.escape(separator))


def split_quoted(line: ColumnOrName) -> Column:
    """Split on commas followed by an even number of double quotes, preserving the quotes.

    The quotes are counted once per line instead of once per comma, so the cost stays linear in
    the length of the line.
    """
    line = as_column(line)
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    terminated = F.concat(line, F.lit(","))
    return F.when(
        quote_count % 2 == 0, F.regexp_extract_all(terminated, F.lit(_FIELD_PATTERN))
    ).otherwise(
        F.regexp_extract_all(terminated, F.lit(_UNBALANCED_QUOTE_FIELD_PATTERN))
    )


def first_field(line: ColumnOrName, separator: str = "\t") -> Column:
    """Return the text before the first separator, or the whole line, without splitting the rest."""
    return F.substring_index(line, separator, 1)


def format_fields(fields: ColumnOrName, *indexes: int, separator: str = ", ") -> Column:
    """Concatenate the array elements at the given zero-based indexes, skipping missing ones."""
    return F.concat_ws(separator, *(F.get(fields, index) for index in indexes))


def starts_and_contains(text: ColumnOrName, prefix: str, substring: str) -> Column:
    """Check whether text starts with ``prefix`` and contains ``substring`` (case-sensitive)."""
    text = as_column(text)
    return text.startswith(prefix) & text.contains(substring)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line contains only whitespace and control characters."""
    return ~as_column(line).rlike(r"[^\x00-\x20]")


def matches_glob(file_name: ColumnOrName, pattern: str) -> Column:
    """Match a file name against a glob, where ``*`` matches any text and ``?`` one character."""
    escaped = re.sub(r"[\\%_]", r"\\\g<0>", pattern)
    return as_column(file_name).like(escaped.replace("*", "%").replace("?", "_"))
