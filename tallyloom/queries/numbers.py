"""Queries on files of tab-separated integers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.fields import split_text
from tallyloom.plans import numbers
from tallyloom.sources.tables import load_table

TOKENS = """(
    SELECT file_name, line_id, nullif(piece, '') AS token,
        CASE WHEN regexp_full_match(piece, ' *[+-]?[0-9]{1,24} *')
            THEN trim(piece)::DECIMAL(38, 0) END AS number
    FROM (SELECT *, unnest(string_split(value, chr(9))) AS piece FROM number_lines)
)"""


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "number_lines")


def sum_delimited_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sum of all numbers, with counts of valid and invalid tokens."""
    return numbers.grand_total(_load_lines(spark, data_dir))


SUM_DELIMITED_NUMBERS_SQL = f"""
    SELECT sum(number) AS total, count(number) AS numbers, count(token) - numbers AS bad_tokens
    FROM {TOKENS}
"""


def number_file_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the numbers in each file. The total is null if the file has an invalid token."""
    return numbers.file_totals(_load_lines(spark, data_dir))


NUMBER_FILE_SUMS_SQL = f"""
    SELECT file_name, count(number) AS numbers, count(token) - numbers AS bad_tokens,
        CASE WHEN bad_tokens = 0 THEN sum(number) END AS total,
        min(line_id) FILTER (token IS NOT NULL AND number IS NULL) AS first_bad_line_id
    FROM {TOKENS} GROUP BY file_name
"""


def number_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the sum of all numbers."""
    return sum_delimited_numbers(spark, data_dir).select("total")


NUMBER_TOTAL_SQL = f"SELECT sum(number) AS total FROM {TOKENS}"


def parsed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with its parsed integer value, or null if it is invalid."""
    tokens = numbers.parse_tokens(_load_lines(spark, data_dir))
    return tokens.dropna(subset=["token"]).select("line_id", "token", "number")


PARSED_TOKENS_SQL = (
    f"SELECT line_id, token, number FROM {TOKENS} WHERE token IS NOT NULL"
)


def fields_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tab-separated fields in each line, including empty fields."""
    field_count = F.size(split_text("value", "\t")).alias("field_count")
    return _load_lines(spark, data_dir).select("line_id", field_count)


FIELDS_PER_LINE_SQL = (
    f"SELECT line_id, count(*)::INT AS field_count FROM {TOKENS} GROUP BY line_id"
)
