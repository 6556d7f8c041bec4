"""Exact sums of the integers in delimited lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import split_text
from tallyloom.functions.numbers import parse_wide_int


def parse_tokens(
    lines: DataFrame, separator: str = "\t", *, strict: bool = False
) -> DataFrame:
    """Explode ``value`` into one row per non-empty ``token`` and its ``number`` (null if invalid).

    A line without tokens produces one row with a null token, so that blank files are retained. With
    ``strict``, an invalid token fails the job with an error message that includes the token.
    """
    tokens = F.array_remove(split_text("value", separator), "")
    return (
        lines.withColumn("token", F.explode_outer(tokens))
        .withColumn("number", parse_wide_int("token", strict=strict))
        .drop("value")
    )


def _token_counts() -> list[Column]:
    valid_count = F.count("number")
    return [
        valid_count.alias("numbers"),
        (F.count("token") - valid_count).alias("bad_tokens"),
    ]


def grand_total(
    lines: DataFrame, separator: str = "\t", *, strict: bool = False
) -> DataFrame:
    """Return one row with the ``total`` of all numbers and the valid and invalid token counts."""
    tokens = parse_tokens(lines, separator, strict=strict)
    return tokens.agg(F.sum("number").alias("total"), *_token_counts())


def file_totals(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """Sum the numbers in each file.

    A file with an invalid token gets a null total and the ID of its first invalid line.
    """
    is_invalid = F.col("token").isNotNull() & F.col("number").isNull()
    first_bad_line = F.min(F.when(is_invalid, F.col("line_id")))
    return (
        parse_tokens(lines, separator)
        .groupBy("file_name")
        .agg(
            *_token_counts(),
            F.when(first_bad_line.isNull(), F.sum("number")).alias("total"),
            first_bad_line.alias("first_bad_line_id"),
        )
    )
