"""Numeric parsing for dirty text, and safe arithmetic that never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName, as_column

DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"

# With at most 24 digits, 10^14 values can be summed without overflowing decimal(38,0).
WIDE_INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,24} *+\z"


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, allowing a sign and padding. Invalid input returns null."""
    return as_column(text).try_cast("int")


def parse_wide_int(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Read an integer of up to 24 digits as decimal(38,0), allowing a sign and outer spaces.

    Other text gives null or, with ``strict``, fails the job with a message that quotes it.
    """
    text = as_column(text)
    parsed = F.when(text.rlike(WIDE_INTEGER_PATTERN), text.try_cast("decimal(38,0)"))
    if strict:
        message = F.concat(F.lit("not an integer: '"), text, F.lit("'"))
        return parsed.when(text.isNotNull(), F.raise_error(message))
    return parsed


def parse_digits(text: ColumnOrName, min_digits: int, max_digits: int) -> Column:
    """Parse a string of ``min_digits`` to ``max_digits`` ASCII digits. Other input returns null."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text.try_cast("bigint")
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal number as a double. Unlike a cast, it rejects ``NaN``, ``inf`` and ``1d``."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Divide, returning ``default`` if the denominator is zero or either operand is null."""
    ratio = F.try_divide(numerator, denominator)
    return ratio if default is None else F.coalesce(ratio, F.lit(float(default)))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. Return 0 if there are no non-null values."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def floor_to_multiple(value: ColumnOrName, step: int) -> Column:
    """Round an integer down (towards negative infinity) to a multiple of ``step``."""
    value = as_column(value).cast("bigint")
    return value - F.pmod(value, F.lit(step))
