"""Helpers for printing job reports to stdout."""

from pyspark.sql import DataFrame

_CELL_WIDTH = 80


def show(title: str, df: DataFrame, num_rows: int = 20) -> None:
    """Print a title and the first rows of a DataFrame."""
    print(title)
    df.show(num_rows, truncate=_CELL_WIDTH)


def show_schema(title: str, df: DataFrame) -> None:
    """Print a title and a DataFrame's schema."""
    print(title)
    df.printSchema()


def show_value(title: str, value: object) -> None:
    """Print a title and a single value."""
    print(f"{title}: {value}")
