"""Column expressions. All run in the JVM and return the same result with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a top-level column name to a Column, treating dots and spaces literally."""
    if isinstance(value, Column):
        return value
    escaped = value.replace("`", "``")
    return F.col(f"`{escaped}`")


def prevent_filter_pushdown(value: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expensive column.

    Spark pushes a filter through a projection by inlining the column's expression into each
    predicate. It doesn't push filters through a generator, so a one-element explode is a barrier.
    """
    return F.explode(F.array(value))
