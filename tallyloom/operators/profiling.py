"""Column profiling. Each profile scans the table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyloom.functions import as_column
from tallyloom.functions.numbers import parse_decimal, sum_or_zero
from tallyloom.operators import sketches
from tallyloom.operators.ranking import descending_order, top_k_per_group
from tallyloom.operators.sets import union_with_source_label

_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _unpivot_stats(stats: Mapping[str, Mapping[str, Column]]) -> Column:
    """Unpivot a wide row of statistics into one row per profiled column."""
    structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            *(value.alias(stat_name) for stat_name, value in column_stats.items()),
        )
        for name, column_stats in stats.items()
    )
    return F.inline(F.array(*structs))


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the position and type of every column in the given tables, with each table's row count."""

    def describe_table(table: DataFrame) -> DataFrame:
        stats = {
            name: {"position": F.lit(position), "inferred_type": F.lit(dtype)}
            for position, (name, dtype) in enumerate(table.dtypes, start=1)
        }
        row_count_df = table.agg(F.count("*").alias("row_count"))
        return row_count_df.select(_unpivot_stats(stats), "row_count")

    return union_with_source_label(
        {name: describe_table(df) for name, df in tables.items()}, "table_name"
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's non-null count, mean, sample standard deviation, minimum and maximum.

    Empty strings count as null. For string columns, the mean and standard deviation cover only
    values that parse as decimals. The minimum and maximum are computed in the column's own type,
    then cast to string.
    """
    projections, stats = [], {}
    for index, field in enumerate(df.schema):
        value, number = as_column(field.name), F.lit(None)
        if isinstance(field.dataType, StringType):
            value, number = F.nullif(value, F.lit("")), parse_decimal(value)
        elif isinstance(field.dataType, NumericType):
            number = value
        value_name = f"value_{index}"
        number_name = f"number_{index}"
        projections += [
            value.alias(value_name),
            number.cast("double").alias(number_name),
        ]
        stats[field.name] = {
            "non_null": F.count(value_name),
            "mean": F.avg(number_name),
            "stddev": F.stddev_samp(number_name),
            "min_value": _cast_to_string(F.min(value_name), field.dataType),
            "max_value": _cast_to_string(F.max(value_name), field.dataType),
        }
    return df.select(*projections).select(_unpivot_stats(stats))


def add_data_types(profile: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``data_type`` to a profile by looking up each ``column_name`` in the schema of ``df``."""
    type_map = F.create_map(
        *(F.lit(text) for name_and_type in df.dtypes for text in name_and_type)
    )
    return profile.withColumn("data_type", type_map[F.col("column_name")])


def _cast_to_string(value: Column, dtype: DataType) -> Column:
    text = value.cast("string")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.substring(text, 1, _TIMESTAMP_LENGTH)
    return text


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """Return each column's ``k`` most frequent values as strings, with distinct and null counts."""
    unpivoted = _unpivot_stats(
        {name: {"value": as_column(name).cast("string")} for name in columns}
    )
    counts = (
        df.select(unpivoted)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("occurrences"))
    )
    is_null = F.col("value").isNull()
    summary = counts.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        sum_or_zero("occurrences", where=is_null).alias("null_rows"),
    )
    # Null is ranked last and dropped afterwards, so that both branches share one scan and shuffle.
    order = [is_null, *descending_order("occurrences", "value")]
    most_frequent = top_k_per_group(counts, ["column_name"], order, k).filter(~is_null)
    return most_frequent.join(summary, "column_name")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``rows``, ``min_value``, one column per percentile (such as ``p50``), and
    ``max_value``.

    A percentile is the smallest value with at least that percentage of the group at or below it.
    Nulls are skipped. Rows are aggregated into a histogram first, so a task sorts only a group's
    distinct values. For columns of unbounded cardinality use :func:`approximate_percentiles`.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("count").over(running_window),
            "_rows": F.sum("count").over(full_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_rank = F.col("_reached") * 100 >= F.col("_rows") * percent
        return F.min(F.when(meets_rank, F.col(value_col))).alias(f"p{percent}")

    return cumulative.groupBy(*keys).agg(
        F.sum("count").alias("rows"),
        F.min(value_col).alias("min_value"),
        *map(percentile, percents),
        F.max(value_col).alias("max_value"),
    )


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int] = (10, 90)
) -> DataFrame:
    """Return each column's non-null count and, if numeric, its min, max and KLL sketch percentiles.

    Each percentile is a value from the column, with a rank error below 0.1% of the count. The
    statistics are integers if all the columns are integral, and doubles otherwise.
    """
    types = [field.dataType for field in df.select(*map(as_column, columns)).schema]
    sketch_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in types)
        else "double"
    )
    quantile_function = f"kll_sketch_get_quantile_{sketch_type}"
    aggregates, stats = {}, {}
    for index, name in enumerate(columns):
        is_numeric = isinstance(types[index], NumericType)
        value = (as_column(name) if is_numeric else F.lit(None)).cast(sketch_type)
        aggregates |= {
            f"count_{index}": sketches.exact_count(name),
            f"min_{index}": sketches.MergeableAggregate(F.min(value), F.min),
            f"max_{index}": sketches.MergeableAggregate(F.max(value), F.max),
            f"sketch_{index}": sketches.quantile_sketch(value, sketch_type),
        }
        non_null_count = F.col(f"count_{index}")
        percentiles = {
            f"p{percent}": F.when(
                F.col(f"min_{index}").isNotNull(),
                F.call_function(
                    quantile_function, f"sketch_{index}", F.lit(percent / 100)
                ),
            )
            for percent in percents
        }
        stats[name] = {
            "non_null": non_null_count,
            "min_value": F.col(f"min_{index}"),
            **percentiles,
            "max_value": F.col(f"max_{index}"),
        }
    return sketches.tree_aggregate(df, aggregates).select(_unpivot_stats(stats))


def approximate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null and null counts, and its approximate distinct count."""
    aggregates = {"rows": sketches.exact_count(F.lit(1))}
    stats = {}
    for index, name in enumerate(df.columns):
        aggregates[f"count_{index}"] = sketches.exact_count(name)
        aggregates[f"sketch_{index}"] = sketches.distinct_sketch(name)
        non_null_count = F.col(f"count_{index}")
        stats[name] = {
            "non_null": non_null_count,
            "null_rows": F.col("rows") - non_null_count,
            "distinct_values": F.least(
                F.hll_sketch_estimate(f"sketch_{index}"), non_null_count
            ),
        }
    return sketches.tree_aggregate(df, aggregates).select(_unpivot_stats(stats))
