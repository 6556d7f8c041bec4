"""Readers for comma- and pipe-separated files."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import as_column
from tallyloom.functions.fields import is_blank, parse_csv
from tallyloom.functions.numbers import DECIMAL_PATTERN
from tallyloom.sources.multiline import split_large_files
from tallyloom.sources.schemas import Schema, to_ddl

# Without a timestamp format, Spark infers the duration 01:02:03 as a timestamp on today's date.
# Disabling enforceSchema makes it validate each file's header instead of relying on column order.
_HEADER_CSV_OPTIONS = {
    "header": True,
    "inferSchema": True,
    "enforceSchema": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd",
}

# Maps each declared type that inference can validate to the inferred types it holds losslessly.
_COMPATIBLE_TYPES = {
    "int": {"int"},
    "bigint": {"int", "bigint"},
    "double": {"int", "bigint", "double"},
    "date": {"date"},
}

_PARALLEL_READS = 8


def read_with_schema(
    spark: SparkSession, path: str | list[str], schema: Schema, **options
) -> DataFrame:
    """Read delimited files in one pass, mapping fields to a declared schema by position.

    Missing and malformed fields become null and extra fields are dropped. The files are
    comma-separated and headerless unless overridden by Spark's CSV ``options``. Without options a
    line may have any number of extra fields; with them, ``maxColumns`` applies.
    """
    if not options:
        lines = spark.read.text(path).filter(~is_blank("value"))
        return lines.select(
            F.inline(F.array(parse_csv("value", to_ddl(schema), len(schema))))
        )
    return spark.read.schema(to_ddl(schema)).options(**options).csv(path)


def infer_schema(spark: SparkSession, path: str, **options) -> dict[str, str]:
    """Infer the narrowest type that fits each column of delimited files with a header.

    The types are int, bigint, double, date (exactly ``yyyy-MM-dd``) and string. Times, durations
    and all-null columns remain strings.
    """
    return _infer_column_types(
        spark, *split_large_files(spark, path, _HEADER_CSV_OPTIONS | options)
    )


def _infer_column_types(
    spark: SparkSession, path: str | list[str], options: dict
) -> dict[str, str]:
    inferred = dict(spark.read.options(**options).csv(path).dtypes)
    schema = {
        name: dtype if dtype in ("int", "bigint", "date") else "string"
        for name, dtype in inferred.items()
    }
    # Spark also infers codes such as 07D, NaN and 1,234 as numeric, so validate those columns.
    candidates = [
        name
        for name, dtype in inferred.items()
        if dtype.startswith(("double", "decimal"))
    ]
    if candidates:
        checks = (
            F.bool_and(as_column(name).rlike(DECIMAL_PATTERN)) for name in candidates
        )
        results = read_with_schema(spark, path, schema, **options).agg(*checks).first()
        schema |= {
            name: "double"
            for name, is_numeric in zip(candidates, results)
            if is_numeric
        }
    return schema


def read_delimited(
    spark: SparkSession, path: str, *, known: Schema | None = None, **options
) -> DataFrame:
    """Read files with a header, inferring types as :func:`infer_schema` does.

    Types declared in ``known`` override the inferred ones, so that the output schema doesn't depend
    on the data: small IDs stay 64-bit and the code ``070`` keeps its leading zero. If inference
    finds incompatible values in a declared numeric or date column, the read fails rather than
    converting them to nulls. An unparseable timestamp fails any job that uses its column.

    Inference requires an extra pass over the files. ``inferSchema=False`` skips it: the declared
    types are then applied without validation, and other columns remain strings.

    With ``multiLine``, large files are first split at record boundaries into the scratch directory,
    so that no task has to read an entire large file.
    """
    files, options = split_large_files(spark, path, _HEADER_CSV_OPTIONS | options)
    inferred = _infer_column_types(spark, files, options)
    declared = {name.lower(): dtype for name, dtype in (known or {}).items()}
    schema = {
        name: declared.get(name.lower(), dtype) for name, dtype in inferred.items()
    }
    if str(options["inferSchema"]).lower() == "true":
        _validate_inferred_types(
            read_with_schema(spark, files, inferred, **options), schema, path
        )
    ts_cols = [name for name, dtype in schema.items() if dtype == "timestamp_ntz"]
    df = read_with_schema(
        spark, files, schema | dict.fromkeys(ts_cols, "string"), **options
    )
    return df.withColumns(
        {name: _parse_timestamp_strict(name, path, options) for name in ts_cols}
    )


def _parse_timestamp_strict(
    col_name: str, path: str, options: Mapping[str, object]
) -> Column:
    """Parse a string column as timestamps, using ``timestampNTZFormat`` if set, else ISO 8601."""
    text = as_column(col_name)
    pattern = {key.lower(): value for key, value in options.items()}.get(
        "timestampntzformat"
    )
    if pattern:
        csv_options = {"timestampNTZFormat": pattern, "sep": "\x1f"}
        timestamp = F.from_csv(text, "time timestamp_ntz", csv_options)["time"]
    else:
        timestamp = text.try_cast("timestamp_ntz")
    error_msg = F.concat(
        F.lit(f"{path}: {col_name} should be a date and time but holds "), text
    )
    return F.when(text.isNotNull(), F.coalesce(timestamp, F.raise_error(error_msg)))


def _validate_inferred_types(df: DataFrame, schema: Schema, path: str) -> None:
    for name, dtype in df.dtypes:
        is_compatible = (
            schema[name] not in _COMPATIBLE_TYPES
            or dtype in _COMPATIBLE_TYPES[schema[name]]
        )
        # An all-null column is inferred as string, but is compatible with every type.
        if not is_compatible and not df.filter(as_column(name).isNotNull()).isEmpty():
            raise ValueError(
                f"{path}: {name} should be {schema[name]} but reads as {dtype}"
            )


def read_table_set(
    spark: SparkSession,
    paths: Mapping[str, str],
    *,
    known: Mapping[str, Schema] | None = None,
    separators: Mapping[str, str] | None = None,
    **options,
) -> dict[str, DataFrame]:
    """Read several tables with :func:`read_delimited` and return them keyed by table name.

    ``options`` apply to all tables; ``known`` types and ``separators`` are specified per table.
    """

    def read_table(name: str) -> DataFrame:
        overrides = {"sep": separators[name]} if name in (separators or {}) else {}
        return read_delimited(
            spark, paths[name], known=(known or {}).get(name), **options | overrides
        )

    # Inference is one Spark job per table. Run them concurrently so small jobs overlap the largest.
    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        return dict(
            zip(paths, pool.map(inheritable_thread_target(spark)(read_table), paths))
        )
