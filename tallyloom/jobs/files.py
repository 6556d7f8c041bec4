"""Dataset-independent jobs for inspecting, importing and exporting files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.profiling import list_columns
from tallyloom.operators.ranking import add_global_row_number
from tallyloom.operators.sets import union_with_source_label
from tallyloom.sources.delimited import read_table_set
from tallyloom.sources.sinks import (
    validate_no_path_overlap,
    write_csv,
    write_json,
    write_table,
)

# RFC 4180: quotes are escaped by doubling, backslashes are literal, quoted fields may span lines.
_PORTABLE_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}


def describe_files(
    spark: SparkSession, paths: Mapping[str, str], **read_options
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read named delimited files with headers. Return the tables and a report of column types.

    ``read_options`` are passed to :func:`~tallyloom.sources.delimited.read_table_set`.
    """
    tables = read_table_set(spark, paths, **read_options)
    return tables, list_columns(tables)


def import_lines(
    spark: SparkSession, input_path: str, table_path: str, *, first_id: int = 0
) -> DataFrame:
    """Import text files into a table of ``line_id``, ``file_name`` and ``value``.

    Ids are sequential from ``first_id`` across files in path order, so line order is recoverable
    however the table is partitioned. Use a higher ``first_id`` for later batches. Only the row
    counts per input split are sorted, never the text.
    """
    validate_no_path_overlap(spark, table_path, input_path)
    # Row ids are deterministic for the same input splits, so both scans assign the same ids.
    raw_lines = spark.read.text(input_path).select(
        F.monotonically_increasing_id().alias("scan_id"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        "value",
    )
    split_keys = ["file_path", "file_block_start"]
    split_sizes = raw_lines.groupBy(*split_keys).agg(
        F.min("scan_id").alias("first"), F.count("*").alias("rows")
    )
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    offsets = add_global_row_number(
        split_sizes, [F.asc(key) for key in split_keys], weight="rows"
    ).select(
        *split_keys,
        F.url_decode(encoded_name).alias("file_name"),
        (F.col("running_weight") - F.col("rows") - F.col("first")).alias("offset"),
    )
    line_id = (F.col("scan_id") + F.col("offset") + first_id).alias("line_id")
    lines = raw_lines.join(broadcast_if_small(offsets), split_keys).select(
        line_id, "file_name", "value"
    )
    return write_table(lines, table_path, mode="overwrite")


def export_table(
    df: DataFrame,
    output_path: str,
    *,
    replace: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Export a table to ``csv/`` and ``json/``, and return the rows read back from each format.

    JSON round-trips every value. CSV trims strings and can't distinguish empty strings from null.
    Fails if the export already exists, unless ``replace`` is set.
    """
    mode = "overwrite" if replace else "error"
    csv_path = f"{output_path}/csv"
    json_path = f"{output_path}/json"
    write_csv(df, csv_path, mode=mode, max_files=max_files, **_PORTABLE_CSV_OPTIONS)
    write_json(df, json_path, mode=mode, max_files=max_files)
    spark = df.sparkSession
    exports_by_format = {
        "csv": spark.read.schema(df.schema)
        .options(**_PORTABLE_CSV_OPTIONS)
        .csv(csv_path, multiLine=True),
        "json": spark.read.schema(df.schema).json(json_path),
    }
    return union_with_source_label(exports_by_format, "file_format")
