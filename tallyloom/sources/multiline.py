"""Split large delimited files with multiline records so that they can be read in parallel.

Spark reads such a file in a single task, because a line alone doesn't show whether it starts inside
a quoted field. This module evaluates blocks of lines in parallel for both initial quote states. A
sequential pass over one summary row per block then resolves the actual states, and thus the record
boundaries. The lines are copied unchanged into splits that start at those boundaries, each with the
file's header, and Spark's reader parses the splits.

Malformed quoting can leave the quote state unknown. No split is made from there until the next line
whose end state is the same for both initial states, as it is for most lines with a quoted field.
"""

import codecs
import re
import warnings
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources import filesystem
from tallyloom.sources.scratch import new_scratch_path, scratch_table

# Files up to the size of a typical input split are read in place.
LARGE_FILE_BYTES = 128 << 20

# Target split size. A split ends at the first block after it has reached this size.
PIECE_BYTES = 32 << 20

_HEADER_BYTES = 1 << 20

_BLOCK_BITS = 16
_BLOCK = ["file_path", "file_block_start", "block"]

_SELECT_FILES = {
    "basepath",
    "modifiedafter",
    "modifiedbefore",
    "pathglobfilter",
    "recursivefilelookup",
}

# Reader options that can affect record boundaries, mapped to the values that are safe for splitting.
_USUAL = {
    "header": {"true"},
    "linesep": {"\n", "\r\n"},
    "encoding": {"utf-8", "us-ascii", "iso-8859-1"},
    "charset": {"utf-8", "us-ascii", "iso-8859-1"},
    "comment": {""},
    "chartoescapequoteescaping": {""},
    "ignoreleadingwhitespace": {"false"},
    "unescapedquotehandling": {"stop_at_delimiter"},
}

_COMPRESSED = (".bz2", ".deflate", ".gz", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")


def split_large_files(
    spark: SparkSession, path: str, options: dict
) -> tuple[str | list[str], dict]:
    """Split large files and return paths and CSV options that yield the same records.

    Only ``multiLine`` reads need this; splits are written to the scratch directory. A file or
    segment whose record boundaries can't be determined reliably is left unsplit, with a warning.
    """
    normalized = {
        key.lower(): str(value) for key, value in options.items() if value is not None
    }
    if normalized.get("multiline", "").lower() != "true":
        return path, options
    listing_options = {
        key: value for key, value in normalized.items() if key in _SELECT_FILES
    }
    listing = spark.read.format("binaryFile").options(**listing_options).load(path)
    files = listing.select("path", "length", "_metadata.file_path").collect()
    large_files = [file for file in files if file.length > LARGE_FILE_BYTES]
    dialect = _get_csv_dialect(normalized)
    split_dirs = {}
    # Partition columns derived from directory names would be lost in a copy.
    if dialect and listing.columns[-1] == "content":
        for ending, headers in _read_headers(
            spark, large_files, normalized.get("linesep")
        ).items():
            split_dirs |= _cut(spark, headers, ending, dialect)
    for file in large_files:
        if file.file_path not in split_dirs:
            warnings.warn(
                f"{file.path} can't be cut safely, so one task reads it", stacklevel=2
            )
    if not split_dirs:
        return path, options
    unsplit = [
        filesystem.escape_glob(file.path)
        for file in files
        if file.file_path not in split_dirs
    ]
    csv_options = {
        key: value for key, value in options.items() if key.lower() not in _SELECT_FILES
    }
    return [*set(split_dirs.values()), *unsplit], csv_options


def _get_csv_dialect(options: Mapping[str, str]) -> tuple[str, str, str] | None:
    """Return the separator, quote and escape if they alone define record boundaries, else None."""
    separator = options.get("sep", options.get("delimiter", ",")).replace(r"\t", "\t")
    dialect = (separator, options.get("quote", '"'), options.get("escape", "\\"))
    is_supported = all(
        options[key].lower() in _USUAL[key] for key in options if key in _USUAL
    )
    return (
        dialect
        if is_supported and all(re.fullmatch(r"[\x01-\x7f]", char) for char in dialect)
        else None
    )


def _read_headers(
    spark: SparkSession, files: Sequence[Row], ending: str | None
) -> dict[str, dict[Row, bytes]]:
    """Return the headers of uncompressed files, grouped by the given or detected line ending."""
    header_pattern = re.compile(rb"([^\r\n]*\r??)(%b)" % (ending or "\r?\n").encode())
    headers = defaultdict(dict)
    for file in files:
        head = filesystem.read_first_bytes(spark, file.path, _HEADER_BYTES)
        match = header_pattern.match(head.removeprefix(codecs.BOM_UTF8))
        if match and match[1].strip() and not file.path.lower().endswith(_COMPRESSED):
            headers[match[2].decode()][file] = match[1]
    return headers


def _ends_in_quotes(line: Column, ending: str, marks: Sequence[str]) -> Column:
    """Return whether a line that starts a record ends inside a quoted field.

    The result is null where the parser follows no simple rule: when an escape follows a closing
    quote or, in a CRLF file, when any text follows one or a bare line feed appears outside quotes.
    """
    separator, quote, escape = (rf"\x{ord(char):02x}" for char in marks)
    escaped = quote * 2 if escape == quote else f"{escape}[{quote}{escape}]?+"
    open_field = f"{quote}(?:[^{quote}{escape}]++|{escaped})*+"
    unquoted = rf"[^{separator}\n]*+"
    closing = f"{quote}++(?!{escape}){unquoted}" if ending == "\n" else quote
    field = f"(?:{open_field}{closing}|(?!{quote}){unquoted})"
    leading_fields = rf"\A(?:{field}{separator})*+"
    is_closed, is_open = (
        line.rlike(rf"{leading_fields}{last}\z") for last in (field, open_field)
    )
    return F.when(is_closed, False).when(is_open, True)


def _compute_block_quote_states(
    lines: DataFrame, ending: str, marks: Sequence[str]
) -> DataFrame:
    """Compute each block's final quote state for each initial state: outside, inside or unknown."""
    quote, value = F.lit(marks[1]), F.col("value")
    # Only lines containing a quote or a line feed can change the quote state.
    marked = F.when(value.contains(quote) | value.contains("\n"), value)
    line_states = lines.select(
        *_BLOCK,
        "line",
        F.octet_length("value").alias("bytes"),
        marked.isNotNull().alias("is_marked"),
        _ends_in_quotes(marked, ending, marks).alias("outside"),
        _ends_in_quotes(F.concat(quote, marked), ending, marks).alias("inside"),
    )
    line = F.col("line")
    is_marked = F.col("is_marked")
    transition = F.when(is_marked, F.struct("line", "outside", "inside"))
    may_close = F.when(is_marked & ~F.col("inside").eqNullSafe(True), line)
    blocks = line_states.groupBy(*_BLOCK).agg(
        F.min(line).alias("first"),
        F.sum(F.col("bytes") + 1).alias("bytes"),
        F.min(F.when(is_marked & ~F.col("outside").eqNullSafe(False), line)).alias(
            "first_open"
        ),
        F.min_by(F.when(~F.col("inside"), line + 1), may_close).alias("after_closing"),
        F.sort_array(F.collect_list(transition)).alias("steps"),
    )

    def apply_transition(in_quotes: Column, step: Column) -> Column:
        converges = step["inside"] == step["outside"]
        return F.when(in_quotes | converges, step["inside"]).when(
            ~in_quotes, step["outside"]
        )

    end_states = {
        "from_outside": F.aggregate("steps", F.lit(False), apply_transition),
        "from_inside": F.aggregate("steps", F.lit(True), apply_transition),
        "from_doubt": F.aggregate(
            "steps", F.lit(None).cast("boolean"), apply_transition
        ),
    }
    return blocks.withColumns(end_states).drop("steps")


def _find_split_points(
    blocks: Sequence[Row], has_trailing_newline: bool
) -> list[int | None] | None:
    """Return, for each block of a file, the line at which a new split starts, if any.

    Return None if there is no safe split point or the header spans lines. Also return None if the
    last line is unterminated and may be inside quotes, where the line ending added by copying would
    become part of the field.
    """
    starts = []
    size = 0
    max_size = 0
    in_quotes = False
    for block in blocks:
        record_start, in_quotes = {
            False: (block.first, block.from_outside),
            True: (block.after_closing, block.from_inside),
            None: (None, block.from_doubt),
        }[in_quotes]
        starts.append(record_start if size >= PIECE_BYTES else None)
        size = block.bytes + (size if starts[-1] is None else 0)
        max_size = max(max_size, size)
    ends_safely = has_trailing_newline or in_quotes is False
    if (
        set(starts) == {None}
        or blocks[0].first_open == blocks[0].first
        or not ends_safely
    ):
        return None
    if max_size > LARGE_FILE_BYTES + PIECE_BYTES:
        segment_desc = f"A stretch of about {max_size:,} bytes in {blocks[0].file_path}"
        warnings.warn(
            f"{segment_desc} can't be cut safely, so one task reads it", stacklevel=2
        )
    return starts


def _group_blocks_by_file(blocks: DataFrame) -> Iterator[tuple[str, list[Row]]]:
    ordered = sorted(blocks.collect(), key=lambda block: block[: len(_BLOCK)])
    return (
        (path, list(group))
        for path, group in groupby(ordered, lambda block: block.file_path)
    )


def _cut(
    spark: SparkSession, files: Mapping[Row, bytes], ending: str, marks: Sequence[str]
) -> dict[str, str]:
    """Split files, given with their headers, and map each splittable file to its output directory."""
    headers = {file.file_path: header for file, header in files.items()}
    paths = [filesystem.escape_glob(file.path) for file in files]
    suffix = ending.encode()
    terminated = {
        file.file_path
        for file in files
        if filesystem.ends_with(spark, file.path, suffix)
    }
    scanned = spark.read.text(paths, lineSep=ending).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    # Materialize the lines so their IDs stay stable even if a rescan would partition differently.
    lines = scratch_table(scanned).withColumn(
        "block", F.shiftright("line", _BLOCK_BITS)
    )

    output_dir = new_scratch_path(spark, "pieces")
    split_dirs = {}
    assignments = []
    header_rows = []
    num_splits = 0
    for path, blocks in _group_blocks_by_file(
        _compute_block_quote_states(lines, ending, marks)
    ):
        starts = _find_split_points(blocks, path in terminated)
        if starts is None:
            continue
        for block, start in zip(blocks, starts):
            assignments.append((*block[: len(_BLOCK)], num_splits, start))
            if start is not None:
                num_splits += 1
                header_rows.append((num_splits, headers[path]))
        split_dirs[path] = output_dir
        num_splits += 1
    if split_dirs:
        writer = _partition_by_split(
            lines, assignments, header_rows, num_splits
        ).write.option("maxRecordsPerFile", 0)
        writer.text(output_dir, compression="none", lineSep=ending)
    return split_dirs


def _partition_by_split(
    lines: DataFrame,
    assignments: list[tuple],
    header_rows: list[tuple],
    num_splits: int,
) -> DataFrame:
    """Build one partition per split from block assignments, split points and headers to prepend."""
    spark = lines.sparkSession
    schema = "file_path string, file_block_start long, block long, piece int, cut long"
    joined = lines.join(F.broadcast(spark.createDataFrame(assignments, schema)), _BLOCK)
    split_id = F.col("piece") + F.when(F.col("line") >= F.col("cut"), 1).otherwise(0)
    headers = spark.createDataFrame(header_rows, "piece int, value binary")
    df = joined.select(
        split_id.alias("piece"), "file_block_start", "line", "value"
    ).unionByName(
        headers.withColumn("value", F.col("value").cast("string")),
        allowMissingColumns=True,
    )
    sort_keys = (F.asc_nulls_first("file_block_start"), "line")
    return (
        df.repartitionById(num_splits, "piece")
        .sortWithinPartitions(*sort_keys)
        .select("value")
    )
