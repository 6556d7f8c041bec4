"""Splittable reader for gzip-compressed WARC archives of any size."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.common.files import resolve_filesystem
from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.llm.warc.records import ArchiveReader
from tallyloom.sources.scratch import scratch_table

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_NAMED_FIELDS = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
_BATCH_BYTES = 4 << 20
_SMALLEST_SPLIT = 256 << 10
_LARGEST_SPLIT = 32 << 20


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from a ``*.warc.gz`` file or a directory of such files.

    Returns each record's file ``path``, ``offset`` and ``length``, its ``record_type``,
    ``record_id``, ``refers_to_id`` and ``url``, all header ``fields`` keyed by lowercase name, and
    its ``payload``. Each task scans its split for the first record and reads the records that start
    within it, so split boundaries never affect the result. ``split_bytes`` sets the split size; the
    default targets several splits per core, capped at 32 MB each.

    Empty files and directories produce no rows. A corrupt archive fails the job with an error that
    reports the file and byte offset.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = listing.select("path", "length").where(F.col("length") > 0)
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    target_split_bytes = total_bytes // (8 * spark.sparkContext.defaultParallelism)
    split_bytes = split_bytes or min(
        max(target_split_bytes, _SMALLEST_SPLIT), _LARGEST_SPLIT
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select("path", F.explode(starts).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            uri, start = split["path"], split["start"]
            fs, fs_path = resolve_filesystem(uri)
            with fs.open_input_file(fs_path) as file:
                for record in ArchiveReader(file, uri).records(
                    start, start + split_bytes
                ):
                    location = uri, record.start, record.end - record.start
                    header_values = map(record.fields.get, _NAMED_FIELDS)
                    rows.append(
                        (
                            *location,
                            *header_values,
                            list(record.fields.items()),
                            record.payload(),
                        )
                    )
                    buffered_bytes += len(record.block) + record.end - record.start
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)

    n_partitions = total_bytes // max(split_bytes, _SMALLEST_SPLIT) + 1
    return splits.repartition(n_partitions).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores the payload.

    A revisit resolves to the record it references, or to null if that record is missing. All other
    records resolve to themselves. The input is materialised first, so pass only required columns.
    """
    is_revisit = F.col("record_type") == "revisit"
    original_id = F.when(is_revisit, F.col("refers_to_id")).otherwise(
        F.col("record_id")
    )
    keyed_records = scratch_table(
        records.select(
            F.struct(
                original_id.alias("id"),
                (is_revisit & original_id.isNull()).alias("lost"),
            ).alias("key"),
            F.when(~is_revisit, F.struct(*columns)).alias("own"),
            F.struct("*").alias("row"),
        )
    )
    resolved = with_group_aggregates(
        keyed_records, ["key"], [F.max("own").alias("found")], salt="row.record_id"
    )
    enriched_row = F.col("row").withField("original", F.coalesce("own", "found"))
    return resolved.select(enriched_row.alias("row")).select("row.*")
