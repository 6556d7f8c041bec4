"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common.batches import split_batches_by_size
from tallyloom.llm.common.files import resolve_filesystem
from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.llm.warc import records
from tallyloom.sources import filesystem
from tallyloom.sources.scratch import scratch_table

PAGE_ID_FIELD = "Page-ID"

# Standard WARC profile for a revisit whose payload is identical to the referenced record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    revisit_bytes: int = 1000,
    captured: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per page to a new or empty directory, and return the files and their sizes.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Identical
    payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest ID becomes a
    response record and the rest become revisits that reference it. Smaller payloads are always
    written as responses. ``captured`` is the capture timestamp and defaults to the current time.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Rows that tie for
    the largest ID, such as duplicate rows, are all responses. Null IDs rank lowest.

    Each file is written to a temporary path and renamed once complete. Task retries are idempotent,
    writing the same pages to the same file, so executor loss neither drops nor duplicates records.
    """
    spark = pages.sparkSession
    if filesystem.count_glob_matches(spark, path):
        raise FileExistsError(f"{path} is not empty")
    output_dir = filesystem.qualify_path(spark, path)
    filesystem.make_folder(spark, output_dir)
    date = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_size(batches, _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, fs_path = resolve_filesystem(output_dir)
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{fs_path}/_draft-{uuid.uuid4().hex}"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as stream:
            for row in chain([first_row], rows):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(
                    _encode_page_record(date, level, **row)
                )
        fs.move(temp_path, f"{fs_path}/{filename}")
        yield pa.record_batch(
            {
                "path": [f"{output_dir}/{filename}"],
                "records": [n_records],
                "bytes": [n_bytes],
            }
        )

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, as the archive's SHA-1 digest is not collision-resistant.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    with_latest_id = with_group_aggregates(
        hashed_pages, ["content"], [F.max("page_id").alias("latest")], salt="page_id"
    )
    is_revisit = (F.length("payload") >= revisit_bytes) & ~F.equal_null(
        "page_id", "latest"
    )
    revisited_id = F.when(is_revisit, F.col("latest")).alias("revisited")
    output_pages = with_latest_id.select(
        "page_id", "url", "payload", "content", revisited_id
    )
    return scratch_table(
        output_pages.mapInArrow(
            write_partition, "path string, records bigint, bytes bigint"
        )
    )


def _encode_page_record(
    date: str,
    level: int,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content: bytes,
    revisited: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}:{content.hex()}')}>"

    fields = {
        "WARC-Type": "response" if revisited is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEADER % len(payload) + records.BLANK_LINE
    if revisited is None:
        return records.encode(fields, block + payload, level)
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(revisited),
    }
    return records.encode(fields | revisit_fields, block, level)
