import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyloom.llm import queries
from tallyloom.llm.warc import records
from tallyloom.llm.warc.reader import read_archives, resolve_revisits
from tallyloom.llm.warc.writer import write_archives
from tests.llm.corpus import (
    generate_text,
    run_duckdb_query,
    collect_row_counts,
    with_conflicting_columns,
)

# Synthetic pages. Two-byte characters put the first four exactly at or just under the size limit.
PAGES = [
    (1, "http://example.com/a", "é" * 500),
    (7, "http://example.com/b c\r\nWARC-Type: forged", "é" * 500),
    (3, None, "é" * 499 + "e"),
    (4, "", "é" * 499 + "e"),
    (None, "http://example.com/ü", "é" * 500),
    (5, "http://example.com/null", None),
    (6, "http://example.com/empty", ""),
    (8, "http://example.com/nested", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (9, "http://example.com/long", generate_text(random.Random(1), 200_000)),
    *[(2, "http://example.com/twice", "x" * 2000)] * 2,
    *[(-2, "http://example.com/again", "x" * 2000)] * 2,
]


@pytest.fixture(scope="module")
def pages(spark):
    table = pa.table(list(zip(*PAGES)), ["page_id", "url", "html"])
    return with_conflicting_columns(spark.createDataFrame(table))


def encode_warc_records(blocks, compression_level=0):
    return [
        records.encode({"WARC-Type": "resource"}, block, compression_level)
        for block in blocks
    ]


def read_in_ranges(content, size):
    archive = records.ArchiveReader(pa.BufferReader(content), "the archive")
    offsets = range(0, len(content), size)
    return [
        record.block
        for start in offsets
        for record in archive.records(start, start + size)
    ]


def test_archived_pages_matches_reference_sql(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_row_counts(queries.archived_pages(spark, str(tmp_path)))
    assert actual == run_duckdb_query(queries.ARCHIVED_PAGES_SQL, pages=pages)
    assert {row[0]: row[-1] for row in actual if row[-2] == "revisit"} == {
        1: 7,
        None: 7,
        -2: 2,
    }


def test_payloads_round_trip_with_small_splits(spark, pages, tmp_path):
    warc_dir = tmp_path / "an archive"
    assert sum(
        row.records for row in write_archives(pages, str(warc_dir)).collect()
    ) == len(PAGES)
    df = resolve_revisits(
        read_archives(spark, str(warc_dir), split_bytes=9000), ["payload"]
    )
    expected = Counter(((html or "").encode(),) for _, _, html in PAGES)
    assert collect_row_counts(df, "original.payload") == expected
    assert ("http://example.com/b%20c%0D%0AWARC-Type:%20forged",) in collect_row_counts(
        df, "url"
    )
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1")
        for f in warc_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(warc_dir))


def test_empty_input_produces_no_records(spark, pages, tmp_path):
    pages.limit(0).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_each_record_belongs_to_exactly_one_split(size):
    blocks = [b"", records.GZIP_MAGIC * 5, b"last"]
    assert read_in_ranges(b"".join(encode_warc_records(blocks)), size) == blocks


@pytest.mark.parametrize("size", [9973, 70_000, 10**6])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    rng = random.Random(4)
    nested = b"".join(encode_warc_records(rng.randbytes(3000) for _ in range(60)))
    blocks = [b"first", nested, gzip.compress(b"not a record"), nested[:20_000], nested]
    assert read_in_ranges(b"".join(encode_warc_records(blocks)), size) == blocks


@pytest.mark.parametrize("size", [5000, 10**6])
@pytest.mark.parametrize("damaged", [0, 17, 39])
def test_corrupt_record_raises_at_any_position(size, damaged):
    rng = random.Random(4)
    members = encode_warc_records(rng.randbytes(4000) for _ in range(40))
    # Truncate one gzip member to simulate corruption.
    members[damaged] = members[damaged][:-9]
    with pytest.raises(ValueError, match="the archive is damaged"):
        read_in_ranges(b"".join(members), size)
