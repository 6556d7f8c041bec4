"""The WARC 1.1 record format (ISO 28500), with one gzip member per record."""

import re
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES, _INFLATE_BYTES = 4 << 20, 8 << 10

# Deflate stores incompressible data verbatim, so an archive nested in a payload can look like
# top-level records. The next stored block's header interrupts it after at most this many bytes.
_STORED_BLOCK_BYTES = 65535


class WarcRecord(NamedTuple):
    """A WARC record and its byte range in the archive. Header field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block with any HTTP header stripped."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def encode(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + BLANK_LINE + block + BLANK_LINE)
        + compressor.flush()
    )


class ArchiveReader:
    """Random-access reader that decodes any byte range of an open archive independently."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield records that start in ``[start, end)``, reading past ``end`` to finish the last.

        Raises ``ValueError`` on corrupt data. The next split skips anything it cannot decode, so
        this one validates as far ahead as the next must read to recognise its first record.
        """
        end = min(end, self._size)
        lookahead = deque(
            self._first_records(start, end) if start else [self._expect(0)]
        )
        while lookahead and lookahead[0].start < end:
            yield (record := lookahead.popleft())
            if not lookahead and record.end < self._size:
                lookahead.append(self._expect(record.end))
        if lookahead and not self._unbroken_from(lookahead[0].start):
            raise ValueError(
                f"{self._name} is damaged shortly after byte {lookahead[0].start}"
            )

    def _first_records(self, start: int, end: int) -> list[WarcRecord]:
        """Scan for gzip magic bytes and return the records at the first valid record boundary."""
        while start < end:
            data = self._read(start, _INFLATE_BYTES + len(GZIP_MAGIC) - 1)
            if (magic_offset := data.find(GZIP_MAGIC)) < 0:
                start += _INFLATE_BYTES
            elif start + magic_offset < end and (
                records := self._unbroken_from(start + magic_offset)
            ):
                return records
            else:
                start += magic_offset + 1
        return []

    def _unbroken_from(self, start: int) -> list[WarcRecord]:
        """Decode enough consecutive records to rule out a nested archive, or return ``[]``."""
        records, position = [], start
        while position < self._size and position - start <= _STORED_BLOCK_BYTES:
            if (record := self._decode(position)) is None:
                return []
            records.append(record)
            position = record.end
        return records

    def _expect(self, start: int) -> WarcRecord:
        if (record := self._decode(start)) is None:
            raise ValueError(
                f"{self._name} is damaged: no WARC record starts at byte {start}"
            )
        return record

    def _decode(self, start: int) -> WarcRecord | None:
        """Decode the gzip member at ``start``. Return ``None`` unless it is exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            data = self._read(position, _INFLATE_BYTES)
            position += len(data)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
        header, _, body = bytes(content).partition(BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )
        pairs = (line.partition(":") for line in lines[1:])
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        block = body.removesuffix(BLANK_LINE)
        content_length = fields.get("content-length", "")
        if (
            "warc-type" not in fields
            or not content_length.isdecimal()
            or int(content_length) != len(block)
        ):
            return None
        return WarcRecord(
            start, position - len(decompressor.unused_data), fields, block
        )

    def _read(self, start: int, n_bytes: int) -> bytes:
        end = min(start + n_bytes, self._size)
        if start < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - start), start
            )
            self._buffer_start = start
        return self._buffer[start - self._buffer_start : end - self._buffer_start]
