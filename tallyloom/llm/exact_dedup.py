"""Exact deduplication by content-defined chunking, using only built-in DataFrame functions.

Each text is split into chunks, and each chunk is hashed to a short ID. The list of chunk IDs (the
``recipe`` column) is about 1% of the text's size, and equal lists imply equal texts. Comparing them
avoids shuffling documents: only the distinct chunks are shuffled, once, to detect hash collisions.
"""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import prevent_filter_pushdown
from tallyloom.llm.common.documents import document_text, select_rows_by_key, row_key
from tallyloom.llm.common.groups import with_group_aggregates
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.sources.scratch import scratch_table

ASCII_WHITESPACE = " \n\t\v\f\r"

_SHORTEST_CHUNK, _LONGEST_CHUNK = 256, 8192


def _chunk_pattern() -> str:
    """Build a regex that matches bytes up to the next content-defined chunk boundary.

    A boundary marker starts with a byte from a pseudo-random quarter of all byte values, followed
    by two bytes that repeat 12 and 18 positions later. This does not depend on specific letters,
    so markers occur about once per kilobyte in any writing system.
    """
    start_bytes = (base + zlib.crc32(b"%d" % base) % 4 for base in range(0, 256, 4))
    boundary = (
        "["
        + "".join(f"\\x{value:02x}" for value in start_bytes)
        + r"](.)(.).{10}\1.{6}\2"
    )
    return f"(?s).{{{_SHORTEST_CHUNK},{_LONGEST_CHUNK}}}?{boundary}|.{{1,{_LONGEST_CHUNK}}}"


def split_content_defined_chunks(text: Column) -> Column:
    """Split a text's UTF-8 bytes into chunks such that an edit only affects nearby chunks.

    Each chunk is a string with one character per byte.
    """
    byte_string = F.decode(text.cast("binary"), "ISO-8859-1")
    return F.regexp_extract_all(byte_string, F.lit(_chunk_pattern()), 0)


def find_exact_duplicates(docs: DataFrame, *, identifier_bits: int = 64) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest ``doc_id``.
    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (the hex digest of the normalised text) and ``row_key``.

    Null, empty and blank texts form one group. Duplicate rows all count towards the group size,
    but only one is kept. Null IDs sort last. ``identifier_bits`` does not affect the result.
    """
    encoded_docs = _encode_as_chunk_ids(docs, identifier_bits)
    doc_id = F.col("row_key.doc_id")
    sort_key = F.struct(-F.col("n_chars"), doc_id.isNull(), "row_key", "number")
    aggregates = [F.min(sort_key).alias("winner"), F.count("*").alias("group_size")]
    return with_group_aggregates(
        encoded_docs, ["recipe", "literals"], aggregates, salt="number"
    ).select(
        doc_id,
        F.col("winner.row_key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("number") == F.col("winner.number")).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping one full row per :func:`find_exact_duplicates` group."""
    return select_rows_by_key(docs, find_exact_duplicates(docs).filter("kept"))


def _encode_as_chunk_ids(docs: DataFrame, identifier_bits: int) -> DataFrame:
    """Encode each document as a list of chunk IDs (``recipe``) with a unique row ID (``number``).

    The row ID is materialised and distinguishes even identical rows. Chunk IDs are hashes that are
    checked for collisions; the few chunks that collide are also stored verbatim in ``literals``.
    """

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftright(F.xxhash64(chunk), 64 - identifier_bits)

    normalised = document_text()
    for character in ASCII_WHITESPACE:
        normalised = F.replace(normalised, F.lit(character))
    texts = docs.select(
        row_key(),
        F.length(document_text()).alias("n_chars"),
        prevent_filter_pushdown(normalised).alias("normalised"),
    )
    chunks = split_content_defined_chunks(F.col("normalised"))
    encoded_docs = scratch_table(
        texts.select(
            "row_key",
            "n_chars",
            F.sha2("normalised", 256).alias("text_sha256"),
            F.transform(chunks, hash_chunk).alias("recipe"),
            F.monotonically_increasing_id().alias("number"),
        )
    )

    exploded_chunks = texts.select(
        "row_key", F.posexplode(chunks).alias("place", "chunk")
    )
    chunk_id = hash_chunk(F.col("chunk")).alias("chunk_id")
    chunks_per_id = exploded_chunks.select("chunk").distinct().groupBy(chunk_id).count()
    colliding_ids = scratch_table(
        chunks_per_id.filter(F.col("count") > 1).select("chunk_id")
    )
    empty_literals = F.array().cast("array<struct<place: int, chunk: string>>")
    if colliding_ids.isEmpty():
        return encoded_docs.withColumn("literals", empty_literals)
    literals = scratch_table(
        exploded_chunks.select("*", chunk_id)
        .join(broadcast_if_small(colliding_ids), "chunk_id", "left_semi")
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set(F.struct("place", "chunk"))).alias("literals"))
    )
    return encoded_docs.join(literals, "row_key", "left").withColumn(
        "literals", F.coalesce("literals", empty_literals)
    )
