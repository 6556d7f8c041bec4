"""Column expressions for documents, and selection of full document rows by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text.

    The key distinguishes rows with duplicate or null IDs, unless their texts also match.
    """
    return F.struct(
        document_id(), F.xxhash64(document_text()).alias("text_hash")
    ).alias("row_key")


def content_hash(row: Column) -> Column:
    """Hash an arbitrary struct, serialising it to JSON first because Spark cannot hash maps."""
    return F.xxhash64(F.to_json(row))


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` in ``keys``.

    Texts are shuffled once, and duplicate rows are dropped map-side before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("others"))
    # Rows with the same key can differ in other columns, so hash those to break ties.
    tie_breaker = content_hash(F.struct("*").dropFields("text"))
    return (
        docs.select(row_key(), tie_breaker.alias("others"), F.struct("*").alias("row"))
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .join(keys.select("row_key").distinct(), "row_key")
        .select("row.*")
    )
