"""Reports that run the corpus operators on a warehouse, with one row per document, page or piece.

The warehouse contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) and ``pages``
(``page_id``, ``url``, ``html``). Reports return digests instead of large text and token columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import exact_dedup, mixing
from tallyloom.llm.language.identify import (
    LanguageModel,
    fit_languages,
    identify_languages,
)
from tallyloom.llm.near_dedup.minhash import find_near_duplicates
from tallyloom.llm.packing.sequences import pack_pieces
from tallyloom.llm.packing.tokens import tokenize_documents
from tallyloom.llm.personal_data import patterns
from tallyloom.llm.personal_data.tagger import find_personal_data, fit_tagger
from tallyloom.llm.repeats.substring_dedup import remove_repeated_words
from tallyloom.llm.repeats.suffix_dedup import remove_repeated_bytes
from tallyloom.llm.warc.reader import read_archives, resolve_revisits
from tallyloom.llm.warc.writer import PAGE_ID_FIELD, write_archives
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import get_table_path


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse's ``documents`` table without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the packed 2,048-token training sequences."""
    pieces = tokenize_documents(load_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report how each payload is stored."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(spark.read.parquet(get_table_path(data_dir, "pages")), archive_dir)
    records = read_archives(spark, archive_dir).select(
        "record_type",
        "record_id",
        "refers_to_id",
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS latest FROM payloads),
decided AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM latest AS is_revisit FROM grouped
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN latest END AS refers_to
FROM decided
"""


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicate groups, ignoring whitespace, and the document kept from each."""
    return exact_dedup.find_exact_duplicates(load_documents(spark, data_dir)).drop(
        "row_key"
    )


EXACT_COPY_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(normalised) AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY normalised ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's mixture position, capping source weights at twice the mean size."""
    docs = load_documents(spark, data_dir)
    return mixing.build_mixing_schedule(docs, mixing.compute_capped_weights(docs))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report near-duplicate clusters, linking documents that share 75% of their 5-word shingles."""
    return find_near_duplicates(load_documents(spark, data_dir)).drop("row_key")


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout set of documents for measuring model accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    return fit_languages(docs.filter(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether it was held out from training."""
    docs = load_documents(spark, data_dir)
    predictions = identify_languages(docs, language_model(docs))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data_report(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Report each document's pattern match counts by PII type, plus all pattern and tagger spans.

    The tagger is trained on ``examples``. Spans are comma-separated ``kind:start:end`` strings.
    """

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_matches(kind: str) -> Column:
        matches = F.filter(pattern_spans, lambda span: span["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    return find_personal_data(docs, fit_tagger(examples)).select(
        "doc_id",
        *map(count_matches, patterns.PII_TYPES),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_bytes(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word n-grams that occur more than once."""
    return remove_repeated_words(load_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


REPEATED_WORDS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (
    SELECT doc, place, word, count(run) OVER (PARTITION BY run) > 1 AS repeats FROM windows
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN marked USING (doc)
GROUP BY doc, doc_id
"""
