"""Queries on the book corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.fields import matches_glob, split_text
from tallyloom.functions.words import LETTERS, leading_word
from tallyloom.jobs.words import write_word_index
from tallyloom.plans import topics, word_vectors, words
from tallyloom.queries.inputs import PLAIN_WORDS, WORDS
from tallyloom.sources.scratch import new_scratch_path
from tallyloom.sources.tables import load_table

BOOK_WORD_COUNTS = (
    f"(SELECT file_name, word, count(*) AS count FROM {WORDS} GROUP BY ALL)"
)


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "book_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences, treating an apostrophe as the end of a word."""
    return words.count_words(_load_lines(spark, data_dir), LETTERS)


WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {PLAIN_WORDS} GROUP BY word"


def word_count_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences, treating apostrophes as part of a word."""
    return words.count_words(_load_lines(spark, data_dir))


WORD_COUNT_APOSTROPHES_SQL = (
    f"SELECT word, count(*) AS count FROM {WORDS} GROUP BY word"
)


def word_count_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across books whose file name matches ``*.txt``."""
    return words.count_words(
        _load_lines(spark, data_dir).filter(matches_glob("file_name", "*.txt"))
    )


WORD_COUNT_CORPUS_SQL = f"""
    SELECT word, count(*) AS count FROM {WORDS} WHERE ends_with(file_name, '.txt') GROUP BY word
"""


def commonest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words."""
    return words.top_words(words.count_words(_load_lines(spark, data_dir)))


COMMONEST_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS position, *
    FROM ({WORD_COUNT_APOSTROPHES_SQL}) QUALIFY position <= 10
"""


def top_words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per book."""
    return words.top_words_by_book(_load_lines(spark, data_dir))


TOP_WORDS_PER_BOOK_SQL = f"""
    SELECT file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word)::INT AS position,
        word, count
    FROM {BOOK_WORD_COUNTS} QUALIFY position <= 10
"""


def book_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length and vocabulary statistics per book."""
    return words.vocabulary_by_book(_load_lines(spark, data_dir))


BOOK_VOCABULARY_SQL = f"""
    SELECT file_name, line_count, coalesce(sum(count), 0)::BIGINT AS words,
        count(word) AS distinct_words, count(*) FILTER (count = 1) AS once_words,
        count(*) FILTER (books = 1) AS own_words
    FROM (SELECT file_name, count(*) AS line_count FROM book_lines GROUP BY file_name)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY word) AS books FROM {BOOK_WORD_COUNTS})
        USING (file_name)
    GROUP BY file_name, line_count
"""


def word_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose count depends on whether tokenization keeps apostrophes."""
    return words.tokenization_differences(_load_lines(spark, data_dir))


WORD_RULE_DIFFERENCES_SQL = f"""
    SELECT word, coalesce(p.count, 0) AS count_plain, coalesce(a.count, 0) AS count_apostrophes
    FROM ({WORD_COUNT_SQL}) p FULL JOIN ({WORD_COUNT_APOSTROPHES_SQL}) a USING (word)
    WHERE count_plain <> count_apostrophes
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, including those that span line breaks."""
    return words.count_bigrams(_load_lines(spark, data_dir))


WORD_PAIR_COUNTS_SQL = f"""
    SELECT first_word, second_word, count(*) AS count
    FROM (
        SELECT word AS first_word,
            lead(word) OVER (PARTITION BY file_name ORDER BY line_id, place) AS second_word
        FROM {WORDS}
    )
    WHERE second_word IS NOT NULL GROUP BY ALL
"""


def distinctive_words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per book by TF-IDF score."""
    return words.top_tfidf_by_book(_load_lines(spark, data_dir))


DISTINCTIVE_WORDS_PER_BOOK_SQL = f"""
    WITH spread AS (
        SELECT *, count(*) OVER (PARTITION BY word) AS books,
            count(DISTINCT file_name) OVER () AS all_books
        FROM {BOOK_WORD_COUNTS}
    ), scored AS (SELECT *, count * ln(all_books / books) AS score FROM spread)
    SELECT file_name, row_number() OVER best::INT AS position, word, count, books, score
    FROM scored WHERE books < all_books
    WINDOW best AS (PARTITION BY file_name ORDER BY round(score, 6) DESC, word)
    QUALIFY position <= 10
"""


def word_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute their cumulative coverage of the corpus."""
    return words.frequency_ranks(_load_lines(spark, data_dir))


WORD_FREQUENCY_RANKS_SQL = f"""
    SELECT *, row_number() OVER ranked AS position, sum(count) OVER ranked::BIGINT AS running_count,
        running_count / sum(count) OVER () AS coverage
    FROM ({WORD_COUNT_APOSTROPHES_SQL}) WINDOW ranked AS (ORDER BY count DESC, word)
"""


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of word counts and line ranges per book to a scratch directory."""
    return write_word_index(
        _load_lines(spark, data_dir), new_scratch_path(spark, "word-index")
    )


WORD_INDEX_SQL = f"""
    SELECT word, file_name, count(*) AS count, count(DISTINCT line_id) AS line_count,
        min(line_id) AS first_line_id, max(line_id) AS last_line_id
    FROM {WORDS} GROUP BY ALL
"""


def get_approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the corpus, with approximate counts."""
    return words.frequent_words(_load_lines(spark, data_dir))


def book_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and return each topic's top words and each book's topic distribution."""
    return topics.book_subjects(_load_lines(spark, data_dir))


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's five nearest neighbors by word vector similarity."""
    return word_vectors.similar_words(_load_lines(spark, data_dir))


def lines_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per book, including blank lines."""
    return _load_lines(spark, data_dir).groupBy("file_name").count()


LINES_PER_BOOK_SQL = (
    "SELECT file_name, count(*) AS count FROM book_lines GROUP BY file_name"
)


def book_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into space-separated tokens, including empty tokens."""
    token = F.explode(split_text("value", " ")).alias("token")
    return _load_lines(spark, data_dir).select("line_id", token)


BOOK_TOKENS_SQL = (
    "SELECT line_id, unnest(string_split(value, ' ')) AS token FROM book_lines"
)


def token_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leading word of each distinct token, with and without apostrophes."""
    tokens = book_tokens(spark, data_dir).select("token").distinct()
    return tokens.withColumns(
        {
            "plain": leading_word("token", LETTERS),
            "with_apostrophes": leading_word("token"),
        }
    )


TOKEN_WORDS_SQL = f"""
    SELECT DISTINCT token, regexp_extract(lower(token), '^[a-z]*') AS plain,
        regexp_extract(lower(token), '^[a-z'']*') AS with_apostrophes
    FROM ({BOOK_TOKENS_SQL})
"""


def lowercase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line to lowercase."""
    return _load_lines(spark, data_dir).select(
        "line_id", F.lower("value").alias("value")
    )


LOWERCASE_LINES_SQL = "SELECT line_id, lower(value) AS value FROM book_lines"
