"""Word statistics over lines of text. Books are identified by ``file_name``.

Word frequencies are highly skewed, so each analysis starts with a count, whose map-side combine
collapses the common words before anything is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import prevent_filter_pushdown
from tallyloom.functions.numbers import sum_or_zero
from tallyloom.functions.words import (
    LETTERS,
    LETTERS_AND_APOSTROPHES,
    first_word,
    last_word,
    leading_word,
    words_in,
)
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ranking import (
    descending_order,
    add_global_row_number,
    top_k,
    top_k_per_group,
)
from tallyloom.operators.sequences import pair_adjacent_rows
from tallyloom.operators.sketches import frequent_items
from tallyloom.sources.scratch import scratch_table


def count_words(lines: DataFrame, alphabet: str = LETTERS_AND_APOSTROPHES) -> DataFrame:
    """Return the ``count`` of each ``word`` across all lines."""
    words = lines.select(F.explode(words_in("value", alphabet)).alias("word"))
    return words.groupBy("word").count()


def count_words_by_book(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in each book that contains it."""
    words = lines.select("file_name", F.explode(words_in("value")).alias("word"))
    return words.groupBy("file_name", "word").count()


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words from a table of word counts."""
    return top_k(counts, descending_order("count", "word"), k)


def top_words_by_book(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words in each book."""
    order = descending_order("count", "word")
    return top_k_per_group(count_words_by_book(lines), ["file_name"], order, k)


def frequency_ranks(lines: DataFrame) -> DataFrame:
    """Rank all words by frequency, with their cumulative share of the text."""
    ranked = add_global_row_number(
        count_words(lines), descending_order("count", "word"), weight="count"
    )
    return ranked.select(
        "word",
        "count",
        "position",
        F.col("running_weight").alias("running_count"),
        (F.col("running_weight") / F.col("total_weight")).alias("coverage"),
    )


def frequent_words(
    lines: DataFrame, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find the words that make up at least ``share`` of the text, using bounded memory."""
    words = lines.select(F.explode(words_in("value")).alias("word"))
    return frequent_items(words, "word", share, error).withColumnRenamed(
        "total", "total_words"
    )


def tokenization_differences(lines: DataFrame) -> DataFrame:
    """Return the words whose count depends on whether apostrophes are part of a word.

    A token's plain (letters-only) form is a prefix of its form with apostrophes, so the text is
    counted once and the plain counts are derived from the vocabulary.
    """
    forms = F.posexplode(F.array(leading_word("word", LETTERS), "word")).alias(
        "rule", "form"
    )
    is_plain = F.col("rule") == 0
    return (
        count_words(lines)
        .select(forms, "count")
        .filter(F.col("form") != "")
        .groupBy(F.col("form").alias("word"))
        .agg(
            sum_or_zero("count", where=is_plain).alias("count_plain"),
            sum_or_zero("count", where=~is_plain).alias("count_apostrophes"),
        )
        .filter(F.col("count_plain") != F.col("count_apostrophes"))
    )


def vocabulary_by_book(lines: DataFrame) -> DataFrame:
    """Count each book's lines, words, distinct words, words used once and words exclusive to it."""
    counts = count_words_by_book(lines)
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    word_stats = counts.groupBy("file_name").agg(
        F.sum("count").alias("words"),
        F.count("*").alias("distinct_words"),
        F.count_if(F.col("count") == 1).alias("once_words"),
    )
    # A word is exclusive to a book if that book contains all of its occurrences.
    exclusive_counts = (
        counts.groupBy("word")
        .agg(
            F.min("file_name").alias("file_name"),
            (F.max("count") == F.sum("count")).alias("own"),
        )
        .filter("own")
        .groupBy("file_name")
        .agg(F.count("*").alias("own_words"))
    )
    # Union rather than join, so the branches share one tokenization pass and its shuffle.
    combined = line_counts
    for stats in (word_stats, exclusive_counts):
        combined = combined.unionByName(stats, allowMissingColumns=True)
    return combined.groupBy("file_name").agg(
        *(sum_or_zero(name).alias(name) for name in combined.columns[1:])
    )


def top_tfidf_by_book(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` words with the highest TF-IDF ``score`` in each book.

    Words that occur in every book have zero IDF and are excluded. Scores are compared to six
    decimal places, so that floating-point error in the logarithm doesn't affect the order.
    """
    counts = scratch_table(count_words_by_book(lines))
    book_count = counts.agg(F.count_distinct("file_name")).scalar()
    doc_freq = counts.groupBy("word").agg(F.count("*").alias("books"))
    idf = doc_freq.withColumn("rarity", F.log(book_count / F.col("books")))
    scored = join_group_summary(
        counts, idf.filter(F.col("rarity") > 0), ["word"]
    ).select(
        "file_name",
        "word",
        "count",
        "books",
        (F.col("count") * F.col("rarity")).alias("score"),
    )
    rounded = scored.withColumn("grade", F.round("score", 6))
    return top_k_per_group(
        rounded, ["file_name"], descending_order("grade", "word"), k
    ).drop("grade")


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Return the occurrence count, line count, and first and last line ID per word and book."""
    words = F.col("words")
    # Each line's words are sorted, so a word's first occurrence differs from the previous word.
    # Counting these gives the line count without the extra shuffle of a distinct aggregate.
    is_first_occurrence = ~F.get(words, F.col("place") - 1).eqNullSafe(F.col("word"))
    return (
        lines.select(
            "file_name", "line_id", F.sort_array(words_in("value")).alias("words")
        )
        .select("*", F.posexplode_outer(words).alias("place", "word"))
        .filter(F.col("word").isNotNull())
        .groupBy("word", "file_name")
        .agg(
            F.count("*").alias("count"),
            F.count_if(is_first_occurrence).alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count bigrams, including those that span lines but not those that span books.

    Bigrams within a line are extracted map-side. Only each line's first and last word are shuffled
    to pair with adjacent lines, and they are extracted without tokenizing the whole line.
    """
    words = F.col("words")
    tokenized = lines.withColumn(
        "words", prevent_filter_pushdown(words_in("value"))
    ).filter(F.size(words) > 0)
    bigram_count = F.size(words) - 1
    bigrams = F.arrays_zip(
        F.slice(words, 1, bigram_count), F.slice(words, 2, bigram_count)
    )
    within_line = tokenized.select(F.inline(bigrams))

    heads = lines.withColumn(
        "head", prevent_filter_pushdown(first_word("value"))
    ).filter(F.col("head") != "")
    cross_line = pair_adjacent_rows(
        heads.withColumn("tail", last_word("value")), ["file_name"], "line_id"
    )

    cols = ("first_word", "second_word")
    return (
        within_line.toDF(*cols)
        .unionByName(cross_line.toDF(*cols))
        .groupBy(*cols)
        .count()
    )
