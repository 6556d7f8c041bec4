"""Word count and inverted index jobs for text files."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.words import LETTERS, LETTERS_AND_APOSTROPHES
from tallyloom.jobs import report
from tallyloom.plans import words
from tallyloom.sources.sinks import validate_no_path_overlap, write_csv, write_table


def write_word_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    apostrophes: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Write word counts as headerless CSV, and print the ten most frequent words.

    ``input_path`` is a file, a directory, or a glob such as ``books/*.txt``. Set ``apostrophes``
    to treat apostrophes as part of a word instead of ending it.
    """
    validate_no_path_overlap(spark, output_path, input_path)
    alphabet = LETTERS_AND_APOSTROPHES if apostrophes else LETTERS
    counts = words.count_words(spark.read.text(input_path), alphabet)
    write_csv(counts, output_path, mode="overwrite", max_files=max_files)
    output_df = spark.read.schema(counts.schema).csv(output_path)
    report.show("Commonest words", words.top_words(output_df))
    return output_df


def write_word_index(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the inverted index, sorted by word within each file for data skipping on lookups."""
    index = words.build_inverted_index(lines).sortWithinPartitions("word", "file_name")
    return write_table(index, output_path, mode="overwrite")
