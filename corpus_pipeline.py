"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage output is written to shared storage
as Parquet and read back, so executor loss never triggers recomputation of an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import mixing
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.language.identify import filter_by_language
from tallyloom.llm.near_dedup.minhash import drop_near_duplicates
from tallyloom.llm.packing.sequences import assemble_sequences, pack_pieces
from tallyloom.llm.packing.tokens import tokenize_documents
from tallyloom.llm.queries import language_model, load_documents
from tallyloom.session import open_session
from tallyloom.sources.scratch import scratch_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no dominant language among those in the corpus.

    The model is trained on the documents' own language labels. Unlabelled rows can pass the filter,
    but if no row is labelled, the model has no languages and every row is dropped.
    """
    return filter_by_language(docs, language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, including null, and downsample any larger than twice the mean size."""
    return mixing.mix_sources(docs, mixing.compute_capped_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a 2,048-token sequence.

    Chunks are grouped by length and otherwise at random, and similar sequences get widely spaced
    ids, so the source proportions hold in any range of ids.
    """
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on a warehouse's documents table."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Convert a warehouse's documents into a sorted Parquet table of training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("warehouse", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a path that doesn't exist yet")
    args = parser.parse_args()
    chunks = run(open_session("corpus pipeline"), args.warehouse)
    sequences = assemble_sequences(chunks.repartitionByRange("sequence_id"))
    sorted_sequences = sequences.sortWithinPartitions("sequence_id")
    sorted_sequences.write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
