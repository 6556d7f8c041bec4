"""Word embeddings and word similarity, learned from co-occurrence counts.

The text is aggregated to word pair counts in one pass. Later stages scale with vocabulary size
rather than corpus size, and the vectors stay distributed throughout.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.words import words_in
from tallyloom.operators.neighbours import nearest_by_cosine
from tallyloom.operators.ranking import descending_order, add_global_row_number
from tallyloom.plans.words import count_words
from tallyloom.sources.scratch import scratch_table
from tallyloom.sources.tables import create_empty_table

_PAIRS_PER_BLOCK = 5_000_000

# Subtracted from every count, so that rare words that co-occur once by chance don't look related.
_DISCOUNT = 0.9
_MIN_RATING = 0.01


def count_cooccurrences(lines: DataFrame, window: int) -> DataFrame:
    """Count how often two different words occur at most ``window`` words apart in a line.

    Each pair appears once, with ``word_a`` before ``word_b`` in code point order.
    """
    words, word = F.col("words"), F.col("word")
    following = F.array(
        *(F.get(words, F.col("place") + offset) for offset in range(1, window + 1))
    )
    return (
        lines.select(words_in("value").alias("words"))
        .select(words, F.posexplode_outer(words).alias("place", "word"))
        .select(word, F.explode(following).alias("other"))
        .filter(word != F.col("other"))
        .groupBy(
            F.least(word, "other").alias("word_a"),
            F.greatest(word, "other").alias("word_b"),
        )
        .count()
    )


def train_word_vectors(
    lines: DataFrame, *, window: int = 5, size: int = 24, seed: int = 42
) -> DataFrame:
    """Train a ``vector`` for every ``word`` that co-occurs with another, with no frequency cutoff.

    Factorises the positive pointwise mutual information (PPMI) matrix by alternating least squares
    (ALS). Unlike MLlib's Word2Vec, this never collects or broadcasts the vocabulary.
    """
    word_ids = add_global_row_number(
        count_words(lines), descending_order("count", "word")
    )
    word_ids = scratch_table(word_ids.select("word", "position"))
    symmetric_pairs = F.stack(F.lit(2), "id_a", "id_b", "id_b", "id_a").alias(
        "id", "context"
    )
    pairs = scratch_table(
        count_cooccurrences(lines, window)
        .join(word_ids.toDF("word_a", "id_a"), "word_a")
        .join(word_ids.toDF("word_b", "id_b"), "word_b")
        .select(symmetric_pairs, "count")
    )
    total_cooccurrences, pair_count = pairs.agg(F.sum("count"), F.count("*")).first()
    if not total_cooccurrences:
        return create_empty_table(
            lines.sparkSession, {"word": "string", "vector": "array<float>"}
        )

    word_blocks = max(4, pair_count // _PAIRS_PER_BLOCK)
    # Random initialisation depends on the word block count. The context block count is free to be
    # rounded to a multiple of the core count, so no cores sit idle during the last wave of tasks.
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    context_blocks = word_blocks - word_blocks % num_cores or word_blocks
    model = ALS(
        rank=size,
        userCol="id",
        itemCol="context",
        implicitPrefs=True,
        maxIter=6,
        regParam=0.1,
        numUserBlocks=word_blocks,
        numItemBlocks=context_blocks,
        seed=seed,
    ).fit(_positive_pmi(pairs, total_cooccurrences))
    vectors = model.userFactors.toDF("position", "vector")
    return word_ids.join(vectors, "position").select("word", "vector")


def _positive_pmi(pairs: DataFrame, total_cooccurrences: int) -> DataFrame:
    """Return the word-context pairs with positive pointwise mutual information as ALS ratings."""
    totals = scratch_table(pairs.groupBy("id").agg(F.sum("count").alias("meetings")))
    expected = F.col("of_word") * (F.col("of_context") / total_cooccurrences)
    ratings = (
        pairs.join(totals.toDF("id", "of_word"), "id")
        .join(totals.toDF("context", "of_context"), "context")
        .select(
            "id",
            "context",
            F.log((F.col("count") - _DISCOUNT) / expected).alias("rating"),
        )
    )
    # A word with no positive PMI keeps its highest-rated context, or it would get no vector.
    fallback_ratings = scratch_table(
        ratings.groupBy("id")
        .agg(
            F.max_by("context", "rating").alias("context"),
            F.max("rating").alias("rating"),
        )
        .filter(F.col("rating") <= 0)
        .withColumn("rating", F.lit(_MIN_RATING))
    )
    return ratings.filter(F.col("rating") > 0).unionByName(fallback_ratings)


def similar_words(lines: DataFrame, k: int = 5, **learning) -> DataFrame:
    """Find each word's ``k`` nearest words, passing ``learning`` to :func:`train_word_vectors`."""
    vectors = train_word_vectors(lines, **learning).withColumnRenamed("word", "id")
    return nearest_by_cosine(vectors, k).withColumnsRenamed(
        {"id": "word", "neighbour": "similar_word"}
    )
