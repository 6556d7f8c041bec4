"""Topic modelling of books with probabilistic latent semantic analysis (PLSA; Hofmann, 1999).

All words and books are included, and their weights stay in DataFrames: each update joins the counts
with one factor and aggregates them for the other. With random initialisation, PLSA often merges two
topics and splits a third. The books are therefore first embedded by correspondence analysis, which
gives no weight to words used uniformly across books. Topic mixtures form a simplex in that
embedding, and its vertices are the initial topics.

The counts are bucketed by word to avoid reshuffling them. A word's weights are aggregated and
joined within its bucket, and the books' weights are broadcast if their measured size is small.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.vectors import dot
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ranking import descending_order, top_k_per_group
from tallyloom.plans.words import count_words_by_book
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import materialize_bucketed, scratch_table
from tallyloom.sources.tables import create_empty_table

_RESULT = {
    "file_name": "string",
    "topic": "int",
    "share": "double",
    "leading_words": "string",
}
_MAPPING_STEPS, _SPARE_AXES = 4, 6

# Pseudocounts that shrink word and book embeddings towards the centre. Without them, the rarest
# words and shortest books would look the most distinctive.
_WORD_PRIOR, _BOOK_PRIOR = 5, 100

# Minimum initial topic share, since multiplicative updates can never increase a zero.
_FAINT_SHARE = 0.005


def book_subjects(
    lines: DataFrame,
    topics: int = 8,
    *,
    leading: int = 10,
    steps: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Return each book's ``share`` of each ``topic``, with that topic's ``leading_words``.

    Every book with at least one word gets shares that sum to 1. A topic's leading words are those
    that contribute most to its KL divergence from the corpus word distribution.
    """
    by_word = count_words_by_book(lines).repartition(
        get_shuffle_partitions(lines.sparkSession), "word"
    )
    counts = materialize_bucketed(by_word, "word")
    if counts.isEmpty():
        return create_empty_table(lines.sparkSession, _RESULT)
    mixtures, words = fit_topics(counts, topics, steps=steps, seed=seed)

    probs = words.select(
        "word", "overall", F.posexplode("chances").alias("topic", "chance")
    )
    relevance = F.col("chance") * F.log(F.col("chance") / F.col("overall"))
    order = descending_order("relevance", "word")
    top_words = top_k_per_group(
        probs.withColumn("relevance", relevance), ["topic"], order, leading
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    labels = top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("leading_words")
    )
    shares = mixtures.select("file_name", F.posexplode("mix").alias("topic", "share"))
    # Safe to broadcast: there is only one label per topic.
    return shares.join(F.broadcast(labels), "topic").select(*_RESULT)


def fit_topics(
    counts: DataFrame, topics: int, *, steps: int = 2, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Fit each ``file_name``'s topic ``mix`` and each ``word``'s P(word | topic), as ``chances``.

    ``counts`` must be non-empty. It is scanned many times, so materialize it first, ideally
    bucketed by word. Each word also gets its ``overall`` probability. Each of the ``steps`` runs
    two expectation-maximisation (EM) updates, first for the words and then for the books.
    """
    mixtures = _initial_topic_mixtures(_embed_books(counts, topics - 1, seed), topics)
    topic_ids, words = range(topics), None

    def sum_expected_counts(df: DataFrame, key: str) -> DataFrame:
        joint_probs = [
            F.get("mix", topic) * F.get("chances", topic) for topic in topic_ids
        ]
        scaled = df.withColumn("scale", F.col("count") / sum(joint_probs))
        expected = _elementwise_sum(
            prob * F.col("scale") for prob in joint_probs
        ).alias("uses")
        return scaled.groupBy(key).agg(expected, F.sum("count").alias("count"))

    for _ in range(max(steps, 1)):
        mixtures = broadcast_if_small(mixtures)
        uniform = counts.withColumn("chances", F.lit([1.0] * topics))
        weighted = _join_words(counts, words) if words else uniform
        expected = scratch_table(
            sum_expected_counts(weighted.join(mixtures, "file_name"), "word")
        )
        totals = expected.agg(
            _elementwise_sum(F.get("uses", topic) for topic in topic_ids)
        ).first()[0]
        probs = F.array(*(F.get("uses", topic) / totals[topic] for topic in topic_ids))
        marginal_prob = F.col("count") / sum(totals)
        words = expected.select(
            "word", probs.alias("chances"), marginal_prob.alias("overall")
        )
        mixture = F.transform(
            "uses", lambda topic_count: topic_count / F.col("count")
        ).alias("mix")
        books = sum_expected_counts(
            _join_words(counts, words).join(mixtures, "file_name"), "file_name"
        )
        mixtures = scratch_table(books.select("file_name", mixture))
    return mixtures, words


def _join_words(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Hash join ``words`` onto ``counts``. Each task holds only the words in its own bucket."""
    return counts.join(words.hint("shuffle_hash"), "word")


def _elementwise_sum(terms: Iterable[Column]) -> Column:
    return F.array(*map(F.sum, terms))


def _matrix_vector_product(matrix: np.ndarray, vector: Column | str) -> Column:
    return F.array(*(dot(vector, F.lit(row)) for row in matrix)).cast("array<double>")


def _embed_books(counts: DataFrame, num_axes: int, seed: int) -> DataFrame:
    """Compute each book's embedding (``place``) on the principal axes of vocabulary variation.

    Alternately sets each word to the weighted mean of its books, and each book to that of its
    words. Only the small moment matrix used for whitening is collected to the driver.
    """
    axes = range(num_axes + _SPARE_AXES)
    random_coords = (
        F.xxhash64(F.lit(f"{seed}:{axis}"), "file_name") / 2.0**63 for axis in axes
    )
    embedded = counts.withColumn("place", F.array(*random_coords))

    def average_embeddings(df: DataFrame, key: str, prior: int) -> DataFrame:
        weighted_sums = (F.sum(F.col("count") * F.get("place", axis)) for axis in axes)
        embedding = F.array(
            *(total / (F.sum("count") + prior) for total in weighted_sums)
        )
        return df.groupBy(key).agg(
            embedding.alias("place"), F.sum("count").alias("weight")
        )

    for _ in range(_MAPPING_STEPS):
        words = average_embeddings(embedded, "word", _WORD_PRIOR).drop("weight")
        books = scratch_table(
            average_embeddings(_join_words(counts, words), "file_name", _BOOK_PRIOR)
        )
        point = F.array_append("place", F.lit(1.0))
        cells = books.select("*", F.posexplode(point).alias("row", "first"))
        cells = cells.select("*", F.posexplode(point).alias("column", "second"))
        moment = F.sum(F.col("weight") * F.col("first") * F.col("second"))
        rows = sorted(cells.groupBy("row", "column").agg(moment).collect())
        moments = (
            np.reshape([row[2] for row in rows], (len(axes) + 1, -1)) / rows[-1][2]
        )

        mean = moments[-1, :-1]
        eigenvectors, eigenvalues, _ = np.linalg.svd(
            moments[:-1, :-1] - np.outer(mean, mean)
        )
        whitening = eigenvectors.T / np.sqrt(eigenvalues[:, None] + 1e-12)
        whitening = np.column_stack((whitening, -whitening @ mean))
        books = books.select(
            "file_name", _matrix_vector_product(whitening, point).alias("place")
        )
        embedded = counts.join(broadcast_if_small(books), "file_name")
    return scratch_table(books.withColumn("place", F.slice("place", 1, num_axes)))


def _initial_topic_mixtures(books: DataFrame, topics: int) -> DataFrame:
    """Express each embedding as a mixture of simplex vertices found by successive projection."""
    point = F.array_append("place", F.lit(1.0))
    projector = np.eye(topics)
    vertices = []
    for _ in range(topics):
        squared_distance = dot(point, _matrix_vector_product(projector, point))
        vertices.append(
            books.agg(F.max(F.struct(squared_distance, point))).first()[0][1]
        )
        projector = np.eye(topics) - np.linalg.pinv(vertices, 1e-6) @ vertices
    weights = _matrix_vector_product(np.linalg.pinv(vertices, 1e-6).T, point)
    mixture = F.transform(
        weights, lambda weight: F.greatest(weight, F.lit(_FAINT_SHARE))
    )
    return books.select("file_name", mixture.alias("mix"))
