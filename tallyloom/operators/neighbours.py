"""Approximate nearest neighbours by cosine similarity, with measured recall.

Random-hyperplane locality-sensitive hashing (LSH) assigns vectors to buckets in several hash
tables. Large buckets are split, and only vectors in the same bucket are compared. Scores are exact;
a true neighbour is missed only if the pair shares no bucket in any hash table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import prevent_filter_pushdown
from tallyloom.functions.vectors import dot
from tallyloom.operators.ranking import descending_order, top_k_per_group
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import materialize

_NUM_HASH_TABLES = 12
_MAX_SCANS = 10
_ROUNDING_TOLERANCE = 1e-9


def nearest_by_cosine(
    vectors: DataFrame,
    k: int,
    *,
    min_recall: float = 0.92,
    probes: int = 500,
    hashings: int = _NUM_HASH_TABLES,
    seed: int = 42,
    **search_options,
) -> DataFrame:
    """Return the top ``k`` matches per ``id``, as ``position``, ``neighbour`` and ``similarity``.

    The input has a unique ``id`` and a numeric array ``vector``. Zero and non-finite vectors have
    no direction and are excluded. Ground truth comes from a brute-force search for at most
    ``probes`` vectors, sampled by hash. The number of hash tables starts at ``hashings`` and
    doubles until recall on that sample reaches ``min_recall``. See :func:`find_bucket_neighbours`
    for ``search_options``.
    """
    unit_vectors = _normalize_vectors(vectors)
    ground_truth = materialize(_sample_ground_truth(unit_vectors, k, probes))
    is_hit = F.col("similarity") >= F.col("least") - _ROUNDING_TOLERANCE
    nearest, tables_used = None, 0
    while True:
        tables_to_add = max(hashings, tables_used)
        matches = _search_buckets(
            unit_vectors,
            k,
            hashings=tables_to_add,
            seed=seed + tables_used,
            **search_options,
        )
        candidates = matches.select(
            "id", F.inline(F.arrays_zip("neighbour", "similarity"))
        )
        if nearest is not None:
            candidates = candidates.unionByName(nearest.drop("position"))
        candidates = candidates.groupBy("id", "neighbour").agg(
            F.max("similarity").alias("similarity")
        )
        order = descending_order("similarity", "neighbour")
        nearest = materialize(top_k_per_group(candidates, ["id"], order, k))
        tables_used = tables_used + tables_to_add
        hits = (
            ground_truth.join(nearest, "id", "left")
            .groupBy("id", "wanted")
            .agg(F.count_if(is_hit))
        )
        recall = (
            hits.toDF("id", "wanted", "hits")
            .agg(F.sum("hits") / F.sum("wanted"))
            .first()[0]
        )
        if recall is None or recall >= min(min_recall, 1):
            return nearest


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    return materialize(
        vectors.select("id", F.col("vector").cast("array<double>"))
        .withColumn("length", prevent_filter_pushdown(F.sqrt(dot("vector", "vector"))))
        .filter((F.col("length") > 0) & (F.col("length") < float("inf")))
        .select(
            "id", F.transform("vector", lambda x: x / F.col("length")).alias("vector")
        )
    )


def _sample_ground_truth(
    unit_vectors: DataFrame, k: int, sample_size: int
) -> DataFrame:
    """Return each sampled id's exact top-k size (``wanted``) and minimum similarity (``least``)."""
    sample = unit_vectors.orderBy(F.xxhash64("id")).limit(sample_size).collect()
    query_ids = [row.id for row in sample]
    queries = np.array([row.vector for row in sample])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.empty((len(query_ids), 0))
        for batch in batches:
            batch_vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            top_scores = np.sort(np.hstack((top_scores, queries @ batch_vectors.T)))[
                :, -k - 1 :
            ]
        if top_scores.size:
            ids = pa.array(query_ids, batch["id"].type).take(
                np.indices(top_scores.shape)[0].ravel()
            )
            yield pa.record_batch({"id": ids, "score": top_scores.ravel()})

    scores = unit_vectors.mapInArrow(
        score_partition, f"id {dict(unit_vectors.dtypes)['id']}, score double"
    )
    # Skip the top score, which is the vector's similarity to itself.
    neighbours = top_k_per_group(scores, ["id"], [F.desc("score")], k + 1).filter(
        F.col("position") > 1
    )
    return neighbours.groupBy("id").agg(
        F.count("*").alias("wanted"), F.min("score").alias("least")
    )


def find_bucket_neighbours(vectors: DataFrame, k: int, **search_options) -> DataFrame:
    """Return the top ``k`` neighbours and comparison count (``scored``) per ``id`` and bucket.

    In each of the ``hashings`` hash tables, fixed hyperplanes partition the vectors into cells of
    about ``task_size``, and oversized cells are salted across several tasks. Each task recursively
    bisects its vectors by their projection onto the line between two of them, until no bucket
    exceeds ``bucket_size``.
    """
    return _search_buckets(_normalize_vectors(vectors), k, **search_options)


def _search_buckets(
    unit_vectors: DataFrame,
    k: int,
    *,
    hashings: int = _NUM_HASH_TABLES,
    bucket_size: int = 1024,
    task_size: int = 1 << 16,
    seed: int = 42,
) -> DataFrame:
    if hashings < 1 or bucket_size < 2:
        raise ValueError(
            "a search needs at least one hashing, and buckets of at least two"
        )
    num_vectors, num_dims = unit_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    shape = hashings, (num_vectors // task_size).bit_length(), num_dims or 0
    cells = _lsh_cells(np.random.default_rng(seed).normal(size=shape), seed)
    hashed = unit_vectors.select(
        "*", F.posexplode_outer(cells).alias("hashing", "cell")
    )
    group_keys = ["hashing", "cell"]
    if num_vectors >= task_size:
        salt_counts = hashed.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / (4 * task_size)).alias("lanes")
        )
        # Safe to broadcast: each hash table has at most two cells per task_size vectors.
        hashed = hashed.join(F.broadcast(salt_counts), group_keys)
        salt_hash = F.xxhash64(F.lit(seed), "id", "hashing")
        hashed = hashed.withColumn("lane", F.pmod(salt_hash, "lanes"))
        group_keys.append("lane")

    def split_into_buckets(
        matrix: np.ndarray, rows: np.ndarray, rng: np.random.Generator
    ) -> Iterator:
        if len(rows) <= bucket_size:
            yield rows
            return
        pivot_a, pivot_b = matrix[rng.choice(rows, 2, replace=False)]
        for half in np.array_split(
            rows[np.argsort(matrix[rows] @ (pivot_a - pivot_b))], 2
        ):
            yield from split_into_buckets(matrix, half, rng)

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("id").combine_chunks()
        ids, results = group["id"].chunk(0), []
        matrix = group["vector"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
        rng = np.random.default_rng([seed, group["hashing"][0].as_py()])
        buffer = np.empty(min(bucket_size, len(ids)) ** 2)
        for rows in split_into_buckets(matrix, np.arange(len(ids)), rng):
            scores = buffer[: len(rows) ** 2].reshape(len(rows), -1)
            bucket_k = min(k, len(rows) - 1)
            np.matmul(matrix[rows], matrix[rows].T, out=scores)
            np.fill_diagonal(scores, -np.inf)
            top_indices = _top_k_indices(scores, bucket_k)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * bucket_k
            flat_columns = (
                ids.take(rows[top_indices].ravel()),
                np.take_along_axis(scores, top_indices, 1).ravel(),
            )
            columns = [
                pa.ListArray.from_arrays(offsets, values) for values in flat_columns
            ]
            columns += [ids.take(rows), np.full(len(rows), len(rows) - 1)]
            results.append(
                pa.table(columns, ["neighbour", "similarity", "id", "scored"])
            )
        return pa.concat_tables(results).combine_chunks()

    id_type = dict(unit_vectors.dtypes)["id"]
    schema = f"neighbour array<{id_type}>, similarity array<double>, id {id_type}, scored bigint"
    partitioned = hashed.repartition(
        get_shuffle_partitions(unit_vectors.sparkSession), *group_keys
    )
    return (
        partitioned.groupBy(*group_keys)
        .applyInArrow(search_group, schema)
        .repartition("id")
    )


def _lsh_cells(planes: np.ndarray, seed: int) -> Column:
    """Return a vector's cell in each hash table, from the signs of its random projections."""
    num_tables, num_planes, num_dims = planes.shape

    @F.arrow_udf("array<boolean>")
    def compute_signs(vectors: pa.Array) -> pa.Array:
        signs = (
            vectors.flatten().to_numpy().reshape(-1, num_dims)
            @ planes.reshape(-1, num_dims).T
            > 0
        )
        offsets = np.arange(len(signs) + 1, dtype=np.int32) * signs.shape[1]
        return pa.ListArray.from_arrays(offsets, signs.ravel())

    signs = compute_signs("vector")
    signatures = (
        [signs[table * num_planes + i] for i in range(num_planes)]
        for table in range(num_tables)
    )
    return F.array(*(F.xxhash64(F.lit(seed), *signature) for signature in signatures))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, in any order.

    For small ``k``, repeated ``argmax`` scans are much faster than ``argpartition``. Rows with a
    tie at rank ``k`` fall back to ``argpartition``, because ``argmax`` always picks the first column.
    """
    if not 0 < k <= _MAX_SCANS:
        return np.argpartition(-scores, k, axis=1)[:, :k]
    rows = np.arange(len(scores))
    top_indices = np.empty((k, len(rows)), int)
    top_scores = np.empty((k, len(rows)))
    for rank in range(k):
        top_indices[rank] = scores.argmax(axis=1)
        top_scores[rank] = scores[rows, top_indices[rank]]
        scores[rows, top_indices[rank]] = -np.inf
    is_tied = scores.max(axis=1) == top_scores[-1]
    scores[rows, top_indices] = top_scores
    top_indices.T[is_tied] = np.argpartition(-scores[is_tied], k, axis=1)[:, :k]
    return top_indices.T
