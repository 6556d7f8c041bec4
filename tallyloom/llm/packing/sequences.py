"""Pack pieces into sequences. Only the length histogram is collected to the driver."""

import itertools
import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.common.documents import content_hash
from tallyloom.llm.common.groups import with_group_rank
from tallyloom.llm.packing.plan import PackingPlan, plan_sequences
from tallyloom.sources.scratch import scratch_table

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack pieces into as few sequences of at most ``capacity`` tokens as the planner can find.

    ``pieces`` must have a ``length`` column; other columns pass through unchanged. Adds a zero-based
    ``sequence_id`` and the piece's ``offset`` in that sequence, where pieces are contiguous.
    Every row gets its own position, including duplicates and null ids. Empty input returns no rows.
    Pieces of equal length are assigned in content hash order, in parallel across tasks.

    Each configuration's sequences are spread evenly over the ids, so any id range has roughly the
    same distribution of document lengths, and hence sources, as the full input.
    """
    row = F.struct("*")
    hashed = pieces.select("length", content_hash(row).alias("draw"), row.alias("row"))
    materialized = scratch_table(hashed, compression="zstd")
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    plan = plan_sequences(histogram, capacity)
    slots = _build_slot_table(pieces.sparkSession, plan)

    ranked = with_group_rank(materialized, "length", F.col("draw"))
    rank = F.col("rank")
    rank_in_slot = F.col("rank") - F.col("first_rank")
    join_condition = [
        F.col("length") == F.col("slot_length"),
        rank >= F.col("first_rank"),
        rank < F.col("end_rank"),
    ]
    sequence_index = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("copies")
    )
    sequence_id = _permute_evenly(sequence_index, plan.sequences.total() or 1)
    offset = F.col("first_offset") + rank_in_slot % F.col("copies") * F.col("length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        ranked.join(F.broadcast(slots), join_condition)
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``doc_ids``, ``lengths`` and ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _permute_evenly(index: Column, total: int) -> Column:
    """Permute indices in ``[0, total)`` so that consecutive indices spread evenly over the range."""
    strides = itertools.count(round(total * _GOLDEN_SECTION))
    stride = next(stride for stride in strides if math.gcd(stride, total) == 1)
    # Cast to decimal: with billions of sequences the product overflows 64 bits.
    return (index.cast("decimal(18, 0)") * stride % total).cast("bigint")


def _build_slot_table(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table mapping rank ranges of each piece length to sequences.

    There is one row per configuration and distinct length. The plan has a bounded number of
    configurations per unit of capacity, so this table doesn't grow with the corpus.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for lengths, count in sorted(plan.sequences.items()):
        offset = 0
        for length, copies in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * count
            rows.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            copies,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += copies * length
        first_sequence += count
    schema = pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
