"""Mix sources to target weights with proportionate-fair scheduling, using only DataFrame functions.

Each source is shuffled and split into blocks, which :mod:`~tallyloom.llm.pfair` interleaves by
earliest deadline first. Every source therefore stays less than one block from its target share.

The number of *streams* that can be interleaved is limited, so low-weight sources share streams
while keeping their own weights. Sources of equal weight are scheduled round-robin as a ``team``,
which preserves the bound. Teams whose weight is still too low are nested in a single *pool* stream,
where a source can deviate by slightly more than one block.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import pfair
from tallyloom.llm.common.documents import content_hash, document_id
from tallyloom.llm.common.groups import rank_in_salt_buckets, with_group_rank
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.sources.scratch import scratch_table

BLOCK_SIZE = 8

# Key of the pool stream. Other streams are keyed by JSON-encoded source or per-source team weight.
_POOL = "pool"

# Non-integer weights are scaled to sum to this value.
_MAX_TOTAL_WEIGHT = 10**14

# Overflow guard for late blocks of near-zero-weight sources. No real mixture approaches this slot.
_SLOT_LIMIT = 10**17


def create_weights_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Create a DataFrame of target weights from a mapping. Weights are relative."""
    rows = [
        F.struct(F.lit(name).cast("string"), F.lit(float(w)))
        for name, w in weights.items()
    ]
    weights_array = F.array(*rows).cast("array<struct<source: string, weight: double>>")
    return spark.range(1).select(F.inline(weights_array))


def compute_capped_weights(
    docs: DataFrame, max_ratio: float = 2.0, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Weight each source by its block count, capped at ``max_ratio`` times the mean.

    This downsamples a dominant source and fully consumes the others, however small they are.
    """
    block_count = F.ceil(F.count("*") / block_size).alias("blocks")
    sizes = scratch_table(docs.groupBy("source").agg(block_count))
    cap = sizes.agg(F.ceil(F.avg("blocks") * max_ratio)).first()[0]
    return sizes.select("source", F.least("blocks", F.lit(cap)).alias("weight"))


def build_mixing_schedule(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Assign each document a position in a mixture of the sources at target ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. Returns ``doc_id``, ``source``, the
    normalized effective ``weight``, the document's ``block`` within its source, that block's
    ``release``, ``deadline`` and ``slot``, a ``selected`` flag, and the ``position`` in the mixture.
    Positions have small gaps where a source's last block isn't full.

    Sampling is without replacement, so the mixture ends when a source is exhausted. Remaining
    documents, and those from sources without a positive weight, are not selected and have a null
    slot and position. Empty sources are ignored, and the others keep their proportions.
    Null is treated as a regular source. Ids only seed the shuffle, so they may be null. Text only
    breaks ties between rows with the same id, which keeps task retries deterministic. Each
    duplicate row gets its own position. Deadline ties are broken by source name.

    Options: ``block_size`` in documents (8), ``seed`` (0) and ``resolution`` (10,000). Integer
    weights are met exactly, and others to 14 decimal places, for any number of sources. Sources
    with a share below ``1 / resolution`` share streams, and a pooled block may fall slightly outside
    its window. A pool below that share is padded with idle slots, fewer than one in ``resolution``,
    and the mixture continues after its sources are exhausted.
    """
    return _build_schedule(docs.select("doc_id", "source"), weights, **options).drop(
        "row"
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the full rows selected by :func:`build_mixing_schedule`, in mixture order."""
    schedule = _build_schedule(docs, weights, **options)
    return schedule.filter("selected").orderBy("position").select("row.*")


def _build_schedule(
    docs: DataFrame,
    weights: DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    resolution: int = 10_000,
) -> DataFrame:
    if block_size < 1 or resolution < 1:
        raise ValueError("block_size and resolution must be at least 1")
    block_count = F.ceil(F.count("*") / block_size).alias("blocks")
    sizes = scratch_table(
        docs.groupBy("source").agg(block_count).select(_name(), "blocks")
    )
    sources = scratch_table(
        _assign_streams(
            scratch_table(_quantize_source_weights(sizes, weights)), resolution
        )
    )
    streams = scratch_table(_build_streams(sources, resolution))
    # Safe to broadcast: there are at most `resolution` + 1 streams.
    sources = sources.join(
        F.broadcast(streams.select("stream", "stride", "total")), "stream"
    )

    rows = docs.select(document_id(), "source", _name(), F.struct("*").alias("row"))
    rows = rows.join(
        broadcast_if_small(sources.select("name", "share", "parts", "total")),
        "name",
        "left",
    )
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "name")
    slot, block = F.col("slot"), F.col("block")
    window_args = block, F.col("parts"), F.col("total")
    return _with_slots(
        rows, shuffle_key, sources, _assign_slots(streams), block_size
    ).select(
        "doc_id",
        "source",
        F.col("share").alias("weight"),
        block,
        F.when(_is_within_slot_limit(block), pfair.release(*window_args)).alias(
            "release"
        ),
        F.when(_is_within_slot_limit(block), pfair.deadline(*window_args)).alias(
            "deadline"
        ),
        slot,
        slot.isNotNull().alias("selected"),
        (slot * block_size + F.col("rank") % block_size).alias("position"),
        "row",
    )


def _name() -> Column:
    return F.to_json(F.array(F.col("source").cast("string"))).alias("name")


def _quantize_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the block count (``blocks``) and integer weight (``parts``) of each active source."""
    weight = F.col("weight").cast("double")
    source_weights = (
        weights.filter(weight > 0).groupBy(_name()).agg(F.sum(weight).alias("weight"))
    )
    source_weights = source_weights.join(sizes, "name")
    total, all_integers = source_weights.agg(
        F.sum(weight), F.every(weight == F.rint(weight))
    ).first()
    total = total or 1.0
    if not total < float("inf"):
        raise ValueError("weights must be finite")
    parts = (
        weight
        if all_integers and total <= _MAX_TOTAL_WEIGHT
        else weight / total * _MAX_TOTAL_WEIGHT
    )
    parts = F.greatest(F.rint(parts).cast("bigint"), F.lit(1))
    return source_weights.select("name", "blocks", parts.alias("parts"))


def _assign_streams(sources: DataFrame, resolution: int) -> DataFrame:
    """Add each source's ``share``, ``stream`` and ``path`` in the pool's stream tree.

    Also adds its round-robin index within its team (``seat``) and the team size (``seats``).
    """
    total = sources.agg(F.sum("parts")).first()[0] or 1
    share = F.col("parts") / total
    meets_min_share = F.round(share * resolution, 9) >= 1
    team = F.when(meets_min_share, F.col("name")).otherwise(
        F.format_string("parts %d", "parts")
    )
    sources = sources.withColumns({"share": share, "team": team})
    teams = sources.groupBy("team").agg(
        F.count("*").alias("seats"), F.sum("parts").alias("parts")
    )
    teams = scratch_table(teams)
    paths = pfair.build_stream_tree(
        teams.filter(~meets_min_share).select(F.col("team").alias("stream"), "parts")
    )
    teams = teams.join(paths.withColumnRenamed("stream", "team"), "team", "left")
    stream = F.when(meets_min_share, F.col("team")).otherwise(_POOL).alias("stream")
    teams = scratch_table(teams.select("team", stream, "seats", "path"))
    ranked = with_group_rank(sources, "team", F.xxhash64("name"), "name")
    return ranked.withColumnRenamed("rank", "seat").join(
        broadcast_if_small(teams), "team"
    )


def _is_within_slot_limit(block: Column) -> Column:
    return (block + 1) / F.col("share") < _SLOT_LIMIT


def _stream_block_index(block: Column) -> Column:
    """Map a block's index within its source to its index within the assigned stream."""
    team_index = block * F.col("seats") + F.col("seat")
    pool_index = pfair.nested_slot(team_index, F.col("path"))
    return F.when(
        _is_within_slot_limit(block),
        F.when(F.col("stream") == _POOL, pool_index).otherwise(team_index),
    )


def _build_streams(sources: DataFrame, resolution: int) -> DataFrame:
    """Build the stream table, with the ``blocks`` each yields until one of its sources is exhausted.

    A pool with a share below ``1 / resolution`` is flagged ``may_idle``. Its weight is multiplied by
    ``stride`` to keep scheduling frames short, and it fills only one in ``stride`` of its slots to
    preserve its effective weight.
    """
    min_parts = sources.agg(F.ceil(F.sum("parts") / resolution)).scalar()
    stream_totals = sources.groupBy("stream").agg(
        F.sum("parts").alias("parts"),
        F.min(_stream_block_index(F.col("blocks"))).alias("blocks"),
    )
    parts = F.col("parts")
    may_idle = (F.col("stream") == _POOL) & (parts < min_parts)
    stride = F.when(may_idle, F.ceil(min_parts / parts)).otherwise(1)
    streams = stream_totals.withColumns(
        {"may_idle": may_idle, "stride": stride, "parts": parts * stride}
    )
    return streams.withColumn("total", streams.agg(F.sum("parts")).scalar())


def _assign_slots(streams: DataFrame) -> DataFrame:
    """Interleave the streams, stopping at the first slot where a required stream is exhausted."""
    required_streams = streams.filter(~F.col("may_idle")).withColumnRenamed(
        "blocks", "block"
    )
    exhaustion_deadline = pfair.deadline(F.col("block"), F.col("parts"), F.col("total"))
    horizon = required_streams.agg(F.min(exhaustion_deadline)).first()[0] or 0
    slots = scratch_table(pfair.interleave(streams, range(horizon)))
    unfilled_slots = slots.join(F.broadcast(required_streams), ["stream", "block"])
    return slots.filter(
        F.col("slot") < (unfilled_slots.agg(F.min("slot")).first()[0] or 0)
    )


def _with_slots(
    rows: DataFrame,
    shuffle_key: Column,
    sources: DataFrame,
    slots: DataFrame,
    block_size: int,
) -> DataFrame:
    """Add each row's ``rank`` within its source, its ``block``, and the block's nullable ``slot``.

    Slots are joined on the salt buckets used for ranking, so the rows are shuffled only once.
    """

    def get_block_index(rank: Column) -> Column:
        return F.call_function("div", rank, F.lit(block_size))

    ranked, salt_buckets = rank_in_salt_buckets(
        rows, "name", shuffle_key, content_hash(F.col("row"))
    )
    first = get_block_index(F.col("_before"))
    last = get_block_index(F.col("_before") + F.col("count") - 1)
    bucket_slots = (
        salt_buckets.join(broadcast_if_small(sources), "name")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("block", _stream_block_index(F.col("block")) * F.col("stride"))
        .join(slots, ["stream", "block"])
        .groupBy("name", "_lane")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    return (
        ranked.join(bucket_slots, ["name", "_lane"], "left")
        .withColumn("block", get_block_index(F.col("rank")))
        .withColumn("slot", F.get("slots", (F.col("block") - first).cast("int")))
    )
