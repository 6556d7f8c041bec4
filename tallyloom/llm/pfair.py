"""Proportionate-fair (Pfair) interleaving of weighted streams, using only DataFrame functions.

For a stream with weight ``w``, block ``k`` (zero-based) is released at slot ``floor(k / w)`` and
due before slot ``ceil((k + 1) / w)``. Each slot is assigned the released block with the earliest
deadline, so no stream leads or lags its share by a full block (Baruah, Cohen, Plaxton and Varvel,
1996).

The rule looks sequential, but can run in parallel because it converges from an approximate state.
Before slot ``t``, each stream has been allocated ``floor(w * t)`` blocks or one more. Assume the
extra blocks went to the earliest deadlines: a wrong assumption only reorders blocks that are all
due within the longest window, after which the schedule is exact. Slots are therefore partitioned
into *frames*, each scheduled independently after a warm-up of that length.

Each frame tracks every stream. To support any number of streams with arbitrarily small weights,
they can instead be *nested* in a binary tree, split recursively by weight. The fair order of two
sibling subtrees has a closed form, so each block's slot is computed independently.

A streams DataFrame has a unique ``stream`` key, its integer weight ``parts``, and their ``total``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ranking import add_global_row_number
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import scratch_table

FRAME_SLOTS = 2048


def release(block: Column, parts: Column, total: Column) -> Column:
    """Return the earliest slot in which a block can be scheduled."""
    return _div(_multiply_exact(block, total), parts)


def deadline(block: Column, parts: Column, total: Column) -> Column:
    """Return the slot before which a block must be scheduled."""
    return _div(_multiply_exact(block + 1, total) + parts - 1, parts)


def interleave(
    streams: DataFrame, slots: range, frame_slots: int = FRAME_SLOTS
) -> DataFrame:
    """Return the ``stream`` and ``block`` assigned to each ``slot`` in a range.

    Deadline ties are broken by stream sort order. ``frame_slots`` doesn't affect the result. Each
    task holds all streams and one window of the lowest-weight stream, so the caller must bound
    both the stream count and that window's length.
    """
    spark = streams.sparkSession
    start = F.col("start")
    end = F.col("end")
    window_length = deadline(F.lit(0), F.col("parts"), F.col("total"))
    warmup_slots = (streams.agg(F.max(window_length)).first()[0] or 0) + 1
    starts = slots[:: max(frame_slots, warmup_slots)]
    n_partitions = max(1, min(len(starts), get_shuffle_partitions(spark)))
    stream_array = streams.agg(
        F.sort_array(F.collect_list(F.struct("stream", "parts", "total")))
    )
    frames = spark.range(starts.start, starts.stop, starts.step, n_partitions).select(
        F.col("id").alias("start"),
        F.least(F.col("id") + starts.step, F.lit(slots.stop)).alias("end"),
        stream_array.scalar().alias("streams"),
    )
    order = _fill_frame(
        F.col("streams"), F.greatest(start - warmup_slots, F.lit(0)), start, end
    )
    n_streams = F.size("streams")
    return frames.select(
        "start", "streams", F.posexplode_outer(order).alias("at", "code")
    ).select(
        (start + F.col("at")).alias("slot"),
        F.get("streams", (F.col("code") % n_streams).cast("int"))["stream"].alias(
            "stream"
        ),
        _div(F.col("code"), n_streams).alias("block"),
    )


def build_stream_tree(streams: DataFrame) -> DataFrame:
    """Return each ``stream`` with its leaf-to-root ``path`` in a binary tree split by weight.

    A subtree deviates from its share of its parent by at most half a block, and that error is
    spread over its streams in proportion to their weights. With balanced splits, a stream's total
    error is under one block. Unbalanced splits can exceed that somewhat, by an amount that doesn't
    grow over time.
    """
    parts = F.col("parts")
    level = F.col("level")
    node = F.col("half")
    total = streams.agg(F.sum(parts)).first()[0]
    if total is None:
        empty_path = F.array().cast(
            "array<struct<level:int, side:long, parts:long, total:long>>"
        )
        return streams.select("stream", empty_path.alias("path"))

    # Each stream is identified by the bits of the midpoint of its cumulative weight interval.
    depth = total.bit_length()
    ranked = add_global_row_number(streams, [parts, F.col("stream")], weight="parts")
    twice_midpoint = 2 * F.col("running_weight") - parts
    path_bits = _div(
        _multiply_exact(twice_midpoint, F.lit(2 ** (depth - 1))), F.lit(total)
    )
    paths = ranked.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(depth - 1)))
    )
    paths = paths.withColumn("half", F.call_function("shiftright", path_bits, level))

    nodes = paths.groupBy(level, node).agg(F.sum(parts).alias("parts"))
    parent_weight = F.sum(parts).over(Window.partitionBy(level, F.shiftright(node, 1)))
    nodes = scratch_table(
        nodes.withColumn("total", parent_weight).filter(parts < F.col("total"))
    )
    paths = paths.select("stream", level, node).join(
        broadcast_if_small(nodes), ["level", "half"], "left"
    )
    step = F.when(
        parts.isNotNull(), F.struct(level, (node % 2).alias("side"), parts, "total")
    )
    return paths.groupBy("stream").agg(F.sort_array(F.collect_list(step)).alias("path"))


def nested_slot(block: Column, path: Column) -> Column:
    """Return a block's slot in the combined schedule of all streams in its tree."""

    def to_parent_slot(child_slot: Column, node: Column) -> Column:
        # Use the midpoint of the block's window. Ties between siblings go to side 0.
        scaled_midpoint = (
            _multiply_exact(2 * child_slot + 1, node["total"]) + node["side"] - 1
        )
        return _div(scaled_midpoint, 2 * node["parts"])

    return F.aggregate(path, block, to_parent_slot)


def _fill_frame(
    streams: Column, warmup_start: Column, start: Column, end: Column
) -> Column:
    """Return the blocks for slots ``[start, end)``, as ``block * size(streams) + stream index``."""

    def make_job(index: Column, block: Column) -> Column:
        weight = F.get(streams, index)["parts"], F.get(streams, index)["total"]
        return F.struct(
            deadline(block, *weight).alias("deadline"),
            index.alias("index"),
            release(block, *weight).alias("release"),
            block.alias("block"),
        )

    def fill_slot(state: Column, slot: Column) -> Column:
        def schedule_job(selected: Column) -> Column:
            index = selected["index"]
            block = selected["block"]
            order = state["order"]
            pending_jobs = F.transform(
                state["bids"],
                lambda job: F.when(
                    job["index"] == index, make_job(index, block + 1)
                ).otherwise(job),
            )
            appended = F.array_append(order, block * F.size(streams) + index)
            order = F.when(slot >= start, appended).otherwise(order)
            return F.struct(pending_jobs.alias("bids"), order.alias("order"))

        released = F.filter(
            state["bids"], lambda job: job["release"] <= F.greatest(slot, warmup_start)
        )
        # Wrap the selected job in an array so it is evaluated once rather than once per stream.
        return F.transform(F.array(F.array_min(released)), schedule_job)[0]

    min_blocks = F.transform(
        streams, lambda s: _div(_multiply_exact(warmup_start, s["parts"]), s["total"])
    )
    first_free_slot = F.aggregate(
        min_blocks, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    initial_state = F.struct(
        F.transform(min_blocks, lambda block, index: make_job(index, block)).alias(
            "bids"
        ),
        F.array().cast("array<bigint>").alias("order"),
    )
    return F.aggregate(F.sequence(first_free_slot, end - 1), initial_state, fill_slot)[
        "order"
    ]


def _multiply_exact(left: Column, right: Column) -> Column:
    """Multiply as decimals, since billions of blocks times a large ``parts`` overflows 64 bits."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
