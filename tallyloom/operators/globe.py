"""Exact geospatial k-nearest-neighbour search without a cross join.

Places are mapped to 3D points in an octree. Each cell's points are contiguous in Z-order, so the
rows just before and after a point give an upper bound on the distance to its nearest neighbours.
Each point then searches at most eight cells, at the finest level that covers this radius. Only
points in sparse areas have a large radius, so the number of comparisons per point and level stays
small, however skewed the density.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.ranking import top_k_per_group
from tallyloom.sources.scratch import scratch_table

EARTH_RADIUS_KM = 6371

_AXES = ["x", "y", "z"]
_CELL_KEYS = ["level", "cell_x", "cell_y", "cell_z"]

# Cells at the finest level are under a metre wide, and distances are compared in whole metres.
_MAX_LEVEL = 24
_TIE_MARGIN = 0.00101 / EARTH_RADIUS_KM
_CUBE_SIDE = 2.001

# About 20,000 cells at this level intersect the sphere, which bounds the region broadcast size.
_REGION_LEVEL = 6


def find_nearest_places(places: DataFrame, k: int) -> DataFrame:
    """Return ``k`` nearest neighbours per ``id`` as ``position``, ``other_id`` and ``distance_km``.

    ``places`` must have a unique ``id``, plus ``latitude`` and ``longitude`` in degrees. Neighbours
    are ranked by great-circle distance rounded to the metre, with ties broken by ``other_id``.
    """
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    unit_vector = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    points = scratch_table(places.select("id", *unit_vector).toDF("id", *_AXES))
    queries = scratch_table(_with_search_radius(points, k))
    for axis in _AXES:
        low = F.col(axis) - F.col("reach")
        high = F.col(axis) + F.col("reach")
        cells = F.sequence(
            _cell_index(low, F.col("level")), _cell_index(high, F.col("level"))
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(cells))

    # Among points with identical coordinates, only the k + 1 smallest IDs can be neighbours.
    targets = top_k_per_group(points, _AXES, [F.asc("id")], k + 1)
    levels = F.explode(F.sequence(F.lit(0), F.lit(_MAX_LEVEL)))
    cell_cols = {
        f"cell_{axis}": _cell_index(F.col(axis), F.col("level")) for axis in _AXES
    }
    # Prefilter so that a point is shuffled only for the few levels at which its region is searched.
    searched_regions = F.broadcast(
        queries.select(_region_hash().alias("region")).distinct()
    )
    candidates = (
        targets.withColumn("level", levels)
        .withColumns(cell_cols)
        .withColumn("region", _region_hash())
        .join(searched_regions, "region", "left_semi")
        .select(*_CELL_KEYS, *(F.col(c).alias(f"other_{c}") for c in ("id", *_AXES)))
    )

    other_coords = [F.col(f"other_{axis}") for axis in _AXES]
    # Force a sort-merge join: Spark uses pre-explode size estimates and might broadcast either side.
    pairs = (
        queries.join(candidates.hint("merge"), _CELL_KEYS)
        .filter(
            (F.col("id") != F.col("other_id"))
            & (_chord_distance(other_coords) <= F.col("reach"))
        )
        .select("id", "other_id", _distance_km(other_coords))
    )
    order = [F.round(F.col("distance_km") * 1000), F.asc("other_id")]
    return top_k_per_group(pairs, ["id"], order, k)


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add ``reach``, a chord radius covering the ``k`` nearest points, and the ``level`` to search.

    Any ``k`` other points give a valid upper bound, so each range partition is handled on its own.
    """
    indexed_points = points.withColumns(_z_order())
    order = ["coarse", "fine", *_AXES, "id"]
    partitioned = indexed_points.repartitionByRange(*order).withColumn(
        "slice", F.spark_partition_id()
    )
    window = Window.partitionBy("slice").orderBy(*order)
    distances = [
        _chord_distance([F.lead(axis, offset).over(window) for axis in _AXES])
        for offset in range(-k - 1, k + 2)
    ]
    # The point's distance to itself sorts first, and nulls from outside the partition sort last.
    upper_bound = F.coalesce(
        F.get(F.array_sort(F.array(*distances)), k), F.lit(_CUBE_SIDE)
    )
    level = F.greatest(F.floor(F.log2(_CUBE_SIDE / (2 * F.col("reach")))), F.lit(0))
    with_radius = partitioned.select(
        *points.columns, (upper_bound + _TIE_MARGIN).alias("reach")
    )
    return with_radius.withColumn("level", level.cast("int"))


def _z_order() -> dict[str, Column]:
    """Return the Z-order (Morton) code of a point's finest cell, split across two columns."""

    def interleave_bits(indices: list[Column]) -> Column:
        # Parsing binary digits as octal spaces them three bits apart.
        spread_bits = (F.conv(F.bin(index), 8, 10).cast("bigint") for index in indices)
        return sum(F.shiftleft(bits, shift) for shift, bits in enumerate(spread_bits))

    cells = [_cell_index(F.col(axis), F.lit(_MAX_LEVEL)) for axis in _AXES]
    half_bits = _MAX_LEVEL // 2
    return {
        "coarse": interleave_bits([F.shiftright(cell, half_bits) for cell in cells]),
        "fine": interleave_bits([cell % (1 << half_bits) for cell in cells]),
    }


def _cell_index(coordinate: Column, level: Column) -> Column:
    return F.floor(
        (coordinate / _CUBE_SIDE + 0.5) * F.call_function("shiftleft", F.lit(1), level)
    )


def _region_hash() -> Column:
    """Hash a cell's level with its enclosing region, or with the cell itself if it is coarser."""
    shift = F.greatest(F.col("level") - _REGION_LEVEL, F.lit(0))
    region_indices = (
        F.call_function("shiftright", F.col(f"cell_{axis}"), shift) for axis in _AXES
    )
    return F.xxhash64("level", *region_indices)


def _chord_distance(other: list[Column]) -> Column:
    return F.sqrt(
        sum((F.col(axis) - coordinate) ** 2 for axis, coordinate in zip(_AXES, other))
    )


def _distance_km(other: list[Column]) -> Column:
    """Compute the great-circle distance in kilometres.

    Uses the chords to the other point and its antipode, which is numerically stable everywhere.
    """
    antipode = [-coordinate for coordinate in other]
    return (
        2 * EARTH_RADIUS_KM * F.atan2(_chord_distance(other), _chord_distance(antipode))
    ).alias("distance_km")
