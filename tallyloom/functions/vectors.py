"""Vector arithmetic on numeric array columns."""

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions import ColumnOrName


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two vectors."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def sparse_distance(
    indices: ColumnOrName, values: ColumnOrName, point: np.ndarray
) -> Column:
    """Return the Euclidean distance from a sparse vector to a point, without densifying it."""
    point_values = F.transform(indices, lambda index: F.get(F.lit(point), index))
    active_sq_dist = _array_sum(
        F.zip_with(values, point_values, lambda a, b: (a - b) * (a - b))
    )
    inactive_sq_dist = F.greatest(
        float(point @ point) - dot(point_values, point_values), F.lit(0.0)
    )
    # If the indices cover all the point's nonzeros, the subtraction leaves only rounding error.
    has_unmatched_nonzeros = F.size(F.array_remove(point_values, 0.0)) < int(
        np.count_nonzero(point)
    )
    return F.sqrt(
        active_sq_dist + F.when(has_unmatched_nonzeros, inactive_sq_dist).otherwise(0.0)
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values.

    Spark has no built-in for this. Parsing the vector's serialized form avoids a Python UDF.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *(field.alias(name) for name, field in fields.items())
    ).alias("vector")
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector_struct)), schema)["vector"]
