"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    lit,
    size,
    zip_with,
)


def is_finite(vector: Column) -> Column:
    """Check whether the vector is non-null and has no null, NaN or infinite elements. Never returns null."""
    # array_contains returns null instead of false if the array contains a null.
    has_non_finite = array_contains(vector, lit(math.nan).cast("float"))
    for infinity in (math.inf, -math.inf):
        has_non_finite = has_non_finite | array_contains(
            vector, lit(infinity).cast("float")
        )
    return has_non_finite.eqNullSafe(False)


def is_valid_vector(vector: Column, dimension: int) -> Column:
    """Check whether the vector has exactly ``dimension`` elements, all finite."""
    return is_finite(vector) & (size(vector) == dimension)


def is_zero(vector: Column) -> Column:
    """Check whether the vector is a zero vector, whose direction is undefined."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance in double precision."""
    diffs = zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
