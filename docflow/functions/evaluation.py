"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Compute prefix sums, doubling the stride on each pass. Appending one sum at a time would take quadratic time."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    exponents = sequence(lit(0), log2(size(numbers)).cast("int"))
    return aggregate(
        transform(exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")),
        numbers,
        scan_step,
    )


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` without changing the data.

    Spark pushes a filter through a projection by inlining the projection's expressions, which would repeat
    parsing or regex matching for every row. Filters on other columns are still pushed down.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *df.columns
    )
