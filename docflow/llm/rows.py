"""How the operators address documents and hand their texts to Python."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from docflow.session import limit_arrow_batch_size

# The columns that identify a document even where ids are null or repeated.
KEY = ("key_id", "key_digest")


def key_columns(id_col: str, text_col: str) -> list[Column]:
    """The ``KEY`` of a document with an integer id: never null, equal for equal id and text, and last for a null id."""
    return [
        coalesce(col(id_col).cast("long"), lit(2**63 - 1)).alias("key_id"),
        xxhash64(text_col, isnull(id_col)).alias("key_digest"),
    ]


def pack_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``KEY`` and ``row``, a struct of all columns, in which no name can clash with an operator's own."""
    return docs.select(*key_columns(id_col, text_col), struct("*").alias("row"))


def map_texts(
    text: Column, returns: str, handle: Callable[[list[str | None]], list | np.ndarray]
) -> Column:
    """Apply ``handle`` to the texts in batches of about a megabyte. ``returns`` is the type of one result, in DDL."""
    limit_arrow_batch_size()
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def on_batch(texts: pa.Array) -> pa.Array:
        return pa.array(handle(texts.to_pylist()), arrow_type)

    on_batch.__name__ = handle.__name__
    return arrow_udf(on_batch, spark_type)(sanitize_utf8(text))


def sanitize_utf8(text: Column) -> Column:
    """The text with U+FFFD for bytes that are no UTF-8, which Parquet can hold but which would fail a whole batch."""
    return make_valid_utf8(text.cast("string"))


def code_points(text: str) -> np.ndarray:
    """The text as an array with one number per character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
