"""Training data sampling and fold assignment for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from docflow.functions.text import null_to_empty


def in_fold(identifier: Column, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (crc32(identifier.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str, text_col: str
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids by hash and return their documents' ``text`` and ``label``.

    ``labels`` has the id and ``label``. Labels other than 0 and 1 are ignored, conflicting labels resolve to 1, and
    null text is treated as empty. Only the sampled labels are broadcast, so the documents are not shuffled.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1) & col(id_col).isNotNull())
        .groupBy(col(id_col).alias("id"))
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(
        col(id_col).alias("id"), null_to_empty(col(text_col)).alias("text")
    )
    return texts.join(broadcast(sampled_labels), "id").select("text", "label")
