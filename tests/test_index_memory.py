"""Test that indexing sends small Arrow batches to Python workers regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from docflow.operators.chunking import chunk_texts
from docflow.operators.embedding import embed
from docflow.operators.extraction import decode_files
from tests.support import configured

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("step", [decode_files, chunk_texts, embed])
def test_step_limits_arrow_batch_bytes_unless_already_configured(spark, step):
    @arrow_udf("long")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    files_df = spark.range(400, numPartitions=1).selectExpr(
        "id || '.pdf' as path", "repeat('word ', 8000) || id as text"
    )
    files_df = files_df.withColumn("content", col("text").cast("binary"))
    with configured(spark, {ARROW_BATCH_BYTES_KEY: "8m"}):
        step(files_df)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "8m"
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        step(files_df)
        assert files_df.select(F.max(get_batch_bytes("text"))).first()[0] < 2_000_000
