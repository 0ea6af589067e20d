"""Embed a text column in Arrow batches, without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from docflow.functions.text import is_not_blank
from docflow.models.encoders import DEFAULT_ENCODER, Encoder
from docflow.session import limit_arrow_batch_size

# Provenance is stored on every index row, so an interrupted write cannot leave it out of sync with the vectors.
PROVENANCE_SCHEMA = "encoder string, width int"
# Encoder name for vectors supplied with their chunks. The library cannot run this encoder, so questions must
# supply their own vectors too.
PRECOMPUTED = "precomputed"

_TEXTS_PER_CALL = 512


def embed_for_index(chunks: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed each ``text`` and add the ``PROVENANCE_SCHEMA`` columns."""
    return embed(chunks, encoder=encoder).withColumns(
        {"encoder": lit(encoder.name), "width": lit(encoder.width)}
    )


def validate_index_encoder(index: DataFrame, encoder: Encoder) -> None:
    """Raise ``ValueError`` unless ``encoder`` produced every vector in the index. Reads only provenance columns."""
    matches_encoder = col("encoder").eqNullSafe(encoder.name) & col("width").eqNullSafe(
        encoder.width
    )
    if mismatch := index.filter(~matches_encoder).select("encoder", "width").first():
        actual_encoder = (
            f"{mismatch.encoder} at width {mismatch.width}"
            if mismatch.encoder
            else "an unknown encoder"
        )
        raise ValueError(
            f"The index was made by {actual_encoder}, not by {encoder.name} at width {encoder.width}."
        )


def embed(
    rows: DataFrame, text: str = "text", encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Set ``embedding`` to the vector for each row's full text, or to null if the text is null or blank."""
    limit_arrow_batch_size()

    @arrow_udf("array<float>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        non_null_texts = texts.drop_null()
        matrix = np.empty((len(non_null_texts), encoder.width), np.float32)
        for start in range(0, len(non_null_texts), _TEXTS_PER_CALL):
            batch = non_null_texts[start : start + _TEXTS_PER_CALL]
            encoded = encoder.encode(batch)
            if encoded.shape != (len(batch), encoder.width):
                raise ValueError(
                    f"Expected {len(batch)} vectors of width {encoder.width}, got {encoded.shape}."
                )
            matrix[start : start + len(batch)] = encoded
        end_offsets = (
            np.cumsum(texts.is_valid().to_numpy(zero_copy_only=False)) * encoder.width
        )
        offsets = np.concatenate([[0], end_offsets]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=texts.is_null())

    # Marked nondeterministic only so that a downstream filter on the vectors does not evaluate the UDF twice.
    return rows.withColumn(
        "embedding",
        encode_texts.asNondeterministic()(when(is_not_blank(col(text)), col(text))),
    )
