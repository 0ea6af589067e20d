"""Memory overhead of the top-k search over a single tile of vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa

from docflow.operators.neighbours import _find_top_k_pairs, _to_embedding_matrix


def test_full_tile_search_is_exact_with_bounded_peak_memory():
    vectors = np.random.default_rng(0).standard_normal((8192, 384)).astype(np.float32)
    queries = vectors[:2048] + np.float32(0.25)
    arrow_tables = [
        pa.table({"embedding": list(matrix)}) for matrix in (queries, vectors)
    ]
    tracemalloc.start()
    try:
        rows, columns, _, distances, _ = _find_top_k_pairs(
            *(_to_embedding_matrix(table, 384) for table in arrow_tables), 1, False
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(rows) == list(columns) == list(range(2048))
    assert np.array_equal(
        distances, np.square(queries.astype(np.float64) - vectors[:2048]).sum(axis=1)
    )
    assert peak_bytes < 3 * vectors.nbytes
