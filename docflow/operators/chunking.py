"""Recursively split documents into overlapping chunks at the coarsest separator that fits, without a shuffle."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, posexplode

from docflow.functions.text import WHITE_SPACE
from docflow.session import limit_arrow_batch_size

# Paragraph, line and word separators. Text containing none of them is split between characters.
SEPARATORS = ("\n\n", "\n", " ")


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of at most ``size`` code points, with up to ``overlap`` shared by adjacent chunks."""

    size: int = 1000
    overlap: int = 200
    separators: Sequence[str] = SEPARATORS

    def __post_init__(self):
        if self.size < 1 or not 0 <= self.overlap <= self.size:
            raise ValueError(
                f"Need size >= 1 and 0 <= overlap <= size, got {self.size} and {self.overlap}."
            )

    def split(self, text: str) -> list[str]:
        """Return the stripped, non-empty chunks of ``text``, in order."""
        return [
            chunk
            for window in self._windows(text, self.separators)
            if (chunk := window.strip(WHITE_SPACE))
        ]

    def _windows(self, text: str, separators: Sequence[str]) -> Iterator[str]:
        """Yield sliding windows aligned to the text's split offsets, each as long as ``size`` allows."""
        offsets, finer_separators = _find_split_offsets(text, separators)
        start, last_index = 0, len(offsets) - 1
        while start < last_index:
            if (
                finer_separators is not None
                and offsets[start + 1] - offsets[start] >= self.size
            ):
                yield from self._windows(
                    text[offsets[start] : offsets[start + 1]], finer_separators
                )
                start += 1
                continue
            end = bisect_right(offsets, offsets[start] + self.size) - 1
            yield text[offsets[start] : offsets[end]]
            if end == last_index:
                return
            # Step back by the overlap, but leave room for the segment that did not fit.
            start = bisect_left(
                offsets,
                max(offsets[end] - self.overlap, offsets[end + 1] - self.size),
                start,
                end,
            )


def _find_split_offsets(
    text: str, separators: Sequence[str]
) -> tuple[Sequence[int], Sequence[str] | None]:
    """Return the offsets of the coarsest separator found, including both ends of the text, and the finer separators."""
    for level, separator in enumerate(separators):
        head, *tail = text.split(separator)
        if tail:
            offsets = list(
                accumulate(
                    (len(separator) + len(segment) for segment in tail),
                    initial=len(head),
                )
            )
            return ([0, *offsets] if head else offsets), separators[level + 1 :]
    return range(len(text) + 1), None


def chunk_texts(documents: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Explode ``text`` into one row per chunk, with a 0-based ``chunk_index``. Other columns are preserved."""
    return chunk_pages(
        documents.withColumn("pages", array("text")).drop("text"), chunker
    ).drop("page")


def chunk_pages(files: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Explode ``pages`` into one row per chunk, with ``chunk_index``, ``page`` and ``text``.

    Chunks never span pages, and ``chunk_index`` is sequential across the whole file.
    """
    limit_arrow_batch_size()

    @arrow_udf("array<struct<page:int,text:string>>")
    def split(page_lists: pa.Array) -> pa.Array:
        chunks = [
            [
                (page_index, chunk)
                for page_index, page in enumerate(pages or [])
                for chunk in chunker.split(page or "")
            ]
            for pages in page_lists.to_pylist()
        ]
        return pa.array(
            chunks, pa.list_(pa.struct([("page", pa.int32()), ("text", pa.string())]))
        )

    passthrough_cols = [name for name in files.columns if name != "pages"]
    chunks = files.select(
        *passthrough_cols, posexplode(split("pages")).alias("chunk_index", "_chunk")
    )
    return chunks.select(*passthrough_cols, "chunk_index", "_chunk.*")
