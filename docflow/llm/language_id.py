"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

N-grams of one to three characters are extracted from each lower-cased word, padded with a space on both sides. Each
n-gram is packed into a single long, whose value breaks frequency ties. Texts are never truncated. Predictions are
column expressions, so duplicate rows get the same result, empty input stays empty and other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from docflow.llm.rows import code_points, sanitize_utf8, map_texts
from docflow.operators.ordering import top_per_group
from docflow.session import limit_arrow_batch_size

UNDETERMINED = "und"
PROFILE_SIZE = 400
_POINT_BITS = 21
_SPACE = ord(" ")
_CHARACTERS_PER_BLOCK = 1 << 19


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, and their counts. A word is a sequence of letters."""
    padded = f" {text.lower()}   "
    step = _CHARACTERS_PER_BLOCK
    blocks = [
        _count_block(padded[start : start + step + 2])
        for start in range(0, len(padded) - 2, step)
    ]
    if len(blocks) == 1:
        return blocks[0]
    grams, counts = map(np.concatenate, zip(*blocks))
    distinct_grams, inverse = np.unique(grams, return_inverse=True)
    return distinct_grams, np.bincount(inverse, counts).astype(np.int64)


def _count_block(block: str) -> tuple[np.ndarray, np.ndarray]:
    """Count a block's n-grams, excluding those that start in its two-character overlap with the next block."""
    codes = code_points(block)
    is_letter = np.strings.isalpha(codes.view("U1"))
    unigrams = np.where(is_letter, codes, _SPACE).astype(np.int64)
    bigrams = unigrams[:-2] << _POINT_BITS | unigrams[1:-1]
    trigrams = bigrams << _POINT_BITS | unigrams[2:]
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    return np.unique(
        np.concatenate(
            [
                unigrams[:-2][first_is_letter],
                bigrams[first_is_letter | second_is_letter],
                trigrams[second_is_letter],
            ]
        ),
        return_counts=True,
    )


class LanguageProfiles:
    """The most frequent n-grams of each language, in descending order of frequency."""

    def __init__(self, profiles: Mapping[str, Sequence[int]], size: int = PROFILE_SIZE):
        self.languages, self.size = sorted(profiles), size
        self._grams = np.unique(
            np.array([gram for grams in profiles.values() for gram in grams], np.int64)
        )
        # Missing n-grams get the sentinel rank 2 * size, which incurs the maximum penalty against any valid rank.
        self._ranks = np.full((len(self._grams), len(profiles)), 2 * size, np.int32)
        for column, language in enumerate(self.languages):
            self._ranks[np.searchsorted(self._grams, profiles[language]), column] = (
                range(len(profiles[language]))
            )

    def nearest(self, text: str | None) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, 1 - distance / max distance."""
        grams, counts = count_ngrams(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = grams[np.argsort(-counts, kind="stable")[: self.size]]
        rows = np.searchsorted(self._grams, profile).clip(max=len(self._grams) - 1)
        matched_ranks = np.flatnonzero(self._grams[rows] == profile)
        out_of_place = np.abs(
            self._ranks[rows[matched_ranks]] - matched_ranks[:, None]
        ).clip(max=self.size)
        distances = (
            out_of_place.sum(axis=0) + (len(profile) - len(matched_ranks)) * self.size
        )
        return self.languages[distances.argmin()], 1 - distances.min() / (
            len(profile) * self.size
        )

    def identify(self, text: Column) -> Column:
        """Return a struct of the predicted ``lang`` and its ``score`` from 0 to 1. Ties are broken by language name.

        Returns ``und`` with score 0 if the text is null or has no letters, or if there are no language profiles.
        """

        def predict_languages(texts: list[str | None]) -> list[tuple[str, float]]:
            return [self.nearest(doc_text) for doc_text in texts]

        return map_texts(text, "struct<lang:string,score:double>", predict_languages)


def fit_profiles(
    docs: DataFrame,
    size: int = PROFILE_SIZE,
    max_languages: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageProfiles:
    """Count the n-grams in all labelled texts, including duplicate rows, and keep the top ``size`` per language.

    Counts are pre-aggregated per batch and task before the shuffle, so a dominant language does not become a hot key.
    Only the profiles are collected to the driver. More than ``max_languages`` profiles raises ``ValueError``, since
    that suggests the column does not contain language codes.
    """

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                grams, counts = count_ngrams(" ".join(texts))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "count": counts,
                    }
                )

    limit_arrow_batch_size()
    labelled = (
        docs.select(sanitize_utf8(col(lang_col)), sanitize_utf8(col(text_col)))
        .toDF("lang", "text")
        .dropna()
    )
    counts = labelled.mapInArrow(
        count_batch_ngrams, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = top_per_group(totals, ["lang"], [desc("count"), "gram"], size)
    sorted_grams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = dict(
        ranked.groupBy("lang")
        .agg(sorted_grams)
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(profiles) > max_languages:
        raise ValueError(
            f"The column {lang_col} names more than {max_languages} languages."
        )
    return LanguageProfiles(profiles, size)
