"""Text encoders backed by a user-supplied sentence embedding model or by offline feature hashing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from docflow.models.loading import cache_per_worker


class Encoder(Protocol):
    """Encodes a batch of non-blank texts as a matrix with one ``width``-dimensional row per text.

    An index records ``name`` and ``width``, so encoders with incompatible embeddings must differ in at least one.
    """

    name: str
    width: int

    def encode(self, texts: pa.Array) -> np.ndarray: ...


class ModelEncoder:
    """Wraps a user-supplied model. ``load`` runs once per worker and returns a function that embeds a list of texts."""

    def __init__(
        self, load: Callable[[], Callable[[list[str]], Sequence]], width: int, name: str
    ):
        self.load = cache_per_worker(load)
        self.width = width
        self.name = name

    def encode(self, texts: pa.Array) -> np.ndarray:
        return np.asarray(self.load()(texts.to_pylist()))


class HashingEncoder:
    """Signed feature hashing (Weinberger et al., ICML 2009) of a text's distinct unigrams and bigrams.

    Vectors have unit length and depend only on their text, so new files can be added to an index without refitting.
    Short words are down-weighted because they tend to appear in every text.
    """

    name = "hashed-words-and-pairs"

    def __init__(self, width: int = 384):
        self.width = width

    def encode(self, texts: pa.Array) -> np.ndarray:
        row_indices, hashes, weights = hash_words(texts)
        is_same_text = row_indices[1:] == row_indices[:-1]
        bigram_hashes = pd.util.hash_array(hashes[:-1] * np.uint64(31) + hashes[1:])
        bigram_weights = np.sqrt(weights[:-1] * weights[1:])
        matrix = self._sum_distinct(len(texts), row_indices, hashes, weights)
        matrix += self._sum_distinct(
            len(texts),
            row_indices[1:][is_same_text],
            bigram_hashes[is_same_text],
            bigram_weights[is_same_text],
        )

        # Features of opposite sign can cancel out, and a zero vector cannot be normalised.
        zero_rows = np.flatnonzero(~matrix.any(axis=1))
        matrix[zero_rows, _hash(texts.take(zero_rows)) % np.uint64(self.width)] = 1
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def _sum_distinct(
        self,
        n_texts: int,
        row_indices: np.ndarray,
        hashes: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        # Pack the text index (23 bits), feature (32) and weight (8) into one integer to deduplicate with a single sort.
        packed = np.sort(
            row_indices << 40
            | (hashes >> np.uint64(32)).astype(np.int64) << 8
            | weights.astype(np.int64)
        )
        packed = packed[np.diff(packed, prepend=-1) != 0]
        flat_indices = (packed >> 40) * self.width + (
            packed >> 9 & 0x7FFFFFFF
        ) % self.width
        signed_weights = (packed & 0xFF) * ((packed >> 7 & 2) - 1)
        return (
            np.bincount(flat_indices, signed_weights, n_texts * self.width)
            .astype(np.float64)
            .reshape(n_texts, self.width)
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and weight (8 to 64) of every word, in order."""
    # Scripts written without spaces are split into one token per character.
    tokens = pc.utf8_split_whitespace(
        pc.replace_substring_regex(texts, r"[\x{3040}-\x{9FFF}]", r" \0 ")
    )
    encoded = pc.dictionary_encode(tokens.flatten())
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pN\pM]+", ""
    )
    weights = np.clip(pc.binary_length(normalised).to_numpy(), 1, 8) * 8
    hashes = _hash(pc.if_else(pc.equal(normalised, ""), encoded.dictionary, normalised))
    token_ids = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
    row_indices = pc.list_parent_indices(tokens).to_numpy()[is_nonempty]
    token_ids = token_ids[is_nonempty]
    return row_indices.astype(np.int64), hashes[token_ids], weights[token_ids]


def _hash(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False)


DEFAULT_ENCODER = HashingEncoder()
