"""Encode texts as SentencePiece ids and decode ids back to text.

An Aho-Corasick automaton built from the vocabulary scans the text once. At each position, its output links list every
piece ending there, and each match updates that position's best score, as in the Viterbi algorithm.

This is sufficient for unigram models. BPE scores are merge ranks, and maximising their sum does not reproduce the
segmentation the language model was trained on. For BPE, two pieces may therefore be adjacent only if merging preserves
their boundary, which yields exactly the BPE segmentation. Texts are never truncated.
Duplicate rows get identical results, empty input gives empty output, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from array import array
from collections.abc import Callable, Collection
from itertools import groupby
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from docflow.llm.rows import sanitize_utf8
from docflow.models.loading import cache_per_worker
from docflow.session import limit_arrow_batch_size

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker.
SPACE = "\u2581"
# Per-worker cache limits: maximum entries in each of the word and piece-pair caches, and maximum cached word length.
_MEMO_ENTRIES = 300_000
_MAX_CACHED_WORD_LENGTH = 48


class _BoundedCache(dict):
    """Memoisation cache that evicts its newest quarter when full, since frequent keys tend to appear early."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _MEMO_ENTRIES:
            for _ in range(len(self) // 4):
                self.popitem()
        if isinstance(key, int) or len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


def _word_pattern(pieces: Collection[str]) -> re.Pattern:
    """Build a pre-tokenisation regex that splits text only at boundaries no piece can span.

    Splits occur before spaces and between alphabets that no piece mixes. Punctuation and line breaks thus become
    separate words and do not inflate the number of words to cache.
    """
    if any(" " in piece.lstrip(" ") for piece in pieces):
        return re.compile("(?s).+")
    alphabets: list[set[str]] = []
    for characters in (
        set(piece.lstrip(" ")) for piece in pieces if len(piece.lstrip(" ")) > 1
    ):
        if not any(characters <= alphabet for alphabet in alphabets):
            merged = characters.union(
                *[alphabet for alphabet in alphabets if alphabet & characters]
            )
            alphabets = [
                merged,
                *[alphabet for alphabet in alphabets if not alphabet & characters],
            ]
    patterns = [
        f"[{re.escape(''.join(sorted(alphabet)))}]++"
        for alphabet in sorted(alphabets, key=len, reverse=True)
    ]
    return re.compile(f"(?s) *+(?:{'|'.join([*patterns, '.'])})| ++")


class Segmenter:
    """Automaton and lookup tables for one model. SentencePiece is used only to load the model and normalise text.

    ``by_merges`` treats scores as BPE merge ranks. By default it is enabled when all scores are integers.
    """

    def __init__(self, model: bytes, by_merges: bool | None = None):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pieces = [
            self._model.id_to_piece(piece_id).replace(SPACE, " ")
            for piece_id in range(len(self._model))
        ]
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        surfaces = [b""] * len(self._pieces)
        for piece_id, piece in enumerate(self._pieces):
            if self._model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif self._model.is_unknown(piece_id):
                surfaces[piece_id] = "\ufffd".encode()
            elif not self._model.is_control(piece_id) and not self._model.is_unused(
                piece_id
            ):
                surfaces[piece_id] = piece.encode()
                self._scores[piece] = self._model.get_score(piece_id)
                self._automaton.add_word(
                    piece, (piece_id, len(piece), self._scores[piece])
                )
        self._automaton.make_automaton()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._by_merges = (
            all(map(float.is_integer, self._scores.values()))
            if by_merges is None
            else by_merges
        )
        self._prefix = " " if self._model.normalize("a").startswith(SPACE) else ""
        self._characters = frozenset(piece for piece in self._scores if len(piece) == 1)
        self._words = _word_pattern(self._scores)
        self._segmented, self._apart = _BoundedCache(self._viterbi), _BoundedCache(
            self._merges_leave_apart
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of ids, caching segmentations per word."""
        ids, offsets = array("i"), [0]
        for text in texts.to_pylist():
            words = self._words.findall(
                self._model.normalize(text or "").replace(SPACE, " ")
            )
            ids.frombytes(b"".join(map(self._segmented.__getitem__, words)))
            offsets.append(len(ids))
        values = pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)])
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text."""
        ids = id_lists.values
        in_vocab = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._pieces))
        ).fill_null(False)
        surfaces = self._surfaces.take(pc.if_else(in_vocab, ids, self._model.unk_id()))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, surfaces), b""
        ).to_pylist()
        texts = [
            content.decode(errors="replace").removeprefix(self._prefix)
            for content in joined
        ]
        return pc.if_else(id_lists.is_null(), None, pa.array(texts, pa.string()))

    def _viterbi(self, text: str) -> bytes:
        """Return the ids of the best segmentation as packed bytes, preferring the longer final piece on ties."""
        if not self._characters.issuperset(text):
            runs = (
                (in_vocab, "".join(run))
                for in_vocab, run in groupby(text, self._characters.__contains__)
            )
            return b"".join(
                self._viterbi(run) if in_vocab else self._fallback(run)
                for in_vocab, run in runs
            )
        # Track each position's best score and the last piece on that path. The sentinel means no preceding piece.
        sentinel = len(self._pieces)
        is_valid_pair = self._apart
        by_merges = self._by_merges
        scores = [0.0] + [-math.inf] * len(text)
        last_ids = [sentinel] * (len(text) + 1)
        for end, (piece_id, length, score) in self._automaton.iter(text):
            end += 1
            score += scores[end - length]
            if score > scores[end] and (
                not by_merges
                or is_valid_pair[last_ids[end - length] * sentinel + piece_id]
            ):
                scores[end], last_ids[end] = score, piece_id

        ids, end = array("i"), len(text)
        while end:
            ids.append(last_ids[end])
            end -= len(self._pieces[last_ids[end]])
        return ids[::-1].tobytes()

    def _fallback(self, oov_text: str) -> bytes:
        ids = (
            [self._byte_ids[byte] for byte in oov_text.encode()]
            if self._byte_ids
            else [self._model.unk_id()]
        )
        return array("i", ids).tobytes()

    def _merges_leave_apart(self, pair_key: int) -> bool:
        """Check whether BPE on two pieces' characters (best rank first, then leftmost) reproduces those pieces."""
        pieces = [
            self._pieces[i]
            for i in divmod(pair_key, len(self._pieces))
            if i < len(self._pieces)
        ]
        parts = list("".join(pieces))
        scores = self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in scores
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == pieces


class PieceCodec:
    """Column functions for one SentencePiece model. None needs a shuffle, and each worker builds its automaton once.

    ``model_path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory and is read once on the driver. The
    model is serialised with the tasks, so executors do not need a copy of the file.
    """

    def __init__(self, model_path: str | None = None, by_merges: bool | None = None):
        model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self._load = cache_per_worker(
            lambda: Segmenter(model, by_merges),
            (hashlib.sha256(model).digest(), by_merges),
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as ids. Empty text gives an empty array, and null stays null.

        Control strings such as ``</s>`` are treated as ordinary text. Out-of-vocabulary characters fall back to byte
        pieces, or to the unknown id if the model has no byte pieces.
        """

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return self._load().encode(texts)

        limit_arrow_batch_size()
        return encode_pieces(sanitize_utf8(text))

    def encode_verified(self, text: Column) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, which is true if the text decodes back exactly or is null.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """

        @arrow_udf("struct<ids:array<int>,round_trip:boolean>")
        def encode_and_decode_pieces(texts: pa.Array) -> pa.Array:
            ids = self._load().encode(texts)
            round_trip = pc.equal(self._load().decode(ids), texts).fill_null(True)
            pa.default_memory_pool().release_unused()
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        limit_arrow_batch_size()
        return encode_and_decode_pieces(sanitize_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode ids to normalised text, replacing U+2581 with a space. Null stays null.

        Control ids are skipped. Null ids, unknown ids and invalid UTF-8 bytes decode to U+FFFD.
        """

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return self._load().decode(id_lists)

        limit_arrow_batch_size()
        return decode_pieces(ids)
