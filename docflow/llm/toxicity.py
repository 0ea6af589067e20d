"""Toxicity scoring with gradient-boosted trees over dense features of the full text, with isotonic calibration.

A score depends only on the text, regardless of its length, so duplicate rows get the same score. There are no
restrictions on other column names, and empty input produces empty output.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from docflow.functions.patterns import PROFANITY
from docflow.llm.fitting import BoostedTrees, fit_boosted_trees, fit_isotonic
from docflow.llm.lexicon import MAX_LEXICON_BYTES, WORD, Lexicon, learn_lexicons
from docflow.llm.rows import code_points, sanitize_utf8, map_texts
from docflow.llm.training import sample_labelled_documents
from docflow.session import materialize

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi ton vous votre tú usted ustedes".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans(
    {
        "0": "o",
        "1": "i",
        "3": "e",
        "4": "a",
        "5": "s",
        "7": "t",
        "@": "a",
        "$": "s",
        "!": "i",
    }
)
# Learned terms at or above this weight rarely occur in non-toxic text.
STRONG_WEIGHT = 0.7
FOLDS = 4
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
_ASCII_PUNCTUATION = np.array([chr(code) in string.punctuation for code in range(128)])


class Features(NamedTuple):
    """Model input features for a text. Densities and the obfuscation rate are per word, other rates per character."""

    words: float
    listed_count: float
    listed_density: float
    learned_density: float
    strong_count: float
    strong_density: float
    top_weight: float
    second_weight: float
    second_person_density: float
    second_person_proximity: float
    capital_rate: float
    punctuation_rate: float
    exclamation_rate: float
    obfuscation_rate: float
    stretch_rate: float
    disguised_count: float


def features(text: str | None, blocklist: frozenset[str], lexicon: Lexicon) -> Features:
    """Extract features using the ``blocklist`` of insults and the learned ``lexicon``. Null is treated as empty."""
    text = text or ""
    words = WORD.findall(text.lower())
    codes = code_points(text)
    counts = Counter(words)
    per_word = 1 / max(len(words), 1)
    per_character = 1 / max(len(text), 1)
    repeated_codes = codes[2:][(codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])]
    elongation_count = np.count_nonzero(np.strings.isalpha(repeated_codes.view("U1")))

    obfuscated = [word for word in counts if not word.isalpha() and not word.isdigit()]
    elongated = list(filter(_REPEATED_CHARS.search, counts)) if elongation_count else []
    normalized = {
        word: _REPEATED_CHARS.sub(r"\1", word.translate(LEETSPEAK_TABLE))
        for word in obfuscated + elongated
    }
    term_weights = lexicon.weigh(set(normalized.values()))
    obfuscated_matches = [
        word
        for word, term in normalized.items()
        if term in blocklist or term in term_weights
    ]
    insults = (counts.keys() & blocklist) | {
        word for word in obfuscated_matches if normalized[word] in blocklist
    }
    weights = {
        word: term_weights.get(normalized[word], 0) for word in obfuscated_matches
    } | lexicon.weigh(counts.keys())

    listed_count = sum(counts[word] for word in insults)
    strong_count = sum(
        counts[word] for word, weight in weights.items() if weight >= STRONG_WEIGHT
    )
    top_weight, second_weight, *_ = sorted(
        [*(weights | dict.fromkeys(insults, 1)).values(), 0, 0], reverse=True
    )
    pronouns = counts.keys() & SECOND_PERSON
    return Features(
        words=len(words),
        listed_count=listed_count,
        listed_density=listed_count * per_word,
        learned_density=sum(counts[word] for word in weights) * per_word,
        strong_count=strong_count,
        strong_density=strong_count * per_word,
        top_weight=top_weight,
        second_weight=second_weight,
        second_person_density=sum(counts[word] for word in pronouns) * per_word,
        second_person_proximity=_proximity(
            words, pronouns, (insults | weights.keys()) - pronouns
        ),
        capital_rate=np.count_nonzero(np.strings.isupper(codes.view("U1")))
        * per_character,
        punctuation_rate=np.count_nonzero(_ASCII_PUNCTUATION.take(codes, mode="clip"))
        * per_character,
        exclamation_rate=text.count("!") * per_character,
        obfuscation_rate=sum(counts[word] for word in obfuscated) * per_word,
        stretch_rate=elongation_count * per_character,
        disguised_count=sum(counts[word] for word in obfuscated_matches),
    )


def _proximity(
    words: list[str], terms_a: Collection[str], terms_b: Collection[str]
) -> float:
    """Return the inverse of the minimum word distance between ``terms_a`` and ``terms_b``, or 0 unless both occur."""
    if not terms_a or not terms_b:
        return 0.0
    matches = [
        (index, word in terms_a)
        for index, word in enumerate(words)
        if word in terms_a or word in terms_b
    ]
    return 1 / min(
        current[0] - previous[0]
        for previous, current in zip(matches, matches[1:])
        if previous[1] != current[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier that averages per-fold ensemble margins and maps them to a probability via ``calibration`` knots."""

    listed: frozenset[str]
    lexicon: Lexicon
    ensembles: tuple[BoostedTrees, ...]
    calibration: tuple[np.ndarray, np.ndarray]

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        feature_matrix = np.array(
            [features(text, self.listed, self.lexicon) for text in texts], float
        )
        feature_matrix = feature_matrix.reshape(len(texts), len(Features._fields))
        return np.interp(
            np.mean([trees.margin(feature_matrix) for trees in self.ensembles], axis=0),
            *self.calibration,
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Never null: null text is scored as an empty string."""
        return map_texts(text, "double", self.probabilities)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    insults: Iterable[str] = PROFANITY,
    max_training_rows: int = 20_000,
    max_lexicon_bytes: int = MAX_LEXICON_BYTES,
    n_trees: int = 40,
    depth: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on labelled documents. ``labels`` has the id and ``label`` (1 toxic, 0 non-toxic).

    Uses at most ``max_training_rows`` documents, deduplicated by text, and collects only their features to the driver.
    In addition to ``insults``, every term supported by the labels is learned. To prevent label leakage, features use
    out-of-fold lexicons and calibration uses out-of-fold predictions. With a single class, every text is scored as
    that class. With no labels, every text scores 0, so nothing is dropped.
    """
    blocklist = frozenset(word.lower() for word in insults)
    sample = materialize(
        sample_labelled_documents(docs, labels, max_training_rows, id_col, text_col)
        .groupBy(xxhash64("text").alias("digest"), "text")
        .agg(F.max("label").alias("label"))
        .withColumn("fold", pmod("digest", lit(FOLDS)))
    )
    lexicons = learn_lexicons(sample, FOLDS, max_lexicon_bytes)

    @arrow_udf("array<double>")
    def out_of_fold_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), folds.to_pylist())
        return pa.array(
            [features(text, blocklist, lexicons[fold]) for text, fold in pairs],
            pa.list_(pa.float64()),
        )

    features_df = sample.withColumn(
        "features", out_of_fold_features(sanitize_utf8(col("text")), "fold")
    ).drop("text")
    table = (
        materialize(features_df).orderBy("digest").limit(max_training_rows).toArrow()
    )
    feature_matrix = np.array(table["features"].to_pylist()).reshape(
        table.num_rows, len(Features._fields)
    )
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()

    ensembles = []
    margins = np.zeros(len(feature_matrix))
    for fold in range(FOLDS):
        held_out = folds == fold
        ensembles.append(
            fit_boosted_trees(
                feature_matrix[~held_out],
                targets[~held_out],
                n_trees,
                depth,
                learning_rate=0.2,
            )
        )
        margins[held_out] = ensembles[-1].margin(feature_matrix[held_out])
    return ToxicityModel(
        blocklist, lexicons[-1], tuple(ensembles), fit_isotonic(margins, targets)
    )
