"""Learn lexicons of toxic words and stems, so the toxicity features work in any language with labelled data."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_remove,
    col,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    split,
    sqrt,
    substring,
    when,
)

from docflow.llm.rows import map_texts
from docflow.operators.joins import adaptive_join
from docflow.operators.ordering import top_per_group
from docflow.session import materialize

# Allow symbols inside a word to match obfuscations like "st*pid". Leading and trailing symbols are punctuation.
WORD = re.compile(r"\w++(?:[@$*!]++\w++)*+")
# Word prefixes serve as stems to match inflected forms. Stem terms are marked with a trailing hyphen.
STEM_LENGTHS = (4, 5, 6, 7)
MIN_WEIGHT = 0.3
# Lexicons are serialised with every task. Exceeding this limit raises an error instead of truncating them.
MAX_LEXICON_BYTES = 32 * 1024 * 1024
# Maximum number of words, by descending weight, that a text's toxic label is attributed to.
MAX_ATTRIBUTED_WORDS = 4
# A stem is counted once per distinct word form in a text, up to this limit.
MAX_FORMS_PER_STEM = 3


class Lexicon:
    """Weights from 0 to 1 for words and stems. Terms with a trailing hyphen are stems."""

    def __init__(self, terms: Mapping[str, float]):
        self.words = {
            term: weight for term, weight in terms.items() if not term.endswith("-")
        }
        self.stems = {
            term[:-1]: weight for term, weight in terms.items() if term.endswith("-")
        }
        self._openings = {stem[: STEM_LENGTHS[0]] for stem in self.stems}

    def weigh(self, words: Collection[str]) -> dict[str, float]:
        """Return the weight of each word that matches the lexicon exactly or by stem."""
        matches = {word: self.words[word] for word in self.words.keys() & words}
        prefixes = self._openings
        prefix_length = STEM_LENGTHS[0]
        for word in [word for word in words if word[:prefix_length] in prefixes]:
            if weight := max(
                (self.stems.get(word[:n], 0) for n in STEM_LENGTHS if len(word) > n),
                default=0,
            ):
                matches[word] = max(weight, matches.get(word, 0))
        return matches


def _distinct_words(texts: list[str]) -> list[list[str]]:
    return [list(set(WORD.findall(text.lower()))) for text in texts]


def _evidence(texts: list[str]) -> list[str]:
    """Return each text's distinct words and their stems (once per counted form), space-separated to save memory."""

    def expand_terms(words: set[str]) -> list[str]:
        stem_counts = Counter(
            [f"{word[:n]}-" for n in STEM_LENGTHS for word in words if len(word) > n]
        )
        return [
            *words,
            *[
                stem
                for i in range(MAX_FORMS_PER_STEM)
                for stem, n_forms in stem_counts.items()
                if n_forms > i
            ],
        ]

    return [" ".join(expand_terms(set(WORD.findall(text.lower())))) for text in texts]


def _word_and_stems(word: Column) -> Column:
    """Return an array containing the word and its stems."""
    stems = [
        when(length(word) > n, concat(substring(word, 1, n), lit("-")))
        for n in STEM_LENGTHS
    ]
    return array_compact(array(word, *stems))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2) for ``successes / trials``, or 0 with no trials."""
    margin = 2 * sqrt(successes * (trials - successes) / greatest(trials, lit(1)) + 1)
    return (successes + 2 - margin) / (trials + 4)


def learn_lexicons(
    sample: DataFrame, folds: int, max_bytes: int = MAX_LEXICON_BYTES
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon trained on all folds.

    ``sample`` must have the columns ``digest`` (unique), ``text``, ``label`` and ``fold``. A term's weight is the
    fraction of its occurrences in toxic texts, discounted for low counts; a few texts with several inflections each
    can be enough for a stem. A term must also be the highest-weighted term for one of the top-ranked words in at least
    one toxic text. This excludes overly short stems and benign words that merely occur in a heavily duplicated text.

    Raises ``ValueError`` if the combined size of the lexicons exceeds ``max_bytes``.
    """
    words = map_texts(col("text"), "array<string>", _distinct_words)
    text_terms = array_remove(
        split(map_texts(col("text"), "string", _evidence), " "), ""
    )
    is_toxic = col("label") == 1
    train_filters = [col("fold") != left_out for left_out in range(folds + 1)]
    candidates = (
        sample.select("label", "fold", explode(text_terms).alias("term"))
        .groupBy("term")
        .agg(
            array(
                *[
                    _wilson_lower_bound(
                        count_if(is_toxic & is_train), count_if(is_train)
                    )
                    for is_train in train_filters
                ]
            ).alias("weights")
        )
        .filter(array_max("weights") >= MIN_WEIGHT)
    )
    toxic_doc_words = sample.filter(is_toxic).select(
        "digest", "fold", explode(words).alias("word")
    )
    matched_terms = (
        adaptive_join(
            toxic_doc_words.withColumn("term", explode(_word_and_stems(col("word")))),
            candidates,
            ["term"],
            "digest",
            "inner",
        )
        .select(
            "digest",
            "fold",
            "word",
            "term",
            posexplode("weights").alias("left_out", "weight"),
        )
        .filter((col("fold") != col("left_out")) & (col("weight") >= MIN_WEIGHT))
    )
    order = [desc("weight"), length("term").desc(), desc("term")]
    top_term_per_word = top_per_group(
        matched_terms, ["digest", "left_out", "word"], order, 1
    )
    attributed_terms = top_per_group(
        top_term_per_word, ["digest", "left_out"], order, MAX_ATTRIBUTED_WORDS
    )
    selected_terms = materialize(
        attributed_terms.select("left_out", "term", "weight").distinct()
    )
    if (
        size := selected_terms.agg(F.sum(octet_length("term") + 16)).first()[0] or 0
    ) > max_bytes:
        raise ValueError(
            f"The learned lexicons take {size} bytes, more than the {max_bytes} that may be shipped."
        )
    weights_by_fold: list[dict[str, float]] = [{} for _ in train_filters]
    for left_out, term, weight in selected_terms.collect():
        weights_by_fold[left_out][term] = weight
    return [Lexicon(weights) for weights in weights_by_fold]
