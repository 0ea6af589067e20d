"""Person and location recognition: match listed names with a join, and train a tagger on the matches to find others."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    translate,
    when,
)

from docflow.functions.evaluation import (
    block_filter_pushdown,
    bind_once,
    running_totals,
)
from docflow.functions.text import WORD, is_single_case, null_to_empty
from docflow.models.tagger import COUNTS_SCHEMA, NameTagger
from docflow.operators.joins import adaptive_join, apply_bloom_filter
from docflow.session import materialize
from docflow.sources.store import Workspace

_NON_WORD_CHAR = r"[^\p{L}\p{M}\p{N}_]"
# A name listed as both a person and a place is tagged as a location after these words.
PLACE_CUES = ("in", "from", "at", "near")
# Minimum lowercase occurrences for a name to count as a common word. Fewer are treated as typos.
MIN_LOWERCASE_COUNT = 2


def _normalize_phrase(phrase: Column) -> Column:
    """Trim surrounding non-word characters, normalize apostrophes, collapse whitespace and lowercase the phrase."""
    trimmed = regexp_extract(phrase, rf"{WORD}(?:{_NON_WORD_CHAR}++{WORD})*+", 0)
    return lower(
        regexp_replace(translate(trimmed, "’", "'"), r"\p{IsWhite_Space}+", " ")
    )


def find_names(
    texts: DataFrame,
    key: str,
    names: DataFrame,
    ordinary: DataFrame | None = None,
    uses: DataFrame | None = None,
) -> DataFrame:
    """Find every mention of a ``name`` whose ``kind`` is ``person`` or ``place``.

    Returns ``key``, ``start``, ``entity`` and ``matched``. Matches cover whole words, ignore whitespace differences
    and may overlap. A mention must contain an uppercase letter unless its text is all in one case. A name that is
    also a common word (listed in ``ordinary``) matches only when capitalized mid-sentence. Each text is processed
    independently. Pass ``uses`` to reuse the matches from an earlier search of the same input.
    """
    uses = _uses(texts, key, names) if uses is None else uses
    is_common_word = lit(False)
    if ordinary is not None:
        uses = adaptive_join(
            uses, ordinary.select("name", lit(True).alias("ordinary")), ["name"], key
        )
        is_common_word = isnotnull("ordinary")
    mentions = uses.filter(col("telling") | ~is_common_word & ~col("plain"))
    is_place = col("place") & (~col("person") | col("before").isin(*PLACE_CUES))
    return mentions.select(
        key,
        "start",
        when(is_place, "LOCATION").otherwise("PERSON").alias("entity"),
        "matched",
    )


def find_common_words(
    texts: DataFrame, key: str, names: DataFrame, uses: DataFrame | None = None
) -> DataFrame:
    """Return each normalized ``name`` that occurs in lowercase repeatedly and more often than capitalized mid-sentence."""
    uses = _uses(texts, key, names) if uses is None else uses
    case_counts = uses.groupBy("name").agg(
        *[count_if(flag).alias(flag) for flag in ("plain", "telling")]
    )
    return case_counts.filter(
        f"plain >= {MIN_LOWERCASE_COUNT} and plain > telling"
    ).select("name")


class NameModel:
    """A reusable name recognition model, persisted in the ``ordinary_words`` and ``name_tagger`` tables."""

    def __init__(self, workspace: Workspace):
        self.ordinary = workspace.table("ordinary_words", "name string")
        self.counts = workspace.table("name_tagger", COUNTS_SCHEMA)
        # Cache the matches so that fitting and then searching the same texts looks up the listed names only once.
        self._uses = lru_cache(maxsize=1)(_uses)

    def exists(self) -> bool:
        """Return whether a fitted model has been saved."""
        return self.counts.exists()

    def fit(self, texts: DataFrame, key: str, names: DataFrame) -> None:
        """Train on the texts and their mentions of the listed ``names``, overwriting the stored model."""
        self._uses.cache_clear()
        self.ordinary.overwrite(
            find_common_words(texts, key, names, self._uses(texts, key, names))
        )
        self.counts.overwrite(
            NameTagger.fit(texts, key, self.find_listed(texts, key, names)).counts
        )

    def find_listed(self, texts: DataFrame, key: str, names: DataFrame) -> DataFrame:
        """Run ``find_names`` with the stored common words."""
        return find_names(
            texts, key, names, self.ordinary.read(), self._uses(texts, key, names)
        )

    def tag(self, texts: DataFrame, key: str) -> DataFrame:
        """Find names with the stored tagger. No name list is required."""
        return NameTagger(self.counts.read()).tag(texts, key)


def evaluate_tagging(
    predictions: DataFrame, labels: DataFrame, train_labels: DataFrame, key: str
) -> DataFrame:
    """Return one row of metrics comparing ``predictions`` with ``labels``, the listed names in the same texts.

    ``recall`` is the fraction of labels covered by a prediction of the same entity type, and ``unseen_recall`` restricts
    it to names absent from ``train_labels``. ``precision`` is the fraction of predicted characters within a label.
    """
    start = col("start")
    name = _normalize_phrase(col("matched")).alias("name")
    end = (start + length("matched")).alias("end")
    train_names = train_labels.select(name).distinct().withColumn("is_seen", lit(True))
    label_spans = adaptive_join(
        materialize(labels.select(key, "start", end, "entity", name)),
        train_names,
        ["name"],
        key,
    )

    def explode_char_positions(spans: DataFrame) -> DataFrame:
        return spans.withColumn("place", explode(sequence(start, col("end") - 1)))

    predicted_chars = explode_char_positions(
        predictions.select(key, "start", end, "entity")
    )
    coverage = predicted_chars.select(
        key, col("place").alias("start"), "entity", col("end").alias("reach")
    )
    is_covered = expr("(reach >= end) is true").cast("double")
    is_unseen = isnull("is_seen")
    recall_scores = label_spans.join(coverage, [key, "start", "entity"], "left").select(
        is_covered.alias("recall"), when(is_unseen, is_covered).alias("unseen_recall")
    )
    label_chars = (
        explode_char_positions(label_spans)
        .select(key, "place", lit(1.0).alias("precision"))
        .distinct()
    )
    precision_scores = (
        predicted_chars.join(label_chars, [key, "place"], "left")
        .select("precision")
        .fillna(0.0)
    )
    return recall_scores.unionByName(precision_scores, allowMissingColumns=True).agg(
        count("recall").alias("n_listed"),
        count("unseen_recall").alias("n_unseen"),
        *[
            avg(metric).alias(metric)
            for metric in ("precision", "recall", "unseen_recall")
        ],
    )


def _uses(texts: DataFrame, key: str, names: DataFrame) -> DataFrame:
    """Find all name matches, flagging casing that suggests a proper noun (``telling``) or a common word (``plain``)."""
    known_names = materialize(
        names.filter("kind in ('person', 'place')")
        .groupBy(_normalize_phrase(col("name")).alias("name"))
        .agg(
            bool_or(col("kind") == "person").alias("person"),
            bool_or(col("kind") == "place").alias("place"),
        )
        .filter("name != ''")
    )
    has_uppercase = col("matched") != lower("matched")
    is_mixed_case = ~col("one_case")
    case_flags = {
        "telling": has_uppercase & is_mixed_case & ~col("opens_sentence"),
        "plain": ~has_uppercase & is_mixed_case,
    }
    return materialize(
        adaptive_join(
            _extract_candidate_phrases(texts, key, known_names),
            known_names,
            ["name"],
            key,
            "inner",
        ).withColumns(case_flags)
    )


def _extract_candidate_phrases(
    texts: DataFrame, key: str, known_names: DataFrame
) -> DataFrame:
    """Extract the word n-grams that could match a known ``name``, based on their first word and word count."""
    text = null_to_empty(col("text"))
    tokens = col("pieces")
    position = col("place")
    max_words = known_names.agg(F.max(regexp_count("name", lit(WORD)))).first()[0] or 1
    # Each token includes its leading separator, so the cumulative token lengths give each word's end offset.
    tokenized = texts.select(
        key,
        is_single_case(text).alias("one_case"),
        regexp_extract_all(text, lit(rf"\G{_NON_WORD_CHAR}*+{WORD}"), 0).alias(
            "pieces"
        ),
    )
    end_offsets = bind_once(
        transform(tokens, lambda token: length(token)), running_totals
    )
    # Explode a plain column rather than a lambda's result, so Spark does not copy the token array for each word.
    tokenized = tokenized.withColumn("ends", when(size(tokens) > 0, end_offsets))
    words = tokenized.select("*", posexplode_outer("ends").alias("place", "end"))
    words = words.withColumn(
        "word", regexp_extract(tokens[position], WORD, 0)
    ).withColumn("opening", lower("word"))
    first_words = known_names.select(
        regexp_extract("name", WORD, 0).alias("opening"),
        regexp_count("name", lit(WORD)).alias("n_words"),
    )
    lengths = explode(sequence(lit(1), least(lit(max_words), size(tokens) - position)))
    ngrams = apply_bloom_filter(
        block_filter_pushdown(words, "word", "opening"), first_words, ["opening"]
    ).withColumn("n_words", lengths)
    phrases = apply_bloom_filter(ngrams, first_words, ["opening", "n_words"]).select(
        key,
        "one_case",
        (col("end") - length("word") + 1).alias("start"),
        ((position == 0) | tokens[position].rlike(r"[.!?\n]")).alias("opens_sentence"),
        lower(regexp_extract(get(tokens, position - 1), WORD, 0)).alias("before"),
        concat(
            "word", array_join(F.slice(tokens, position + 2, col("n_words") - 1), "")
        ).alias("matched"),
    )
    return phrases.withColumn("name", _normalize_phrase(col("matched")))
