"""Hidden Markov model for named entity recognition of people and locations, including names unseen in training.

Words are tagged with the BIO scheme (beginning, inside or outside an entity). Case, suffixes and context words are
treated as independent features. Training is a single aggregation, and tagging needs no shuffle: Spark tokenises the
texts and hashes their features, and only Viterbi decoding runs in Python.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    floor,
    get,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    pmod,
    posexplode_outer,
    regexp_replace,
    right,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)

from docflow.functions.evaluation import block_filter_pushdown, bind_once
from docflow.functions.text import WORD, is_single_case, locate_matches, null_to_empty

ENTITIES = ("PERSON", "LOCATION")
COUNTS_SCHEMA = "slot int, state int, count bigint"
# Number of feature hash slots, which bounds the model size regardless of the training data.
N_SLOTS = 1 << 20

# BIO states: 0 is outside. For the n-th entity type (0-based), 2n + 1 is beginning and 2n + 2 is inside.
_N_STATES = 1 + 2 * len(ENTITIES)
# Pseudocount added to each feature, distributed across states in proportion to their priors.
_SMOOTHING = 1.0


@dataclass(frozen=True)
class NameTagger:
    """HMM tagger with ``counts`` per feature ``slot`` and ``state``. Slot ``-1 - s`` counts transitions from state ``s``."""

    counts: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, key: str, examples: DataFrame) -> "NameTagger":
        """Fit on each ``text`` and its annotated spans in ``examples``: ``key``, ``start``, ``entity`` and ``matched``.

        Overlapping spans are resolved by earliest start, then greatest length. Annotations may be incomplete: an
        unannotated word could still be an entity unless its case rules that out. For these ambiguous words, the word
        identity feature is dropped and repeat counts are log-scaled.
        """
        annotated_df = texts.join(
            _character_states(examples, key), key, "left"
        ).withColumn("words", _words())
        single_case = is_single_case(col("text")).alias("one_case")
        position = col("place")
        normalised_df = annotated_df.select(
            "words",
            "mask",
            transform("words", _normalise_word).alias("plain"),
            single_case,
        )
        # Explode to one row per word so feature hashing uses codegen, which higher-order functions do not support.
        words_df = normalised_df.select(
            "*", posexplode_outer("words").alias("place", "word")
        ).filter(position.isNotNull())

        def get_state(word: Column) -> Column:
            return coalesce(get("mask", word["start"] - 1), lit(0))

        state = get_state(col("word"))
        word = col("word")["matched"]
        ambiguous_word_hash = when(
            (state == 0) & (col("one_case") | (word != lower(word))),
            F.hash(lower(word)),
        )
        slots = array(
            *_feature_slots(col("plain"), col("one_case"), position),
            -1 - get_state(get("words", position - 1))
        )
        observations = words_df.select(
            state.alias("state"),
            ambiguous_word_hash.alias("doubt"),
            slots.alias("slots"),
        )
        features = observations.select(
            "state", "doubt", posexplode_outer("slots").alias("kind", "slot")
        )
        feature_counts = (
            features.filter("kind > 0 or doubt is null")
            .groupBy("slot", "state", "doubt")
            .count()
        )
        weight = when(isnull("doubt"), col("count")).otherwise(1 + floor(log("count")))
        return cls(
            feature_counts.groupBy("slot", "state").agg(F.sum(weight).alias("count"))
        )

    def tag(self, texts: DataFrame, key: str) -> DataFrame:
        """Tag each ``text`` independently, returning ``key``, 1-based ``start``, ``entity`` and ``matched`` per span."""
        slots, emission_scores, transitions = self._weights()

        @arrow_udf("array<int>")
        def decode_states(features: pa.Array) -> pa.Array:
            offsets = features.offsets.to_numpy() - features.offsets[0].as_py()
            words = features.flatten()
            scores = np.zeros((len(words), _N_STATES))
            for feature in (
                words.flatten()
                .to_numpy()
                .reshape(len(words), -1 if len(words) else 0)
                .T
            ):
                slot_indices = np.searchsorted(slots, feature)
                scores += (
                    emission_scores[slot_indices]
                    * (slots[slot_indices] == feature)[:, None]
                )
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), viterbi(scores, offsets, transitions)
            )

        features_df = texts.select(key, "text", _words().alias("words")).withColumn(
            "slots", _extract_features()
        )
        # Spark cannot plan the UDF call if the higher-order functions that build its argument are inlined into it.
        tagged_df = block_filter_pushdown(features_df, "slots").withColumn(
            "states", decode_states("slots")
        )
        return tagged_df.select(
            key,
            inline(
                transform(
                    _extract_entity_spans(col("words"), col("states")), _to_finding
                )
            ),
        )

    def _weights(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted slots, the emission log odds per slot and state, and the transition log probabilities."""
        slot, state, count = (
            column.to_numpy()
            for column in self.counts.select("slot", "state", "count").toArrow()
        )
        slots = np.union1d(slot, [*range(-_N_STATES, 0), N_SLOTS])
        count_matrix = np.zeros((len(slots), _N_STATES))
        count_matrix[np.searchsorted(slots, slot), state] = count

        from_state, to_state = np.indices((_N_STATES, _N_STATES))
        is_valid_transition = (
            (to_state == 0)
            | (to_state % 2 == 1)
            | (from_state == to_state)
            | (from_state == to_state - 1)
        )
        transitions = (count_matrix[:_N_STATES][::-1] + 1) * is_valid_transition
        priors = transitions.sum(axis=0) / transitions.sum()
        posteriors = (count_matrix + _SMOOTHING * priors) / (
            count_matrix.sum(axis=1, keepdims=True) + _SMOOTHING
        )
        with np.errstate(divide="ignore"):
            return (
                slots,
                np.log(posteriors / priors).astype(np.float32),
                np.log(transitions / transitions.sum(axis=1, keepdims=True)),
            )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode each text's most likely state sequence, starting from the outside state. Vectorised across texts."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    best_scores = scores.copy()
    backpointers = np.zeros(scores.shape, np.int8)
    best_scores[offsets[:-1][lengths > 0]] += transitions[0]
    for step in range(1, len(n_active)):
        word_indices = starts[: n_active[step]] + step
        path_scores = best_scores[word_indices - 1, :, None] + transitions
        backpointers[word_indices] = path_scores.argmax(axis=1)
        best_scores[word_indices] += path_scores.max(axis=1)
    states = best_scores.argmax(axis=1).astype(np.int32)
    for step in range(len(n_active) - 1, 0, -1):
        word_indices = starts[: n_active[step]] + step
        states[word_indices - 1] = backpointers[word_indices, states[word_indices]]
    return states


def _words() -> Column:
    return locate_matches(null_to_empty(col("text")), WORD)


def _extract_entity_spans(words: Column, states: Column) -> Column:
    """Return the ``first`` word, beginning ``state`` and ``last`` word of each entity span.

    An entity may start with a common word, as in "New Haven", detectable only by its mid-sentence capitalisation.
    """

    def extend_span_start(word: Column, position: Column) -> Column:
        prev_word = get(words, position - 1)
        prefix = concat(prev_word["gap"], prev_word["matched"], word["gap"])
        can_extend = (
            (position > 1) & (states[position] > 0) & (get(states, position - 1) == 0)
        )
        return when(
            can_extend & prefix.rlike(r"\A\h\p{Lu}\p{Ll}+\h\z"), prev_word
        ).otherwise(word)

    def is_span_start(_: Column, position: Column) -> Column:
        return states[position] % 2 == 1

    def is_span_end(_: Column, position: Column) -> Column:
        next_state = coalesce(get(states, position + 1), lit(0))
        return (states[position] > 0) & ((next_state == 0) | (next_state % 2 == 1))

    first_words = F.filter(transform(words, extend_span_start), is_span_start)
    span_fields = {
        "first": first_words,
        "state": F.filter(states, is_span_start),
        "last": F.filter(words, is_span_end),
    }
    return arrays_zip(*[values.alias(name) for name, values in span_fields.items()])


def _to_finding(name: Column) -> Column:
    start = name["first"]["start"]
    end = name["last"]["start"] + length(name["last"]["matched"])
    entity = lit(list(ENTITIES))[shiftright(name["state"], 1)].alias("entity")
    return struct(
        start.alias("start"),
        entity,
        substring("text", start, end - start).alias("matched"),
    )


def _extract_features() -> Column:
    """Compute ``_feature_slots`` for each of the ``words`` in a ``text``."""

    def hash_word_features(text: Column) -> Column:
        return transform(
            text["words"],
            lambda _, position: array(
                *_feature_slots(text["words"], text["one_case"], position)
            ),
        )

    single_case = is_single_case(null_to_empty(col("text"))).alias("one_case")
    return bind_once(
        struct(transform("words", _normalise_word).alias("words"), single_case),
        hash_word_features,
    )


def _normalise_word(word: Column) -> Column:
    gap = regexp_replace(
        translate(word["gap"], "’", "'"), r"[\p{IsWhite_Space}&&[^\n]]+", " "
    )
    # Fast path: a single space is by far the most common gap and is already normalised.
    gap = when(word["gap"] == " ", " ").otherwise(right(gap, lit(2)))
    token = word["matched"]
    lowercased = lower(word["matched"])
    shape = (
        when(token.rlike(r"[\p{N}_]"), "code")
        .when(token == lowercased, "lower")
        .otherwise("capital")
    )
    return struct(gap.alias("gap"), lowercased.alias("word"), shape.alias("shape"))


def _feature_slots(
    words: Column, single_case: Column, position: Column
) -> list[Column]:
    """Return the feature slots for the word at ``position``, starting with the word identity feature.

    ``words`` must already be normalised with ``_normalise_word``.
    """
    second_prev, prev_word, current, next_word, second_next = (
        get(words, position + offset) for offset in range(-2, 3)
    )
    shape = when(single_case & (current["shape"] != "code"), "either").otherwise(
        current["shape"]
    )
    features = [
        [current["word"]],
        [shape, current["gap"]],
        [right(current["word"], lit(2))],
        [right(current["word"], lit(3))],
        [right(current["word"], lit(4))],
        [prev_word["word"], current["gap"]],
        [next_word["word"], next_word["gap"]],
        [second_prev["word"], prev_word["word"]],
        [next_word["word"], second_next["word"]],
    ]
    return [
        pmod(F.hash(lit(feature_index), *parts), N_SLOTS)
        for feature_index, parts in enumerate(features)
    ]


def _character_states(examples: DataFrame, key: str) -> DataFrame:
    """Build a ``mask`` per text with the state of a word starting at each character, through the last annotated span."""
    start = col("start")
    end = col("end")
    spans = col("spans")
    span_window = Window.partitionBy(key).orderBy("start", desc("end"), "entity")
    max_prev_end = coalesce(
        F.max(end).over(span_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    begin_state = (
        (2 * array_position(lit(list(ENTITIES)), col("entity")) - 1)
        .cast("int")
        .alias("state")
    )
    spans_df = examples.withColumn("end", start + length("matched")).withColumn(
        "reached", max_prev_end
    )

    def build_mask_segment(span: Column, position: Column) -> Column:
        gap = span["start"] - coalesce(get(spans, position - 1)["end"], lit(1))
        inside_states = array_repeat(span["state"] + 1, span["end"] - span["start"] - 1)
        return concat(array_repeat(lit(0), gap), array(span["state"]), inside_states)

    non_overlapping_df = spans_df.filter("start >= reached")
    grouped_df = non_overlapping_df.groupBy(key).agg(
        sort_array(collect_list(struct(start, end, begin_state))).alias("spans")
    )
    return grouped_df.select(
        key, flatten(transform(spans, build_mask_segment)).alias("mask")
    )
