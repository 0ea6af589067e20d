"""Test quality and toxicity scores against pure-Python reference implementations that score the raw text."""

import math
import re
import string
import unicodedata
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from docflow.llm import jobs, lexicon, quality, toxicity
from tests.llm.support import (
    query_duckdb,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

# These abusive messages are synthetic test data.
OBFUSCATED_TEXTS = [
    "YOU are an 1d10t, a stuuupid l0$er!",
    "Du m0r0n!!! st*pid 4444 ééé",
    "idiot " + generate_text(1) + " you",
]


@pytest.fixture(scope="module")
def corpus(spark, samples):
    """Return the sample documents with edge cases added, and the sample labels."""
    rows = [
        tuple(row.values())
        for row in query_duckdb(
            samples / "sf0.01", "SELECT doc_id, text FROM documents"
        )
    ]
    docs = create_documents_df(
        spark,
        rows + make_edge_case_documents() + list(enumerate(OBFUSCATED_TEXTS, 8000)),
    )
    return docs, jobs.read(spark, str(samples / "sf0.01"), "labels")


def reference_statistics(text: str) -> list[float]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line]
    category_counts = Counter(
        (
            "stop"
            if c in ".,"
            else "space" if c in " \t\n\v\f\r" else unicodedata.category(c)
        )
        for c in text
    )
    n_digits = sum(
        count for category, count in category_counts.items() if category[0] == "N"
    )
    n_symbols = sum(
        count for category, count in category_counts.items() if category[0] in "PSZC"
    )
    ratios = [
        (len(words), 1),
        (len(text), len(words)),
        (len(words), len(lines)),
        (sum(len(word.encode()) <= 3 for word in words), len(words)),
        (len(set(words)), len(words)),
        (sum(word == next_word for word, next_word in pairwise(words)), len(words)),
        (len(set(lines)), len(lines)),
        *[
            (count, len(text))
            for count in (
                category_counts["Lu"],
                n_digits,
                category_counts["stop"],
                n_symbols,
            )
        ],
    ]
    return [count / max(total, 1) for count, total in ratios]


def test_quality_score_is_logistic_of_matching_rule_weights(corpus):
    docs, labels = corpus
    model = quality.fit_quality(docs, labels.withColumnRenamed("quality", "label"))
    text_col = col("text")
    assert len(model.rules) > 2
    for raw_text, actual_stats, score in docs.select(
        text_col, quality.text_statistics(text_col), model.score(text_col)
    ).collect():
        expected_stats, margin = reference_statistics(raw_text or ""), model.intercept
        for rule in model.rules:
            margin += rule.weight * all(
                (expected_stats[feature] > threshold) == above
                for feature, above, threshold in rule.conditions
            )
        assert list(actual_stats) == pytest.approx(
            expected_stats
        ) and score == pytest.approx(1 / (1 + math.exp(-margin)))


def tokenize(text: str) -> list[str]:
    return [
        word.strip("@$*!")
        for word in re.findall(r"[\w@$*!]+", text.lower())
        if word.strip("@$*!")
    ]


def get_word_forms(word: str) -> list[str]:
    return [
        word,
        *[f"{word[:length]}-" for length in lexicon.STEM_LENGTHS if len(word) > length],
    ]


def get_term_weights(learned_lexicon: lexicon.Lexicon) -> dict[str, float]:
    return learned_lexicon.words | {
        f"{stem}-": weight for stem, weight in learned_lexicon.stems.items()
    }


def reference_features(
    text: str, blocklist: frozenset[str], term_weights: dict[str, float]
) -> list[float]:
    def split_char_runs(word: str) -> list[str]:
        return ["".join(run) for _, run in groupby(word)]

    def get_weight(word: str) -> float:
        return max(term_weights.get(form, 0) for form in get_word_forms(word))

    words = tokenize(text)
    obfuscated = set()
    obfuscated_matches = set()
    insults = set()
    weights = {}
    n_letter_triples = sum(
        a == b == c and a.isalpha() for a, b, c in zip(text, text[1:], text[2:])
    )
    for word in set(words):
        normalized = word
        if not word.isalpha() and not word.isdigit():
            obfuscated.add(word)
        if (
            word in obfuscated
            or n_letter_triples
            and max(map(len, split_char_runs(word))) > 2
        ):
            normalized = "".join(
                run[0] if len(run) > 2 else run
                for run in split_char_runs(word.translate(toxicity.LEETSPEAK_TABLE))
            )
            if normalized in blocklist or get_weight(normalized):
                obfuscated_matches.add(word)
        if word in blocklist or normalized in blocklist:
            insults.add(word)
        weights[word] = get_weight(word) or get_weight(normalized)

    def count_matches(vocabulary) -> int:
        return sum(word in vocabulary for word in words)

    lexicon_words = {word for word in weights if weights[word]}
    strong_words = {word for word in weights if weights[word] >= toxicity.STRONG_WEIGHT}
    pronoun_positions = [
        pos for pos, word in enumerate(words) if word in toxicity.SECOND_PERSON
    ]
    abusive_words = (lexicon_words | insults) - toxicity.SECOND_PERSON
    proximities = [
        1 / abs(pos - pronoun_pos)
        for pos, word in enumerate(words)
        if word in abusive_words
        for pronoun_pos in pronoun_positions
    ]
    n_words = max(len(words), 1)
    n_characters = max(len(text), 1)
    return [
        *(
            len(words),
            count_matches(insults),
            count_matches(insults) / n_words,
            count_matches(lexicon_words) / n_words,
        ),
        *(count_matches(strong_words), count_matches(strong_words) / n_words),
        *sorted(
            [1 if word in insults else weights[word] for word in weights] + [0, 0],
            reverse=True,
        )[:2],
        *(len(pronoun_positions) / n_words, max(proximities, default=0)),
        *[
            sum(map(predicate, text)) / n_characters
            for predicate in (str.isupper, string.punctuation.__contains__, "!".__eq__)
        ],
        *(
            count_matches(obfuscated) / n_words,
            n_letter_triples / n_characters,
            count_matches(obfuscated_matches),
        ),
    ]


def reference_probability(
    model: toxicity.ToxicityModel, features: list[float]
) -> float:
    def predict_tree(tree, node: int = 0) -> float:
        if node >= len(tree.features):
            return tree.leaf_values[node - len(tree.features)]
        return predict_tree(
            tree,
            2 * node
            + (2 if features[tree.features[node]] > tree.thresholds[node] else 1),
        )

    margin = sum(
        ensemble.prior + sum(map(predict_tree, ensemble.trees))
        for ensemble in model.ensembles
    ) / len(model.ensembles)
    knots = list(zip(*model.calibration))
    for (left, low), (right, high) in pairwise(knots):
        if margin < right:
            return low + (high - low) * max(margin - left, 0) / (right - left)
    return knots[-1][1]


def test_toxicity_score_is_calibrated_sum_of_leaf_values(corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels.withColumnRenamed("toxic", "label"))
    scored = docs.select("text", model.score(col("text"))).collect()
    for raw_text, score in scored:
        features = reference_features(
            raw_text or "", model.listed, get_term_weights(model.lexicon)
        )
        assert list(
            toxicity.features(raw_text, model.listed, model.lexicon)
        ) == pytest.approx(features)
        assert score == pytest.approx(reference_probability(model, features), abs=1e-9)
    assert {score >= jobs.THRESHOLD for _, score in scored} == {True, False}


def reference_lexicon(examples: list[tuple[str, int]]) -> dict[str, float]:
    toxic_counts, total_counts = Counter(), Counter()
    for text, label in examples:
        for term, n_forms in Counter(
            form for word in set(tokenize(text)) for form in get_word_forms(word)
        ).items():
            total_counts[term] += min(n_forms, lexicon.MAX_FORMS_PER_STEM)
            toxic_counts[term] += min(n_forms, lexicon.MAX_FORMS_PER_STEM) * label

    def wilson_sort_key(term: str) -> tuple[float, int, str]:
        hits = toxic_counts[term]
        trials = total_counts[term]
        return (
            (hits + 2 - 2 * math.sqrt(hits * (trials - hits) / trials + 1))
            / (trials + 4),
            len(term),
            term,
        )

    term_weights = {}
    for text in (text for text, label in examples if label):
        top_terms = sorted(
            max(map(wilson_sort_key, get_word_forms(word)))
            for word in set(tokenize(text))
        )[-lexicon.MAX_ATTRIBUTED_WORDS :]
        term_weights |= {
            term: weight
            for weight, _, term in top_terms
            if weight >= lexicon.MIN_WEIGHT
        }
    return term_weights


def test_out_of_fold_lexicons_match_reference(corpus):
    docs, labels = corpus
    labeled_df = docs.join(labels, "doc_id").selectExpr(
        "doc_id as digest", "text", "toxic as label", "doc_id % 2 as fold"
    )
    rows = labeled_df.collect()
    for held_out_fold, learned_lexicon in enumerate(
        lexicon.learn_lexicons(labeled_df, folds=2)
    ):
        expected = reference_lexicon(
            [(row.text, row.label) for row in rows if row.fold != held_out_fold]
        )
        assert expected and get_term_weights(learned_lexicon) == pytest.approx(expected)
