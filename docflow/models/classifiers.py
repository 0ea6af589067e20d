"""Text classifiers over unigrams and bigrams: logistic regression, and term voting for high-cardinality labels."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from docflow.functions.evaluation import bind_once
from docflow.functions.text import null_to_empty, split_sentences, words
from docflow.operators.joins import adaptive_join
from docflow.operators.ordering import number_rows
from docflow.session import ROWS_PER_TASK, materialize, materialize_to_parquet
from docflow.sources import paths

# Number of hashed term features, independent of the data.
N_FEATURES = 1 << 16
# Initial number of top votes used per term, and the factor by which it grows while any text remains unresolved.
VOTES_PER_TERM = 8

_L2_PENALTY = 0.5
_POSITIVE_WEIGHT = 3.0
# Prevents a term seen only once or twice from appearing strongly associated with its label.
_SMOOTHING = 3
# Converts a task's row budget into characters of input text, assuming one vote per term.
_CHARACTERS_PER_ROW = 80


def extract_terms(text: Column) -> Column:
    """Return a text's distinct unigrams and bigrams, plus the empty term shared by all texts."""

    def add_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, size(tokens))
        bigrams = zip_with(
            F.slice(tokens, 1, size(next_tokens)),
            next_tokens,
            lambda a, b: concat(a, lit(" "), b),
        )
        return array_distinct(concat(tokens, bigrams, array(lit(""))))

    return bind_once(words(null_to_empty(text)), add_bigrams)


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression classifier that uses only the text, so identical texts get identical predictions."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        priors: Mapping[str, float] | None = None,
        n_features: int = N_FEATURES,
    ) -> TextClassifier:
        """Fit ``n_features`` coefficients per label on rows of ``text``, ``label`` and ``weight``.

        Each entry in ``priors`` is added as a weighted example with empty text. The priors determine the prediction
        when there are no other examples.
        """
        train_df = examples.select("text", "label", col("weight").cast("double"))
        for label, weight in (priors or {}).items():
            prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
                lit(""), lit(label), lit(weight)
            )
            train_df = train_df.union(prior_df)
        # Each solver iteration runs a job over these rows, so rebalance them into as few partitions as their size allows.
        train_df = materialize(
            train_df.select(
                extract_terms(col("text")).alias("_terms"), "label", "weight"
            ).hint("rebalance")
        )
        total_weight = train_df.agg(F.sum("weight")).first()[0]
        if not total_weight:
            raise ValueError("There is nothing to learn from.")
        stages = [
            StringIndexer(
                inputCol="_label", outputCol="_target", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="_terms",
                outputCol="_features",
                numFeatures=n_features,
                binary=True,
            ),
            LogisticRegression(
                featuresCol="_features",
                labelCol="_target",
                weightCol="weight",
                predictionCol="_prediction",
                probabilityCol="_probability",
                rawPredictionCol="_raw",
                regParam=_L2_PENALTY / total_weight,
                standardization=False,
                maxIter=25,
                tol=1e-3,
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(train_df.withColumnRenamed("label", "_label"))
        )

    @classmethod
    def load(cls, path: str) -> TextClassifier:
        """Load a saved model."""
        return cls(PipelineModel.load(paths.literal(path)))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.pipeline.save(path)

    @property
    def labels(self) -> list[str]:
        """The model's labels, in sorted order."""
        return list(self.pipeline.stages[0].labelsArray[0])

    def predict(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add the ``predicted`` label and the ``probabilities`` of all labels, without a shuffle."""
        _, vectorizer, regression = self.pipeline.stages
        scored = regression.transform(
            vectorizer.transform(df.withColumn("_terms", extract_terms(col(text))))
        )
        predictions = IndexToString(
            inputCol="_prediction", outputCol="predicted", labels=self.labels
        ).transform(scored)
        return predictions.select(
            *df.columns,
            "predicted",
            vector_to_array("_probability").alias("probabilities"),
        )


@dataclass(frozen=True)
class TermVoteClassifier:
    """Text-only classifier for any number of labels. The model is a DataFrame and is never collected to the driver.

    Each term votes for the labels it co-occurred with, weighted by the cubed fraction of its texts that have the label,
    so one discriminative term outweighs many common ones.
    """

    votes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> TermVoteClassifier:
        """Compute term votes from rows of ``text`` and ``labels``, an array of distinct labels."""
        examples = examples.repartition(_estimate_task_count(examples, VOTES_PER_TERM))
        occurrences = examples.select(
            "labels", explode(extract_terms(col("text"))).alias("term")
        )
        totals = occurrences.groupBy("term").agg(count("*").alias("total"))
        counts = materialize(
            occurrences.select("term", explode("labels").alias("label"))
            .groupBy("term", "label")
            .count()
        )
        # Decimal sums are order-independent, so identical texts always break ties the same way.
        vote = F.pow(col("count") / (col("total") + _SMOOTHING), 3).cast(
            "decimal(18,17)"
        )
        return cls(
            adaptive_join(counts, totals, ["term"], "label").select(
                "term", "label", vote.alias("vote")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermVoteClassifier:
        """Load a saved model."""
        return cls(spark.read.parquet(paths.literal(path)))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.votes.write.parquet(path)

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Add the ``predicted`` label for each ``text``; ``key`` identifies a row. Ties are broken by label order.

        Only each term's top-k votes are summed, with its next vote as an upper bound on the rest. A text is resolved
        when no label can beat its top label within those bounds; the remaining texts are rescored with a larger k. This
        matches the result of summing all votes without producing a row per text and label. Texts are partitioned by
        ``key``, and the partition count scales with the number of votes.
        """
        priors = self.votes.filter("term = ''").select(
            "label", col("vote").alias("prior")
        )
        if (top_prior := priors.orderBy(desc("prior"), "label").first()) is None:
            return df.withColumn("predicted", lit(None).cast("string"))
        ranked_votes = materialize_to_parquet(
            number_rows(
                self.votes.filter("term != ''"),
                [desc("vote"), "label"],
                "place",
                ["term"],
            )
        )
        unresolved_df = df.select(key, "text")
        top_k = VOTES_PER_TERM
        resolved_dfs = []
        while True:
            n_tasks = _estimate_task_count(unresolved_df, top_k)
            top_votes = self.leading_votes(
                unresolved_df.repartition(n_tasks, key),
                key,
                ranked_votes,
                top_k,
                top_prior.label,
            )
            # If the votes were broadcast, the texts retain this partitioning and Spark skips the shuffle.
            top_labels = materialize_to_parquet(
                _leaders(
                    top_votes.repartition(n_tasks, key), key, priors, top_prior.prior
                )
            )
            resolved_dfs.append(
                top_labels.filter("is_settled").select(key, "predicted")
            )
            if top_labels.filter("not is_settled").isEmpty():
                return df.join(reduce(DataFrame.union, resolved_dfs), key, "left")
            unresolved_df = df.select(key, "text").join(
                top_labels.filter("not is_settled"), key, "left_semi"
            )
            top_k *= VOTES_PER_TERM

    @staticmethod
    def leading_votes(
        texts: DataFrame,
        key: str,
        ranked_votes: DataFrame,
        top_k: int,
        default_label: str,
    ) -> DataFrame:
        """Return the ``top_k`` votes for each term of each text, with a ``cutoff`` bounding the term's remaining votes.

        The empty term only adds ``default_label``, the label with the highest prior, as a candidate for every text.
        """
        cutoffs = ranked_votes.filter(col("place") == top_k + 1).select(
            "term", col("vote").alias("cutoff")
        )
        top_votes = ranked_votes.filter(col("place") <= top_k).join(
            cutoffs, "term", "left"
        )
        default_vote = (
            texts.sparkSession.range(1, numPartitions=1)
            .select(lit(""), lit(default_label))
            .toDF("term", "label")
        )
        term_votes = top_votes.unionByName(
            default_vote, allowMissingColumns=True
        ).fillna(0, ["vote", "cutoff", "place"])
        return adaptive_join(
            texts.select(key, explode(extract_terms(col("text"))).alias("term")),
            term_votes,
            ["term"],
            key,
            "inner",
        )


def _estimate_task_count(texts: DataFrame, votes_per_term: int) -> int:
    """Estimate the number of tasks needed to aggregate votes, using text length as an upper bound on term count."""
    spark = texts.sparkSession
    total_chars = (
        texts.agg(F.sum(length(null_to_empty(col("text"))) + 1)).first()[0] or 1
    )
    max_tasks = total_chars * votes_per_term / ROWS_PER_TASK.value(spark)
    return math.ceil(
        max(
            max_tasks / _CHARACTERS_PER_ROW,
            min(max_tasks, spark.sparkContext.defaultParallelism),
        )
    )


def _leaders(
    cast: DataFrame, key: str, priors: DataFrame, highest_prior: Decimal
) -> DataFrame:
    """Return each text's top label as ``predicted``, with ``is_settled`` true if the pruned votes cannot change it."""
    vote = col("vote")
    cutoff = col("cutoff")
    prior = col("prior")
    text_window = Window.partitionBy(key)
    label_totals = cast.groupBy(key, "label").agg(
        F.sum(vote).alias("votes"),
        F.sum(vote - cutoff).alias("surplus"),
        F.sum(when(col("place") == 1, cutoff).otherwise(0)).alias("slack"),
    )
    label_rank = row_number().over(
        text_window.orderBy(desc(col("votes") + prior), "label")
    )
    is_top_label = col("standing") == 1
    total_cutoff = F.sum("slack")
    # A label's score is at most its surplus plus its prior plus the sum of all term cutoffs.
    runner_up_bound = (
        greatest(F.max(when(~is_top_label, col("surplus") + prior)), lit(highest_prior))
        + total_cutoff
    )
    is_settled = (total_cutoff == 0) | (F.max(col("votes") + prior) > runner_up_bound)
    return (
        adaptive_join(label_totals, priors, ["label"], key)
        .withColumn("standing", label_rank)
        .groupBy(key)
        .agg(
            F.max(when(is_top_label, col("label"))).alias("predicted"),
            is_settled.alias("is_settled"),
        )
    )


@dataclass(frozen=True)
class SentenceScorer:
    """Scores a text from 0 to 1 by its highest-scoring sentence, so benign padding cannot dilute the score."""

    classifier: TextClassifier

    @classmethod
    def fit(cls, examples: DataFrame, key: str) -> SentenceScorer:
        """Fit a sentence classifier on rows of ``key``, ``text`` and a boolean ``label`` for the whole text.

        Every sentence in a negative text is a negative example. A positive text may have just one positive sentence,
        so only the sentence with the term most associated with positive texts is used as a positive example.
        """
        label = col("label")
        sentences = examples.select(
            key,
            "label",
            posexplode(split_sentences(col("text"))).alias("position", "text"),
        )
        term_hash = explode(
            transform(extract_terms(col("text")), lambda term: xxhash64(term))
        ).alias("term")
        occurrences = sentences.select(key, "label", "position", term_hash)
        positive_rate = (count_if(label) / (count("*") + _SMOOTHING)).alias("typical")
        positive_terms = (
            occurrences.groupBy("term").agg(positive_rate).filter("typical > 0")
        )
        positive_positions = (
            adaptive_join(
                occurrences.filter(label), positive_terms, ["term"], key, "inner"
            )
            .groupBy(key)
            .agg(max_by("position", struct("typical", "position")).alias("position"))
        )
        positives = sentences.filter(label).join(positive_positions, [key, "position"])
        positives = positives.select(
            "text", lit("1").alias("label"), lit(_POSITIVE_WEIGHT).alias("weight")
        )
        negatives = sentences.filter(~label).select("text", lit("0"), lit(1.0))
        return cls(
            TextClassifier.fit(positives.union(negatives), priors={"0": 1.0, "1": 0.1})
        )

    def score(self, texts: DataFrame, key: str) -> DataFrame:
        """Replace ``text`` with ``n_sentences``, the maximum ``score`` and ``worst_sentence``, the first with that score.

        A text with no sentences scores 0. ``key`` identifies a row, and other columns are preserved.
        """
        group_cols = [
            key,
            *[name for name in texts.columns if name not in (key, "text")],
        ]
        sentences = texts.select(
            *group_cols,
            posexplode_outer(split_sentences(col("text"))).alias("_position", "text"),
        )
        score = when(col("text").isNotNull(), col("probabilities")[1]).otherwise(0.0)
        top_sentence = F.max(
            struct(score.alias("score"), -col("_position"), "text")
        ).alias("_worst")
        return (
            self.classifier.predict(sentences)
            .groupBy(*group_cols)
            .agg(count("text").cast("int").alias("n_sentences"), top_sentence)
            .select(
                *group_cols,
                "n_sentences",
                "_worst.score",
                col("_worst.text").alias("worst_sentence"),
            )
        )
