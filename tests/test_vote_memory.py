"""Test that the number of votes aggregated per task stays bounded as the number of texts grows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from docflow.models import classifiers
from docflow.session import ROWS_PER_TASK
from tests.support import configured


def test_predict_bounds_votes_per_partition(spark, monkeypatch):
    examples = [("the drum is loud", ["bearing"]), ("the door leaks", ["seal"])]
    model = classifiers.TermVoteClassifier.fit(
        spark.createDataFrame(examples, "text string, labels array<string>")
    )
    original_leaders = classifiers._leaders
    max_partition_sizes = []

    def spy_on_leaders(votes_df, *args):
        max_partition_sizes.append(
            votes_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_leaders(votes_df, *args)

    monkeypatch.setattr(classifiers, "_leaders", spy_on_leaders)
    texts_df = spark.range(12_000, numPartitions=1).withColumn(
        "text", lit("the door leaks")
    )
    with configured(spark, {ROWS_PER_TASK.key: "1000"}):
        assert (
            model.predict(texts_df, "id").filter("predicted = 'seal'").count() == 12_000
        )
    assert max(max_partition_sizes) < 8000
