"""The edit-distance join, trigram index and term-vote classifier match their brute-force equivalents."""

import json
import random
from functools import cache
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    format_string,
    input_file_name,
    lit,
    struct,
    to_json,
)

from docflow.models.classifiers import VOTES_PER_TERM, TermVoteClassifier, extract_terms
from docflow.operators import metadata, metadata_index
from docflow.operators.metadata_index import MetadataIndex
from docflow.operators.ordering import number_rows
from docflow.plans.metadata import search_metadata_in_bulk
from docflow.session import BUCKET_BYTES
from docflow.sources.store import Workspace
from docflow.sources.tables import read_table
from tests.support import configured, shuffling_at_most, write_table


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    return min(
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
        edits(one[1:], other[1:]) + (one[0] != other[0]),
    )


def test_bulk_search_matches_full_scan(spark, samples, tmp_path):
    rng = random.Random(0)
    data_dir = samples / "sf0.001"
    entries = metadata.entries(read_table(spark, data_dir, "uploads")).collect()
    queries = {"no such text", "  x", "İ"}
    while len(queries) < 3000:
        text = rng.choice(rng.choice(entries)[1:])
        start = rng.randrange(len(text))
        queries.add(
            rng.choice([str, str.upper])(
                text[start : start + rng.choice([1, 2, 3, 4, 8, 40])]
            )
        )
    query_rows = [[query] for query in [*queries, *sorted(queries)[:5], None, ""]]
    spark.createDataFrame(query_rows, "query string").write.parquet(
        path := f"{tmp_path}/queries"
    )

    lowercase_entries = [
        (entry[:2], f"{entry.entry_key}\0{entry.entry_value}".lower())
        for entry in entries
    ]
    search_terms = [(query, query.lower()) for query in queries if query.strip()]
    expected = [
        (query, *entry)
        for entry, text in lowercase_entries
        for query, term in search_terms
        if term in text
    ]
    assert sorted(
        map(
            tuple, search_metadata_in_bulk(spark, data_dir, queries_path=path).collect()
        )
    ) == sorted(expected)


def test_index_matches_suffixes_prunes_postings_and_rebuilds_only_on_change(
    spark, tmp_path
):
    def create_catalog_df(*metadata_values):
        return spark.createDataFrame(
            list(enumerate(metadata_values)),
            "file_id string, extracted_metadata string",
        )

    edge_cases = [
        json.dumps(
            {"ab": 1, "": "é😀", "Key": {"in": [None]}, "long": "xy" * 50_000 + "z"}
        ),
        "[1]",
        "{cut",
        None,
    ]
    queries = ["b", "1", "b1", "😀", 'É😀"', "e😀", "NULL", "in", "yz", "xyxyxyz", "\0"]
    queries_df = spark.createDataFrame([[query] for query in queries], "query string")
    index = MetadataIndex(Workspace(spark, tmp_path))
    with configured(spark, {BUCKET_BYTES.key: "200"}):
        for files_df, version in (
            (create_catalog_df(), 1),
            (create_catalog_df(*edge_cases), 2),
            (create_catalog_df(*edge_cases), 2),
        ):
            index.refresh(files_df)
            assert index.entries.version() == version
            assert sorted(index.search(queries_df).collect()) == sorted(
                metadata.search(files_df, queries).collect()
            )
    pruned_postings_df = index.postings.read_for(spark.sql("select 'key' as gram"))
    assert (
        len(pruned_postings_df.inputFiles())
        == 1
        < len(index.postings.read().inputFiles())
    )


def test_common_trigram_postings_are_not_shuffled_per_query(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcé", k=60)) for _ in range(3000)]
    queries = {
        "".join(rng.choices("abcé", k=rng.randint(9, 20))) for _ in range(500)
    } | {texts[0], texts[1][-9:]}
    files = [(file_id, json.dumps({"k": text})) for file_id, text in enumerate(texts)]
    index = MetadataIndex(Workspace(spark, tmp_path))
    index.refresh(
        spark.createDataFrame(files, "file_id string, extracted_metadata string")
    )

    with shuffling_at_most(spark, 1_000_000):
        matches = index.search(
            spark.createDataFrame([[query] for query in queries], "query string")
        ).collect()
    expected = [
        (query, str(file_id))
        for file_id, text in enumerate(texts)
        for query in queries
        if query in text
    ]
    assert sorted(row[:2] for row in matches) == sorted(expected)


def test_each_task_writes_postings_for_one_shard_on_build_and_update(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(metadata_index, "_SHARD_BITS", 4)
    index = MetadataIndex(Workspace(spark, tmp_path))
    queries = ["report", "t 1", "rt 17", "9"]
    queries_df = spark.createDataFrame([[query] for query in queries], "query string")
    metadata_col = to_json(
        struct(format_string("report %d", "id").alias("title"))
    ).alias("extracted_metadata")
    for n_files, n_shards in (160, 10), (208, 13):
        files_df = spark.range(n_files, numPartitions=1).select(
            col("id").cast("string").alias("file_id"), metadata_col
        )
        index.refresh(files_df)
        shard_counts_df = (
            index.postings.read()
            .groupBy(input_file_name())
            .agg(count_distinct("shard").alias("n_shards"))
        )
        assert [row.n_shards for row in shard_counts_df.collect()] == [1] * n_shards
    assert sorted(index.search(queries_df).collect()) == sorted(
        metadata.search(files_df, queries).collect()
    )


def test_index_keeps_null_and_duplicate_ids_and_skips_empty_metadata(spark, tmp_path):
    files = [
        (None, '{"a": "ledger"}'),
        *[("twice", '{"ledger": null}')] * 2,
        ("empty", "{}"),
        ("none", None),
    ]
    index = MetadataIndex(Workspace(spark, tmp_path))
    index.refresh(
        spark.createDataFrame(files, "file_id string, extracted_metadata string")
    )
    matches = index.search(
        spark.createDataFrame([["Ledger"], ["Ledger"], [None], [""]], "query string")
    ).collect()
    assert sorted((row[:3] for row in matches), key=str) == [
        *[("Ledger", "twice", "ledger")] * 2,
        ("Ledger", None, "a"),
    ]


class TestChangingCatalog:
    FILES = {f"file {i}": json.dumps({"title": f"report {i}"}) for i in range(10)}
    QUERIES = ("report", "report 3", "ledger", "le", "q")

    @staticmethod
    def catalog(spark, files: dict):
        return spark.createDataFrame(
            list(files.items()), "file_id string, extracted_metadata string"
        ).coalesce(2)

    def check(self, spark, index: MetadataIndex, files: dict) -> None:
        index.refresh(catalog_df := self.catalog(spark, files))
        queries_df = spark.range(1).select(
            explode(lit(list(self.QUERIES))).alias("query")
        )
        assert sorted(index.search(queries_df).collect()) == sorted(
            metadata.search(catalog_df, self.QUERIES).collect()
        )

    def test_refresh_is_incremental_until_rebuild_threshold(self, spark, tmp_path):
        self.check(
            spark, index := MetadataIndex(Workspace(spark, tmp_path)), self.FILES
        )
        initial_posting_files = set(index.postings.read().inputFiles())
        updated_files = self.FILES | {
            "file 3": '{"title": "ledger"}',
            "file 4": None,
            "new": '{"q": 1}',
            "cut": "{",
        }
        self.check(spark, index, updated_files)
        self.check(
            spark,
            index,
            {name: text for name, text in updated_files.items() if name != "new"},
        )
        new_postings_df = spark.read.parquet(
            *set(index.postings.read().inputFiles()) - initial_posting_files
        )
        assert initial_posting_files < set(index.postings.read().inputFiles())
        assert {row.gram for row in new_postings_df.collect()} & {"led", "rep"} == {
            "led"
        }

        self.check(spark, index, self.FILES)
        assert index.postings.read().filter("gram = 'led'").isEmpty()

    def test_interrupted_refresh_loses_no_matches(self, spark, tmp_path, monkeypatch):
        failing_index = MetadataIndex(Workspace(spark, tmp_path))
        updated_files = self.FILES | {"new": '{"title": "ledger"}'}
        failing_index.refresh(self.catalog(spark, self.FILES))
        monkeypatch.setattr(
            failing_index.postings, "extend", Mock(side_effect=InterruptedError)
        )
        with pytest.raises(InterruptedError):
            failing_index.refresh(self.catalog(spark, updated_files))
        self.check(spark, MetadataIndex(Workspace(spark, tmp_path)), updated_files)


def test_vote_pruning_does_not_change_predictions(spark):
    rng = random.Random(0)

    def generate_text():
        return " ".join(rng.choices("abcdefghijkl", k=rng.randrange(4)))

    examples = [
        (generate_text(), sorted({f"part {rng.randrange(90)}" for _ in range(3)}))
        for _ in range(300)
    ]
    model = TermVoteClassifier.fit(
        spark.createDataFrame(examples, "text string, labels array<string>")
    )
    texts_df = spark.createDataFrame(
        [*enumerate([generate_text() for _ in range(100)] + [None, "unknown"])],
        "id int, text string",
    )
    votes_df = texts_df.withColumn("term", explode(extract_terms(texts_df.text))).join(
        model.votes, "term"
    )
    totals = votes_df.groupBy("id", "label").sum("vote").collect()
    expected_labels = {
        row.id: row.label
        for row in sorted(totals, key=lambda row: (-row[2], row.label), reverse=True)
    }
    assert {
        row.id: row.predicted for row in model.predict(texts_df, "id").collect()
    } == expected_labels


def test_vote_count_does_not_grow_with_label_count(spark):
    model = TermVoteClassifier.fit(
        spark.range(300).selectExpr("'the' as text", "array(string(id)) as labels")
    )
    ranked_df = number_rows(
        model.votes.filter("term != ''"), [desc("vote"), "label"], "place", ["term"]
    )
    for text, n_votes in ("unknown", 1), ("the", 1 + VOTES_PER_TERM):
        texts_df = spark.range(200).withColumn("text", lit(text))
        assert (
            model.leading_votes(texts_df, "id", ranked_df, VOTES_PER_TERM, "0").count()
            == 200 * n_votes
        )
