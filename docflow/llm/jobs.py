"""Jobs that apply the training-data operators to the input tables. Each takes a SparkSession and a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    lpad,
    max_by,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from docflow.functions.evaluation import block_filter_pushdown
from docflow.llm import (
    chat,
    credentials,
    decontamination,
    language_id,
    licenses,
    line_templates,
    simhash,
    top_k,
)
from docflow.llm.credential_parts import STRONG_KINDS
from docflow.llm.digests import EMPTY_SHA256, with_running_sha256
from docflow.llm.pieces import PieceCodec
from docflow.llm.prefix_trie import PrefixTrie, build_trie
from docflow.llm.quality import fit_quality
from docflow.llm.reply_trees import build_reply_chains
from docflow.llm.structure_repair import (
    COUNT_COLUMNS,
    repair_conversations,
    repaired_turns,
)
from docflow.llm.toxicity import ToxicityModel, fit_toxicity
from docflow.llm.training import in_fold
from docflow.session import spread
from docflow.sources.paths import literal
from docflow.sources.tables import table_path

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3
# (number of folds, held-out fold). The held-out fold is excluded from training so it can be used for evaluation.
QUALITY_HELD_OUT = (5, 0)
TOXICITY_HELD_OUT = (4, 2)
LANGUAGE_HELD_OUT = (4, 2)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(literal(table_path(data_dir, name)))


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return spread(
        read(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~in_fold(col("doc_id"), *held_out))
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict(docs: DataFrame, score: Column, held_out: tuple[int, int]) -> DataFrame:
    scored = docs.select(
        "doc_id",
        in_fold(col("doc_id"), *held_out).alias("held_out"),
        score.alias("score"),
    )
    return block_filter_pushdown(scored, "score").withColumn(
        "predicted", (col("score") >= THRESHOLD).cast("int")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rule-based quality model on the labels outside the ``held_out`` fold and score every document."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality", QUALITY_HELD_OUT)
    )
    return _predict(docs, model.score(col("text")), QUALITY_HELD_OUT)


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the held-out fold."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic", TOXICITY_HELD_OUT),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the ``held_out`` fold and predict a toxicity probability for every document."""
    score = train_toxicity(spark, data_dir).score(col("text"))
    return _predict(_read_documents(spark, data_dir), score, TOXICITY_HELD_OUT)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on the documents outside the ``held_out`` fold and predict every document's language."""
    docs = _read_documents(spark, data_dir, "lang")
    is_held_out = in_fold(col("doc_id"), *LANGUAGE_HELD_OUT)
    nearest = language_id.fit_profiles(docs.filter(~is_held_out)).identify(col("text"))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), nearest.alias("nearest")
    )
    return predictions.select(
        "doc_id", "held_out", col("nearest.lang").alias("lang_pred"), "nearest.score"
    )


def measure_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word overlap with benchmark items and flag contaminated documents.

    ``items_sha256`` is the digest of the matched item ids, sorted as strings and joined with commas.
    """
    report = decontamination.measure_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_cols = [
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
    ]
    return report.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and count the lines in each document whose template recurs across documents."""
    return line_templates.report_boilerplate(_read_documents(spark, data_dir))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document and score the most restrictive one.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` only cover findings that match the core notices.
    """
    scanned = _read_documents(spark, data_dir).select(
        "doc_id", licenses.scan(col("text")).alias("scan")
    )
    core_findings = F.filter(
        "scan.findings", lambda finding: finding["phrase"].isin(*licenses.CORE_NOTICES)
    )
    return scanned.withColumn("core", core_findings).select(
        "doc_id",
        "scan.n_words",
        size("core").cast("long").alias("n_base"),
        array_min("core.word").alias("first_word"),
        array_max("core.word").alias("last_word"),
        array_join(sort_array(array_distinct(flatten("core.labels"))), ",").alias(
            "base_labels"
        ),
        array_join("scan.labels", ",").alias("labels"),
        "scan.score",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document, along with their associated identifiers and endpoints.

    ``spans`` lists all findings as ``kind:start:end``. The counts and ``base_sha256`` only cover ``STRONG_KINDS``.
    Spans of those kinds cover the full match, so an assignment's span runs from its name to the end of its value.
    """
    strong_kinds = [kind.name for kind in STRONG_KINDS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column, index: Column) -> Column:
        is_strong = finding["kind"].isin(*strong_kinds)
        start = when(is_strong, finding["match_start"]).otherwise(finding["start"])
        fields = {
            "start": start,
            "is_added": ~is_strong,
            "place": index,
            "kind": finding["kind"],
            "end": finding["end"],
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def format_spans(findings: Column) -> Column:
        sorted_spans = sort_array(transform(findings, to_span))
        spans = transform(
            sorted_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return credentials.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ],
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def redact_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the credentials in each document with a redaction tag."""
    return credentials.redact_secrets(spread(read(spark, data_dir, "documents")))


def encode_with_check(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the ids decode to the exact text)."""
    encoded = docs.select(
        "doc_id", PieceCodec(model_path).encode_verified(col("text")).alias("encoded")
    )
    n_pieces = (
        coalesce(array_size("encoded.ids"), lit(0)).cast("long").alias("n_pieces")
    )
    return encoded.select(
        "doc_id", col("encoded.ids").alias("piece_ids"), n_pieces, "encoded.round_trip"
    )


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and check that the round trip is lossless."""
    return encode_with_check(_read_documents(spark, data_dir), model_path)


def search_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_step: int = 50,
    scale: float = 256,
) -> DataFrame:
    """Find the top ``k`` matches for each embedding whose id is a multiple of ``query_step``, excluding self-matches.

    The score is the exact inner product of the vectors after applying ``quantise`` with ``scale``.
    """
    vector = top_k.quantise(col("embedding"), scale)
    vectors = read(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), vector.alias("vector")
    )
    vectors = block_filter_pushdown(vectors, "vector")
    hits = top_k.top_inner_products(
        vectors.filter(col("id") % query_step == 0), vectors, k, skip_own_id=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def format_conversations(
    spark: SparkSession, data_dir: str, turns_per_row: int = 10_000
) -> DataFrame:
    """Format each conversation for fine-tuning, with a loss mask over the assistant's messages.

    Conversations longer than ``turns_per_row`` turns are split across multiple rows, numbered by ``part``.
    """
    chains = build_reply_chains(read(spark, data_dir, "conversations"))
    formatted = chat.format_reply_trees(chains, turns_per_row=turns_per_row)
    return formatted.select(
        col("tree_id").alias("conv_id"), "part", "formatted", "loss_spans"
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return per-node statistics and ``ends_sha256``, the digest of the sorted, comma-separated ids ending there."""
    running_digests = with_running_sha256(
        trie.endings, "node", "conv_id", col("conv_id").cast("string"), ","
    )
    digests = running_digests.groupBy("node").agg(
        max_by("sha256", "conv_id").alias("ends_sha256")
    )
    return (
        trie.nodes.join(digests, "node", "left")
        .fillna(EMPTY_SHA256, ["ends_sha256"])
        .drop("node", "parent")
    )


def measure_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversation trie and report the conversations sharing each prefix and the savings from caching it."""
    return describe_trie(build_trie(read(spark, data_dir, "conversations")))


def describe_repairs(parts: DataFrame, conversations: DataFrame) -> DataFrame:
    """Aggregate the counts and audit logs in ``parts`` into one row per ``conv_id`` in ``conversations``.

    ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines. A conversation with no parts is
    treated as empty.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    text = when(size("turns") > 0, array_join(lines, "\n"))
    running_digests = with_running_sha256(
        parts, "conv_id", "part", text, "\n", *COUNT_COLUMNS, "audit"
    )
    with_all_conv_ids = running_digests.unionByName(
        conversations.select("conv_id").distinct(), allowMissingColumns=True
    )
    return with_all_conv_ids.groupBy("conv_id").agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS],
        array_join(
            sort_array(collect_list(struct("part", "audit")))["audit"], ""
        ).alias("audit"),
        coalesce(max_by("sha256", "part"), lit(EMPTY_SHA256)).alias("repaired_sha256"),
    )


def audit_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the structural errors in each conversation and list the minimum-cost edits that would repair them."""
    turns = read(spark, data_dir, "conversations")
    return describe_repairs(repair_conversations(turns), turns)


def mend_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant roles alternate."""
    return repaired_turns(repair_conversations(read(spark, data_dir, "conversations")))


JOBS = (
    score_quality,
    score_toxicity,
    identify_languages,
    measure_contamination,
    group_near_duplicates,
    strip_boilerplate,
    scan_licenses,
    scan_secrets,
    redact_secrets,
    encode_documents,
    search_embeddings,
    format_conversations,
    measure_shared_prefixes,
    audit_conversations,
    mend_conversations,
)
