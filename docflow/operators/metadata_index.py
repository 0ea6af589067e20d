"""A persistent trigram index over upload metadata, for batch substring search using joins.

Entries are assigned ids and sharded by id range. Each posting list covers one trigram in one shard, so even the most
frequent trigram produces no oversized row or hot key. A search intersects the posting lists of each query's rarest
trigrams per shard, then verifies the few remaining candidates. Posting lists are replicated for each query, so the
total across all queries is capped at a fixed fraction of the index. Queries whose lists exceed that budget fall back
to a single shared scan of the stored entries.

New and changed files are appended as new shards. Stale entries are deleted, but their ids remain in the posting lists
as dangling references until enough changes accumulate to trigger a full rebuild.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    asc_nulls_first,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    xxhash64,
)

from docflow.operators import metadata
from docflow.operators.joins import adaptive_join, fetch
from docflow.operators.ordering import top_per_group
from docflow.operators.substrings import find_substrings
from docflow.session import (
    ROWS_PER_TASK,
    materialize,
    materialize_with_counts,
    spread,
    materialize_to_parquet,
)
from docflow.sources.store import Workspace

# Maximum posting lists intersected per query. The intersection only prunes candidates, so it never drops a match.
POSTING_LISTS_PER_QUERY = 4
# One search intersects at most this fraction of the index's postings, or one task's worth if that is larger.
INTERSECTION_RATIO = 1 / 16
# Rebuild once the entries added and deleted since the last build exceed this fraction of that build's entry count.
REBUILD_RATIO = 0.5
_SHARD_BITS = 14
_VERSION_KEYS = ["file_id", "digest"]
# Never appears unescaped in JSON. Two are appended to every text so that each character starts a trigram.
_PADDING_CHAR = "\0"


def _trigrams(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def _build_entries_with_ids(files: DataFrame, first_shard: int) -> DataFrame:
    entry_id = monotonically_increasing_id() + (first_shard << _SHARD_BITS)
    return metadata.entries(files, "digest").withColumn("entry_id", entry_id)


def _next_shard() -> Column:
    return F.max(shiftright("entry_id", _SHARD_BITS)) + 1


def _shard_offset() -> Column:
    return (col("entry_id") % (1 << _SHARD_BITS)).cast("short")


def _n_shards() -> Column:
    """Count the shards spanned by newly assigned entry ids. Each such shard starts at offset 0."""
    return count_if(_shard_offset() == 0)


def _build_posting_lists(entries: DataFrame, n_shards: int) -> DataFrame:
    """Build the posting lists, using one task per shard.

    Each task sorts one row per trigram of its entries, which takes about 100 times the space of their text.
    Entries are therefore repartitioned before being exploded into trigrams, so the aggregation needs no shuffle.
    """
    shard = shiftright("entry_id", _SHARD_BITS).alias("shard")
    padding = lit(2 * _PADDING_CHAR)
    sharded = entries.select(
        shard, _shard_offset().alias("place"), "entry_key", "entry_value"
    )
    # Range boundaries are sampled, so over-partition to keep full shards in separate partitions.
    by_shard = sharded.repartitionByRange(max(1, 2 * n_shards), "shard")
    text = concat(lower("entry_key"), padding, lower("entry_value"), padding)
    occurrences = by_shard.select(
        explode(_trigrams(text)).alias("gram"), "shard", "place"
    )
    return occurrences.groupBy("gram", "shard").agg(
        sort_array(collect_list("place")).alias("places")
    )


def _count_entries_per_trigram(posting_lists: DataFrame) -> DataFrame:
    return posting_lists.groupBy("gram").agg(F.sum(size("places")).alias("n_entries"))


class _IndexState(NamedTuple):
    """Entry count at the last build, number of entries added or deleted since, and the next unused shard id."""

    n_built: int
    n_changed: int
    next_shard: int


class MetadataIndex:
    """Manages ``metadata_entries``, ``metadata_postings``, ``metadata_trigrams`` and ``metadata_index_state``."""

    def __init__(self, workspace: Workspace):
        entries_schema = "entry_id bigint, file_id string, digest bigint, entry_key string, entry_value string"
        postings_schema = "gram string, shard bigint, places array<short>"
        state_schema = "catalog string, entries_version bigint, extent array<bigint>"
        self.entries = workspace.table(
            "metadata_entries", entries_schema, key=["entry_id"]
        )
        self.postings = workspace.table(
            "metadata_postings", postings_schema, key=["gram"]
        )
        self.trigrams = workspace.table(
            "metadata_trigrams", "gram string, n_entries bigint"
        )
        self.state = workspace.table("metadata_index_state", state_schema)

    def refresh(self, catalog: DataFrame) -> None:
        """Incrementally sync the index with the catalog, parsing only files without up-to-date entries.

        Entries are written first and state last, so an interrupted refresh triggers a full rebuild on the next run.
        """
        files = catalog.select("file_id", "extracted_metadata").filter(
            "extracted_metadata is not null"
        )
        files = files.withColumn("digest", xxhash64(*files.columns))
        [fingerprint] = files.agg(
            concat_ws("-", count("*"), F.hex(bit_xor("digest")))
        ).first()
        last_state = (
            self.state.read()
            .filter(col("entries_version") == self.entries.version())
            .first()
        )
        if last_state and last_state.catalog == fingerprint:
            return
        new_state = (
            self._update(files, _IndexState(*last_state.extent))
            if last_state
            else self._build(files)
        )
        values = zip(
            (fingerprint, self.entries.version(), list(new_state)), self.state.schema
        )
        state_columns = [
            lit(value).cast(field.dataType).alias(field.name) for value, field in values
        ]
        self.state.overwrite(
            catalog.sparkSession.range(1, numPartitions=1).select(*state_columns)
        )

    def _build(self, files: DataFrame) -> _IndexState:
        entries = self.entries.overwrite(_build_entries_with_ids(files, 0)).read()
        n_built, n_shards, next_shard = entries.agg(
            count("*"), _n_shards(), _next_shard()
        ).first()
        self.trigrams.overwrite(
            _count_entries_per_trigram(
                self.postings.overwrite(_build_posting_lists(entries, n_shards))
                .rebucket()
                .read()
            )
        )
        return _IndexState(n_built, 0, next_shard or 0)

    def _update(self, files: DataFrame, state: _IndexState) -> _IndexState:
        """Update the index incrementally. Change detection shuffles only ids and digests."""
        indexed = self.entries.read().select("entry_id", *_VERSION_KEYS)
        current = materialize(files.select(*_VERSION_KEYS))
        stale, stale_stats = materialize_with_counts(
            indexed.join(current, _VERSION_KEYS, "left_anti"), n=count("*")
        )
        changed_files = fetch(
            current.join(indexed, _VERSION_KEYS, "left_anti"),
            files,
            _VERSION_KEYS,
            "file_id",
        )
        new_entries = _build_entries_with_ids(changed_files, state.next_shard)
        added, added_stats = materialize_with_counts(
            new_entries, n=count("*"), n_shards=_n_shards(), next_shard=_next_shard()
        )
        n_changed = state.n_changed + stale_stats["n"] + added_stats["n"]
        if n_changed > REBUILD_RATIO * state.n_built:
            return self._build(files)

        if stale_stats["n"]:
            self.entries.delete(stale)
        if added_stats["n"]:
            self.entries.extend(added)
            posting_lists = materialize(
                _build_posting_lists(added, added_stats["n_shards"])
            )
            self.postings.extend(posting_lists)
            trigram_counts = self.trigrams.read().union(
                _count_entries_per_trigram(posting_lists)
            )
            self.trigrams.overwrite(
                trigram_counts.groupBy("gram").agg(
                    F.sum("n_entries").alias("n_entries")
                )
            )
        return _IndexState(
            state.n_built, n_changed, max(state.next_shard, added_stats["next_shard"])
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the same rows as ``metadata.search`` for each distinct non-null, non-empty ``query``."""
        term = col("needle")
        distinct_queries = materialize(
            queries.select("query", lower("query").alias("needle"))
            .filter("query != ''")
            .distinct()
        )
        terms = distinct_queries.select("needle").distinct()
        rarest_trigrams = materialize(self._rarest_trigrams(terms))
        use_index = (length(term) == 3) | (
            col("n_postings") <= self._postings_per_needle(terms)
        )
        lookups = materialize(
            rarest_trigrams.filter(use_index)
            .drop("n_postings")
            .unionByName(self._trigrams_opened_by(terms))
        )
        scan_terms = materialize(
            rarest_trigrams.filter(~use_index).select("needle").distinct()
        )

        posting_lists = adaptive_join(
            self.postings.read_for(lookups), lookups, ["gram"], "shard", "inner"
        )
        grouped = posting_lists.groupBy("needle", "choice", "n_lists", "shard").agg(
            collect_list("places").alias("lists")
        )
        intersection = aggregate(
            "lists", col("lists")[0], lambda acc, offsets: array_intersect(acc, offsets)
        )
        candidate_offsets = grouped.filter(size("lists") == col("n_lists")).withColumn(
            "place", explode(intersection)
        )
        candidates = candidate_offsets.select(
            "needle", (shiftleft("shard", _SHARD_BITS) + col("place")).alias("entry_id")
        )

        text = explode(array(lower("entry_key"), lower("entry_value"))).alias("text")
        scan_matches = find_substrings(
            spread(self.entries.read()).select("entry_id", text), "entry_id", scan_terms
        )

        requests = adaptive_join(
            materialize_to_parquet(candidates.distinct().unionByName(scan_matches)),
            distinct_queries,
            ["needle"],
            "entry_id",
            "inner",
        )
        entries = fetch(
            requests.drop("needle"), self.entries.read(), ["entry_id"], "query"
        )
        is_match = lower("entry_key").contains(term) | lower("entry_value").contains(
            term
        )
        matches = entries.withColumn("needle", lower("query")).filter(is_match)
        return matches.select("query", "file_id", "entry_key", "entry_value")

    def _postings_per_needle(self, terms: DataFrame) -> float:
        """Return the maximum number of postings to intersect per search term."""
        n_postings = self.trigrams.read().agg(F.sum("n_entries")).first()[0] or 0
        return max(
            INTERSECTION_RATIO * n_postings, ROWS_PER_TASK.value(terms.sparkSession)
        ) / max(1, terms.count())

    def _rarest_trigrams(self, terms: DataFrame) -> DataFrame:
        """Select the ``n_lists`` rarest trigrams of each search term with at least three characters.

        They form one ``choice`` group, and a match must contain all of them. ``n_postings`` is their total posting count.
        """
        grams = _trigrams(col("needle"))
        n_lists = least(size(grams), lit(POSTING_LISTS_PER_QUERY)).alias("n_lists")
        term_trigrams = terms.select("needle", n_lists, explode(grams).alias("gram"))
        with_counts = adaptive_join(
            term_trigrams, self.trigrams.read(), ["gram"], "needle"
        )
        rarest = top_per_group(
            with_counts,
            ["needle"],
            [asc_nulls_first("n_entries"), "gram"],
            POSTING_LISTS_PER_QUERY,
        )
        n_postings = (
            F.sum(coalesce("n_entries", lit(0)))
            .over(Window.partitionBy("needle"))
            .alias("n_postings")
        )
        return rarest.select(
            "needle", lit("").alias("choice"), "n_lists", "gram", n_postings
        )

    def _trigrams_opened_by(self, terms: DataFrame) -> DataFrame:
        """Prefix-match terms shorter than three characters to trigrams, each in its own ``choice`` group."""
        prefixes = explode(
            array(substring("gram", 1, 1), substring("gram", 1, 2))
        ).alias("needle")
        prefix_matches = (
            self.trigrams.read()
            .select(prefixes, "gram")
            .join(terms.filter("length(needle) < 3"), "needle")
        )
        return prefix_matches.select(
            "needle", col("gram").alias("choice"), lit(1).alias("n_lists"), "gram"
        )
