"""Test fingerprints, the trie self-join and connected components against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from docflow.llm import hamming, jobs, simhash
from docflow.llm.components import connected_components
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    query_duckdb,
    collect_row_counts,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def reference_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def cluster_by_hamming_distance(fingerprints, distance: int = 4) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance],
    )


def reference_components(rows) -> Counter:
    fingerprinted = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = cluster_by_hamming_distance([fp for _, fp in fingerprinted])
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprinted if doc_id is not None]
    return Counter(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprinted
    )


def generate_clustered_fingerprints(seed: int, distance: int) -> list[int]:
    """Generate pairs at and just above the distance threshold, a dense cluster, a long chain and boundary values."""
    rng = random.Random(seed)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    fingerprints = [0, 1, 2**63, 2**63 - 1, 2**64 - 1]
    for centre in (rng.getrandbits(64) for _ in range(250)):
        fingerprints += [
            centre,
            flip_bits(centre, distance),
            flip_bits(centre, distance + 1),
        ]
    centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), 24)
    fingerprints += [
        flip_bits(centre, rng.randint(1, 9), noisy_bits) for _ in range(300)
    ]
    for _ in range(40):
        fingerprints.append(flip_bits(fingerprints[-1], distance))
    return sorted({fp - 2**64 * (fp >> 63) for fp in fingerprints})


def check_links(spark, distance: int):
    fingerprints = generate_clustered_fingerprints(distance, distance)
    edges = hamming.link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), distance
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)
    return len(edges) / len(fingerprints)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_connectivity_matches_brute_force_with_linear_edge_count(
    spark, distance, monkeypatch
):
    monkeypatch.setattr(hamming, "_PAIRS_PER_STEP", 500)
    assert check_links(spark, distance) <= distance + 1


def test_slicing_subtrees_preserves_connectivity(spark, at_scale):
    check_links(spark, 4)


def test_connected_components_of_chain_and_star_graphs(spark, at_scale):
    chain = random.Random(3).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(20, 80)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame([*edges, (None, 3)], "a long, b long")
        ).collect()
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_job_matches_brute_force(spark, samples):
    rows = [
        tuple(row.values())
        for row in query_duckdb(
            samples / "sf0.001", "SELECT doc_id, text FROM documents"
        )
    ]
    expected = Counter(
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_components(rows)
    )
    assert (
        collect_row_counts(jobs.group_near_duplicates(spark, str(samples / "sf0.001")))
        == expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    base_text = generate_text(5, 900)
    rows = [(100 - n, f"{base_text} {generate_text(n, 2)}") for n in range(12)] + [
        (n, generate_text(n, n)) for n in range(1, 6)
    ]
    rows += [
        (20, "A  b\tC"),
        (21, "a b c"),
        (22, "É"),
        (23, "é"),
        (None, base_text),
        *make_edge_case_documents(),
    ]
    docs = create_documents_df(spark, rows, clashing=True)
    expected = reference_components(rows)
    actual = simhash.near_duplicate_groups(docs).collect()
    assert (
        Counter((doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual)
        == expected
    )
    assert len({fp for _, fp, group_id in expected if group_id == 89}) > 3

    deduplicated = collect_row_counts(simhash.drop_near_duplicates(docs))
    assert set(deduplicated.values()) == {1} and all(
        row[:2] in rows and row[2:] == CONFLICTING_COLUMNS for row in deduplicated
    )
    assert Counter(row[0] for row in deduplicated) == Counter(
        doc_id for doc_id, _, group_id in expected if doc_id == group_id
    )


def test_deduplicates_heavily_repeated_texts_and_rows_at_scale(spark, at_scale):
    distinct_rows = [(n, generate_text(n)) for n in range(10)]
    docs = create_documents_df(
        spark,
        distinct_rows
        + [(100 + n, generate_text(1)) for n in range(30)]
        + [distinct_rows[2]] * 30,
    )
    assert collect_row_counts(simhash.drop_near_duplicates(docs)) == Counter(
        distinct_rows
    )


def test_invalid_utf8_does_not_fail_batch(spark):
    # The malformed text is synthetic test data.
    actual = (
        spark.range(1)
        .select(simhash.fingerprint(lit(b"a \xff").cast("string")))
        .first()[0]
    )
    assert actual % 2**64 == reference_fingerprint("a \ufffd")


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
