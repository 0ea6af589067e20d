"""Link 64-bit fingerprints within a small Hamming distance using a self-join of binary tries.

The join traverses pairs of trie nodes, counts the mismatched bits (errors) in their paths, and prunes a pair once the
count exceeds the error budget. Allowing the full budget at the root would prune almost nothing near the top. Instead,
the bits are split into ``max_distance + 1`` blocks. For any two fingerprints within that distance, some rotation of
the blocks has no errors in the first block, at most one in the first two, and so on. One trie is therefore built per
rotation, with a budget that increases by one per block.

The first block must match exactly, so its subtrees are independent and can be distributed across Spark tasks. A
subtree too large for one task is split into slices of adjacent leaves, and slice pairs are pruned with the same budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    element_at,
    floor,
    least,
    length,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from docflow.operators.ordering import number_rows
from docflow.session import ROWS_PER_TASK, limit_arrow_batch_size, materialize

_PAIRS_PER_STEP = 1 << 16
_SLICE_KEY = ["trie", "subtree", "slice"]


@dataclass(frozen=True)
class _ErrorBudget:
    """The number of mismatched bits allowed at each trie depth."""

    errors: int

    @property
    def block(self) -> int:
        return 64 // (self.errors + 1)

    def by_depth(self) -> list[int]:
        """Return the maximum number of errors for each prefix length from 0 to 64 bits."""
        return [
            min(max(depth - 1, 0) // self.block, self.errors) for depth in range(65)
        ]

    def rotations(self, bits: Column) -> Column:
        shifts = range(self.block, self.block * (self.errors + 1), self.block)
        return array(
            bits,
            *[
                shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, 64 - shift))
                for shift in shifts
            ],
        )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a ``fingerprint`` column of distinct, non-null longs. Each task emits its components as
    star graphs, so the output size stays linear even when thousands of fingerprints are all close to each other.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits.")
    limit_arrow_batch_size()
    budget = _ErrorBudget(max_distance)
    leaves = fingerprints.select(
        posexplode(budget.rotations(col("fingerprint"))).alias("trie", "path")
    )
    leaves = leaves.withColumn("subtree", shiftrightunsigned("path", 64 - budget.block))
    slice_number = floor(col("place") / ROWS_PER_TASK.value(fingerprints.sparkSession))
    slices = materialize(
        number_rows(leaves, ["path"], "place", within=["trie", "subtree"], start=0)
        .groupBy("trie", "subtree", slice_number.alias("slice"))
        .agg(sort_array(collect_list("path")).alias("paths"))
    )
    self_join_slices = slices.filter(size("paths") > 1).select(
        "trie", array("paths").alias("sides")
    )

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_batch(batch, budget) for batch in batches if batch.num_rows)

    return self_join_slices.unionByName(_slice_pairs(slices, budget)).mapInArrow(
        join_tries, "a long, b long"
    )


def _slice_pairs(slices: DataFrame, budget: _ErrorBudget) -> DataFrame:
    """Pair the slices within each subtree, pruning pairs whose prefixes already differ by more than the budget."""
    first = col("paths")[0]
    last = element_at("paths", -1)
    node = struct(
        first.alias("path"), (64 - length(F.bin(first.bitwiseXOR(last)))).alias("depth")
    )
    slice_roots = slices.select(*_SLICE_KEY, node.alias("node"))
    later_roots = slice_roots.filter("slice > 0").withColumnsRenamed(
        {"slice": "later_slice", "node": "later_node"}
    )
    depth = least("node.depth", "later_node.depth")
    diff_bits = col("node.path").bitwiseXOR(col("later_node.path"))
    errors = bit_count(call_function("shiftrightunsigned", diff_bits, 64 - depth))
    pairs = slice_roots.join(later_roots, ["trie", "subtree"]).filter(
        "slice < later_slice"
    )
    later_paths = slices.withColumnsRenamed(
        {"slice": "later_slice", "paths": "later_paths"}
    )
    return (
        pairs.filter(errors <= lit(budget.by_depth())[depth])
        .join(slices, _SLICE_KEY)
        .join(later_paths, ["trie", "subtree", "later_slice"])
        .select("trie", array("paths", "later_paths").alias("sides"))
    )


def _link_batch(batch: pa.RecordBatch, budget: _ErrorBudget) -> pa.RecordBatch:
    """Join the two slices in each row, or self-join a single slice. The traversal is vectorised across all rows."""
    slices = batch["sides"].flatten()
    paths = slices.flatten().to_numpy().view(np.uint64)
    sizes = slices.value_lengths().to_numpy()
    n_sides = batch["sides"].value_lengths().to_numpy()
    nodes = np.stack([sizes.cumsum() - sizes, sizes.cumsum() - 1])
    roots = np.concatenate(
        [nodes[:, n_sides.cumsum() - n_sides], nodes[:, n_sides.cumsum() - 1]]
    )
    groups = _cluster_leaves(paths, roots, np.array(budget.by_depth()))

    shifts = (
        batch["trie"].to_numpy().repeat(n_sides).repeat(sizes) * budget.block
    ).astype(np.uint64)
    fingerprints = (paths >> shifts | paths << (64 - shifts) % 64).view(np.int64)
    is_linked = groups != np.arange(len(paths))
    return pa.record_batch(
        {"a": fingerprints[is_linked], "b": fingerprints[groups[is_linked]]}
    )


def _cluster_leaves(
    paths: np.ndarray, roots: np.ndarray, max_errors: np.ndarray
) -> np.ndarray:
    """Traverse node pairs and return each leaf's group id, which is the index of the first leaf in its group.

    The sorted paths form an implicit trie: a node is the range from its first leaf to its last, and it branches at the
    first bit where those two differ. Each column of ``roots`` holds the two ranges of a pair. Pairs are processed
    depth-first in bounded batches, and a pair is skipped if all its leaves already belong to the same group.
    """
    prefix_masks = np.array(
        [(1 << 64) - (1 << 64 - depth) for depth in range(65)], np.uint64
    )
    groups = np.arange(len(paths))
    run_ids, stack = groups.copy(), [roots]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        a_first, a_last, b_first, b_last = pairs
        a_depth = _common_prefix_length(paths[a_first], paths[a_last])
        b_depth = _common_prefix_length(paths[b_first], paths[b_last])
        depth = np.minimum(a_depth, b_depth)
        errors = np.bitwise_count(
            (paths[a_first] ^ paths[b_first]) & prefix_masks[depth]
        )
        is_uniform = (run_ids[a_first] == run_ids[a_last]) & (
            run_ids[b_first] == run_ids[b_last]
        )
        is_candidate = (errors <= max_errors[depth]) & ~(
            is_uniform & (groups[a_first] == groups[b_first])
        )
        if (is_match := is_candidate & (depth == 64)).any():
            groups = _merge_groups(groups, a_first[is_match], b_first[is_match])
            run_ids = np.cumsum(np.diff(groups, prepend=0) != 0)
        if (needs_split := is_candidate & (depth < 64)).any():
            shallower_first = np.where(a_depth <= b_depth, pairs, pairs[[2, 3, 0, 1]])
            stack.append(
                _split_first(paths, shallower_first[:, needs_split], depth[needs_split])
            )
    return groups


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of leading bits shared by each pair of paths."""
    diff_bits = left ^ right
    for shift in (1, 2, 4, 8, 16, 32):
        diff_bits |= diff_bits >> shift
    return 64 - np.bitwise_count(diff_bits)


def _split_first(paths: np.ndarray, pairs: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Replace the first node of each pair, which branches at ``depth``, with its two children."""
    first, last, other_first, other_last = pairs
    last_zero = first
    first_one = last
    shift = (63 - depth).astype(np.uint64)
    while (first_one - last_zero > 1).any():
        middle = (last_zero + first_one) // 2
        is_one = (paths[middle] >> shift & 1).astype(bool)
        last_zero = np.where(is_one, last_zero, middle)
        first_one = np.where(is_one, middle, first_one)
    zero_child = np.stack([first, last_zero])
    one_child = np.stack([first_one, last])
    other = np.stack([other_first, other_last])
    # A node paired with itself expands to three pairs: each child with itself, and the two children with each other.
    is_self_pair = first == other_first
    child_pairs = [
        (zero_child, other, ~is_self_pair),
        (one_child, other, ~is_self_pair),
    ]
    child_pairs += [
        (zero_child, one_child, is_self_pair),
        (zero_child, zero_child, is_self_pair),
        (one_child, one_child, is_self_pair),
    ]
    return np.hstack(
        [np.vstack([a[:, mask], b[:, mask]]) for a, b, mask in child_pairs]
    )


def _merge_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the groups of each pair of leaves (union-find), using the smallest leaf index as the group id."""
    while (groups[left] != groups[right]).any():
        a, b = groups[left], groups[right]
        np.minimum.at(groups, np.maximum(a, b), np.minimum(a, b))
        while (groups[groups] != groups).any():
            groups = groups[groups]
    return groups
