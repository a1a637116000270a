"""Cluster near-duplicate documents by SimHash, using a self-join of binary tries.

Fingerprints are deduplicated first, so exact duplicates add no join cost. Two fingerprints within
Hamming distance d match on at least one of any d + 1 disjoint bit blocks. Spark therefore builds
the top of the tries by grouping on each block, and recursively splits oversized subtries on their
remaining bits. Tasks self-join each subtrie and return a spanning forest of its edges rather than
all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from logtally.llm.arrays import sizes_to_offsets
from logtally.llm.documents import document_key, lower_ascii, text_or_empty, without
from logtally.operators.graph import connected_components
from logtally.operators.spreading import Lookup, repeat_rows
from logtally.session import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SUBTRIE_KEY = ["mask", "prefix"]
_PAIRS_PER_STEP = 2**16


def fingerprint_texts(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each distinct `document` with its row count (`rows`) and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in the majority of the shingles' XXH64 hashes. Words are
    split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is treated as
    one shingle, and a text with no words has fingerprint zero. Bit counts are aggregated map-side,
    so only 64 counters per document are shuffled.
    """
    words = regexp_extract_all(
        lower_ascii(text_or_empty()), lit(_WORD_PATTERN), 0
    ).alias("words")
    position = col("position")
    shingle = concat_ws(
        " ", *(get("words", position + offset) for offset in range(shingle_words))
    )
    shingle_hash = when(position.isNull(), 0).otherwise(xxhash64(shingle))
    is_first_shingle = zeroifnull(position) == 0

    def majority_bit(bit: int) -> Column:
        set_count = F.sum(shiftright("hash", bit).bitwiseAND(1))
        return shiftleft((2 * set_count > count("*")).cast("bigint"), bit)

    fingerprint = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(majority_bit, range(64))
    )
    return (
        docs.select(document_key(), words)
        .select(
            "document.*", "words", posexplode_outer("words").alias("position", "word")
        )
        .filter(is_first_shingle | (position + shingle_words <= size("words")))
        .select(
            "doc_id",
            "version",
            is_first_shingle.alias("opens"),
            shingle_hash.alias("hash"),
        )
        .groupBy("doc_id", "version")
        .agg(count_if("opens").alias("rows"), fingerprint.alias("fingerprint"))
        .select(struct("doc_id", "version").alias("document"), "rows", "fingerprint")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id` and `is_original` flag.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. A component is
    identified by its smallest id, and that document is its original. Null and empty texts have
    fingerprint zero and are matched like any other. Texts are never truncated. Duplicate rows
    produce duplicate results, a null id identifies a component only if it has no other id, and
    empty input produces empty output.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance).drop("document")
    return repeat_rows(clusters, "copy", col("rows")).drop("rows", "copy")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per component from `find_near_duplicates`.

    An original that appears multiple times with the same id and text is returned once.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance)
    duplicates = materialize(clusters.filter(~col("is_original") | (col("rows") > 1)))
    unique_docs = without(docs, duplicates)
    repeated_originals = Lookup(
        duplicates.filter("is_original").select("document"), ["document"]
    )
    if not repeated_originals.row_count:
        return unique_docs
    repeated_rows = repeated_originals.join(
        docs.select(struct("*").alias("row"), document_key()), None, "semi"
    )
    deduplicated = repeated_rows.groupBy("document").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = 2**12
) -> DataFrame:
    """Return edges between distinct `fingerprint`s within Hamming distance `max_distance`.

    The edges give the same connected components as the full set of matching pairs. No task joins a
    subtrie of more than `max_leaves` fingerprints, regardless of skew.
    """
    # A subtrie above this size has enough unmasked bits to give each block at least one.
    leaves = _partition_into_subtries(
        fingerprints, max_distance + 1, max(max_leaves, 2**max_distance)
    )
    sorted_leaves = leaves.repartition(*_SUBTRIE_KEY).sortWithinPartitions(
        *_SUBTRIE_KEY, "fingerprint"
    )
    return sorted_leaves.mapInArrow(
        partial(_join_subtries, max_distance), "one bigint, other bigint"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(fingerprint_texts(docs, shingle_words))
    sort_key = struct(col("document.doc_id").isNull().alias("nameless"), "document")
    first_doc = F.min(sort_key).alias("first")
    row_count = F.sum("rows").alias("rows")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc, row_count)
    )
    edges = find_hamming_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    root = coalesce("root", "fingerprint")
    with_roots = materialize(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", root
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("original"), row_count
    )
    originals = components.filter(col("rows") > 1).select("root", "original.document")
    members = Lookup(materialize(originals.toDF("root", "original")), ["root"]).join(
        with_roots, spread=col("fingerprint")
    )
    clustered_docs = Lookup(
        materialize(members.select("fingerprint", "original")), ["fingerprint"]
    ).join(fingerprints, spread=col("document"), how="left")
    original = coalesce("original", "document")
    return clustered_docs.select(
        "document",
        "rows",
        "document.doc_id",
        "fingerprint",
        original["doc_id"].alias("component_id"),
        (original == col("document")).alias("is_original"),
    )


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Return one extension of a signed 64-bit `mask` per block, splitting unset bits round-robin."""
    unset_bits = [
        bit
        for bit in (*(2**position for position in range(63)), -(2**63))
        if not mask & bit
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _partition_into_subtries(
    fingerprints: DataFrame, num_blocks: int, max_leaves: int
) -> DataFrame:
    """Assign each fingerprint to subtries, keyed by a `mask` and the masked bits (`prefix`)."""
    spark = fingerprints.sparkSession
    completed_levels = []
    pending = fingerprints.withColumn("masks", lit(_extend_mask(0, num_blocks)))
    while True:
        assignments = pending.select(
            "fingerprint", explode("masks").alias("mask")
        ).withColumn("prefix", col("fingerprint").bitwiseAND(col("mask")))
        sizes = assignments.groupBy(*_SUBTRIE_KEY).count()
        oversized = materialize(sizes.filter(col("count") > max_leaves))
        # Each level multiplies the mask count by at most `num_blocks`, regardless of the row count.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, completed_levels, assignments)
        flagged = Lookup(oversized, _SUBTRIE_KEY).join(
            assignments, spread=col("fingerprint"), how="left"
        )
        completed_levels.append(flagged.filter(col("count").isNull()).drop("count"))
        extended_masks = spark.createDataFrame(
            [(mask, _extend_mask(mask, num_blocks)) for mask in masks],
            "mask long, masks array<long>",
        )
        overflow = flagged.filter(col("count").isNotNull()).join(
            broadcast(extended_masks), "mask"
        )
        pending = materialize(overflow.select("fingerprint", "masks"))


def _join_subtries(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for leaves, bounds in _iter_complete_subtries(batches):
        roots = _self_join(
            _build_trie(leaves.view(np.uint64), bounds), len(leaves), budget
        )
        non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
        yield pa.record_batch(
            [leaves[non_roots], leaves[roots[non_roots]]], ["one", "other"]
        )


def _iter_complete_subtries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the fingerprints of complete subtries in batches, with the subtrie boundary offsets."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("fingerprint", *_SUBTRIE_KEY)]
        buffer = np.hstack([buffer, columns])
        bounds = np.flatnonzero(
            np.append(True, (buffer[1:, 1:] != buffer[1:, :-1]).any(axis=0))
        )
        if len(bounds) > 1:
            yield buffer[0, : bounds[-1]], bounds
        buffer = buffer[:, bounds[-1] :]
    if buffer.size:
        yield buffer[0], np.array([0, buffer.shape[1]])


class _Trie(NamedTuple):
    """Path-compressed binary tries, stored as parallel arrays with one entry per node.

    A node covers the leaves from `first` to `last`. `bits` is the first leaf's fingerprint, and
    `open_bits` masks the positions where the leaves differ, so it is zero for a leaf. The node's
    children are `child` and `child + 1`.
    """

    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    bits: np.ndarray
    open_bits: np.ndarray


def _build_trie(leaves: np.ndarray, bounds: np.ndarray) -> _Trie:
    """Build a trie over each sorted run of distinct `leaves`, one level at a time."""
    first = bounds[:-1]
    last = bounds[1:] - 1
    levels = []
    node_count = 0
    while len(first):
        is_internal = first < last
        parents = node_count + np.flatnonzero(is_internal)
        node_count = node_count + len(first)
        levels.append(
            (first, last, node_count + 2 * (np.cumsum(is_internal) - 1), parents)
        )
        low, high = first, last = first[is_internal], last[is_internal]
        # Binary search for the index at which the highest differing bit flips.
        while (high - low > 1).any():
            middle = (low + high) // 2
            bit_flipped = (leaves[middle] ^ leaves[last]) < (
                leaves[middle] ^ leaves[first]
            )
            low = np.where(bit_flipped, low, middle)
            high = np.where(bit_flipped, middle, high)
        first = np.column_stack([first, high]).ravel()
        last = np.column_stack([low, last]).ravel()
    first, last, child, _ = map(np.concatenate, zip(*levels))
    bits = leaves[first]
    open_bits = np.zeros(node_count, np.uint64)
    for *_, parents in reversed(levels):
        left, right = child[parents], child[parents] + 1
        open_bits[parents] = (
            open_bits[left] | open_bits[right] | (bits[left] ^ bits[right])
        )
    return _Trie(first, last, child, bits, open_bits)


def _self_join(trie: _Trie, leaf_count: int, budget: int) -> np.ndarray:
    """Map each leaf to the first leaf in its component, linking within Hamming distance `budget`.

    Node pairs are traversed top-down, starting from all siblings. A pair is pruned when the bits
    fixed in both nodes differ in more than `budget` positions, or its leaves are already connected.
    """
    roots = np.arange(leaf_count)
    components = _get_node_components(trie, roots)
    left_children = trie.child[trie.open_bits != 0]
    stack = [np.stack([left_children, left_children + 1])]
    while stack:
        left, right = pairs = stack.pop()
        open_bits = trie.open_bits[left] | trie.open_bits[right]
        min_distance = np.bitwise_count(
            (trie.bits[left] ^ trie.bits[right]) & ~open_bits
        )
        is_candidate = (min_distance <= budget) & (
            components[left] != components[right]
        )
        if (is_match := is_candidate & (open_bits == 0)).any():
            _union_sets(roots, trie.first[pairs[:, is_match]])
            components = _get_node_components(trie, roots)
        left, right = pairs = pairs[:, is_candidate & ~is_match]
        split_nodes, other_nodes = np.where(
            trie.open_bits[left] >= trie.open_bits[right], pairs, pairs[::-1]
        )
        child_pairs = np.hstack(
            [
                [trie.child[split_nodes], other_nodes],
                [trie.child[split_nodes] + 1, other_nodes],
            ]
        )
        batch_starts = range(0, child_pairs.shape[1], _PAIRS_PER_STEP)
        stack += [
            child_pairs[:, start : start + _PAIRS_PER_STEP] for start in batch_starts
        ]
    return roots


def _get_node_components(trie: _Trie, roots: np.ndarray) -> np.ndarray:
    """Return the root shared by each node's leaves, or a unique negative id if their roots differ."""
    change_counts = sizes_to_offsets(roots[1:] != roots[:-1])
    has_single_root = change_counts[trie.first] == change_counts[trie.last]
    return np.where(has_single_root, roots[trie.first], ~np.arange(len(trie.first)))


def _union_sets(roots: np.ndarray, edges: np.ndarray) -> None:
    """Union the sets joined by each column of `edges` in place, keeping the smallest root."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
