"""Near-duplicate grouping with SimHash (Charikar, 2002), using deletion-variant signatures for exact Hamming search.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, at least one segment differs in at
most one bit. Each segment is therefore indexed once per bit with that bit as a wildcard, the variants are equi-joined,
and the candidates are verified on all 64 bits.

Duplicates never cause a row explosion. Identical fingerprints are indexed once. Fingerprints that share a segment are
grouped into buckets of bounded size, which splits a skewed segment into many units of work. Each task emits a spanning
forest of its verified edges instead of the full edge list.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, collect_list, count, expr

from tickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    text_udf,
)
from tickloom.llm.tables import row_key, deduplicate_by_key
from tickloom.llm.words import split_words
from tickloom.operators.components import connected_components
from tickloom.workspace import materialize

SHINGLE_SEED = 42
# Upper bound on the average number of fingerprints per bucket.
PACK_SIZE = 512
# Bucket pairs with at most this many comparisons are checked in the join, which drops most false positives early.
COMPARISONS_IN_JOIN = 64
# Bucket pairs with more comparisons than this are checked individually, each with a pairwise distance matrix.
COMPARISONS_AS_MATRIX = 4096
_COMPARISONS_AT_ONCE = 1 << 19
_FOREST_NODES = 1 << 18
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_simhashes(shingle_words: int, texts: pa.LargeStringArray) -> pa.Int64Array:
    words = split_words(pc.ascii_lower(texts))
    text_indices, starts, ends = words.shingles(shingle_words)
    digests = map(
        xxhash.xxh64_intdigest,
        words.joined(starts, ends),
        itertools.repeat(SHINGLE_SEED),
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    byte_counts = (
        np.bincount(text_indices * 256 + column, minlength=len(texts) * 256)
        for column in hash_bytes.T
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in byte_counts]
    )
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and the words of a shingle are joined by single spaces. A text with fewer than
    `shingle_words` words forms one shingle. Null texts and texts without words hash to 0.
    """
    return text_udf(functools.partial(_compute_simhashes, shingle_words), "bigint")(
        text
    )


def _bucket_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Bucket distinct fingerprints by the `value` of each bit segment [`low`, `high`), salting skewed keys."""
    n_segments = max(max_distance // 2 + 1, 2)
    boundaries = [64 * i // n_segments for i in range(n_segments + 1)]
    segments_sql = ", ".join(
        f"({low} AS low, {high} AS high)"
        for low, high in itertools.pairwise(boundaries)
    )
    segments = fingerprints.selectExpr(
        "fingerprint", f"inline(array({segments_sql}))"
    ).withColumn(
        "value",
        expr("shiftrightunsigned(fingerprint, low) & (shiftleft(1L, high - low) - 1)"),
    )
    key_cols = ["low", "high", "value"]
    skewed_keys = (
        segments.groupBy(key_cols)
        .agg(ceil(count("*") / PACK_SIZE).alias("n_packs"))
        .filter("n_packs > 1")
    )
    return (
        segments.join(skewed_keys, key_cols, "left")
        .groupBy(
            *key_cols,
            expr("pmod(xxhash64(fingerprint), coalesce(n_packs, 1)) AS pack_no"),
        )
        .agg(collect_list("fingerprint").alias("pack"))
    )


def _candidate_bucket_pairs(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the candidate bucket pairs whose segments differ in at most one bit, once per pair.

    The join key is a variant: the segment with one bit cleared, plus that bit's position. Unequal segments match on
    the variant of their one differing bit, which is clear on the left and set on the right. Equal segments share every
    variant, so they are matched only on the lowest bit.
    """
    variants = buckets.selectExpr(
        "*", "explode(sequence(0, high - low - 1)) AS wildcard"
    ).selectExpr(
        "shiftleft(value & ~shiftleft(1L, wildcard), 6) + low + wildcard AS variant",
        "getbit(value, wildcard) = 1 AS is_set",
        "wildcard = 0 AS is_lowest",
        "pack_no",
        "pack",
    )
    left = variants.filter("is_lowest OR NOT is_set").alias("a")
    right = variants.filter("is_lowest OR is_set").alias("b")
    is_canonical_pair = (
        "a.is_set < b.is_set OR (a.is_set = b.is_set AND a.pack_no <= b.pack_no)"
    )
    distance_prefilter = (
        f"size(a.pack) * size(b.pack) > {COMPARISONS_IN_JOIN} "
        f"OR exists(a.pack, x -> exists(b.pack, y -> x != y AND bit_count(x ^ y) <= {max_distance}))"
    )
    matches = left.join(
        right,
        expr(
            f"a.variant = b.variant AND ({is_canonical_pair}) AND ({distance_prefilter})"
        ),
    )
    pairs = matches.selectExpr(
        "xxhash64(a.variant, a.pack_no, b.pack_no) AS unit",
        "a.pack AS one",
        "b.pack AS other",
    )
    return pairs.repartition("unit").drop("unit")


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance


def _small_bucket_edges(
    pairs: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield all edges for a batch of bucket pairs, running the comparisons in chunks of bounded size."""
    left_values, right_values = (
        pairs[side].flatten().to_numpy() for side in ("one", "other")
    )
    pair_indices = lengths_to_parent_indices(pairs["one"].value_lengths().to_numpy())
    right_offsets = lengths_to_offsets(pairs["other"].value_lengths().to_numpy())
    starts = right_offsets[pair_indices]
    counts = np.diff(right_offsets)[pair_indices]
    for chunk in np.split(
        np.arange(len(left_values)),
        np.flatnonzero(np.diff(np.cumsum(counts) // _COMPARISONS_AT_ONCE)),
    ):
        left = np.repeat(left_values[chunk], counts[chunk])
        right = right_values[concat_ranges(starts[chunk], counts[chunk])]
        is_edge = _within_hamming_distance(left, right, max_distance) & (left != right)
        yield np.array([left[is_edge], right[is_edge]])


def _large_bucket_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the first edge of each fingerprint in two buckets, then the edges between the resulting components."""
    adjacency = _within_hamming_distance(left[:, None], right, max_distance)
    rows = np.flatnonzero(adjacency.any(axis=1))
    cols = np.flatnonzero(adjacency.any(axis=0))
    if len(rows):
        rows, cols = np.append(rows, adjacency[:, cols].argmax(axis=0)), np.append(
            adjacency[rows].argmax(1), cols
        )
        roots = _find_roots(np.array([rows, len(left) + cols]), len(left) + len(right))
        yield np.array([left[rows], right[cols]])
        rows, cols = np.divmod(
            np.flatnonzero(
                adjacency & (roots[: len(left), None] != roots[len(left) :])
            ),
            len(right),
        )
        yield np.array([left[rows], right[cols]])


def _verified_edges(pairs: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of fingerprint edges with the same connectivity as all edges between the paired buckets."""
    comparisons = pc.multiply(
        pairs["one"].value_lengths(), pairs["other"].value_lengths()
    )
    is_large = comparisons.to_numpy() > COMPARISONS_AS_MATRIX
    yield from _small_bucket_edges(pairs.filter(~is_large), max_distance)
    for left, right in zip(*pairs.filter(is_large).columns, strict=True):
        yield from _large_bucket_edges(
            left.values.to_numpy(), right.values.to_numpy(), max_distance
        )


def _find_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Map each node in `range(n_nodes)` to the minimum node of its connected component."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def _to_star_edges(edges: list[np.ndarray]) -> np.ndarray:
    """Reduce each connected component to a star, with an edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = _find_roots(endpoints.reshape(2, -1), len(nodes))
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _build_spanning_forest(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest, buffering new edges until they outnumber the forest's to amortize the merge cost."""
    buffer, n_new = [], 0
    for edges in (
        chunk
        for pairs in batches
        for chunk in _verified_edges(pairs, max_distance)
        if chunk.size
    ):
        buffer.append(edges)
        n_new += edges.shape[1]
        if n_new > _FOREST_NODES:
            buffer, n_new = [_to_star_edges(buffer)], 0
            if buffer[0].shape[1] > _FOREST_NODES:
                yield pa.record_batch(list(buffer.pop()), ["node", "other"])
    if buffer:
        yield pa.record_batch(list(_to_star_edges(buffer)), ["node", "other"])


def group_fingerprints(df: DataFrame, max_distance: int = 4) -> DataFrame:
    """Connect fingerprints within `max_distance` bits and add `root`, the minimum `fingerprint` of each component."""
    buckets = materialize(
        _bucket_fingerprints(df.select("fingerprint").distinct(), max_distance)
    )
    edges = _candidate_bucket_pairs(buckets, max_distance).mapInArrow(
        functools.partial(_build_spanning_forest, max_distance),
        "node BIGINT, other BIGINT",
    )
    # Spark can split a skewed fingerprint's partition only if both sides are shuffled for this join.
    roots = materialize(
        connected_components(edges).withColumnRenamed("node", "fingerprint")
    )
    return (
        df.drop("root")
        .join(roots, "fingerprint", "left")
        .withColumn("root", coalesce("root", "fingerprint"))
    )


def _group_document_keys(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    keys = materialize(
        documents.select(
            row_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    return materialize(group_fingerprints(keys, max_distance))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the minimum doc_id in the group) for each input row.

    Reads only `doc_id` and the full `text`. Null, empty and blank texts have fingerprint 0 and are matched normally.
    Rows are grouped by text even if their ids are duplicated or null; a group with only null ids has a null
    `component_id`. Empty input returns no rows.
    """
    grouped = _group_document_keys(documents, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "root"
    )
    component_ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(materialize(component_ids), "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the minimum id with nulls last."""
    groups = _group_document_keys(documents, shingle_words, max_distance).groupBy(
        "root"
    )
    keys_to_keep = groups.agg(
        expr("min_by(key, struct(key.doc_id IS NULL, key)) AS key")
    )
    return (
        deduplicate_by_key(documents, row_key())
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )
