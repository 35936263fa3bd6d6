import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, corpus, to_sorted_tuples, generate_text
from tickloom.llm.queries import simhash_groups
from tickloom.llm.simhash import (
    _build_spanning_forest,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_labels(fingerprints, labels, max_distance=4):
    """Return the minimum label in each fingerprint's connected component, using an all-pairs comparison."""
    values = np.array(fingerprints, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("max_distance", [1, 4, 7])
def test_fingerprint_groups_match_all_pairs_reference(spark, monkeypatch, max_distance):
    monkeypatch.setattr("tickloom.llm.simhash.PACK_SIZE", 16)
    monkeypatch.setattr("tickloom.llm.simhash.COMPARISONS_AS_MATRIX", 150)
    monkeypatch.setattr("tickloom.llm.simhash._COMPARISONS_AT_ONCE", 1000)
    monkeypatch.setattr("tickloom.llm.simhash._FOREST_NODES", 100)
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    boundary_cases = [
        flip_bits(centre, max_distance + i % 2) for i, centre in enumerate(centres)
    ]
    dense_cluster = [flip_bits(centres[2], rng.randint(0, 4)) for _ in range(300)]
    shared_segment = [
        flip_bits(centres[3], rng.randint(2, 12), range(32, 64)) for _ in range(300)
    ]
    chain = [centres[4]]
    for _ in range(20):
        chain.append(flip_bits(chain[-1], max_distance))
    fingerprints = centres + boundary_cases + dense_cluster + shared_segment + chain
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    grouped = group_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), max_distance
    )
    expected = zip(
        signed.tolist(),
        reference_component_labels(fingerprints, signed, max_distance),
        strict=True,
    )
    assert to_sorted_tuples(grouped.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("unstable_bits", [10, 22, 26, 64])
def test_spanning_forest_preserves_connectivity_between_large_packs(unstable_bits):
    samples = np.random.default_rng(unstable_bits).integers(
        2**unstable_bits, size=600, dtype=np.uint64
    )
    values = np.array(list(dict.fromkeys(samples)))
    signed = values.view(np.int64)
    is_left = np.arange(len(values)) < 200
    adjacency = (np.bitwise_count(values[:, None] ^ values) <= 4) & (
        is_left[:, None] != is_left
    )
    labels = signed
    while (
        (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    forests = _build_spanning_forest(
        4, [pa.record_batch({"one": [signed[is_left]], "other": [signed[~is_left]]})]
    )
    roots = {
        edge["node"]: edge["other"] for forest in forests for edge in forest.to_pylist()
    }
    assert [roots.get(value, value) for value in signed] == labels.tolist()


def test_near_duplicate_groups_handles_edge_cases(spark):
    long_text = generate_text("long", 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (19, f"{long_text.upper()} end"),
    ]
    rows += [(3, "one"), (None, "ONE"), (None, "x")]
    groups = near_duplicate_groups(
        corpus(spark, rows, "fingerprint", "root", "key")
    ).collect()
    components = [0, 0, 0, 3, 4, 5, 6, 19, 19, 3, 3, None]
    assert to_sorted_tuples(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == to_sorted_tuples(
        (doc_id, reference_simhash(text), label)
        for (doc_id, text), label in zip(rows, components, strict=True)
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = [(5, "a b"), (5, "a b"), (None, "A B"), (7, "a  b"), (5, "c d")]
    rows += [(None, "e"), (None, "e"), (9, None), (8, "")]
    documents = corpus(spark, rows, "key", "row", "root")
    deduped = drop_near_duplicates(documents)
    assert deduped.columns == documents.columns and set(deduped.collect()) <= set(
        documents.collect()
    )
    assert to_sorted_tuples(row[:2] for row in deduped.collect()) == to_sorted_tuples(
        [(5, "a b"), (5, "c d"), (None, "e"), (8, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(corpus(spark, [])).collect()
        == drop_near_duplicates(corpus(spark, [])).collect()
        == []
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_documents):
    ids = [row["doc_id"] for row in sample_documents]
    fingerprints = [reference_simhash(row["text"]) for row in sample_documents]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        reference_component_labels(fingerprints, ids),
        strict=True,
    )
    assert to_sorted_tuples(
        simhash_groups(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
