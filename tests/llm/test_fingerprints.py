import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, words_of
from tickloom.llm.arrays import splitmix64_finalize
from tickloom.llm.fingerprints import MinHasher


def jaccard(left, right):
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(words_of, (left, right))
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimates(spark, hasher, pairs):
    pairs_df = spark.createDataFrame(
        pa.table(list(zip(*pairs, strict=True)), ["one", "other"])
    )
    fingerprints_df = pairs_df.select(
        hasher.fingerprint("one").alias("one"),
        hasher.fingerprint("other").alias("other"),
    )
    return np.array(
        fingerprints_df.select(hasher.likeness("one", "other")).collect()
    ).ravel()


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_are_accurate_and_unbiased_for_sparse_and_full_bins(
    spark, bits
):
    pairs = [
        (
            f"{generate_text(seed, size)} {generate_text(f'a{seed}', size // 3)}",
            f"{generate_text(seed, size)} {generate_text(f'b{seed}', seed % size)}",
        )
        for size in (15, 90, 2000)
        for seed in range(100)
    ]
    errors = estimates(spark, MinHasher(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert (
        np.abs(errors.reshape(3, -1).mean(axis=1)).max() < 0.02
        and np.abs(errors).max() < 0.25
    )


def test_densification_matches_sequential_probing():
    hasher = MinHasher(bins=64, bits=8)
    texts = pa.array(
        [generate_text(n, n) for n in (0, 3, 6, 20, 500)], pa.large_string()
    )
    text_indices, hashes = hasher._shingle_hashes(texts)

    def mix64(value):
        return int(splitmix64_finalize(np.array([value], np.uint64))[0])

    for text_index, fingerprint in enumerate(hasher._fingerprints(texts).to_pylist()):
        min_hash_by_bin = {
            value >> 58: value >> 1
            for value in sorted(
                hashes[text_indices == text_index].tolist(), reverse=True
            )
        }
        for target_bin, actual in enumerate(fingerprint):
            source_bin, attempt = target_bin, 0
            while source_bin not in min_hash_by_bin:
                attempt += 1
                source_bin = mix64(target_bin << 32 | attempt) >> 58
            assert (
                actual
                == mix64(min_hash_by_bin[source_bin] ^ mix64(target_bin + 1)) & 0xFF
            )


def test_similarity_of_edge_case_texts(spark):
    long_text = generate_text("long", 200_000)
    equal_pairs = [(text, text) for text in [*EDGE_CASE_TEXTS, long_text]] + [
        (None, ""),
        (" ", ""),
        ("a  b\nc", "a b c"),
    ]
    disjoint_pairs = [(f"one{n}", f"other{n}") for n in range(200)] + [
        (None, "a"),
        ("a b", "b a"),
    ]
    half_overlap_pairs = [(long_text, long_text[len(long_text) // 2 :])]
    similarities = estimates(
        spark, MinHasher(), equal_pairs + disjoint_pairs + half_overlap_pairs
    )
    assert set(similarities[: len(equal_pairs)]) == {1}
    assert (
        0
        <= similarities[len(equal_pairs) : -1].min()
        <= similarities[len(equal_pairs) : -1].max()
        < 0.1
    )
    assert similarities[-1] == pytest.approx(0.5, abs=0.1)


def test_null_fingerprints_duplicate_rows_and_empty_input(spark):
    hasher = MinHasher()
    df = corpus(spark, [(None, "a")] * 2, "fingerprint").withColumn(
        "fingerprint", hasher.fingerprint("text")
    )
    assert [len(row.fingerprint) for row in df.collect()] == [128, 128]
    assert (
        df.select(hasher.likeness("fingerprint", expr("binary(null)"))).first()[0]
        is None
    )
    assert corpus(spark, []).select(hasher.fingerprint("text")).collect() == []
    with pytest.raises(ValueError):
        MinHasher(bits=3)
