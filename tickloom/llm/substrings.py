"""Remove long repeated passages by compacting the corpus's de Bruijn graph.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last k - 1. A node is a
junction unless all its occurrences have the same incoming edge and the same outgoing edge. Junctions are connected by
nonbranching paths. Any text that overlaps a path traverses it in full, so either all its windows repeat or none do.

1. Prefilter with minimizers, since most edges are unique. Identical windows share a minimizer (their short word n-gram
   with the lowest hash), so only spans with a repeated minimizer can contain a duplicate. There are no false negatives.
2. Find the junctions with an aggregation and join them back to the candidate spans. This compacts all paths in one
   step, regardless of length (as in Minkin, Pham and Medvedev, 2017).
3. Read each path from its source position and mark it as a duplicate if the SHA-256 of its words matches another
   occurrence. Node hash collisions can therefore only split a path, and never cause a word to be removed.

Hot keys are counted with partial aggregation and flagged with joins that Spark can split on skew. The occurrences of
a passage are never collected in one place.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    collect_set,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tickloom.filesystem import SharedPath
from tickloom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    splitmix64_finalize,
    iter_text_slices,
)
from tickloom.llm.tables import stored
from tickloom.llm.words import Words, split_words, window_hashes
from tickloom.workspace import get_checkpoint_dir

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _minimizers(
    window: int, seed_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows [`start`, `end`) that share the same minimizer occurrence."""
    for batch in batches:
        for texts, keys in iter_text_slices(batch["text"], batch["key"]):
            words = split_words(texts)
            seeds = window_hashes(words.hashes(), seed_words)
            n_windows = np.maximum(words.counts - window + 1, 0)
            windows = concat_ranges(words.offsets[:-1], n_windows)
            ranks = seeds << 32 | np.arange(len(seeds), dtype=np.uint64)
            min_positions = (
                _sliding_minimum(ranks, window - seed_words + 1)[windows] & 0xFFFFFFFF
            ).astype(np.int64)
            run_starts = np.flatnonzero(np.diff(min_positions, prepend=-1))
            text_indices = lengths_to_parent_indices(n_windows)[run_starts]
            starts = windows[run_starts] - words.offsets[text_indices]
            yield pa.record_batch(
                {
                    "seed": seeds[min_positions[run_starts]].view(np.int64),
                    "key": keys.take(text_indices),
                    "start": starts.astype(np.int32),
                    "end": (starts + np.diff(run_starts, append=len(windows))).astype(
                        np.int32
                    ),
                }
            )


def _span_coverage_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words covered by at least one span of their text."""
    text_indices = lengths_to_parent_indices(
        spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.minimum(bounds.to_numpy(), words.counts[text_indices])
        for bounds in spans.flatten().flatten()
    )
    start_counts, end_counts = (
        np.bincount(
            words.offsets[text_indices] + bounds, minlength=len(words.values) + 1
        )
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _node_edge_masks(
    words: Words, candidate_spans: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for whether the node starting at each word has an incoming edge and an outgoing edge."""
    words_remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(
        len(words.values)
    )
    has_out_edge = _span_coverage_mask(words, candidate_spans) & (
        words_remaining >= window
    )
    return np.roll(has_out_edge, 1), has_out_edge


def _node_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node occurrence, where `route` is a hash of its incoming and outgoing edges."""
    for batch in batches:
        for texts, row_ids, candidate_spans in iter_text_slices(
            batch["text"], batch["row_no"], batch["stretches"]
        ):
            words = split_words(texts)
            hashes = words.hashes()
            has_in_edge, has_out_edge = _node_edge_masks(words, candidate_spans, window)
            positions = np.flatnonzero(has_in_edge | has_out_edge)
            prev_word_hash = hashes[positions - 1] * has_in_edge[positions]
            next_word_hash = (
                hashes.take(positions + window - 1, mode="clip")
                * has_out_edge[positions]
            )
            text_indices = lengths_to_parent_indices(words.counts)[positions]
            yield pa.record_batch(
                {
                    "node": window_hashes(hashes, window - 1)[positions].view(np.int64),
                    "route": (
                        splitmix64_finalize(prev_word_hash) + next_word_hash
                    ).view(np.int64),
                    "row_no": row_ids.take(text_indices),
                    "position": (positions - words.offsets[text_indices]).astype(
                        np.int32
                    ),
                }
            )


def _path_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per occurrence of a nonbranching path, with its word span and SHA-256 digest."""
    for batch in batches:
        columns = (batch[name] for name in ("text", "row_no", "stretches", "junctions"))
        for texts, row_ids, candidate_spans, junctions in iter_text_slices(*columns):
            words = split_words(texts)
            has_in_edge, has_out_edge = _node_edge_masks(words, candidate_spans, window)
            is_endpoint = has_in_edge != has_out_edge
            text_offsets = np.repeat(
                words.offsets[:-1], junctions.value_lengths().fill_null(0).to_numpy()
            )
            is_endpoint[text_offsets + junctions.flatten().to_numpy()] = True
            starts, ends = (
                np.flatnonzero(is_endpoint & has_out_edge),
                np.flatnonzero(is_endpoint & has_in_edge) + window - 1,
            )
            digests = [
                hashlib.sha256(passage).digest()
                for passage in words.joined(starts, ends)
            ]
            text_indices = lengths_to_parent_indices(words.counts)[starts]
            yield pa.record_batch(
                {
                    "digest": pa.array(digests, pa.binary()),
                    "row_no": row_ids.take(text_indices),
                    "start": (starts - words.offsets[text_indices]).astype(np.int32),
                    "end": (ends - words.offsets[text_indices]).astype(np.int32),
                }
            )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, doc_ids, spans in iter_text_slices(
            batch["text"], batch["doc_id"], batch["spans"]
        ):
            words = split_words(texts)
            keep_mask = ~_span_coverage_mask(words, spans)
            kept_words = pa.LargeListArray.from_arrays(
                lengths_to_offsets(keep_mask)[words.offsets],
                words.values.filter(keep_mask),
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_words": words.counts,
                    "n_removed": words.counts - kept_words.value_lengths().to_numpy(),
                    "text": pc.binary_join(
                        kept_words, pa.scalar(" ", pa.large_string())
                    ).cast(pa.string()),
                    "spans": spans,
                }
            )


def _find_duplicate_spans(
    occurrences: DataFrame, value_col: str, group_col: str, scratch: SharedPath
) -> DataFrame:
    """Collect, per `group_col`, the `spans` whose `value_col` appears more than once across all occurrences."""
    duplicates = stored(
        occurrences.groupBy(value_col).count().filter("count > 1").select(value_col),
        (scratch / value_col).location,
    )
    spans = array_sort(collect_set(struct("start", "end"))).alias("spans")
    return (
        occurrences.join(duplicates, value_col, "left_semi")
        .groupBy(group_col)
        .agg(spans)
    )


def _with_candidate_spans(
    documents: DataFrame, window: int, seed_words: int, scratch: SharedPath
) -> DataFrame:
    """Add row ids and the spans of possibly repeated windows (`stretches`). Key collisions can only add candidates."""
    keyed = documents.select("doc_id", "text", xxhash64("doc_id", "text").alias("key"))
    runs = keyed.select("key", "text").mapInArrow(
        partial(_minimizers, window, seed_words),
        "seed BIGINT, key BIGINT, start INT, end INT",
    )
    candidate_spans = _find_duplicate_spans(
        stored(runs, (scratch / "runs").location), "seed", "key", scratch
    )
    return keyed.join(
        stored(candidate_spans, (scratch / "stretches").location), "key", "left"
    ).select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "text",
        col("spans").alias("stretches"),
    )


def _find_repeated_paths(
    candidates: DataFrame, window: int, scratch: SharedPath
) -> DataFrame:
    """Return, per `row_no`, the `spans` of the compacted paths verified to occur more than once."""
    occurrences = candidates.mapInArrow(
        partial(_node_occurrences, window),
        "node BIGINT, route BIGINT, row_no BIGINT, position INT",
    )
    branching_nodes = (
        occurrences.groupBy("node")
        .agg(expr("min(route) != max(route) AS branches"))
        .filter("branches")
    )
    junctions = (
        occurrences.join(
            stored(branching_nodes.select("node"), (scratch / "junctions").location),
            "node",
            "left_semi",
        )
        .groupBy("row_no")
        .agg(collect_list("position").alias("junctions"))
    )
    paths = candidates.join(junctions, "row_no", "left").mapInArrow(
        partial(_path_occurrences, window),
        "digest BINARY, row_no BIGINT, start INT, end INT",
    )
    return _find_duplicate_spans(
        stored(paths, (scratch / "paths").location), "digest", "row_no", scratch
    )


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once, within or across texts.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and all
    occurrences are removed. Returns one row per input row with `doc_id`, `n_words`, `n_removed`, `text` (the remaining
    words joined by single spaces) and `spans` (the removed word ranges, end-exclusive). Adjacent spans may overlap.

    Reads only `doc_id` and the full `text`. Null text is treated as empty, and texts shorter than `window` keep all
    their words. Ids may be null or duplicated; duplicate rows count as repeated text. Empty input returns no rows.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    spark = documents.sparkSession
    checkpoint_dir = SharedPath(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.temporary_child() as scratch:
        corpus = stored(
            _with_candidate_spans(documents, window, (window + 2) // 3, scratch)
        )
    candidates = corpus.filter("stretches IS NOT NULL")
    non_candidates = corpus.filter("stretches IS NULL")
    with checkpoint_dir.temporary_child() as scratch:
        duplicate_spans = stored(
            _find_repeated_paths(candidates.drop("doc_id"), window, scratch)
        )
    return (
        candidates.join(duplicate_spans, "row_no", "left")
        .unionByName(non_candidates, allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "text",
            f"cast(coalesce(spans, array()) AS {_SPANS_SCHEMA}) AS spans",
        )
        .mapInArrow(
            _remove_spans,
            f"{corpus.select('doc_id').schema.toDDL()}, n_words BIGINT, n_removed BIGINT, text STRING, spans {_SPANS_SCHEMA}",
        )
    )
