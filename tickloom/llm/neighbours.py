"""Approximate nearest neighbour search by cosine similarity, using an IVF index with adaptive dimension sampling.

Unit vectors are randomly rotated, so that the distance over their first few dimensions gives an unbiased estimate of
the full distance. Each inverted list stores them in column blocks. A scan accumulates one block at a time, and prunes a
candidate as soon as a hypothesis test shows it to be farther than the query's current k-th best (Gao and Long, 2023).
The remaining candidates are reranked by exact cosine similarity on the original vectors.

Large lists are split into shards and their queries into tiles, so a task's unit of work is bounded. The number of lists
to probe is tuned by measuring recall against brute-force results for a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tickloom.operators.keyed import first_per_key, materialize_lookup
from tickloom.workspace import materialize

ROWS_PER_SHARD = 2048
QUERIES_PER_TILE = 4096
# A column block has at least this many dimensions, and a vector at most `MAX_COLUMN_BLOCKS` blocks.
COLUMN_BLOCK_SIZE = 16
MAX_COLUMN_BLOCKS = 16
# Rounding error can reorder float32 distances that are within this tolerance.
_ROUNDING_TOLERANCE = 1e-4
_BATCH_SIZE = 256
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_SHARD_SCHEMA = "list_id INT, shard INT, ids BINARY, copy_nos BINARY, columns ARRAY<BINARY>, originals BINARY"


@dataclass(frozen=True)
class CoarseQuantizer:
    """The random rotation matrix and the inverted list centroids in rotated coordinates."""

    rotation: np.ndarray
    centroids: np.ndarray

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert embeddings to zero-padded rows. Power-of-two scaling prevents overflow and preserves cosines."""
        lengths = pc.list_value_length(embeddings).to_numpy()
        if lengths.max(initial=0) > len(self.rotation):
            raise ValueError("a query has more dimensions than the indexed vectors")
        vectors = np.zeros((len(lengths), len(self.rotation)))
        vectors[np.arange(len(self.rotation)) < lengths[:, None]] = pc.list_flatten(
            embeddings
        ).to_numpy()
        return np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (_l2_normalize(vectors) @ self.rotation).astype(np.float32)

    def column_blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        width = max(
            COLUMN_BLOCK_SIZE, math.ceil(len(self.rotation) / MAX_COLUMN_BLOCKS)
        )
        return [
            rotated[:, start : start + width].copy()
            for start in range(0, len(self.rotation), width)
        ]

    def nearest_lists(
        self, embeddings: pa.Array | pa.ChunkedArray, count: int
    ) -> np.ndarray:
        """Return the ids of the `count` nearest lists for each vector, nearest first."""
        nearest = np.empty((len(embeddings), count), np.int32)
        for batch in _iter_slices(len(embeddings)):
            distances = (
                -self.rotate(self.matrix(embeddings[batch])).astype(np.float64)
                @ self.centroids.T
            )
            order = (
                distances.argmin(axis=1)[:, None]
                if count == 1
                else distances.argsort(axis=1, kind="stable")
            )
            nearest[batch] = order[:, :count]
        return nearest


@dataclass(frozen=True)
class VectorIndex:
    """A sharded IVF index. `shards` has one row per list and shard; `list_shards` holds each list's shard count.

    A candidate is pruned when its partial distance exceeds the k-th best by about `significance` standard errors.
    """

    space: CoarseQuantizer
    shards: DataFrame
    list_shards: DataFrame
    significance: float = 2.1


def _iter_slices(length: int, size: int = _BATCH_SIZE) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    ).filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def _sample(vectors: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Sample at most `size` rows by hash. The prefilter avoids fetching `size` rows from every partition."""
    bucket = pmod(xxhash64("vec_id"), lit(max(n_rows, 1)))
    return (
        vectors.filter(bucket < 2 * size)
        .orderBy(bucket, "vec_id", "embedding")
        .limit(size)
        .toArrow()
    )


def _fit_quantizer(
    sample: pa.ChunkedArray, dimensions: int, n_lists: int, seed: int, n_iter: int = 10
) -> CoarseQuantizer:
    """Fit spherical k-means on distinct sample rows. Poor centroids only cost time, since recall is checked later."""
    rng = np.random.default_rng(seed)
    space = CoarseQuantizer(
        np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0],
        np.ones((1, dimensions)),
    )
    if not len(sample):
        return space
    points = space.rotate(rng.permutation(np.unique(space.matrix(sample), axis=0)))
    centroids = points[:n_lists]
    for _ in range(n_iter):
        sums = centroids / 16
        for batch in _iter_slices(len(points)):
            np.add.at(sums, (points[batch] @ centroids.T).argmax(axis=1), points[batch])
        centroids = _l2_normalize(sums)
    return CoarseQuantizer(
        space.rotation, np.unique(centroids, axis=0).astype(np.float64)
    )


def _assign_to_lists(
    vectors: DataFrame, space: CoarseQuantizer, start: int, stop: int
) -> DataFrame:
    """Explode each vector into one row per `list_id` whose zero-based distance rank is in [`start`, `stop`)."""

    def get_list_ids(embeddings: pa.Array) -> pa.Array:
        nearest = space.nearest_lists(embeddings, stop)[:, start:]
        return pa.ListArray.from_arrays(
            np.arange(len(nearest) + 1) * (stop - start), nearest.ravel()
        )

    return vectors.withColumn(
        "list_id", explode(arrow_udf(get_list_ids, "array<int>")("embedding"))
    )


def _partition_lists(
    df: DataFrame, bucket_col: str, target_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each list's rows into buckets of about `target_rows`; return the rows and each list's bucket count."""
    bucket_counts = materialize_lookup(
        df.groupBy("list_id").agg(
            expr(f"int(ceil(count(*) / {target_rows})) AS {bucket_col}s")
        )
    )
    bucketed = df.join(bucket_counts, "list_id").withColumn(
        bucket_col, expr(f"pmod(hash(vec_id, embedding), {bucket_col}s)")
    )
    return bucketed.drop(f"{bucket_col}s"), bucket_counts


def _serialize_shard(space: CoarseQuantizer, rows: pa.Table) -> pa.Table:
    unique_vectors, groups = np.unique(
        space.matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    ids, groups = np.unique([rows["vec_id"].to_numpy(), groups], axis=1)
    originals = unique_vectors[groups]
    order = groups.argsort(kind="stable")
    copy_nos = np.empty(len(ids), np.int32)
    copy_nos[order] = np.arange(len(ids)) - groups[order].searchsorted(groups[order])
    return pa.table(
        {
            "list_id": rows["list_id"][:1],
            "shard": rows["shard"][:1],
            "ids": [ids.tobytes()],
            "copy_nos": [copy_nos.tobytes()],
            "columns": [
                [
                    block.tobytes()
                    for block in space.column_blocks(space.rotate(originals))
                ]
            ],
            "originals": [originals.tobytes()],
        }
    )


def build_index(
    vectors: DataFrame, sample_rows: int = 131_072, seed: int = 0
) -> VectorIndex:
    """Index every valid row of `vectors` (`vec_id`, `embedding`); no other column is read.

    The centroids are fitted on at most `sample_rows` rows, and the list count is capped at `sample_rows // 32`. A row
    is invalid if its id is null or its vector is null, zero or has a null or non-finite component. Vectors shorter than
    the longest are zero-padded. Duplicate rows are indexed once. Empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_rows, dimensions = valid_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    n_lists = max(min(math.isqrt(n_rows) // 2, sample_rows // 32), 1)
    space = _fit_quantizer(
        _sample(valid_df, n_rows, min(sample_rows, 128 * n_lists))["embedding"],
        dimensions,
        n_lists,
        seed,
    )
    sharded_df, list_shards = _partition_lists(
        _assign_to_lists(valid_df, space, 0, 1), "shard", ROWS_PER_SHARD
    )
    shards = sharded_df.groupBy("list_id", "shard").applyInArrow(
        lambda shard: _serialize_shard(space, shard), _SHARD_SCHEMA
    )
    return VectorIndex(space, materialize(shards), list_shards)


def _adaptive_scan(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    pair_mask: np.ndarray,
    radius: np.ndarray,
    k: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs in `pair_mask` that may be in a query's top k.

    `queries` and `candidates` are column blocks, and `radius` is each query's upper bound on squared distance.
    """
    dims_seen = np.cumsum([block.shape[1] for block in queries])
    tolerances = np.minimum(
        dims_seen / dims_seen[-1] * (1 + significance / np.sqrt(dims_seen)) ** 2, 1
    )
    top_k_distances = np.full((len(radius), k), np.inf)
    unpruned = []
    for batch in _iter_slices(pair_mask.shape[1]):
        first_block = candidates[0][batch]
        partial_distances = (
            (queries[0] ** 2).sum(axis=1)[:, None]
            + (first_block**2).sum(axis=1)
            - 2 * queries[0] @ first_block.T
        )
        thresholds = np.outer(tolerances, radius + _ROUNDING_TOLERANCE)
        query_idx, candidate_idx = np.nonzero(
            pair_mask[:, batch] & (partial_distances <= thresholds[0][:, None])
        )
        distances = partial_distances[query_idx, candidate_idx]
        for query_block, candidate_block, threshold in zip(
            queries[1:], candidates[1:], thresholds[1:], strict=True
        ):
            diffs = query_block[query_idx] - candidate_block[batch][candidate_idx]
            distances += np.einsum("ij,ij->i", diffs, diffs)
            keep_mask = distances <= threshold[query_idx]
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
            distances = distances[keep_mask]
        full_distances = np.full(partial_distances.shape, np.inf)
        full_distances[query_idx, candidate_idx] = distances
        top_k_distances = np.partition(
            np.hstack([top_k_distances, full_distances]), k - 1, axis=1
        )[:, :k]
        radius = np.minimum(radius, top_k_distances[:, -1])
        unpruned.append((query_idx, candidate_idx + batch.start, distances))
    query_idx, candidate_idx, distances = map(
        np.concatenate, zip(*unpruned, strict=True)
    )
    within_radius = distances <= radius[query_idx] + _ROUNDING_TOLERANCE
    return query_idx[within_radius], candidate_idx[within_radius]


def _rerank_exact(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    originals: np.ndarray,
    pairs: tuple,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top k pairs by exact cosine. Row-wise sums give identical vectors identical scores."""
    query_idx, candidate_idx = pairs
    scores = np.empty(len(query_idx))
    for batch in _iter_slices(len(query_idx), 8 * _BATCH_SIZE):
        left = queries[query_idx[batch]]
        right = originals[candidate_idx[batch]]
        scores[batch] = (left * right).sum(axis=1) / np.sqrt(
            (left * left).sum(axis=1) * (right * right).sum(axis=1)
        )
    order = np.lexsort((ids[candidate_idx], -scores, query_idx))
    order = order[
        np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[candidate_idx],
            "score": scores,
        }
    ).take(order)


def _deserialize_shard(
    shard: dict, k: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return a shard's ids, original vectors and column blocks.

    Among duplicate vectors, only the k + 1 with the smallest ids are kept, since no others can be in a query's top k.
    """
    keep_mask = np.frombuffer(shard["copy_nos"], np.int32) <= k
    originals = np.frombuffer(shard["originals"]).reshape(len(keep_mask), -1)
    columns = [
        np.frombuffer(block, np.float32).reshape(len(keep_mask), -1)[keep_mask]
        for block in shard["columns"]
    ]
    return (
        np.frombuffer(shard["ids"], np.int64)[keep_mask],
        originals[keep_mask],
        columns,
    )


def _search_shard(
    space: CoarseQuantizer, k: int, significance: float, tile: pa.Table, shard: pa.Table
) -> pa.Table:
    hits = []
    for ids, originals, columns in (
        _deserialize_shard(row, k) for row in shard.to_pylist()
    ):
        for batch in map(tile.__getitem__, _iter_slices(len(tile))):
            query_ids = batch["vec_id"].to_numpy()
            queries = space.matrix(batch["embedding"])
            query_blocks = space.column_blocks(space.rotate(queries))
            pair_mask = query_ids[:, None] != ids
            radius = batch["radius"].to_numpy()
            pairs = _adaptive_scan(
                query_blocks, columns, pair_mask, radius, k, significance
            )
            hits.append(_rerank_exact(query_ids, queries, ids, originals, pairs, k))
    return pa.Table.from_batches(
        hits,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def _probe_lists(index: VectorIndex, probes: DataFrame, k: int) -> DataFrame:
    """Search each query's assigned lists by cogrouping every query tile of a list with every shard of that list."""
    group_keys = ["list_id", "shard", "tile"]
    probes, list_tiles = _partition_lists(probes, "tile", QUERIES_PER_TILE)
    tiles = probes.join(index.list_shards, "list_id").withColumn(
        "shard", expr("explode(sequence(0, shards - 1))")
    )
    shards = index.shards.join(list_tiles, "list_id").withColumn(
        "tile", expr("explode(sequence(0, tiles - 1))")
    )
    search = partial(_search_shard, index.space, k, index.significance)
    cogrouped = tiles.groupBy(group_keys).cogroup(
        shards.toDF(*shards.columns).groupBy(group_keys)
    )
    return cogrouped.applyInArrow(lambda tile, shard: search(tile, shard), _HITS_SCHEMA)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _brute_force_search(
    space: CoarseQuantizer, k: int, trial: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids = trial["vec_id"].to_numpy()
    queries = space.matrix(trial["embedding"])
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        ids, originals, _ = _deserialize_shard(shard, k)
        pair_mask = query_ids[:, None] != ids
        cosines = np.where(
            pair_mask, _l2_normalize(queries) @ _l2_normalize(originals).T, -np.inf
        )
        pairs = np.nonzero(
            pair_mask
            & (cosines >= np.sort(cosines, axis=1)[:, -k:][:, :1] - _ROUNDING_TOLERANCE)
        )
        hits = _rerank_exact(query_ids, queries, ids, originals, pairs, k)
        yield hits.append_column(
            "list_id", pa.array(np.full(len(hits), shard["list_id"], np.int32))
        )


def _estimate_nprobe(
    space: CoarseQuantizer,
    trial: pa.Table,
    ground_truth: pa.Table,
    target_recall: float,
) -> int:
    """Return the minimum number of lists to probe per query to cover `target_recall` of the true neighbours."""
    list_ranks = space.nearest_lists(trial["embedding"], len(space.centroids)).argsort(
        axis=1
    )
    required_ranks = list_ranks[
        pc.index_in(ground_truth["query_id"], trial["vec_id"]).to_numpy(),
        ground_truth["list_id"].to_numpy(),
    ]
    return (
        int(np.quantile(required_ranks, target_recall, method="higher")) + 1
        if len(required_ranks)
        else 1
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    min_recall: float = 0.94,
    trial_queries: int = 256,
) -> DataFrame:
    """Find the approximate k nearest neighbours of each valid query (`vec_id`, `embedding`), excluding its own id.

    The output columns are `query_id`, one-based `rank`, `vec_id`, the exact cosine `score` and `recall`. Ties go to the
    smaller id, and a query gets all candidates if there are fewer than k. Queries are deduplicated by id, keeping the
    vector that sorts first. Empty input or an empty index produces no rows.

    Up to `trial_queries` queries are also answered by brute force as ground truth. Half of them tune the number of
    lists to probe, and `recall` is measured on all of them. More lists are probed until it reaches `min_recall`. If
    probing every list is not enough, the lists are rescanned with exact pruning only.
    """
    space = index.space
    n_lists = len(index.space.centroids)
    queries = materialize(
        first_per_key(_filter_valid_vectors(queries), ["vec_id"], ["embedding"])
    )
    trial = _sample(queries, queries.count(), trial_queries)
    exact_hits = index.shards.mapInArrow(
        partial(_brute_force_search, space, k, trial), f"{_HITS_SCHEMA}, list_id INT"
    )
    ground_truth = _select_top_k(exact_hits, k).toArrow()
    tuning_set = ground_truth.filter(
        pc.is_in(
            ground_truth["query_id"], trial["vec_id"][: max(trial_queries // 2, 1)]
        )
    )

    # Probe each query's nearest list first, because pruning in the other lists needs an initial distance bound.
    initial_probes = _assign_to_lists(
        queries.withColumn("radius", lit(math.inf)), space, 0, 1
    )
    hits = materialize(_select_top_k(_probe_lists(index, initial_probes, k), k))
    n_scanned = 1
    nprobe = _estimate_nprobe(space, trial, tuning_set, 1 - (1 - min_recall) / 3)
    while True:
        hits = _probe_additional_lists(index, queries, hits, n_scanned, nprobe, k)
        recall = _compute_recall(hits, ground_truth)
        if recall >= min_recall or (nprobe, index.significance) == (n_lists, math.inf):
            return hits.select(
                "query_id", "rank", "vec_id", "score", lit(recall).alias("recall")
            )
        if nprobe == n_lists:
            n_scanned = 0
            index = replace(index, significance=math.inf)
        else:
            n_scanned = nprobe
            nprobe = min(2 * nprobe, n_lists)


def _probe_additional_lists(
    index: VectorIndex,
    queries: DataFrame,
    hits: DataFrame,
    start: int,
    stop: int,
    k: int,
) -> DataFrame:
    """Update `hits` from the lists ranked [`start`, `stop`). Queries with under k hits probe all remaining lists."""
    radii = hits.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "2 - 2 * score AS radius"
    )
    queries = materialize(queries.join(radii, "vec_id", "left"))
    unbounded_queries = queries.filter("radius IS NULL").withColumn(
        "radius", lit(math.inf)
    )
    probes = _assign_to_lists(
        queries.filter("radius IS NOT NULL"), index.space, start, stop
    ).unionByName(
        _assign_to_lists(
            unbounded_queries, index.space, start, len(index.space.centroids)
        )
    )
    return materialize(
        _select_top_k(
            _probe_lists(index, probes, k).unionByName(hits.drop("rank")).distinct(), k
        )
    )


def _compute_recall(hits: DataFrame, ground_truth: pa.Table) -> float:
    if not len(ground_truth):
        return 1.0
    trial_hits = hits.filter(
        col("query_id").isin(ground_truth["query_id"].unique().to_pylist())
    ).toArrow()
    return len(
        ground_truth.join(trial_hits, ["query_id", "vec_id"], join_type="left semi")
    ) / len(ground_truth)
