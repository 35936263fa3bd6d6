"""Commodity co-movement analysis based on correlations of one-minute returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, row_number

from tickloom.operators.comoments import (
    Comoments,
    daily_returns,
    summarize_total_comoments,
    summarize_weekly_comoments,
)
from tickloom.operators.components import connected_components
from tickloom.sources.tables import read_table

MIN_OVERLAP_MINUTES = 30


def _select_top_peers_per_row(
    commodity_ids: np.ndarray,
    peer_ids: np.ndarray,
    correlations: np.ndarray,
    shared_minutes: np.ndarray,
    top_n: int,
) -> pd.DataFrame:
    """Select the top N peers per row. Peer IDs are sorted, so a stable sort breaks ties as the final ranking does."""
    top_indices = np.argsort(-correlations, axis=1, kind="stable")[:, :top_n]
    rows = np.arange(len(commodity_ids)).repeat(top_indices.shape[1])
    columns = top_indices.ravel()
    candidates = {
        "commodity_id": commodity_ids[rows],
        "peer_id": peer_ids[columns],
        "shared_minutes": shared_minutes[rows, columns].astype(np.int64),
        "correlation": correlations[rows, columns],
    }
    return pd.DataFrame(candidates).dropna()


def find_top_correlated_peers(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each commodity's `top_n` most correlated peers. The per-tile top N results contain the global top N."""

    def select_tile_candidates(tile: Comoments) -> pd.DataFrame:
        correlations = tile.correlations(MIN_OVERLAP_MINUTES)
        minutes = tile.shared_minutes
        candidates = [
            _select_top_peers_per_row(
                tile.left_ids, tile.right_ids, correlations, minutes, top_n
            )
        ]
        if not tile.is_diagonal:
            candidates.append(
                _select_top_peers_per_row(
                    tile.right_ids, tile.left_ids, correlations.T, minutes.T, top_n
                )
            )
        return pd.concat(candidates)

    schema = (
        "commodity_id STRING, peer_id STRING, shared_minutes BIGINT, correlation DOUBLE"
    )
    rank = row_number().over(
        Window.partitionBy("commodity_id").orderBy(desc("correlation"), "peer_id")
    )
    return (
        summarize_total_comoments(
            daily_returns(history), select_tile_candidates, schema
        )
        .select(
            "commodity_id",
            "peer_id",
            rank.alias("peer_rank"),
            "shared_minutes",
            "correlation",
        )
        .where(col("peer_rank") <= top_n)
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def find_weekly_correlation_groups(
    history: DataFrame, min_correlation: float = 0.5
) -> DataFrame:
    """Group commodities into weekly connected components, using correlations of at least `min_correlation` as edges."""

    def build_tile_edges(tile: Comoments) -> pd.DataFrame:
        """Emit one edge from each commodity to its root, which preserves the tile's components at any density."""
        nodes = np.union1d(tile.left_ids, tile.right_ids)
        adjacency = np.zeros((len(nodes), len(nodes)), bool)
        tile_indices = np.ix_(
            nodes.searchsorted(tile.left_ids), nodes.searchsorted(tile.right_ids)
        )
        adjacency[tile_indices] = (
            tile.correlations(MIN_OVERLAP_MINUTES) >= min_correlation
        )
        return pd.DataFrame(
            {
                "node": nodes,
                "other": nodes[_find_component_roots(adjacency | adjacency.T)],
            }
        )

    edges = summarize_weekly_comoments(
        daily_returns(history), build_tile_edges, "node STRING, other STRING"
    )
    components = connected_components(edges, ["week_start"])
    group_sizes = components.groupBy("week_start", "root").agg(
        count("*").alias("group_size")
    )
    return components.join(group_sizes, ["week_start", "root"]).selectExpr(
        "week_start", "node AS commodity_id", "root AS group_id", "group_size"
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most correlated peers for each commodity."""
    return find_top_correlated_peers(read_table(spark, data_dir, "txn_history"))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly groups of commodities linked by correlation, directly or transitively."""
    return find_weekly_correlation_groups(read_table(spark, data_dir, "txn_history"))
