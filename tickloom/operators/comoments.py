"""Pairwise comoments of commodity returns over overlapping minutes, computed as a tiled matrix product.

A self-join on the minute would produce a row per pair and minute. Instead, commodities are hashed into tiles, and each
task multiplies one week of returns for two tiles as dense matrices. Task input is bounded by the tile size and the
minutes in a week, and the sums are shuffled as one matrix per tile pair, never as a row per commodity pair.
"""

import functools
import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_list,
    sort_array,
    struct,
)

from tickloom.functions.clock import MINUTES_PER_DAY, minute_of_day
from tickloom.operators.lookback import COMMODITY_DAY_KEY, minute_returns
from tickloom.settings import TILE_COMMODITIES
from tickloom.workspace import materialize

_TILE_PAIR_KEY = ["left_tile", "right_tile"]
_SERIALIZED_SCHEMA = "left_tile INT, right_tile INT, left_ids ARRAY<STRING>, right_ids ARRAY<STRING>, sums BINARY"
# A variance below this fraction of the sum of squares is rounding error, and the returns are treated as constant.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Comoments:
    """Matrices of the sums of 1, x, y, xx, yy and xy over overlapping minutes, for two tiles' sorted commodity IDs."""

    left_tile: int
    right_tile: int
    left_ids: np.ndarray
    right_ids: np.ndarray
    sums: np.ndarray

    @property
    def is_diagonal(self) -> bool:
        return self.left_tile == self.right_tile

    @property
    def shared_minutes(self) -> np.ndarray:
        return self.sums[0]

    def correlations(self, min_minutes: int) -> np.ndarray:
        """Return Pearson correlations, with NaN for too few overlapping minutes, constant returns or self-pairs."""
        n, x, y, xx, yy, xy = self.sums
        scaled_var_x = n * xx - x * x
        scaled_var_y = n * yy - y * y
        is_defined = (
            (n >= min_minutes)
            & (scaled_var_x > _EPSILON * n * xx)
            & (scaled_var_y > _EPSILON * n * yy)
        )
        corr = (n * xy - x * y) / np.sqrt(
            np.where(is_defined, scaled_var_x * scaled_var_y, np.nan)
        )
        if self.is_diagonal:
            corr = (corr + corr.T) / 2
            np.fill_diagonal(corr, np.nan)
        # Round so that equal correlations tie regardless of floating-point summation order.
        return corr.round(12)

    def __add__(self, other: "Comoments") -> "Comoments":
        left_ids = np.union1d(self.left_ids, other.left_ids)
        right_ids = np.union1d(self.right_ids, other.right_ids)
        sums = np.zeros((6, len(left_ids), len(right_ids)))
        for part in (self, other):
            sums[
                :,
                left_ids.searchsorted(part.left_ids)[:, None],
                right_ids.searchsorted(part.right_ids),
            ] += part.sums
        return Comoments(self.left_tile, self.right_tile, left_ids, right_ids, sums)


def daily_returns(history: DataFrame) -> DataFrame:
    """Materialize one row per commodity and day, with time-ordered arrays of `returns` and their `minutes` of day."""
    sorted_returns = sort_array(
        collect_list(struct(minute_of_day("datetime").alias("minute"), "log_return"))
    )
    daily_df = (
        minute_returns(history)
        .groupBy(COMMODITY_DAY_KEY)
        .agg(sorted_returns.alias("day"))
    )
    return materialize(
        daily_df.selectExpr(
            *COMMODITY_DAY_KEY, "day.minute AS minutes", "day.log_return AS returns"
        )
    )


def summarize_weekly_comoments(
    daily_df: DataFrame, summarize: Callable[[Comoments], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply `summarize` to the comoments of each tile pair and week, adding `week_start` to its output."""
    tile_size = TILE_COMMODITIES.of(daily_df.sparkSession)
    n_tiles = max(
        1,
        math.ceil(
            daily_df.agg(approx_count_distinct("commodity_id")).first()[0] / tile_size
        ),
    )

    def summarize_week(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        left_tile, right_tile, week_start = key
        return summarize(
            _compute_comoments(pdf, int(left_tile), int(right_tile))
        ).assign(week_start=week_start)

    return (
        daily_df.selectExpr("*", f"pmod(hash(commodity_id), {n_tiles}) AS tile")
        .selectExpr("*", f"explode(sequence(0, {n_tiles - 1})) AS partner")
        .selectExpr(
            "least(tile, partner) AS left_tile",
            "greatest(tile, partner) AS right_tile",
            "trunc(bar_date, 'week') AS week_start",
            f"weekday(bar_date) * {MINUTES_PER_DAY} AS day_start",
            "tile",
            "commodity_id",
            "minutes",
            "returns",
        )
        .groupBy(*_TILE_PAIR_KEY, "week_start")
        .applyInPandas(summarize_week, f"{schema}, week_start DATE")
    )


def summarize_total_comoments(
    daily_df: DataFrame, summarize: Callable[[Comoments], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply `summarize` to each tile pair's comoments over the full history, accumulated one week at a time."""

    def merge_and_summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weekly_comoments = (
            _deserialize_comoments(row)
            for batch in batches
            for row in batch.itertuples()
        )
        yield summarize(functools.reduce(operator.add, weekly_comoments))

    return (
        summarize_weekly_comoments(daily_df, _serialize_comoments, _SERIALIZED_SCHEMA)
        .groupBy(_TILE_PAIR_KEY)
        .applyInPandas(merge_and_summarize, schema)
    )


def _compute_comoments(pdf: pd.DataFrame, left_tile: int, right_tile: int) -> Comoments:
    lengths = pdf["returns"].map(len).to_numpy()
    ids, first_indices, id_indices = np.unique(
        pdf["commodity_id"].to_numpy(), return_index=True, return_inverse=True
    )
    week_minutes = np.concatenate(pdf["minutes"].to_list()) + pdf[
        "day_start"
    ].to_numpy().repeat(lengths)
    minutes, minute_indices = np.unique(week_minutes, return_inverse=True)

    returns, has_return = np.zeros((2, len(ids), len(minutes)))
    cell_indices = id_indices.repeat(lengths), minute_indices
    returns[cell_indices], has_return[cell_indices] = (
        np.concatenate(pdf["returns"].to_list()),
        1,
    )

    left_mask, right_mask = (
        pdf["tile"].to_numpy()[first_indices] == tile
        for tile in (left_tile, right_tile)
    )
    x = returns[left_mask]
    has_x = has_return[left_mask]
    y = returns[right_mask].T
    has_y = has_return[right_mask].T
    sums = np.stack(
        [has_x @ has_y, x @ has_y, has_x @ y, (x * x) @ has_y, has_x @ (y * y), x @ y]
    )
    return Comoments(left_tile, right_tile, ids[left_mask], ids[right_mask], sums)


def _serialize_comoments(comoments: Comoments) -> pd.DataFrame:
    return pd.DataFrame([{**vars(comoments), "sums": comoments.sums.tobytes()}])


def _deserialize_comoments(row: tuple) -> Comoments:
    sums = np.frombuffer(row.sums).reshape(6, len(row.left_ids), len(row.right_ids))
    return Comoments(row.left_tile, row.right_tile, row.left_ids, row.right_ids, sums)
