"""Range bars: splitting tick series into bars that close once their price range exceeds a fraction of their open.

Each bar's end depends on the previous bar's, so a window function cannot express this. Long series are still processed
in parallel blocks. A bar carried into a block can end only at a tick that sets a new high or low for that block, and
there are few of those. Each block first computes its final state for each of these candidate ends. A short sequential
pass over the candidates then resolves every block's actual entry state.
"""

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number, struct, when

from tickloom.operators.ordered import BLOCK_COLUMN, IS_SPLIT_COLUMN, OrderedSeries
from tickloom.schemas import SERIES_KEY, TRADE_ORDER


class _RangeBarState(NamedTuple):
    """The number of finished bars and the prices of the bar in progress, which are NaN between bars."""

    finished: int = 0
    open: float = np.nan
    high: float = np.nan
    low: float = np.nan


_STATE_SCHEMA = "finished BIGINT, open DOUBLE, high DOUBLE, low DOUBLE"


def _advance_bar(
    prices: np.ndarray, start: int, state: _RangeBarState, divisor: float
) -> tuple[int, _RangeBarState]:
    """Scan from `start` until the bar closes or `prices` is exhausted; return the next position and state."""
    open_price, high, low = (prices[start],) * 3 if np.isnan(state.open) else state[1:]
    chunk_size = 32
    while start < len(prices):
        chunk = prices[start : start + chunk_size]
        highs = np.maximum(np.maximum.accumulate(chunk), high)
        lows = np.minimum(np.minimum.accumulate(chunk), low)
        close_index = (highs - lows).searchsorted(open_price / divisor, side="right")
        if close_index < len(chunk):
            return start + close_index + 1, _RangeBarState(state.finished + 1)
        start = start + len(chunk)
        high = highs[-1]
        low = lows[-1]
        chunk_size = 2 * chunk_size
    return start, _RangeBarState(state.finished, open_price, high, low)


def _candidate_bar_ends(block: pd.DataFrame, divisor: float) -> pd.DataFrame:
    """Return the ticks at which an incoming bar could end, each with the resulting end-of-block state."""
    block = block.sort_values(TRADE_ORDER)
    prices = block["price"].to_numpy()
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    is_new_extreme = np.r_[True, (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])]
    # A bar still open after the first tick opened near that price, so it closes once the range exceeds twice that
    # tick's own threshold.
    max_end_index = (highs - lows).searchsorted(2 * prices[0] / divisor, side="right")
    positions = np.flatnonzero(is_new_extreme[: max_end_index + 1])

    # Paths from different starts converge quickly, so memoize the final state for each bar start.
    final_states = {len(prices): _RangeBarState()}
    for start in positions + 1:
        path = []
        while start not in final_states:
            next_start, state = _advance_bar(prices, start, _RangeBarState(), divisor)
            if state.finished:
                path.append(start)
                start = next_start
            else:
                final_states[start] = state
        final_state = final_states[start]
        for extra_bars, earlier_start in enumerate(reversed(path), start=1):
            final_states[earlier_start] = final_state._replace(
                finished=final_state.finished + extra_bars
            )

    candidates = block.iloc[positions].reset_index(drop=True)
    return candidates.join(
        pd.DataFrame([final_states[position + 1] for position in positions])
    )


def _resolve_entry_states(candidates: pd.DataFrame, divisor: float) -> pd.DataFrame:
    """Compute the entry state of each block in one series, scanning only the candidate bar ends."""
    state, entry_states = _RangeBarState(), []
    for key, block in candidates.sort_values(TRADE_ORDER).groupby(
        [*SERIES_KEY, BLOCK_COLUMN]
    ):
        entry_states.append((*key, *state))
        next_start, next_state = _advance_bar(
            block["price"].to_numpy(), 0, state, divisor
        )
        if next_state.finished > state.finished:
            final_state = _RangeBarState(
                *block[list(_RangeBarState._fields)].iloc[next_start - 1]
            )
            next_state = final_state._replace(
                finished=next_state.finished + int(final_state.finished)
            )
        state = next_state
    return pd.DataFrame(
        entry_states, columns=[*SERIES_KEY, BLOCK_COLUMN, *_RangeBarState._fields]
    )


def _assign_bar_numbers(
    batches: Iterator[pa.RecordBatch], divisor: float
) -> Iterator[pa.RecordBatch]:
    """Add `bar_no` to sorted ticks. The first tick of each block carries its `entry` state."""
    state = _RangeBarState()
    for batch in batches:
        prices = batch["price"].to_numpy()
        entry_states = batch["entry"]
        bar_numbers = np.empty(len(batch), np.int64)
        block_starts = np.flatnonzero(
            entry_states.is_valid().to_numpy(zero_copy_only=False)
        )
        for start, end in itertools.pairwise(sorted({0, *block_starts, len(batch)})):
            if entry_state := entry_states[start].as_py():
                state = _RangeBarState(
                    **{
                        name: value
                        for name, value in entry_state.items()
                        if value is not None
                    }
                )
            while start < end:
                next_start, next_state = _advance_bar(
                    prices[:end], start, state, divisor
                )
                bar_numbers[start:next_start] = state.finished + 1
                start, state = next_start, next_state
        yield batch.drop_columns("entry").append_column("bar_no", pa.array(bar_numbers))


def number_range_bars(ticks: DataFrame, divisor: float) -> DataFrame:
    """Add a 1-based `bar_no` per series. A bar ends with the tick at which high - low first exceeds open / `divisor`.

    Prices must be positive.
    """
    if divisor <= 2:
        raise ValueError("a bar's range must be less than half its open")
    series = OrderedSeries(ticks, SERIES_KEY, TRADE_ORDER)
    block_key = [*SERIES_KEY, BLOCK_COLUMN]
    if series.is_cut:
        split_series = series.rows.where(IS_SPLIT_COLUMN).select(
            *block_key, *TRADE_ORDER, "price"
        )
        entry_states = (
            split_series.groupBy(block_key)
            .applyInPandas(
                lambda pdf: _candidate_bar_ends(pdf, divisor),
                f"{split_series.schema.toDDL()}, {_STATE_SCHEMA}",
            )
            .groupBy(SERIES_KEY)
            .applyInPandas(
                lambda pdf: _resolve_entry_states(pdf, divisor),
                f"{split_series.select(block_key).schema.toDDL()}, {_STATE_SCHEMA}",
            )
        )
        df = series.with_block_summaries(series.rows, entry_states)
        entry_state = struct(*_RangeBarState._fields)
    else:
        df = series.rows
        entry_state = struct(lit(0).alias("finished"))

    is_block_start = (
        row_number().over(Window.partitionBy(block_key).orderBy(TRADE_ORDER)) == 1
    )
    return (
        df.withColumn("entry", when(is_block_start, entry_state))
        .sortWithinPartitions(*block_key, *TRADE_ORDER)
        .select(*ticks.columns, "entry")
        .mapInArrow(
            functools.partial(_assign_bar_numbers, divisor=divisor),
            f"{ticks.schema.toDDL()}, bar_no BIGINT",
        )
    )
