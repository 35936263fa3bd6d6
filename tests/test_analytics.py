"""Test sequential and approximate statistics against Python reference implementations."""

import random
import statistics

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import group_rows
from tests.support import (
    MINUTE,
    assert_same_rows,
    at,
    day,
    make_dataframe,
    collect_rows,
    run_sql,
    session_settings,
    read_table_rows,
)
from tickloom.analytics.activity_bars import build_range_bars, range_bars
from tickloom.analytics.breakouts import breakout_backtest
from tickloom.analytics.indicators import (
    recursive_indicators,
    rolling_bands,
    compute_smoothed_indicators,
)
from tickloom.analytics.periods import rank_movers
from tickloom.analytics.risk import approx_return_tails
from tickloom.analytics.sketches import (
    ActivitySketches,
    approx_distinct_activity,
    approx_trade_size_quantiles,
)
from tickloom.operators.components import connected_components
from tickloom.plain_sql import render_sql
from tickloom.schemas import HISTORY_SCHEMA, SERIES_KEY, TICKS_SCHEMA
from tickloom.sources.tables import read_ticks


def load_reference_ticks(data_dir):
    return run_sql(data_dir, render_sql("tick_normalize")).to_pylist()


def reference_range_bars(ticks):
    valid_ticks = [
        tick
        for tick in ticks
        if (tick["price"] or 0) > 0 and "/" not in tick["expired_date"]
    ]
    for series in group_rows(
        valid_ticks, *SERIES_KEY, order=("txn_dt", "seq")
    ).values():
        bar = {"bar_no": 0, "finished": True}
        for tick in series:
            price = tick["price"]
            if bar["finished"]:
                bar = {
                    **tick,
                    "bar_no": bar["bar_no"] + 1,
                    "first_dt": tick["txn_dt"],
                    "volume": 0,
                    "ticks": 0,
                }
                bar.update(open_price=price, high_price=price, low_price=price)
                yield bar
            bar.update(
                high_price=max(bar["high_price"], price),
                low_price=min(bar["low_price"], price),
            )
            bar.update(close_price=price, last_dt=tick["txn_dt"])
            bar.update(volume=bar["volume"] + tick["volume"], ticks=bar["ticks"] + 1)
            bar["finished"] = (
                bar["high_price"] - bar["low_price"] > bar["open_price"] / 400
            )


def test_range_bars(spark, any_market):
    assert_same_rows(
        range_bars(spark, any_market),
        list(reference_range_bars(load_reference_ticks(any_market))),
    )


def test_range_bars_across_block_and_batch_boundaries(spark, as_at_scale):
    rng = random.Random(3)
    price_steps = {
        "flat": [0],
        "creeping": [0.001],
        "calm": [-0.01, 0, 0.01],
        "lively": [-0.1, 0.1],
        "wild": [-0.5, 0.6],
    }
    rows = [
        (
            seq,
            day("2024-03-11"),
            at("2024-03-11 08:45"),
            name,
            "202403",
            float(price),
            1,
        )
        for name, choices in price_steps.items()
        for seq, price in enumerate(100 + np.cumsum(rng.choices(choices, k=1500)))
    ]
    ticks = make_dataframe(spark, rows, TICKS_SCHEMA)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert_same_rows(
            build_range_bars(ticks), list(reference_range_bars(collect_rows(ticks)))
        )


def test_rolling_bands(spark, any_market):
    valid_bars = [
        bar
        for bar in read_table_rows(any_market, "txn_history")
        if (bar["close_price"] or 0) > 0
    ]
    expected = []
    for series in group_rows(valid_bars, "commodity_id", order=("datetime",)).values():
        for index, bar in enumerate(series):
            candidates = series[max(index - 19, 0) : index + 1]
            window = [
                other
                for other in candidates
                if bar["datetime"] - other["datetime"] < 20 * MINUTE
            ]
            closes, highs, lows = (
                [other[name] for other in window if other[name] is not None]
                for name in ("close_price", "high_price", "low_price")
            )
            mean = statistics.fmean(closes)
            width = 2 * statistics.pstdev(closes)
            bands = {
                "mean_close": mean,
                "upper_band": mean + width,
                "lower_band": mean - width,
            }
            channel = {
                "channel_high": max(highs, default=None),
                "channel_low": min(lows, default=None),
            }
            expected.append({**bar, "window_bars": len(window), **bands, **channel})
    assert_same_rows(rolling_bands(spark, any_market), expected, tolerance=1e-10)


def reference_indicators(history):
    def compute_ema(values, alpha):
        return values.ewm(alpha=alpha, adjust=False).mean()

    valid_bars = pd.DataFrame(history).query(
        "volume > 0 and high_price > 0 and low_price > 0 and close_price > 0"
    )
    for _, bars in valid_bars.sort_values("datetime").groupby("commodity_id"):
        close, high, low, prev_close = (
            bars.close_price,
            bars.high_price,
            bars.low_price,
            bars.close_price.shift(),
        )
        true_range = pd.concat(
            [high - low, (high - prev_close).abs(), (low - prev_close).abs()], axis=1
        ).max(axis=1)
        gain, loss = (
            compute_ema((sign * close.diff()).clip(lower=0), 1 / 14) for sign in (1, -1)
        )
        bars = bars.assign(
            ema_12=compute_ema(close, 2 / 13), ema_26=compute_ema(close, 2 / 27)
        )
        bars = bars.assign(
            atr_14=compute_ema(true_range, 1 / 14), rsi_14=100 * gain / (gain + loss)
        )
        yield from bars.replace({np.nan: None}).to_dict("records")


def test_recursive_indicators(spark, any_market):
    expected = list(reference_indicators(read_table_rows(any_market, "txn_history")))
    assert_same_rows(recursive_indicators(spark, any_market), expected, tolerance=1e-10)


def test_recursive_indicators_on_continuous_multi_day_series(spark):
    closes = 1e6 + np.random.default_rng(0).normal(size=3 * 1440).cumsum()
    closes[2000:3500] = closes[2000]
    start = at("2024-03-11")
    rows = [
        (start + step * MINUTE, "A", close, close + 1, close, close, 1)
        for step, close in enumerate(closes)
    ]
    history = make_dataframe(spark, rows, HISTORY_SCHEMA)
    assert_same_rows(
        compute_smoothed_indicators(history),
        list(reference_indicators(collect_rows(history))),
        tolerance=1e-10,
    )


def assert_is_quantile(estimate, values, probability, rank_error):
    values = np.array(values)
    matches_estimate = np.isclose(values, estimate, rtol=1e-12, atol=0)
    assert matches_estimate.any()
    assert (~matches_estimate & (values < estimate)).sum() <= (
        probability + rank_error
    ) * len(values) + 1
    assert (matches_estimate | (values < estimate)).sum() >= (
        probability - rank_error
    ) * len(values) - 1


def test_trade_size_quantiles(spark, any_market):
    ticks = group_rows(
        [tick for tick in load_reference_ticks(any_market) if tick["volume"] > 0],
        "commodity_id",
    )
    estimates = collect_rows(approx_trade_size_quantiles(spark, any_market))
    assert len(estimates) == len(ticks)
    for row in estimates:
        volumes = [tick["volume"] for tick in ticks[row["commodity_id"],]]
        assert row["ticks"] == len(volumes)
        for percentile in (50, 90, 99):
            assert_is_quantile(row[f"p{percentile}"], volumes, percentile / 100, 0.002)


def test_return_tails(spark, any_market):
    series = group_rows(
        run_sql(any_market, render_sql("minute_returns")).to_pylist(), "commodity_id"
    )
    estimates = collect_rows(approx_return_tails(spark, any_market))
    assert len(estimates) == sum(len(bars) >= 100 for bars in series.values())
    for row in estimates:
        returns = np.array([bar["r"] for bar in series[row["commodity_id"],]])
        assert row["n_returns"] == len(returns)
        assert_is_quantile(row["p01"], returns, 0.01, 0.001)
        assert_is_quantile(row["p99"], returns, 0.99, 0.001)
        assert row["shortfall"] <= row["p01"]
        assert row["shortfall"] == pytest.approx(
            returns[returns <= row["p01"] + 1e-16].mean()
        )


def test_approx_distinct_activity_is_close_to_exact_counts(spark, any_market):
    exact_sql = f"""
        SELECT commodity_id, coalesce(trade_date::VARCHAR, 'all') AS period_name, count(*) AS ticks,
               count(DISTINCT (expired_date, price)) AS price_levels, count(DISTINCT txn_dt) AS active_seconds
        FROM ({render_sql("tick_normalize")}) WHERE price IS NOT NULL GROUP BY commodity_id, ROLLUP (trade_date)"""
    key = ["commodity_id", "period_name"]
    expected = run_sql(any_market, exact_sql).to_pandas().set_index(key).sort_index()
    estimated = (
        approx_distinct_activity(spark, any_market)
        .toArrow()
        .to_pandas()
        .set_index(key)
        .sort_index()
    )
    assert estimated["ticks"].equals(expected["ticks"])
    assert ((estimated - expected).abs() <= 0.05 * expected).all(axis=None)


def test_distinct_estimates_ignore_duplicates_and_row_order(
    spark, large_market, tmp_path
):
    ticks = read_ticks(spark, large_market)
    sketches = ActivitySketches(spark, str(tmp_path))
    sketches.store_days(ticks)
    baseline = sketches.estimates().drop("ticks").toArrow()
    sketches.store_days(ticks.union(ticks.where("volume > 5")).repartition(11))
    assert_same_rows(sketches.estimates().drop("ticks"), baseline)
    assert (
        sketches.table.read().selectExpr("max(length(active_seconds))").first()[0]
        < 33_000
    )


def test_connected_components_of_long_chains_stars_and_isolated_nodes(spark):
    nodes = random.Random(5).sample(range(200), 200)
    chain = nodes[:120]
    star = nodes[120:199]
    isolated = nodes[199:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(isolated, isolated),
    ]
    rows = [("linked", *edge) for edge in edges + edges[:5]] + [
        ("apart", node, node) for node in nodes
    ]
    expected = [
        {"scope": "linked", "node": node, "root": min(component)}
        for component in (chain, star, isolated)
        for node in component
    ]
    expected += [{"scope": "apart", "node": node, "root": node} for node in nodes]
    graph = make_dataframe(spark, rows, "scope STRING, node BIGINT, other BIGINT")
    assert_same_rows(connected_components(graph, ["scope"]), expected)


def reference_backtest(history):
    traded_bars = [
        bar for bar in history if (bar["close_price"] or 0) > 0 and bar["volume"] > 0
    ]
    for (commodity_id,), bars in group_rows(
        traded_bars, "commodity_id", order=("datetime",)
    ).items():
        closes = [bar["close_price"] for bar in bars]
        rows = {}
        for lookback in (15, 30, 60, 120, 240):
            position, equity = 0, 1
            for index, bar in enumerate(bars):
                week_start = (
                    bar["datetime"] - bar["datetime"].weekday() * 1440 * MINUTE
                ).date()
                key = {
                    "commodity_id": commodity_id,
                    "lookback": lookback,
                    "week_start": week_start,
                }
                row = rows.setdefault(
                    (week_start, lookback),
                    {**key, "trades": 0, "growth": 1, "before": equity},
                )
                factor = (closes[index] / closes[index - 1]) ** position
                prev_position = position
                if index >= lookback:
                    channel = closes[index - lookback : index]
                    position = (
                        1
                        if closes[index] > max(channel)
                        else -1 if closes[index] < min(channel) else position
                    )
                equity *= factor
                row.update(
                    trades=row["trades"] + (position != prev_position),
                    growth=row["growth"] * factor,
                    equity=equity,
                )
        for week in group_rows(list(rows.values()), "week_start").values():
            best_rows = [
                row
                for row in week
                if row["before"] >= max(other["before"] for other in week) - 1e-9
            ]
            yield from ({**row, "chosen": row is best_rows[0]} for row in week)


def test_breakout_backtest(spark, any_market):
    expected = list(reference_backtest(read_table_rows(any_market, "txn_history")))
    assert len({row["lookback"] for row in expected if row["chosen"]}) > 2
    assert_same_rows(breakout_backtest(spark, any_market), expected, tolerance=1e-10)


def test_rank_movers_handles_ties_across_blocks_of_skewed_date(spark, as_at_scale):
    closes = {f"C{i}": 8.0 if i % 3 == 0 else 1.0 + i % 17 for i in range(400)}
    bars = [(at("2024-03-11 09:00"), name, *[8.0] * 4, 1) for name in closes]
    bars += [
        (at("2024-03-12 09:00"), name, *[close] * 4, 1)
        for name, close in {**closes, "new": 99.0}.items()
    ]
    movers = rank_movers(make_dataframe(spark, bars, HISTORY_SCHEMA)).where(
        "bar_date = DATE '2024-03-12'"
    )
    expected = {
        name: 1 + sum(other > close for other in closes.values())
        for name, close in closes.items()
    }
    assert dict(movers.select("commodity_id", "mover_rank").collect()) == {
        **expected,
        "new": None,
    }
