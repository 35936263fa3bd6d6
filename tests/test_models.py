"""Validate the models against dense single-node reference solutions or by their accuracy on held-out dates."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tests.support import (
    MINUTE,
    assert_same_rows,
    at,
    make_dataframe,
    collect_rows,
    run_sql,
    session_settings,
    read_table_rows,
)
from tickloom.models.anomalies import bar_anomaly_scores, score_bars
from tickloom.models.factors import fit_common_factors, return_factors
from tickloom.models.forecasts import (
    direction_forecast,
    forecast_direction,
    forecast_volume,
    volume_forecast,
)
from tickloom.models.garch import garch_volatility
from tickloom.models.regimes import FEATURES, day_regimes
from tickloom.models.volatility import volatility_regression
from tickloom.plain_sql import render_sql
from tickloom.schemas import HISTORY_SCHEMA
from tickloom.settings import TILE_COMMODITIES
from tickloom.sources.tables import read_table

TEST_DATES_SQL = """
    SELECT bar_date FROM (SELECT DISTINCT datetime::DATE AS bar_date FROM txn_history)
    QUALIFY row_number() OVER (ORDER BY bar_date DESC) <= ceil(count(*) OVER () / 5)"""


def load_reference_returns(data_dir) -> pd.DataFrame:
    return (
        run_sql(data_dir, render_sql("minute_returns"))
        .to_pandas()
        .sort_values("datetime")
    )


def make_history_df(spark, closes: pd.DataFrame):
    rows = [
        (
            at("2024-03-10 20:00") + minute * MINUTE,
            commodity_id,
            close,
            close,
            close,
            close,
            10,
        )
        for commodity_id in closes
        for minute, close in enumerate(closes[commodity_id])
    ]
    return make_dataframe(spark, rows, HISTORY_SCHEMA)


def test_volatility_regression_equals_least_squares(spark, any_market):
    expected = []
    for commodity_id, returns in load_reference_returns(any_market).groupby(
        "commodity_id"
    ):
        variances = (returns.r**2).groupby(returns.bar_date).mean().to_numpy()
        log_var = np.log(variances[variances > 0])
        x = np.array(
            [
                [1, log_var[end - 1], log_var[end - 5 : end].mean()]
                for end in range(5, len(log_var) + 1)
            ]
        )
        if len(log_var) >= 15:
            weights = np.linalg.lstsq(x[:-1], log_var[5:])[0]
            fit = dict(zip(["intercept", "day_weight", "week_weight"], weights))
            fit.update(
                rmse=math.sqrt(np.mean((log_var[5:] - x[:-1] @ weights) ** 2)),
                next_v=x[-1] @ weights,
            )
            expected.append(
                {"commodity_id": commodity_id, "examples": len(log_var) - 5, **fit}
            )
    assert expected
    assert_same_rows(volatility_regression(spark, any_market), expected, tolerance=1e-8)


def garch_likelihood(returns, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance, log_likelihood = long_run_variance, 0
    for value in returns:
        log_likelihood -= 0.5 * (np.log(2 * np.pi * variance) + value**2 / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, variance


def test_garch_fits_are_consistent_and_as_good_as_grid_search(spark, any_market):
    shares = np.r_[np.geomspace(1e-4, 0.1, 30), np.linspace(0, 1, 51)]
    persistence, share = np.meshgrid(1 - np.geomspace(0.001, 1, 60), shares)
    series = {
        name: returns.r.to_numpy()
        for name, returns in load_reference_returns(any_market).groupby("commodity_id")
    }
    fits = collect_rows(garch_volatility(spark, any_market))
    assert {fit["commodity_id"] for fit in fits} == {
        name for name, r in series.items() if len(r) >= 200 and r.any()
    }
    for fit in fits:
        returns, alpha, beta = series[fit["commodity_id"]], fit["alpha"], fit["beta"]
        assert min(alpha, beta) >= 0
        assert alpha + beta <= 0.999
        assert (fit["n_returns"], fit["long_run_variance"]) == pytest.approx(
            (len(returns), np.mean(returns**2))
        )
        assert (fit["log_likelihood"], fit["next_variance"]) == pytest.approx(
            garch_likelihood(returns, alpha, beta)
        )
        best_log_likelihood = garch_likelihood(
            returns, persistence * share, persistence * (1 - share)
        )[0].max()
        assert fit["log_likelihood"] >= best_log_likelihood - 0.001 * abs(
            best_log_likelihood
        )


def assert_valid_factors(result_df, returns: pd.DataFrame):
    valid_returns = returns.loc[
        :, (returns.count() >= 100) & (returns.min() < returns.max())
    ]
    centred = (valid_returns - valid_returns.mean()).fillna(0)
    scaled = centred / np.sqrt((centred**2).sum())
    corr_matrix = (scaled.T @ scaled).to_numpy()

    factors = result_df.toArrow().to_pandas()
    assert len(factors) == 3 * len(corr_matrix)
    loadings = (
        factors.pivot(index="commodity_id", columns="factor_no", values="loading")
        .loc[valid_returns.columns]
        .to_numpy()
    )
    eigenvalues = factors.groupby("factor_no")["eigenvalue"].first().to_numpy()
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(corr_matrix)[::-1][:3], rel=1e-5
    )
    assert np.allclose(
        factors["explained_share"], factors["eigenvalue"] / len(corr_matrix)
    )
    assert np.all(
        np.linalg.norm(corr_matrix @ loadings - loadings * eigenvalues, axis=0)
        <= 0.001 * eigenvalues
    )
    assert np.allclose(loadings.T @ loadings, np.eye(3), atol=1e-6)


def test_return_factors(spark, any_market):
    returns = load_reference_returns(any_market).pivot(
        index="datetime", columns="commodity_id", values="r"
    )
    assert_valid_factors(return_factors(spark, any_market), returns)


def test_return_factors_across_tiles_with_clustered_eigenvalues(spark):
    rng = np.random.default_rng(2)
    returns = pd.DataFrame(
        1e-3 * (rng.normal(size=(300, 150)) + 0.3 * rng.normal(size=(300, 1)))
    ).add_prefix("C")
    with session_settings(spark, {TILE_COMMODITIES.name: "40"}):
        assert_valid_factors(
            fit_common_factors(make_history_df(spark, np.exp(returns.cumsum()))),
            returns[1:],
        )


def test_day_regimes(spark, any_market):
    features_sql = f"""
        SELECT commodity_id, datetime::DATE AS bar_date, ln(sum(volume) FILTER (volume > 0) / count(*)) AS log_volume,
               avg((volume = 0)::INT) AS filled_share, ln(avg(abs(r))) AS log_move
        FROM txn_history LEFT JOIN (SELECT commodity_id, datetime, r FROM ({render_sql("minute_returns")}))
            USING (commodity_id, datetime)
        GROUP BY ALL HAVING count(r) >= 5 AND max(abs(r)) > 0"""
    days = day_regimes(spark, any_market).toArrow()
    assert_same_rows(
        days.drop_columns("regime"), run_sql(any_market, features_sql), tolerance=1e-10
    )

    points = days.select(list(FEATURES)).to_pandas()
    regimes = days["regime"].to_numpy()
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(regimes).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert set(regimes) == {0, 1, 2, 3}
    assert np.mean(distances.argmin(axis=1) == regimes) >= 0.98
    assert distances[np.arange(len(regimes)), regimes].sum() <= points.size / 2


def test_volume_forecast_scores_every_held_out_example(spark, any_market):
    examples_sql = f"""
        SELECT bar.commodity_id, bar.datetime, ln(1 + greatest(bar.volume, 0)) AS actual,
               ln(1 + greatest(earlier.volume, 0)) AS naive
        FROM txn_history AS bar JOIN txn_history AS earlier
            ON earlier.commodity_id = bar.commodity_id AND earlier.datetime = bar.datetime - INTERVAL 1 MINUTE
        WHERE bar.datetime::DATE IN ({TEST_DATES_SQL})"""
    forecasts = volume_forecast(spark, any_market).toArrow()
    assert_same_rows(
        forecasts.drop_columns("predicted"),
        run_sql(any_market, examples_sql),
        tolerance=1e-12,
    )

    scored = forecasts.to_pandas()
    assert scored.predicted.between(0, 50).all()
    assert np.linalg.norm(scored.predicted - scored.actual) <= 0.85 * np.linalg.norm(
        scored.naive - scored.actual
    )


def test_direction_forecast_scores_every_held_out_example(spark, any_market):
    examples_sql = f"""
        SELECT commodity_id, datetime, r > 0 AS went_up FROM ({render_sql("minute_returns")})
        WHERE r != 0 AND bar_date IN ({TEST_DATES_SQL})"""
    forecasts = direction_forecast(spark, any_market).toArrow()
    assert_same_rows(forecasts.drop_columns("p_up"), run_sql(any_market, examples_sql))
    assert forecasts["p_up"].to_pandas().between(0, 1, inclusive="neither").all()


def test_direction_forecast_beats_chance_and_is_calibrated(spark, large_market):
    scored = direction_forecast(spark, large_market).toArrow().to_pandas()
    n_up = scored.went_up.sum()
    n_down = (~scored.went_up).sum()
    roc_auc = (scored.p_up.rank()[scored.went_up].sum() - n_up * (n_up + 1) / 2) / (
        n_up * n_down
    )
    assert roc_auc >= 0.52
    assert scored.p_up.mean() == pytest.approx(scored.went_up.mean(), abs=0.03)


@pytest.mark.parametrize(
    ("forecast", "column"),
    [(forecast_volume, "predicted"), (forecast_direction, "p_up")],
)
def test_forecast_has_no_lookahead_bias(spark, awkward_market, forecast, column):
    cutoff = expr("TIMESTAMP_NTZ '2024-03-12 00:05:00'")
    history = read_table(spark, awkward_market, "txn_history")
    scale = when(col("datetime") >= cutoff, 3).otherwise(1)
    perturbed = history.withColumns(
        {name: col(name) * scale for name in ("high_price", "close_price", "volume")}
    )
    before, after = (
        forecast(bars).where(col("datetime") <= cutoff).toArrow().to_pandas()
        for bars in (history, perturbed)
    )
    joined = before.merge(after, on=["commodity_id", "datetime"])
    assert joined.datetime.max() == at("2024-03-12 00:05")
    assert np.allclose(joined[f"{column}_x"], joined[f"{column}_y"], rtol=1e-9)


def test_anomaly_scores_distinguish_bad_prices_from_shocks(spark):
    closes = pd.DataFrame(
        100 + np.random.default_rng(4).normal(0, 0.02, (400, 1)).cumsum(axis=0),
        columns=["A"],
    )
    # Inject an erroneous price spike, a zero price and a permanent level shift.
    closes.loc[100] *= 10
    closes.loc[200] = 0
    closes.loc[300:] *= 1.05
    burst = when(
        col("datetime") == expr("TIMESTAMP_NTZ '2024-03-10 20:50:00'"), 900
    ).otherwise(col("volume"))
    flagged = score_bars(
        make_history_df(spark, closes).withColumn("volume", burst)
    ).where("verdict != 'normal'")
    start = at("2024-03-10 20:00")
    assert {
        (row.datetime - start) // MINUTE: (row.verdict, row.reason)
        for row in flagged.collect()
    } == {
        50: ("shock", "volume_burst"),
        100: ("fault", "reverted_spike"),
        200: ("fault", "nonpositive_price"),
        300: ("shock", "price_jump"),
    }


def test_every_bar_gets_a_finite_score_and_most_are_normal(spark, any_market):
    scores = bar_anomaly_scores(spark, any_market).toArrow()
    assert_same_rows(
        scores.select(["commodity_id", "datetime"]),
        read_table_rows(any_market, "txn_history"),
    )
    assert np.isfinite(scores["score"].to_numpy()).all()
    assert np.mean(scores["verdict"].to_numpy() == "normal") > 0.9


def test_defects_are_ranked_by_severity(spark):
    measures = [
        (1, 1, 1, None, 0),
        (None, None, None, None, 1),
        (1, 1, 1, 1, -3),
        (1, 0.9, 1, 1, 1),
        (1, 1, 0, 1, 1),
    ]
    rows = [
        (at("2024-03-11 09:00") + minute * MINUTE, "A", *bar)
        for minute, bar in enumerate(measures)
    ]
    scores = [
        row.score
        for row in score_bars(make_dataframe(spark, rows, HISTORY_SCHEMA))
        .orderBy("datetime")
        .collect()
    ]
    assert scores == sorted(set(scores)) and scores[0] == 6


@pytest.mark.parametrize(
    ("query", "settings", "message"),
    [
        (
            garch_volatility,
            {"garch.MAX_PASSES": 1, "garch.TOLERANCE": 0},
            "did not settle",
        ),
        (
            day_regimes,
            {"regimes.MAX_STARTS": 1, "regimes.SETTLED_SHARE": 1.1},
            "settled regimes",
        ),
        (direction_forecast, {"forecasts.MAX_ITERATIONS": 1}, "did not converge"),
    ],
)
def test_raises_when_fit_does_not_converge(
    spark, awkward_market, monkeypatch, query, settings, message
):
    for name, value in settings.items():
        monkeypatch.setattr(f"tickloom.models.{name}", value)
    with pytest.raises(RuntimeError, match=message):
        query(spark, awkward_market)
