"""Volatility, drawdowns and tail losses of the front-month history. Prices are not adjusted for contract rolls."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, percentile_approx, struct

from tickloom.operators.keyed import materialize_lookup
from tickloom.operators.lookback import (
    COMMODITY_DAY_KEY,
    IS_TRADED,
    lag_one_minute,
    log_return,
    minute_returns,
    with_lookback,
)
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize


def compute_daily_volatility(history: DataFrame) -> DataFrame:
    """Compute realized volatility and jump-robust bipower volatility per commodity and date."""

    def previous_return(window: WindowSpec) -> dict[str, Column]:
        return {"previous_return": lag_one_minute("log_return", window)}

    is_same_date = "datetime > CAST(bar_date AS TIMESTAMP_NTZ)"
    bipower_sum_sql = (
        f"sum(abs(log_return * previous_return)) FILTER (WHERE {is_same_date})"
    )
    return (
        with_lookback(history.filter(IS_TRADED), 1, log_return, previous_return)
        .filter("log_return IS NOT NULL")
        .groupBy(COMMODITY_DAY_KEY)
        .agg(
            expr("count(*) AS n_returns"),
            expr("sqrt(sum(log_return * log_return)) AS realized_vol"),
            expr(f"sqrt(pi() / 2 * {bipower_sum_sql}) AS bipower_vol"),
            expr("max(abs(log_return)) AS max_abs_return"),
        )
    )


def compute_max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each commodity's maximum drawdown, with its peak, trough and recovery time.

    A drawdown episode starts after a close at the running maximum and includes the next such close. That final bar
    is the recovery, so a single pass over the history suffices.
    """
    bars = running(
        history.filter(IS_TRADED).select("commodity_id", "datetime", "close_price"),
        ["commodity_id"],
        ["datetime"],
        peak=RunningAggregate(
            "min", expr("struct(-close_price AS rank, datetime, close_price)")
        ),
        last_visit=RunningAggregate("max", struct("close_price", "datetime"), "before"),
    ).selectExpr(
        "*",
        "1 - close_price / peak.close_price AS drawdown",
        "last_visit.datetime AS episode",
    )
    episodes = bars.groupBy("commodity_id", "episode").agg(
        expr(
            "min(struct(-drawdown AS rank, datetime, close_price, drawdown, peak)) AS trough"
        ),
        expr(
            "max(datetime) FILTER (WHERE close_price >= last_visit.close_price) AS recovered_dt"
        ),
    )
    return (
        episodes.groupBy("commodity_id")
        .agg(
            F.min("trough").alias("trough"),
            min_by("recovered_dt", "trough").alias("recovered_dt"),
        )
        .selectExpr(
            "commodity_id",
            "trough.drawdown AS max_drawdown",
            "trough.peak.datetime AS peak_dt",
            "trough.peak.close_price AS peak_close",
            "trough.datetime AS trough_dt",
            "trough.close_price AS trough_close",
            "recovered_dt",
        )
    )


def estimate_tail_risk(
    history: DataFrame, min_returns: int = 100, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each commodity's p1 and p99 minute returns (rank error 1 / `accuracy`) and expected shortfall."""
    returns = materialize(minute_returns(history).select("commodity_id", "log_return"))
    quantiles = (
        returns.groupBy("commodity_id")
        .agg(
            count("*").alias("n_returns"),
            percentile_approx("log_return", [0.01, 0.99], accuracy).alias("tails"),
        )
        .filter(col("n_returns") >= min_returns)
        .selectExpr("commodity_id", "n_returns", "tails[0] AS p01", "tails[1] AS p99")
    )
    return (
        returns.join(materialize_lookup(quantiles), "commodity_id")
        .filter("log_return <= p01")
        .groupBy(quantiles.columns)
        .agg(expr("p01 + avg(log_return - p01) AS shortfall"))
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's daily volatility, computed from minute returns."""
    return compute_daily_volatility(read_table(spark, data_dir, "txn_history"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's maximum peak-to-trough drawdown."""
    return compute_max_drawdowns(read_table(spark, data_dir, "txn_history"))


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commodity's one-minute value at risk and expected shortfall."""
    return estimate_tail_risk(read_table(spark, data_dir, "txn_history"))
