"""A walk-forward backtest of a channel breakout strategy on the front-month history. Costs and rolls are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    log,
    when,
)

from tickloom.operators.lookback import IS_TRADED
from tickloom.operators.ordered import OrderedSeries, RunningAggregate, running
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

LOOKBACKS = (15, 30, 60, 120, 240)
# Equity values within this tolerance are treated as tied when selecting a week's lookback.
EQUITY_TOLERANCE = 1e-9


def _compute_breakout_signals(
    history: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute each traded bar's log return and one breakout signal per lookback.

    The signal is 1 if the close is above the previous `lookback` closes, -1 if it is below them, and null otherwise.
    """

    def build_signal_columns(window: WindowSpec) -> dict[str, Column]:
        close = col("close_price")
        columns = {"log_return": log(close / lag(close).over(window))}
        for lookback in lookbacks:
            channel = window.rowsBetween(-lookback, -1)
            direction = when(close > F.max(close).over(channel), 1).when(
                close < F.min(close).over(channel), -1
            )
            columns[f"signal_{lookback}"] = when(
                isnotnull(lag(close, lookback).over(window)), direction
            )
        return columns

    closes = history.filter(IS_TRADED).select("commodity_id", "datetime", "close_price")
    return OrderedSeries(closes, ["commodity_id"], ["datetime"]).nearby(
        max(lookbacks), build_signal_columns
    )


def backtest_breakouts(
    history: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Return `trades`, `growth`, cumulative `equity` and a `chosen` flag per commodity, lookback and week.

    The strategy goes long on a close above those of the previous `lookback` traded bars, goes short on one below them,
    and otherwise holds its position. Each week it chooses the lookback with the highest equity at the start of that
    week, breaking ties by the shortest lookback.
    """
    positions = {
        f"held_{lookback}": RunningAggregate("last", f"signal_{lookback}", "before")
        for lookback in lookbacks
    }
    bars = running(
        materialize(_compute_breakout_signals(history, lookbacks)),
        ["commodity_id"],
        ["datetime"],
        **positions,
    )
    results_sql = ", ".join(
        f"""({lookback} AS lookback, count_if(signal_{lookback} != coalesce(held_{lookback}, 0)) AS trades,
             coalesce(sum(held_{lookback} * log_return), 0) AS log_growth)"""
        for lookback in lookbacks
    )
    equity_window = Window.partitionBy("commodity_id", "lookback").orderBy("week_start")
    prior_log_equity = F.sum("log_growth").over(
        equity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    week_window = Window.partitionBy("commodity_id", "week_start")
    return (
        bars.groupBy(
            "commodity_id", expr("trunc(date(datetime), 'week') AS week_start")
        )
        .agg(expr(f"array({results_sql}) AS results"))
        .repartition("commodity_id")
        .select("commodity_id", "week_start", inline("results"))
        .withColumn("before", exp(coalesce(prior_log_equity, lit(0))))
        .withColumn(
            "leads",
            col("before") >= F.max("before").over(week_window) - EQUITY_TOLERANCE,
        )
        .select(
            *("commodity_id", "lookback", "week_start", "trades"),
            exp("log_growth").alias("growth"),
            (col("before") * exp("log_growth")).alias("equity"),
            (
                col("lookback")
                == F.min(when(col("leads"), col("lookback"))).over(week_window)
            ).alias("chosen"),
        )
    )


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly breakout results for five lookbacks, choosing each week's lookback from prior weeks only."""
    return backtest_breakouts(read_table(spark, data_dir, "txn_history"))
