"""Technical indicators for every bar of the front-month history."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, stddev_pop

from tickloom.functions.clock import calendar_date
from tickloom.operators.lookback import IS_TRADED, with_lookback
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.operators.recurrence import decayed_sums
from tickloom.sources.tables import read_table

_TRUE_RANGE_SQL = "greatest(high_price - low_price, abs(high_price - previous_close), abs(low_price - previous_close))"
# Output column -> (input expression, smoothing factor, first bar number).
_SMOOTHING_SPECS = {
    "ema_12": ("close_price", 2 / 13, 1),
    "ema_26": ("close_price", 2 / 27, 1),
    "atr_14": (_TRUE_RANGE_SQL, 1 / 14, 1),
    "gain": ("greatest(close_price - previous_close, 0)", 1 / 14, 2),
    "loss": ("greatest(previous_close - close_price, 0)", 1 / 14, 2),
}


def compute_rolling_bands(
    history: DataFrame, window_minutes: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute the moving average, Bollinger Bands and price channel. The window is time-based, so gaps shrink it."""

    def rolling_stats(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(1 - window_minutes, 0)
        return {
            "window_bars": count("*").over(trailing_window),
            "mean_close": avg("close_price").over(trailing_window),
            "half_width": num_stddevs * stddev_pop("close_price").over(trailing_window),
            "channel_high": F.max("high_price").over(trailing_window),
            "channel_low": F.min("low_price").over(trailing_window),
        }

    return with_lookback(
        history.filter("close_price > 0"), window_minutes - 1, rolling_stats
    ).selectExpr(
        "commodity_id",
        "datetime",
        "close_price",
        "window_bars",
        "mean_close",
        "mean_close + half_width AS upper_band",
        "mean_close - half_width AS lower_band",
        "channel_high",
        "channel_low",
    )


def compute_smoothed_indicators(history: DataFrame) -> DataFrame:
    """Compute EMA, ATR and RSI indicators. Smoothing does not reset at gaps or day boundaries."""
    bars = running(
        history.filter(f"{IS_TRADED} AND high_price > 0 AND low_price > 0").drop(
            "open_price", "volume"
        ),
        ["commodity_id"],
        ["datetime"],
        bar_no=RunningAggregate("sum", lit(1)),
        previous_close=RunningAggregate("last", "close_price", "before"),
    )
    # The first value seeds the average, so it gets a weight of 1.
    weighted_inputs = [
        expr(f"{input_sql} * IF(bar_no = {first_bar}, 1, {alpha!r}D) AS {name}")
        for name, (input_sql, alpha, first_bar) in _SMOOTHING_SPECS.items()
    ]
    smoothed = decayed_sums(
        bars.select(
            "commodity_id",
            "datetime",
            calendar_date("datetime").alias("bar_date"),
            *weighted_inputs,
        ),
        {name: 1 - alpha for name, (_, alpha, _) in _SMOOTHING_SPECS.items()},
    )
    return smoothed.selectExpr(
        "commodity_id",
        "datetime",
        "ema_12",
        "ema_26",
        "atr_14",
        "100 * try_divide(gain, gain + loss) AS rsi_14",
    )


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-minute Bollinger Bands and price channel for each history bar with a positive close."""
    return compute_rolling_bands(read_table(spark, data_dir, "txn_history"))


def recursive_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially smoothed indicators for each traded history bar."""
    return compute_smoothed_indicators(read_table(spark, data_dir, "txn_history"))
