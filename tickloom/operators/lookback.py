"""Fixed-length lookback windows over the minute history, and the returns computed from them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lag, log, when

from tickloom.functions.clock import minute_number

COMMODITY_DAY_KEY = ["commodity_id", "bar_date"]
# Matches history bars with actual trading volume and a valid price.
IS_TRADED = "close_price > 0 AND volume > 0"


def with_lookback(
    bars: DataFrame, minutes: int, *stages: Callable[[WindowSpec], dict[str, Column]]
) -> DataFrame:
    """Add `bar_date`, `minute_no` and window columns whose combined lookback is at most `minutes`.

    Each stage receives a window ordered by `minute_no` and may use the columns of earlier stages. A window partition
    holds one commodity and day plus copies of the preceding `minutes`, so its size does not grow with the history.
    The result stays partitioned by commodity and day, which daily aggregates reuse.
    """
    target_dates_sql = f"sequence(CAST(datetime AS DATE), CAST(datetime + INTERVAL {minutes} MINUTES AS DATE))"
    df = bars.select(
        "*",
        minute_number("datetime").alias("minute_no"),
        expr(f"explode({target_dates_sql}) AS bar_date"),
    )
    window = Window.partitionBy(*COMMODITY_DAY_KEY).orderBy("minute_no")
    for stage in stages:
        df = df.withColumns(stage(window))
    return df.filter("bar_date = CAST(datetime AS DATE)")


def lag_one_minute(value: Column | str, window: WindowSpec) -> Column:
    """Return `value` from the bar exactly one minute earlier, or null after a gap."""
    return when(
        lag("minute_no").over(window) == col("minute_no") - 1, lag(value).over(window)
    )


def log_return(window: WindowSpec) -> dict[str, Column]:
    """Compute the one-minute log return as a `with_lookback` stage. It is null unless both bars were traded."""
    traded_close = expr(f"IF({IS_TRADED}, close_price, NULL)")
    return {"log_return": log(traded_close / lag_one_minute(traded_close, window))}


def with_returns(history: DataFrame) -> DataFrame:
    """Add `log_return` to every history bar, with null where it is undefined."""
    return with_lookback(history, 1, log_return)


def minute_returns(history: DataFrame) -> DataFrame:
    """Return only the history bars with a non-null `log_return`."""
    return with_returns(history.filter(IS_TRADED)).filter("log_return IS NOT NULL")
