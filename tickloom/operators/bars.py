"""Open, high, low, close and volume bars: aggregating ticks, merging bars and filling empty minutes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, last, lead

from tickloom.functions.clock import ORIGIN, minute_start
from tickloom.schemas import BARS_SCHEMA, MEASURES, PRICES, SERIES_KEY

# Schema of a minute bar with all the columns produced by `tick_aggregates`.
MERGEABLE_SCHEMA = (
    f"{BARS_SCHEMA}, ticks BIGINT, first_dt TIMESTAMP_NTZ, last_dt TIMESTAMP_NTZ, "
    "open_at DECIMAL(34, 0), close_at DECIMAL(34, 0)"
)

# Encode a priced tick's (txn_dt, seq) as a single numeric sort key. A struct would sort the same way, but only
# fixed-width values keep an aggregate hash-based instead of sort-based.
_SECOND_OFFSET_SQL = (
    f"CAST((txn_dt - {ORIGIN}) div INTERVAL 1 SECOND AS DECIMAL(12, 0))"
)
TRADE_POSITION = f"IF(price IS NULL, NULL, {_SECOND_OFFSET_SQL} * {2**64}BD + seq)"

# Maps each bar column to two SQL expressions: one that aggregates ticks and one that merges partial bars.
_MEASURE_AGGREGATES = {
    "open_price": (f"min_by(price, {TRADE_POSITION})", "min_by(open_price, open_at)"),
    "high_price": ("max(price)", "max(high_price)"),
    "low_price": ("min(price)", "min(low_price)"),
    "close_price": (
        f"max_by(price, {TRADE_POSITION})",
        "max_by(close_price, close_at)",
    ),
    "volume": ("sum(volume)", "sum(volume)"),
    "ticks": ("count(*)", "sum(ticks)"),
    "first_dt": ("min(txn_dt)", "min(first_dt)"),
    "last_dt": ("max(txn_dt)", "max(last_dt)"),
    "open_at": (f"min({TRADE_POSITION})", "min(open_at)"),
    "close_at": (f"max({TRADE_POSITION})", "max(close_at)"),
}


def tick_aggregates() -> list[Column]:
    """Return the aggregates that build one bar from a group of ticks. Unpriced ticks count in `volume` and `ticks`.

    Null prices do not affect the OHLC columns. Catalyst prunes any columns the caller does not use.
    """
    return [
        expr(f"{tick_sql} AS {name}")
        for name, (tick_sql, _) in _MEASURE_AGGREGATES.items()
    ]


def bar_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge partial bars built with `tick_aggregates` into a single bar."""
    return [
        expr(f"{merge_sql} AS {name}")
        for name, (_, merge_sql) in _MEASURE_AGGREGATES.items()
    ]


def traded_minutes(
    ticks: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Aggregate ticks into one bar per series and traded minute. Map-side aggregation keeps skewed series cheap."""
    return ticks.groupBy(*series_key, minute_start("txn_dt").alias("datetime")).agg(
        *tick_aggregates()
    )


def fill_gaps(bars: DataFrame, series_key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Fill the missing minutes between each series' first and last bar, flagging the new rows as `inserted`.

    Each price column is forward-filled independently, so an empty minute repeats the previous open, high, low and
    close, not just the close. Its volume is 0, and other columns are copied from the previous bar. `bars` must be
    unique per series and minute, which also bounds the window to one file's minutes, regardless of tick count.
    """
    time_window = Window.partitionBy(*series_key).orderBy("datetime")
    fill_window = time_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    passthrough_cols = [
        name for name in bars.columns if name not in ("datetime", *MEASURES)
    ]
    forward_filled = bars.select(
        *passthrough_cols,
        "datetime",
        *[
            last(price, ignorenulls=True).over(fill_window).alias(price)
            for price in PRICES
        ],
        "volume",
        lead("datetime").over(time_window).alias("next_dt"),
    )
    # Explode gaps one day at a time and repartition the days after the first across all cores, so a mistyped year
    # causes neither a huge array nor a straggler task. Both branches reuse the window's shuffle.
    spans = forward_filled.selectExpr(
        "*", "coalesce(next_dt - INTERVAL 1 MINUTE, datetime) AS last_minute"
    )
    later_days = (
        spans.filter("last_minute >= datetime + INTERVAL 1 DAY")
        .selectExpr(
            "*",
            "explode(sequence(1, (last_minute - datetime) div INTERVAL 1 DAY)) AS day_no",
        )
        .repartition(
            bars.sparkSession.sparkContext.defaultParallelism, *series_key, "day_no"
        )
    )
    minutes_sql = "sequence(day_start, least(day_start + INTERVAL '23:59' HOUR TO MINUTE, last_minute), INTERVAL 1 MINUTE)"
    return (
        spans.selectExpr("*", "0L AS day_no")
        .unionByName(later_days)
        .selectExpr("*", "datetime + INTERVAL 1 DAY * day_no AS day_start")
        .selectExpr("*", f"explode({minutes_sql}) AS minute")
        .selectExpr(
            *passthrough_cols,
            "minute AS datetime",
            *PRICES,
            "IF(minute = datetime, volume, 0) AS volume",
            "minute > datetime AS inserted",
        )
    )


def build_gap_filled_bars(
    ticks: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Build one-minute bars for every minute from each series' first tick to its last."""
    return fill_gaps(traded_minutes(ticks, series_key), series_key).select(
        *series_key, "datetime", *MEASURES
    )
