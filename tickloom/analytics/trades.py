"""Trade-level analytics: running VWAP, order flow, block trades and spread leg prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tickloom.functions.clock import minute_start
from tickloom.functions.expiries import is_spread
from tickloom.functions.text import parse_decimal
from tickloom.operators.ordered import (
    OrderedSeries,
    RunningAggregate,
    as_of_join,
    running,
)
from tickloom.operators.ticks import IS_VALID_TRADE, parse_valid_ticks
from tickloom.schemas import SERIES_KEY, TRADE_ORDER
from tickloom.sources.tables import read_table, read_ticks
from tickloom.workspace import materialize

_QUOTE_COLUMNS = [*SERIES_KEY, *TRADE_ORDER, "price AS quoted_price"]


def compute_running_trade_stats(ticks: DataFrame) -> DataFrame:
    """Compute cumulative volume, VWAP, high and low per contract and trade date, inclusive of each outright trade."""
    running_totals = running(
        ticks.filter(expr("price > 0 AND volume > 0") & ~is_spread()),
        SERIES_KEY,
        TRADE_ORDER,
        day_volume=RunningAggregate("sum", "volume"),
        day_value=RunningAggregate("sum", expr("price * volume")),
        day_high=RunningAggregate("max", "price"),
        day_low=RunningAggregate("min", "price"),
    )
    return running_totals.selectExpr(
        "seq",
        *SERIES_KEY,
        "txn_dt",
        "price",
        "day_volume",
        "day_value / day_volume AS day_vwap",
        "day_high",
        "day_low",
    )


def compute_signed_volume(ticks: DataFrame) -> DataFrame:
    """Aggregate per-minute volume by aggressor side, inferred from the latest price change (the tick rule)."""
    classified_trades = OrderedSeries(
        ticks.filter(IS_VALID_TRADE), SERIES_KEY, TRADE_ORDER
    ).running(
        {"previous": RunningAggregate("last", "price", "before")},
        {
            "is_buy": RunningAggregate(
                "last", expr("IF(price != previous, price > previous, NULL)")
            )
        },
    )
    minute_volumes = classified_trades.groupBy(
        *SERIES_KEY, minute_start("txn_dt").alias("datetime")
    ).agg(
        expr("sum(IF(is_buy, volume, 0)) AS buy_volume"),
        expr("sum(IF(NOT is_buy, volume, 0)) AS sell_volume"),
        expr("sum(IF(is_buy IS NULL, volume, 0)) AS neutral_volume"),
    )
    net_volume = F.sum(expr("buy_volume - sell_volume")).over(
        Window.partitionBy(SERIES_KEY).orderBy("datetime")
    )
    return minute_volumes.withColumn("net_volume", net_volume)


def find_block_trades(
    ticks: DataFrame, top_n: int = 10, horizon_seconds: int = 300
) -> DataFrame:
    """Return each commodity's largest outright trades per trade date, with prices before and `horizon_seconds` after."""
    trades = ticks.filter(expr(IS_VALID_TRADE) & ~is_spread())
    size_window = Window.partitionBy("trade_date", "commodity_id").orderBy(
        desc("volume"), "seq"
    )
    trade_columns = [
        "trade_date",
        "commodity_id",
        "size_rank",
        "seq",
        "expired_date",
        "traded_at",
        "price",
        "volume",
    ]
    block_trades = materialize(
        trades.withColumns(
            {"size_rank": row_number().over(size_window), "traded_at": col("txn_dt")}
        )
        .filter(col("size_rank") <= top_n)
        .select(trade_columns)
    )
    probes = block_trades.selectExpr(
        "*", "explode(array(false, true)) AS is_after"
    ).selectExpr(
        "*",
        f"IF(is_after, traded_at + INTERVAL {horizon_seconds} SECONDS, traded_at) AS txn_dt",
    )
    quotes = trades.selectExpr(_QUOTE_COLUMNS)
    return (
        as_of_join(
            probes,
            quotes,
            SERIES_KEY,
            "txn_dt",
            "seq",
            col("is_after"),
            quote=RunningAggregate("last", "quoted_price"),
        )
        .groupBy(trade_columns)
        .agg(
            expr("max(quote) FILTER (WHERE NOT is_after) AS price_before"),
            expr("max(quote) FILTER (WHERE is_after) AS price_after"),
        )
        .withColumnRenamed("traded_at", "txn_dt")
    )


def compare_spreads_to_legs(raw_ticks: DataFrame) -> DataFrame:
    """Compare each spread trade with the spreads implied by its reported legs and by their latest outright trades.

    Takes raw ticks so that spreads and outrights can be separated before the expensive parsing step.
    """
    trade_columns = [
        "seq",
        "trade_date",
        "commodity_id",
        "spread",
        "txn_dt",
        "price",
        "reported_spread",
    ]
    legs = (
        parse_valid_ticks(raw_ticks.filter(is_spread()))
        .withColumn(
            "reported_spread", parse_decimal("far_price") - parse_decimal("near_price")
        )
        .withColumnRenamed("expired_date", "spread")
        .filter("size(split(spread, '/')) = 2")
        .selectExpr(
            *trade_columns, "posexplode(split(spread, '/')) AS (leg, expired_date)"
        )
    )
    quotes = parse_valid_ticks(raw_ticks.filter(~is_spread())).selectExpr(
        _QUOTE_COLUMNS
    )
    return (
        as_of_join(
            legs,
            quotes,
            SERIES_KEY,
            "txn_dt",
            "seq",
            quote=RunningAggregate("last", "quoted_price"),
        )
        .groupBy(trade_columns)
        .agg(
            expr("max(quote) FILTER (WHERE leg = 0) AS near_last"),
            expr("max(quote) FILTER (WHERE leg = 1) AS far_last"),
        )
        .withColumnRenamed("spread", "expired_date")
        .selectExpr("*", "far_last - near_last AS market_spread")
    )


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outright trade with its contract's running intraday VWAP, volume, high and low."""
    return compute_running_trade_stats(read_ticks(spark, data_dir))


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buy and sell volume per contract and minute."""
    return compute_signed_volume(read_ticks(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's ten largest trades per day, with the prior price and the price five minutes later."""
    return find_block_trades(read_ticks(spark, data_dir))


def spread_leg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each spread trade with the prices of its legs."""
    return compare_spreads_to_legs(read_table(spark, data_dir, "raw_ticks"))
