"""Hourly, daily and weekly aggregations of the minute history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, lit, max_by

from tickloom.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_WEEK,
    calendar_date,
    period_start,
)
from tickloom.operators.lookback import IS_TRADED
from tickloom.operators.ordered import OrderedSeries, RunningAggregate
from tickloom.schemas import HISTORY_KEY, PRICES
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

GRAIN_MINUTES = {"hour": 60, "day": MINUTES_PER_DAY, "week": MINUTES_PER_WEEK}


def _build_period_aggregations() -> list[Column]:
    return [
        expr(
            "min_by(open_price, datetime) FILTER (WHERE open_price IS NOT NULL) AS open_price"
        ),
        expr("max(high_price) AS high_price"),
        expr("min(low_price) AS low_price"),
        expr(
            "max_by(close_price, datetime) FILTER (WHERE close_price IS NOT NULL) AS close_price"
        ),
        *[F.sum(column).alias(column) for column in ("volume", "bars", "traded_bars")],
    ]


def roll_up(history: DataFrame) -> DataFrame:
    """Resample to hourly bars, then roll those up by day and week. Stale prices on forward-filled bars are ignored."""
    minute_bars = history.selectExpr(
        *HISTORY_KEY,
        *[f"IF(volume > 0, {price}, NULL) AS {price}" for price in PRICES],
        "volume",
        "1 AS bars",
        "IF(volume > 0, 1, 0) AS traded_bars",
    )
    grains_sql = ", ".join(
        f"'{grain}', {minutes}" for grain, minutes in GRAIN_MINUTES.items()
    )
    return (
        minute_bars.groupBy(
            "commodity_id",
            period_start("datetime", GRAIN_MINUTES["hour"]).alias("datetime"),
        )
        .agg(*_build_period_aggregations())
        .selectExpr("*", f"explode(map({grains_sql})) AS (grain, width)")
        .groupBy(
            "grain",
            "commodity_id",
            period_start("datetime", "width").alias("period_start"),
        )
        .agg(*_build_period_aggregations())
    )


def rank_movers(history: DataFrame, lookback_days: int = 5) -> DataFrame:
    """Rank commodities by daily price change and compare each one's volume with its trailing average.

    Each date is sorted in blocks, so no single task holds all of its commodities. Ties share the minimum rank.
    """
    date_window = Window.partitionBy("commodity_id").orderBy("bar_date")
    daily_stats = materialize(
        history.filter(IS_TRADED)
        .groupBy("commodity_id", calendar_date("datetime").alias("bar_date"))
        .agg(
            max_by("close_price", "datetime").alias("close_price"),
            F.sum("volume").alias("volume"),
        )
        .withColumns(
            {
                "price_ratio": col("close_price")
                / lag("close_price").over(date_window),
                "volume_ratio": col("volume")
                / avg("volume").over(date_window.rowsBetween(-lookback_days, -1)),
            }
        )
        # Negated ratios are always negative, so defaulting to 1 sorts nulls last.
        .withColumn("descent", expr("coalesce(-price_ratio, 1)"))
    )
    ranked = OrderedSeries(
        daily_stats, ["bar_date"], ["descent", "commodity_id"]
    ).running(
        {"place": RunningAggregate("sum", lit(1))},
        {
            "first_of_tie": RunningAggregate(
                "max", expr("struct(descent, -place AS minus_place)")
            )
        },
    )
    rank = "IF(price_ratio IS NULL, NULL, int(-first_of_tie.minus_place)) AS mover_rank"
    return ranked.selectExpr(
        "commodity_id",
        "bar_date",
        "close_price",
        "volume",
        "price_ratio",
        rank,
        "volume_ratio",
    )


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history resampled to hourly, daily and weekly bars."""
    return roll_up(read_table(spark, data_dir, "txn_history"))


def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all commodities by daily price change."""
    return rank_movers(read_table(spark, data_dir, "txn_history"))
