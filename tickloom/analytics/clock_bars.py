"""Time-based bars: multiple intraday intervals, trading sessions and daily summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, last, lit, when, xxhash64

from tickloom.functions.clock import period_start
from tickloom.functions.expiries import is_spread
from tickloom.functions.text import strip
from tickloom.operators.bars import (
    bar_merge_aggregates,
    tick_aggregates,
    traded_minutes,
)
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.schemas import (
    BAR_COLUMNS,
    CONTRACT_KEY,
    MEASURES,
    SERIES_KEY,
    TRADE_ORDER,
)
from tickloom.settings import target_partition_count
from tickloom.sources.tables import read_table, read_ticks

# Opening times of the exchange's two sessions.
DAY_SESSION_START = "08:45"
NIGHT_SESSION_START = "15:00"

# Only one in this many raw lines is parsed and counted to estimate the shuffle partition count.
_LINES_PER_SAMPLE = 256


def build_multi_interval_bars(
    ticks: DataFrame, intervals: Sequence[int] = (1, 5, 15, 60)
) -> DataFrame:
    """Build bars for each interval (in minutes), without gap filling. Ticks are aggregated once, into one-minute bars.

    These are partitioned by series, so one task rolls up all intervals for a series. The partition count scales with
    the number of ticks.
    """
    estimated_tick_count = (
        ticks.filter(xxhash64("seq") % _LINES_PER_SAMPLE == 0).count()
        * _LINES_PER_SAMPLE
    )
    return (
        traded_minutes(ticks)
        .repartition(
            target_partition_count(ticks.sparkSession, estimated_tick_count),
            *SERIES_KEY,
        )
        .withColumn("width_minutes", explode(lit(list(intervals))))
        .groupBy(
            "width_minutes",
            *SERIES_KEY,
            period_start("datetime", "width_minutes").alias("datetime"),
        )
        .agg(*bar_merge_aggregates())
        .select("width_minutes", *BAR_COLUMNS, "ticks")
    )


def build_session_bars(ticks: DataFrame) -> DataFrame:
    """Build one bar per contract and session, across daily files, with the volume traded in call auctions.

    `ticks` must include the raw `call_auction` column.
    """
    day_offset, night_offset = (
        f"INTERVAL '{open_time}' HOUR TO MINUTE"
        for open_time in (DAY_SESSION_START, NIGHT_SESSION_START)
    )
    day_start, night_start = (
        f"CAST(date(txn_dt - {offset}) AS TIMESTAMP_NTZ) + {offset}"
        for offset in (day_offset, night_offset)
    )
    is_auction = col("call_auction").contains("*") & (strip("call_auction") == "*")
    auction_volume = when(is_auction, col("volume")).otherwise(0)
    session_key = [*CONTRACT_KEY, "session_start", "session_name"]
    return (
        ticks.selectExpr(
            "*",
            f"greatest({day_start}, {night_start}) AS session_start",
            f"IF({day_start} > {night_start}, 'day', 'night') AS session_name",
        )
        .groupBy(session_key)
        .agg(*tick_aggregates(), F.sum(auction_volume).alias("auction_volume"))
        .select(*session_key, *MEASURES, "auction_volume")
    )


def summarize_days(ticks: DataFrame) -> DataFrame:
    """Compute the daily OHLCV bar, VWAP, TWAP and previous close for each outright contract."""
    previous_quote = RunningAggregate(
        "last", expr("IF(price IS NULL, NULL, struct(txn_dt, price))"), "before"
    )
    weighted_ticks = running(
        ticks.filter(~is_spread()), SERIES_KEY, TRADE_ORDER, quote=previous_quote
    ).selectExpr(
        "*",
        "IF(price IS NOT NULL AND volume > 0, volume, NULL) AS lots",
        "IF(price IS NOT NULL, (txn_dt - quote.txn_dt) div INTERVAL 1 SECOND, NULL) AS quote_seconds",
    )
    prior_days_window = (
        Window.partitionBy(CONTRACT_KEY)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weighted_ticks.groupBy(SERIES_KEY)
        .agg(
            *tick_aggregates(),
            expr("sum(price * lots) / sum(lots) AS vwap"),
            expr(
                "try_divide(sum(quote.price * quote_seconds), sum(quote_seconds)) AS twap"
            ),
        )
        .select(*SERIES_KEY, *MEASURES, "ticks", "vwap", "twap")
        .withColumn(
            "previous_close",
            last("close_price", ignorenulls=True).over(prior_days_window),
        )
    )


def multi_width_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1-, 5-, 15- and 60-minute bars for each contract."""
    return build_multi_interval_bars(read_ticks(spark, data_dir))


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day and night session bars for each contract."""
    return build_session_bars(
        parse_valid_ticks(read_table(spark, data_dir, "raw_ticks"))
    )


def daily_contract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily trading summary for each outright contract."""
    return summarize_days(read_ticks(spark, data_dir))
