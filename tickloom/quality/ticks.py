"""Data quality checks for trade files: malformed lines, out-of-order and duplicate trades, and price outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    sort_array,
)

from tickloom.functions.expiries import is_spread
from tickloom.operators.ordered import BLOCK_COLUMN, OrderedSeries, RunningAggregate
from tickloom.operators.ticks import is_malformed, parse_lines, tick_or_nulls
from tickloom.schemas import CONTRACT_KEY, SERIES_KEY, TRADE_ORDER
from tickloom.sources.tables import read_table, read_ticks


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each trade file's line counts by category, valid tick statistics and whether a strict load accepts it."""
    contract_stats = (
        parse_lines(lines)
        .select("trade_date", is_malformed().alias("malformed"), tick_or_nulls())
        .groupBy("trade_date", *CONTRACT_KEY)
        .agg(
            count("*").alias("lines"),
            count_if("malformed").alias("malformed"),
            count("txn_dt").alias("ticks"),
            count("price").alias("priced"),
            F.sum("volume").alias("volume"),
            F.min("txn_dt").alias("first_dt"),
            F.max("txn_dt").alias("last_dt"),
        )
    )
    return contract_stats.groupBy("trade_date").agg(
        expr("sum(lines) AS total_lines"),
        expr("sum(malformed) AS malformed_lines"),
        expr("sum(lines - malformed - ticks) AS keyless_lines"),
        expr("sum(ticks) AS ticks"),
        expr("sum(ticks - priced) AS unpriced_ticks"),
        expr("count(commodity_id) AS contracts"),
        expr("coalesce(sum(volume), 0) AS volume"),
        expr("min(first_dt) AS first_dt"),
        expr("max(last_dt) AS last_dt"),
        expr("sum(malformed) = 0 AS loadable"),
    )


def profile_late_ticks(ticks: DataFrame) -> DataFrame:
    """Count duplicate ticks and ticks that are out of event-time order within their contract, per file and commodity."""
    series = OrderedSeries(ticks, SERIES_KEY, ["seq"])
    trade_key = [*SERIES_KEY, "txn_dt", "price", "volume"]
    # Pre-aggregate within each block so that a heavily duplicated trade does not cause task skew.
    distinct_trades = (
        series.running_in_blocks({"latest_dt": RunningAggregate("max", "txn_dt")})
        .selectExpr("*", "(latest_dt - txn_dt) div INTERVAL 1 SECOND AS lag")
        .groupBy(*trade_key, BLOCK_COLUMN)
        .agg(
            expr("count(*) AS copies"),
            expr("count_if(lag > 0) AS late"),
            expr("max(lag) AS lag"),
        )
    )
    if series.is_cut:
        # Spark groups by a normalized form of the price, so repartitioning by the raw price would add a second shuffle.
        distinct_trades = (
            distinct_trades.repartition(series.tasks, *SERIES_KEY, "txn_dt", "volume")
            .groupBy(trade_key)
            .agg(
                expr("sum(copies) AS copies"),
                expr("sum(late) AS late"),
                expr("max(lag) AS lag"),
            )
        )
    return distinct_trades.groupBy("trade_date", "commodity_id").agg(
        expr("sum(copies) AS ticks"),
        expr("sum(late) AS late_ticks"),
        expr("max(lag) AS max_lag_seconds"),
        expr("sum(copies - 1) AS repeated_ticks"),
    )


def find_spikes(
    ticks: DataFrame, half_window: int = 5, tolerance: float = 0.05, min_ticks: int = 5
) -> DataFrame:
    """Find outright trades whose relative price deviation from the rolling median exceeds `tolerance`.

    The window covers the current trade and `half_window` trades on either side.
    """

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "prices": sort_array(
                collect_list("price").over(
                    window.rowsBetween(-half_window, half_window)
                )
            )
        }

    priced_ticks = ticks.filter(isnotnull("price") & ~is_spread()).select(
        "seq", *SERIES_KEY, "txn_dt", "price"
    )
    median_sql = "(prices[(size(prices) - 1) div 2] + prices[size(prices) div 2]) / 2"
    return (
        OrderedSeries(priced_ticks, SERIES_KEY, TRADE_ORDER)
        .nearby(half_window, collect_window_prices)
        .selectExpr(
            *priced_ticks.columns,
            f"explode(IF(size(prices) >= {min_ticks}, array({median_sql}), NULL)) AS local_median",
        )
        .filter(
            F.abs(col("price") - col("local_median"))
            > tolerance * F.abs("local_median")
        )
    )


def tick_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each daily trade file."""
    return profile_files(read_table(spark, data_dir, "raw_ticks"))


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order and duplicate trade counts within each file."""
    return profile_late_ticks(read_ticks(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price outliers that would distort a bar's high or low."""
    return find_spikes(read_ticks(spark, data_dir))
