"""Volume and range bars, sampled by trading activity rather than by time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.expiries import is_spread
from tickloom.operators.bars import tick_aggregates
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.operators.price_ranges import number_range_bars
from tickloom.operators.ticks import IS_VALID_TRADE
from tickloom.schemas import MEASURES, SERIES_KEY, TRADE_ORDER
from tickloom.sources.tables import read_ticks


def _aggregate_bars(numbered_ticks: DataFrame) -> DataFrame:
    bars = numbered_ticks.groupBy(*SERIES_KEY, "bar_no").agg(*tick_aggregates())
    return bars.select(*SERIES_KEY, "bar_no", "first_dt", "last_dt", *MEASURES, "ticks")


def build_volume_bars(ticks: DataFrame, lots_per_bar: int = 200) -> DataFrame:
    """Build one bar per `lots_per_bar` lots traded. Trades are never split, so a large one leaves gaps in `bar_no`."""
    trades = running(
        ticks.filter(IS_VALID_TRADE),
        SERIES_KEY,
        TRADE_ORDER,
        traded=RunningAggregate("sum", "volume"),
    )
    return _aggregate_bars(
        trades.selectExpr("*", f"(traded - volume) div {lots_per_bar} AS bar_no")
    )


def build_range_bars(ticks: DataFrame, divisor: float = 400) -> DataFrame:
    """Build range bars for outright contracts. A bar is `finished` once high - low exceeds open / `divisor`."""
    trades = ticks.filter((col("price") > 0) & ~is_spread())
    is_finished = col("high_price") - col("low_price") > col("open_price") / divisor
    return _aggregate_bars(number_range_bars(trades, divisor)).withColumn(
        "finished", is_finished
    )


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 200-lot volume bars for each contract and daily file."""
    return build_volume_bars(read_ticks(spark, data_dir))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range bars with a 0.25% price threshold for each contract and daily file."""
    return build_range_bars(read_ticks(spark, data_dir))
