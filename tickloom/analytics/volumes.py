"""Volume distribution by price level, contract kind and time of day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    expr,
    grouping_id,
    sort_array,
)

from tickloom.functions.clock import calendar_date, minute_of_day
from tickloom.functions.expiries import contract_kind
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.operators.ticks import IS_VALID_TRADE
from tickloom.schemas import CONTRACT_KEY, SERIES_KEY
from tickloom.sources.tables import read_table, read_ticks
from tickloom.workspace import materialize


def aggregate_volume_by_price(ticks: DataFrame) -> DataFrame:
    """Compute volume and cumulative share per series and price, and flag the peak-volume price (lowest on ties)."""
    price_levels = (
        ticks.filter(IS_VALID_TRADE)
        .groupBy(*SERIES_KEY, "price")
        .agg(F.sum("volume").alias("volume"), count("*").alias("ticks"))
    )
    running_totals = running(
        materialize(price_levels),
        SERIES_KEY,
        ["price"],
        at_or_below=RunningAggregate("sum", "volume"),
        overall=RunningAggregate("sum", "volume", "all"),
        peak=RunningAggregate("min", expr("struct(-volume AS rank, price)"), "all"),
    )
    return running_totals.selectExpr(
        *price_levels.columns,
        "at_or_below / overall AS share_at_or_below",
        "price = peak.price AS is_peak",
    )


def build_activity_cube(ticks: DataFrame) -> DataFrame:
    """Pre-aggregate by series, then cube tick count, volume and contract count by date, commodity and contract kind."""
    dimensions = ["trade_date", "commodity_id", "contract_kind"]
    return (
        ticks.groupBy(SERIES_KEY)
        .agg(count("*").alias("ticks"), F.sum("volume").alias("volume"))
        .withColumn("contract_kind", contract_kind())
        .cube(dimensions)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("ticks").alias("ticks"),
            F.sum("volume").alias("volume"),
            count_distinct(*CONTRACT_KEY).alias("contracts"),
        )
        .select("total_level", *dimensions, "ticks", "volume", "contracts")
    )


def aggregate_volume_by_time_of_day(
    history: DataFrame, slot_minutes: int = 15
) -> DataFrame:
    """Compute each commodity's volume statistics per time slot. Slots without trades on active dates count as 0."""
    slot_minute = minute_of_day("datetime") - minute_of_day("datetime") % slot_minutes
    slot_volumes = (
        history.filter("volume > 0")
        .groupBy(
            "commodity_id",
            calendar_date("datetime").alias("bar_date"),
            slot_minute.alias("slot_minute"),
        )
        .agg(F.sum("volume").alias("volume"))
    )
    commodity_totals = slot_volumes.groupBy("commodity_id").agg(
        count_distinct("bar_date").alias("active_days"),
        F.sum("volume").alias("all_volume"),
    )
    # Each array holds at most one sum per calendar day. Leading zeros are not stored, so offset the index instead.
    median_terms = [
        f"coalesce(get(sums, int({index} - active_days + traded_days)), 0)"
        for index in ("(active_days - 1) div 2", "active_days div 2")
    ]
    return (
        slot_volumes.groupBy("commodity_id", "slot_minute")
        .agg(
            count("*").alias("traded_days"),
            F.sum("volume").alias("volume"),
            sort_array(collect_list("volume")).alias("sums"),
        )
        .join(commodity_totals, "commodity_id")
        .selectExpr(
            "commodity_id",
            "slot_minute",
            "traded_days",
            "volume / active_days AS mean_volume",
            f"({' + '.join(median_terms)}) / 2 AS median_volume",
            "volume / all_volume AS volume_share",
        )
    )


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's daily volume by price level."""
    return aggregate_volume_by_price(read_ticks(spark, data_dir))


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market activity by date, commodity and contract kind, with all subtotals."""
    return build_activity_cube(read_ticks(spark, data_dir))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's intraday volume distribution in 15-minute slots."""
    return aggregate_volume_by_time_of_day(read_table(spark, data_dir, "txn_history"))
