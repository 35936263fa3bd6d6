"""Detect gaps and stale periods in the front-month history, and reconcile it against the trade files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)

from tickloom.functions.clock import calendar_date, minute_number
from tickloom.operators.front_month import history_offers
from tickloom.operators.keyed import broadcast_if_small, materialize_lookup
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.plans.ticks import build_strict_bars
from tickloom.schemas import HISTORY_KEY, MEASURES
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize


def _cumulative_market_minutes(history: DataFrame) -> DataFrame:
    """For each minute with a bar, flag whether any commodity `traded` and add the flag's daily running total, `so_far`."""
    return (
        history.groupBy("datetime", calendar_date("datetime").alias("bar_date"))
        .agg(expr("max(IF(volume > 0, 1, 0)) AS traded"))
        .withColumn(
            "so_far",
            F.sum("traded").over(Window.partitionBy("bar_date").orderBy("datetime")),
        )
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Find gaps in each commodity's time series. `market_minutes` is 0 if the whole market was closed during the gap.

    `market_minutes` is the difference between the running counts of traded minutes at the gap's boundaries, plus the
    daily total for each day that ends within the gap.
    """
    market_minutes = materialize(_cumulative_market_minutes(history))
    minute_lookup = broadcast_if_small(market_minutes)
    daily_totals = materialize_lookup(
        market_minutes.groupBy("bar_date").agg(F.max("so_far").alias("day_total"))
    )

    previous_bar_time = RunningAggregate("max", "datetime", "before")
    bars = running(
        history.select("commodity_id", "datetime"),
        ["commodity_id"],
        ["datetime"],
        previous_dt=previous_bar_time,
    )
    days_ended_sql = (
        "array_remove(sequence(date(previous_dt), date(datetime)), date(datetime))"
    )
    return (
        bars.filter("datetime - previous_dt > INTERVAL 1 MINUTE")
        .selectExpr("*", f"explode_outer({days_ended_sql}) AS bar_date")
        .join(daily_totals, "bar_date", "left")
        .groupBy("commodity_id", "previous_dt", "datetime")
        .agg(expr("coalesce(sum(day_total), 0) AS on_days_ended"))
        .join(
            minute_lookup.selectExpr("datetime AS previous_dt", "so_far AS at_start"),
            "previous_dt",
        )
        .join(
            minute_lookup.selectExpr("datetime", "so_far - traded AS at_end"),
            "datetime",
        )
        .selectExpr(
            "commodity_id",
            "previous_dt + INTERVAL 1 MINUTE AS gap_start",
            "datetime - INTERVAL 1 MINUTE AS gap_end",
            "(datetime - previous_dt) div INTERVAL 1 MINUTE - 1 AS gap_minutes",
            "on_days_ended + at_end - at_start AS market_minutes",
        )
    )


def find_stale_runs(history: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least `min_bars` consecutive zero-volume minutes, with the price at which trading resumed."""
    prior_stale_count = RunningAggregate("sum", expr("IF(volume = 0, 1, 0)"), "before")
    bars = history.drop("high_price", "low_price")
    bars_with_counts = running(
        bars, ["commodity_id"], ["datetime"], stale_before=prior_stale_count
    )
    # Gaps and islands: the minute number minus the prior stale count is constant across a run and the bar that ends it.
    run_no = minute_number("datetime") - coalesce("stale_before", lit(0))
    return (
        bars_with_counts.groupBy("commodity_id", run_no.alias("run_no"))
        .agg(
            expr("min(datetime) AS run_start"),
            expr("max(datetime) FILTER (WHERE volume = 0) AS run_end"),
            expr("count_if(volume = 0) AS bars"),
            expr(
                "max_by(close_price, datetime) FILTER (WHERE volume = 0) AS stale_close"
            ),
            expr("max(open_price) FILTER (WHERE volume != 0) AS next_open"),
        )
        .filter(col("bars") >= min_bars)
        .drop("run_no")
    )


def reconcile_history(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Rebuild front-month bars using the load logic and compare them with the history, per trade file and commodity.

    Loads are first-write-wins, so reloading a file fixes missing bars but not mismatched ones. `remedy` gives the
    required action: `load`, `restate` or `none`. A malformed file produces no bars, so neither action applies. It is
    reported as a single row with a null commodity, a `remedy` of `refused` and the failure `reason`.
    """
    strict_bars = build_strict_bars(lines)
    stored_bars = history.select(*HISTORY_KEY, struct(*MEASURES).alias("stored"))
    comparison = (
        history_offers(strict_bars.bars())
        .join(stored_bars.hint("merge"), HISTORY_KEY, "left")
        .groupBy("trade_date", "commodity_id")
        .agg(
            count("*").alias("rebuilt_bars"),
            count_if(isnull("stored")).alias("missing_bars"),
            count_if(struct(*MEASURES) != col("stored")).alias("differing_bars"),
            F.sum("volume").alias("rebuilt_volume"),
            expr("coalesce(sum(stored.volume), 0) AS stored_volume"),
        )
        .selectExpr(
            "*",
            "IF(differing_bars > 0, 'restate', IF(missing_bars > 0, 'load', 'none')) AS remedy",
        )
    )
    rejected_files = strict_bars.failed_files.selectExpr(
        "trade_date", "'refused' AS remedy", "reason"
    )
    return comparison.unionByName(rejected_files, allowMissingColumns=True).fillna(0)


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which trade files have missing or mismatched bars in the history, and which fail validation."""
    return reconcile_history(
        read_table(spark, data_dir, "raw_ticks"),
        read_table(spark, data_dir, "txn_history"),
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the history, distinguishing market closures from missing data."""
    return find_gaps(read_table(spark, data_dir, "txn_history"))


def stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which the history contains only gap-filled bars."""
    return find_stale_runs(read_table(spark, data_dir, "txn_history"))
