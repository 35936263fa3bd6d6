"""Tick sketches and summaries that are aggregated before the shuffle and stay small regardless of tick count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tickloom.schemas import CONTRACT_KEY
from tickloom.sources.tables import read_ticks
from tickloom.stores.parquet_table import ParquetTable
from tickloom.workspace import materialize, new_scratch_dir

# A sketch retains at most 2 ** 12 hashes (32 KiB), for a standard error of 1.6%. It is exact below that cardinality.
SKETCH_BITS = 12


class ActivitySketches:
    """Daily distinct-count sketches of each commodity's price levels and active seconds, mergeable across days.

    Uses theta sketches, whose estimates depend only on the distinct values and not on input order or duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "commodity_id STRING, ticks BIGINT, price_levels BINARY, active_seconds BINARY, trade_date DATE"
        self.table = ParquetTable(spark, path, schema, "trade_date", ["commodity_id"])

    def store_days(self, ticks: DataFrame) -> None:
        """Build sketches from complete days of ticks and overwrite the matching date partitions."""
        daily_sketches = (
            ticks.filter("price IS NOT NULL")
            .groupBy("commodity_id", "trade_date")
            .agg(
                count("*").alias("ticks"),
                theta_sketch_agg(xxhash64("expired_date", "price"), SKETCH_BITS).alias(
                    "price_levels"
                ),
                theta_sketch_agg(xxhash64("txn_dt"), SKETCH_BITS).alias(
                    "active_seconds"
                ),
            )
        )
        self.table.replace_partitions_of(ticks, daily_sketches)

    def estimates(self) -> DataFrame:
        """Return each commodity's activity estimates per day and overall (`all`), using only the stored sketches."""
        distinct_counts = [
            theta_sketch_estimate(theta_union_agg(column, SKETCH_BITS)).alias(column)
            for column in ("price_levels", "active_seconds")
        ]
        return (
            self.table.read()
            .selectExpr("*", "explode(array(string(trade_date), 'all')) AS period_name")
            .groupBy("commodity_id", "period_name")
            .agg(F.sum("ticks").alias("ticks"), *distinct_counts)
        )


def estimate_trade_size_quantiles(ticks: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate each commodity's p50, p90 and p99 trade sizes, with a rank error of at most 1 / `accuracy`."""
    return (
        ticks.filter("volume > 0")
        .groupBy("commodity_id")
        .agg(
            count("*").alias("ticks"),
            percentile_approx("volume", [0.5, 0.9, 0.99], accuracy).alias("sizes"),
        )
        .selectExpr(
            "commodity_id",
            "ticks",
            "sizes[0] AS p50",
            "sizes[1] AS p90",
            "sizes[2] AS p99",
        )
    )


def find_most_active_contracts(
    ticks: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Return the contracts that account for at least 1 / `share_denominator` of all ticks.

    Counts are exact: one counter per contract is already compact, so a sketch would be no cheaper.
    """
    counts = materialize(
        ticks.groupBy(CONTRACT_KEY).agg(count("*").alias("estimated_ticks"))
    )
    total = counts.agg(F.sum("estimated_ticks")).scalar()
    return counts.withColumn("total_ticks", total).filter(
        col("estimated_ticks") * share_denominator >= col("total_ticks")
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile trade sizes for each commodity."""
    return estimate_trade_size_quantiles(read_ticks(spark, data_dir))


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commodity's distinct price levels and active seconds, per day and overall."""
    sketches = ActivitySketches(spark, new_scratch_dir(spark, "activity"))
    sketches.store_days(read_ticks(spark, data_dir))
    return sketches.estimates()


def approx_busiest_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that account for at least 0.5% of all trades."""
    return find_most_active_contracts(read_ticks(spark, data_dir))
