"""Feed quality checks for cross-feed price consistency and publication timeliness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by

from tickloom.functions.expiries import is_monthly
from tickloom.operators.keyed import select_latest_copies
from tickloom.plans.archives import ArchiveBatch
from tickloom.plans.runs import resolve_runs
from tickloom.schemas import BAR_KEY, FEED_DAY_KEY
from tickloom.sources.tables import read_table


def compare_feeds(archives: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Compare close prices of traded minutes against the preferred feed, aggregated by feed, date and commodity.

    When several feeds have a bar for the same contract and minute, the load silently keeps the lowest `feed_id`.
    A minute counts as differing if the relative difference from that feed's close exceeds `tolerance`. Feeds are
    compared only with the preferred feed, not pairwise.
    """
    traded_bars = ArchiveBatch(
        select_latest_copies(archives, "archive_id")
    ).traded_minutes()
    traded_bars = traded_bars.filter(is_monthly() & (col("close_price") > 0))
    preferred_prices = (
        traded_bars.groupBy(BAR_KEY)
        .agg(
            count("*").alias("feeds"),
            F.min("feed_id").alias("preferred_feed"),
            min_by("close_price", "feed_id").alias("preferred_close"),
        )
        .filter("feeds > 1")
    )
    return (
        traded_bars.join(preferred_prices.hint("merge"), BAR_KEY)
        .filter("feed_id != preferred_feed")
        .selectExpr("*", "abs(close_price / preferred_close - 1) AS difference")
        .groupBy(*FEED_DAY_KEY, "commodity_id")
        .agg(
            count("*").alias("shared_minutes"),
            count_if(col("difference") > tolerance).alias("differing_minutes"),
            F.max("difference").alias("max_difference"),
        )
    )


def measure_punctuality(runs: DataFrame, archives: DataFrame) -> DataFrame:
    """Summarize each feed's publication delays and counts, and the archives and corrections missed by scheduled runs.

    Delay is measured from midnight UTC on the trade date to the first publication. A date counts toward
    `unfetched_days` if no run started at or after its first publication, and toward `missed_corrections` if runs
    fetched an earlier version but not the latest.
    """
    publication_stats = archives.groupBy(FEED_DAY_KEY).agg(
        count("*").alias("copies"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
    )
    run_start_times = (
        resolve_runs(runs)
        .filter("status = 'ok'")
        .groupBy("feed_id", col("run_date").alias("trade_date"))
        .agg(
            F.min("started_at").alias("first_run_at"),
            F.max("started_at").alias("last_run_at"),
        )
    )
    delay_sql = "(first_at - CAST(trade_date AS TIMESTAMP_NTZ)) div INTERVAL 1 MINUTE"
    return (
        publication_stats.join(run_start_times, FEED_DAY_KEY, "left")
        .groupBy("feed_id")
        .agg(
            expr("count(*) AS published_days"),
            expr("count_if(copies > 1) AS republished_days"),
            expr(f"median({delay_sql}) AS median_delay_minutes"),
            expr(f"max({delay_sql}) AS max_delay_minutes"),
            expr("count_if(first_run_at < first_at) AS days_run_too_early"),
            expr("count_if((last_run_at >= first_at) IS NOT TRUE) AS unfetched_days"),
            expr(
                "count_if(last_run_at >= first_at AND last_run_at < last_at) AS missed_corrections"
            ),
        )
    )


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price discrepancies between feeds that carry the same contract."""
    return compare_feeds(read_table(spark, data_dir, "daily_archives"))


def feed_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's publication timeliness relative to its scheduled runs."""
    return measure_punctuality(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "daily_archives"),
    )
