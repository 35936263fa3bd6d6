"""Validate archives, find missing ones and diff republished versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
)

from tickloom.functions.file_names import ARCHIVE_NAME_TEMPLATE, format_dated_name
from tickloom.operators.bars import fill_gaps
from tickloom.operators.keyed import first_per_key, materialize_lookup
from tickloom.operators.ticks import is_malformed, parse_lines
from tickloom.plans.archives import ArchiveBatch
from tickloom.schemas import CONTRACT_KEY, FEED_DAY_KEY, MEASURES
from tickloom.sources.archives import ARCHIVE, read_tick_lines
from tickloom.sources.tables import read_table


def validate_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's line counts and `status`: `bad_zip`, `no_member`, `bad_encoding`, `malformed` or `ok`."""
    lines = parse_lines(read_tick_lines(archives))
    line_counts = lines.groupBy("archive_id", "container_fault").agg(
        count("*").alias("lines"),
        count_if(is_malformed() | isnotnull("read_fault")).alias("malformed"),
    )
    validation_results = first_per_key(
        line_counts, ["archive_id"], [asc_nulls_last("container_fault")]
    )
    return (
        archives.select(ARCHIVE)
        .join(validation_results, "archive_id", "left")
        .selectExpr(
            *ARCHIVE,
            "coalesce(container_fault, IF(malformed > 0, 'malformed', 'ok')) AS status",
            "IF(container_fault IS NULL, coalesce(lines, 0), NULL) AS data_lines",
            "IF(container_fault IS NULL, coalesce(malformed, 0), NULL) AS malformed_lines",
        )
    )


def readiness_by_day(archives: DataFrame, feeds: DataFrame) -> DataFrame:
    """Classify each feed and calendar date in the archives' date range as `closed`, `absent`, `broken` or `ready`."""
    start_date, end_date = archives.selectExpr(
        "min(trade_date)", "max(trade_date)"
    ).first()
    date_spine = sequence(lit(start_date).cast("date"), lit(end_date).cast("date"))
    expected_feed_dates = (
        feeds.select("feed_id").distinct().withColumn("trade_date", explode(date_spine))
    )
    trading_days = (
        archives.select("trade_date").distinct().withColumn("market_open", lit(True))
    )
    publication_stats = (
        validate_archives(archives)
        .groupBy(FEED_DAY_KEY)
        .agg(
            count("*").alias("copies"),
            F.max("archive_id").alias("latest_id"),
            expr("max(archive_id) FILTER (WHERE status = 'ok') AS last_good_id"),
        )
    )
    status_sql = """CASE WHEN market_open IS NULL THEN 'closed' WHEN copies IS NULL THEN 'absent'
                     WHEN latest_id = last_good_id THEN 'ready' ELSE 'broken' END AS status"""
    return (
        expected_feed_dates.join(publication_stats, FEED_DAY_KEY, "left")
        .join(trading_days, "trade_date", "left")
        .withColumn("file_name", format_dated_name(ARCHIVE_NAME_TEMPLATE, "trade_date"))
        .selectExpr(
            *FEED_DAY_KEY,
            "file_name",
            "coalesce(copies, 0) AS copies",
            "latest_id",
            "last_good_id",
            status_sql,
        )
    )


def diff_republished_archives(archives: DataFrame) -> DataFrame:
    """Return the bars that differ between the first and last valid archive versions for each feed and date.

    Archives are extracted only for dates with multiple versions.
    """
    republished = archives.groupBy(FEED_DAY_KEY).count().filter("count > 1")
    batch = ArchiveBatch(
        archives.join(materialize_lookup(republished), FEED_DAY_KEY, "left_semi")
    )
    version_pairs = (
        batch.accepted()
        .groupBy(FEED_DAY_KEY)
        .agg(F.min("archive_id").alias("old_id"), F.max("archive_id").alias("new_id"))
        .filter("old_id < new_id")
    )
    group_keys = [*FEED_DAY_KEY, *CONTRACT_KEY, "datetime", "old_id", "new_id"]
    pivot_exprs = [
        expr(
            f"max({measure}) FILTER (WHERE archive_id = {version}_id) AS {version}_{measure}"
        )
        for version in ("old", "new")
        for measure in MEASURES
    ]
    versioned_bars = (
        batch.traded_minutes()
        .join(materialize_lookup(version_pairs), FEED_DAY_KEY)
        .filter("archive_id IN (old_id, new_id)")
    )
    return (
        fill_gaps(versioned_bars, ["archive_id", *CONTRACT_KEY])
        .groupBy(group_keys)
        .agg(*pivot_exprs)
        .filter(
            " OR ".join(
                f"old_{measure} IS DISTINCT FROM new_{measure}" for measure in MEASURES
            )
        )
        .selectExpr(
            *group_keys,
            "IF(old_volume IS NULL, 'added', IF(new_volume IS NULL, 'removed', 'changed')) AS outcome",
            "old_close_price AS old_close",
            "new_close_price AS new_close",
            "old_volume",
            "new_volume",
        )
    )


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each published archive can be loaded and, if not, why."""
    return validate_archives(read_table(spark, data_dir, "daily_archives"))


def backfill_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archives are ready for backfill and which must be refetched, for each feed with archives or runs."""
    archives = read_table(spark, data_dir, "daily_archives")
    feeds = archives.select("feed_id").union(
        read_table(spark, data_dir, "job_runs").select("feed_id")
    )
    return readiness_by_day(archives, feeds)


def correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minute bars added, removed or changed by republished archives."""
    return diff_republished_archives(read_table(spark, data_dir, "daily_archives"))
