"""Resolve the run date, file names and archive version for each requested run."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, expr, lit

from tickloom.functions.clock import calendar_date
from tickloom.functions.file_names import (
    ARCHIVE_NAME_TEMPLATE,
    BAR_FILE_NAME_TEMPLATE,
    TICK_FILE_NAME_TEMPLATE,
    format_dated_name,
)
from tickloom.operators.ordered import RunningAggregate, as_of_join
from tickloom.sources.tables import read_table

# Maps IANA names missing from the JVM's time zone list to equivalent supported zones.
TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def _supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones that Spark supports. Converting to an unsupported zone would fail the job."""
    java = spark._jvm.java
    zone_ids = java.time.ZoneId.getAvailableZoneIds().toString().strip("[]").split(", ")
    return sorted(zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/"))


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Add each run's `status`, plus its `local_time` and `run_date` in the run's time zone (UTC by default)."""
    supported_zones_sql = ", ".join(
        f"'{zone}'" for zone in _supported_timezones(runs.sparkSession)
    )
    alias_cases_sql = " ".join(
        f"WHEN zone_name = '{alias}' THEN '{zone}'"
        for alias, zone in TIMEZONE_ALIASES.items()
    )
    zone_sql = f"""CASE WHEN zone_name IS NULL OR zone_name RLIKE r'(?i)^utc\\z' THEN 'UTC'
                    WHEN zone_name IN ({supported_zones_sql}) THEN zone_name {alias_cases_sql} END"""
    status_sql = "CASE WHEN execution_date IS NULL THEN 'no_date' WHEN local_time IS NULL THEN 'bad_zone' ELSE 'ok' END"
    return runs.selectExpr(
        "*", f"convert_timezone('UTC', {zone_sql}, execution_date) AS local_time"
    ).withColumns({"status": expr(status_sql), "run_date": calendar_date("local_time")})


def assign_archives(runs: DataFrame, archives: DataFrame) -> DataFrame:
    """Add the latest `archive_id` published for each resolved run's feed and date, as of the run's start time."""
    publications = archives.selectExpr(
        "feed_id",
        "trade_date AS run_date",
        "published_at AS started_at",
        "archive_id AS run_id",
        "archive_id AS copy",
    )
    valid_runs = as_of_join(
        runs.filter("status = 'ok'"),
        publications,
        keys=["feed_id", "run_date"],
        time="started_at",
        row_id="run_id",
        archive_id=RunningAggregate("max", "copy"),
    )
    return valid_runs.unionByName(
        runs.filter("status != 'ok'"), allowMissingColumns=True
    )


def build_archive_requests(
    spark: SparkSession,
    feed_ids: Sequence[int],
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Build one archive request per feed and date in the inclusive range, stamped with the current UTC time."""
    return (
        spark.range((end_date - start_date).days + 1)
        .select(date_add(lit(start_date), col("id").cast("int")).alias("trade_date"))
        .withColumn("feed_id", explode(lit(list(feed_ids)).cast("array<bigint>")))
        .withColumn("file_name", format_dated_name(ARCHIVE_NAME_TEMPLATE, "trade_date"))
        .withColumn("requested_at", expr("convert_timezone('UTC', localtimestamp())"))
    )


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested run with its local run date and its input and output file names."""
    return resolve_runs(read_table(spark, data_dir, "job_runs")).select(
        "run_id",
        "feed_id",
        "status",
        "local_time",
        "run_date",
        format_dated_name(ARCHIVE_NAME_TEMPLATE, "run_date").alias("archive_name"),
        format_dated_name(TICK_FILE_NAME_TEMPLATE, "run_date").alias("member_name"),
        format_dated_name(BAR_FILE_NAME_TEMPLATE, "run_date").alias("output_name"),
    )
