"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.ticks import parse_valid_ticks
from tickloom.schemas import (
    ARCHIVES_SCHEMA,
    BAR_KEY,
    BARS_SCHEMA,
    HISTORY_SCHEMA,
    RAW_TICKS_SCHEMA,
    TICK_COLUMNS,
)

INPUT_SCHEMAS = {
    "raw_ticks": RAW_TICKS_SCHEMA,
    "daily_archives": ARCHIVES_SCHEMA,
    "bar_files": "file_id BIGINT, feed_id BIGINT, trade_date DATE, file_name STRING, csv_text STRING",
    "txn_stage": BARS_SCHEMA,
    "txn_history": HISTORY_SCHEMA,
    "job_runs": (
        "run_id BIGINT, feed_id BIGINT, execution_date TIMESTAMP_NTZ, zone_name STRING, started_at TIMESTAMP_NTZ"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `raw_ticks` and parse the valid rows into typed ticks."""
    return parse_valid_ticks(read_table(spark, data_dir, "raw_ticks")).select(
        TICK_COLUMNS
    )


def read_distinct_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `txn_stage`, deduplicated by bar key. Rows with the same key are exact duplicates."""
    return read_table(spark, data_dir, "txn_stage").dropDuplicates(BAR_KEY)
