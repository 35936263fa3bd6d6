"""Jobs that load, restate and summarize the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    input_file_name,
    isnull,
    lit,
)

from tickloom.functions.expiries import is_monthly
from tickloom.operators.front_month import FRONT_MONTH_ORDER
from tickloom.schemas import HISTORY_COLUMNS
from tickloom.sources.tables import read_table
from tickloom.stores.history import HistoryTable
from tickloom.stores.warehouse import Warehouse


def load_history(history: HistoryTable, staged_bars: DataFrame) -> None:
    """Insert each minute's front-month bar into the history table, skipping existing keys."""
    history.append_new(
        staged_bars.filter(is_monthly()).withColumn("loaded_by", lit("history load")),
        FRONT_MONTH_ORDER,
    )


def restate_history(history: HistoryTable, corrected_bars: DataFrame) -> None:
    """Upsert each minute's front-month bar. Unlike a regular load, this overwrites existing bars."""
    history.restate(
        corrected_bars.filter(is_monthly()).withColumn("loaded_by", lit("restatement")),
        FRONT_MONTH_ORDER,
    )


def summarize_history_by_date(history: HistoryTable) -> DataFrame:
    """Return bar statistics and the file count for each calendar date in the history table."""
    history_df = history.read().withColumn("file", input_file_name())
    return history_df.groupBy("bar_date").agg(
        count("*").alias("bars"),
        count_distinct("commodity_id").alias("commodities"),
        count_if(isnull("close_price")).alias("unpriced_bars"),
        F.sum("volume").alias("volume"),
        F.min("datetime").alias("first_dt"),
        F.max("datetime").alias("last_dt"),
        count_distinct("file").alias("n_files"),
    )


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged bars into the history table and return it with the new bars flagged as `added`."""
    history = Warehouse.scratch(
        spark, read_table(spark, data_dir, "txn_history")
    ).history
    load_history(history, read_table(spark, data_dir, "txn_stage"))
    return history.read().selectExpr(*HISTORY_COLUMNS, "loaded_by IS NOT NULL AS added")


def history_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged bars into the history table and return it with each bar's `outcome`."""
    history = Warehouse.scratch(
        spark, read_table(spark, data_dir, "txn_history")
    ).history
    restate_history(history, read_table(spark, data_dir, "txn_stage"))
    outcome_sql = "CASE WHEN loaded_by IS NULL THEN 'kept' WHEN restated THEN 'updated' ELSE 'inserted' END AS outcome"
    return history.read().selectExpr(*HISTORY_COLUMNS, outcome_sql)
