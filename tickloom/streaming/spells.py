"""Sessionize a tick stream into periods of continuous trading. Gaps between sessions indicate halts and breaks."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, expr, lit

from tickloom.functions.clock import calendar_date, collect_distinct_dates, period_start
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.schemas import CONTRACT_KEY, RAW_TICKS_SCHEMA
from tickloom.sources.tables import read_table
from tickloom.stores.batches import MergeOnReadTable
from tickloom.streaming.job import StreamJob, batch_key_filter
from tickloom.workspace import materialize, new_scratch_dir

_SESSIONS_SCHEMA = (
    "commodity_id STRING, expired_date STRING, first_dt TIMESTAMP_NTZ, last_dt TIMESTAMP_NTZ, "
    "ticks BIGINT, volume BIGINT, spell_date DATE"
)
_CONTRACT_DAY_KEY = [*CONTRACT_KEY, "spell_date"]


class TradingSessions(StreamJob):
    """Groups each contract's ticks into sessions split by gaps over `pause_minutes`. Late ticks can merge sessions.

    Without a watermark, Spark's session windows must re-emit every session in every batch. Instead, each batch is
    aggregated into partial sessions, one per contract and `pause_minutes` interval, which are merged with the existing
    sessions for the same contract and date. Sessions are split at midnight on write, so a batch reads only its own
    dates, and are merged across dates on read.
    """

    input_schema = RAW_TICKS_SCHEMA
    arrival_order = "seq"

    def __init__(self, spark: SparkSession, folder: str, pause_minutes: int = 5):
        super().__init__(spark, folder)
        self.pause_minutes = pause_minutes
        self._pause = f"INTERVAL {pause_minutes} MINUTES"
        self.table = MergeOnReadTable(
            spark,
            f"{folder}/spells",
            _SESSIONS_SCHEMA,
            [*CONTRACT_KEY, "first_dt"],
            "spell_date",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_valid_ticks(stream_df).select(
            *CONTRACT_KEY,
            "txn_dt",
            "volume",
            calendar_date("txn_dt").alias("spell_date"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            batch_df.groupBy(
                *_CONTRACT_DAY_KEY,
                period_start("txn_dt", self.pause_minutes).alias("period"),
            )
            .agg(
                F.min("txn_dt").alias("first_dt"),
                F.max("txn_dt").alias("last_dt"),
                count("*").alias("ticks"),
                F.sum("volume").alias("volume"),
            )
            .drop("period")
        )
        dates = collect_distinct_dates(incoming_df, "spell_date")
        existing_df = self.table.read(
            dates, batch_id, batch_key_filter(incoming_df, _CONTRACT_DAY_KEY)
        )
        partials_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        merged_df = self._merge(partials_df).withColumn(
            "changed", bool_or("is_new").over(_session_window_spec())
        )
        # Upsert each changed session under its first row's key, and delete the existing sessions merged into it.
        revisions_df = merged_df.filter(
            "changed AND NOT (absorbed AND is_new)"
        ).withColumnRenamed("absorbed", "deleted")
        self.table.revise(revisions_df, batch_id, dates)

    def result(self) -> DataFrame:
        # Only a day's first and last sessions can cross midnight, so only those need merging across dates.
        stays_within_day = (
            f"date(first_dt - {self._pause}) = date(last_dt + {self._pause})"
        )
        partials_df = self.table.read().withColumns(
            {
                "spell_date": expr(f"IF({stays_within_day}, spell_date, NULL)"),
                "is_new": lit(False),
            }
        )
        return (
            self._merge(partials_df)
            .filter("NOT absorbed")
            .select(*CONTRACT_KEY, "first_dt", "last_dt", "ticks", "volume")
        )

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        """Assign each row its merged session's totals, and flag all but the session's first row as `absorbed`."""
        order_window = Window.partitionBy(_CONTRACT_DAY_KEY).orderBy(
            "first_dt", "is_new"
        )
        timeout_at = F.max("last_dt").over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + expr(self._pause)
        aggregates = {
            "last_dt": F.max("last_dt"),
            "ticks": F.sum("ticks"),
            "volume": F.sum("volume"),
        }
        return (
            partials_df.withColumn(
                "absorbed", coalesce(col("first_dt") <= timeout_at, lit(False))
            )
            .withColumn("spell_no", count_if(~col("absorbed")).over(order_window))
            .withColumns(
                {
                    name: aggregate.over(_session_window_spec())
                    for name, aggregate in aggregates.items()
                }
            )
        )


def _session_window_spec() -> WindowSpec:
    return Window.partitionBy(*_CONTRACT_DAY_KEY, "spell_no")


def stream_trading_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return each contract's trading sessions."""
    return TradingSessions(spark, new_scratch_dir(spark, "spells")).replay(
        read_table(spark, data_dir, "raw_ticks")
    )
