"""Streaming versions of the batch loads: archives into the history table, and bars into a front-month table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from tickloom.functions.clock import collect_distinct_dates
from tickloom.functions.expiries import is_monthly
from tickloom.operators.front_month import FRONT_MONTH_ORDER, history_offers
from tickloom.plans.archives import ArchiveBatch
from tickloom.schemas import (
    ARCHIVES_SCHEMA,
    BAR_KEY,
    BARS_SCHEMA,
    HISTORY_COLUMNS,
    HISTORY_KEY,
)
from tickloom.sources.archives import ARCHIVE
from tickloom.sources.landing import stream_landed
from tickloom.sources.tables import read_table
from tickloom.stores.batches import AppendOnlyTable, MergeOnReadTable
from tickloom.stores.history import HistoryTable
from tickloom.stores.warehouse import LEDGER_SCHEMA, Warehouse
from tickloom.streaming.job import StreamJob, batch_key_filter
from tickloom.workspace import materialize, new_scratch_dir


class ArchiveLoader(StreamJob):
    """Loads every incoming archive, including duplicates. The first write wins, so batch replays are idempotent."""

    input_schema = ARCHIVES_SCHEMA
    arrival_order = "archive_id"
    depends_on_order = True

    def __init__(self, spark: SparkSession, folder: str, history: HistoryTable):
        super().__init__(spark, folder)
        self.history = history
        self.failed = AppendOnlyTable(spark, f"{folder}/failed_archives", LEDGER_SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        archives = ArchiveBatch(batch_df)
        self.failed.write(
            archives.failed().withColumn("status", lit("failed")), batch_id
        )
        candidates_df = (
            archives.bars()
            .filter(is_monthly())
            .withColumn("loaded_by", lit("archive stream"))
        )
        self.history.append_new(
            candidates_df, [*ARCHIVE, "expired_date"], archives.dates
        )

    def result(self) -> DataFrame:
        return self.history.read().select(*HISTORY_COLUMNS, "archive_id")


class LandingLoader(ArchiveLoader):
    """Streams ZIP files from a landing directory. A file overwritten under the same name is not reprocessed."""

    def arrivals(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return stream_landed(reader, input_dir)


class LiveFrontMonth(StreamJob):
    """Maintains the front-month bar per minute and commodity, upserting higher-ranked bars whenever they arrive."""

    input_schema = BARS_SCHEMA
    arrival_order = f"hash({', '.join(BAR_KEY)})"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            spark, f"{folder}/front_month", BARS_SCHEMA, HISTORY_KEY, "date(datetime)"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(history_offers(batch_df))
        dates = collect_distinct_dates(incoming_df, "datetime")
        existing_df = self.table.read(
            dates, batch_id, batch_key_filter(incoming_df, HISTORY_KEY)
        )
        candidates_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        front_month_df = history_offers(candidates_df, [*FRONT_MONTH_ORDER, "is_new"])
        self.table.revise(front_month_df.filter("is_new"), batch_id, dates)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archives in publication order and return the resulting history table."""
    warehouse = Warehouse.scratch(spark, read_table(spark, data_dir, "txn_history"))
    job = ArchiveLoader(spark, f"{warehouse.root}/archive_stream", warehouse.history)
    return job.replay(read_table(spark, data_dir, "daily_archives"))


def stream_front_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged bars in arbitrary order and return the resulting front-month table."""
    return LiveFrontMonth(spark, new_scratch_dir(spark, "front-month")).replay(
        read_table(spark, data_dir, "txn_stage")
    )
