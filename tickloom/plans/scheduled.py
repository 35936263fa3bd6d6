"""Execute a table of requested runs, either as a single job or as concurrent daily runs."""

import datetime
from collections import deque
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, when

from tickloom.filesystem import SharedPath
from tickloom.functions.clock import collect_distinct_dates
from tickloom.functions.expiries import is_monthly
from tickloom.operators.hours import to_packed_rows
from tickloom.operators.keyed import first_per_key, materialize_lookup
from tickloom.plans.archives import ArchiveBatch
from tickloom.plans.runs import assign_archives, resolve_runs
from tickloom.schemas import ARCHIVES_SCHEMA, HISTORY_KEY
from tickloom.sources.tables import read_table
from tickloom.stores.parquet_table import ParquetTable
from tickloom.stores.stage import STAGE_SCHEMA
from tickloom.stores.warehouse import LEDGER_SCHEMA, Warehouse
from tickloom.workspace import materialize

MAX_ACTIVE_RUNS = 16
RUN_ORDER = ["started_at", "run_id"]
# Run IDs are not unique across run tables, so `loaded_by` also includes the start time.
_LOADED_BY_SQL = "concat('run ', run_id, ' started at ', started_at) AS loaded_by"


class _Schedule:
    """Requested runs, each matched with the archive version it reads.

    Only the first run to read a version can insert rows, so each version is extracted once regardless of reruns.
    """

    def __init__(self, warehouse: Warehouse, runs: DataFrame, archives: DataFrame):
        self.warehouse = warehouse
        self.runs = materialize(assign_archives(resolve_runs(runs), archives))
        self._reading = self.runs.filter("archive_id IS NOT NULL").select(
            "archive_id", "run_date", *RUN_ORDER
        )
        self._first_reads = materialize_lookup(
            first_per_key(self._reading, ["archive_id"], RUN_ORDER)
        )

    def dates_with_archives(self) -> list[datetime.date]:
        return collect_distinct_dates(self._reading, "run_date")

    def wanted(self, archives: DataFrame) -> DataFrame:
        return archives.join(self._first_reads, "archive_id", "left_semi")

    def publish(
        self,
        bars: DataFrame,
        bar_dates: Iterable[datetime.date],
        run_order: Sequence[str],
    ) -> None:
        runs = self._first_reads.selectExpr("*", _LOADED_BY_SQL)
        self.warehouse.history.append_new(
            bars.filter(is_monthly()), [*run_order, "expired_date"], bar_dates, runs
        )

    def report(
        self,
        bars: DataFrame,
        bar_dates: Iterable[datetime.date],
        failed_archives: DataFrame,
    ) -> DataFrame:
        """Write each run's outcome. Inserted rows are counted from the history table, so retries report the same counts."""
        staged_counts = (
            to_packed_rows(bars)
            .groupBy("archive_id", *HISTORY_KEY)
            .agg(
                count("*").alias("bars"),
                bit_or(when(is_monthly(), col("minutes"))).alias("offered"),
            )
            .groupBy("archive_id")
            .agg(
                F.sum("bars").alias("staged_rows"),
                F.sum(bit_count("offered")).alias("offered_rows"),
            )
        )
        inserted_counts = (
            self.warehouse.history.read(bar_dates)
            .filter("loaded_by LIKE 'run %'")
            .groupBy("loaded_by", "archive_id")
            .agg(count("*").alias("added_rows"))
        )
        outcomes = (
            self.runs.selectExpr("*", _LOADED_BY_SQL)
            .join(failed_archives.select("archive_id", "reason"), "archive_id", "left")
            .join(staged_counts, "archive_id", "left")
            .join(inserted_counts, ["loaded_by", "archive_id"], "left")
            .selectExpr(
                "run_id",
                "feed_id",
                "run_date",
                "archive_id",
                """CASE WHEN status != 'ok' THEN status WHEN archive_id IS NULL THEN 'not_found'
                        WHEN reason IS NOT NULL THEN 'failed' ELSE 'loaded' END AS status""",
                *[
                    f"coalesce({column}, 0) AS {column}"
                    for column in ("staged_rows", "offered_rows", "added_rows")
                ],
                "reason",
            )
        )
        return self.warehouse.write_report("runs", outcomes)


def run_scheduled(
    warehouse: Warehouse, runs: DataFrame, archives: DataFrame
) -> DataFrame:
    """Execute all `runs` in one job, with the same result as running them sequentially by start time."""
    schedule = _Schedule(warehouse, runs, archives)
    batch = ArchiveBatch(schedule.wanted(archives))
    with warehouse.stage.reserved():
        warehouse.stage.replace(batch.bars())
        staged_bars = warehouse.stage.read()
        schedule.publish(staged_bars, batch.dates, RUN_ORDER)
        return schedule.report(staged_bars, batch.dates, batch.failed())


def run_concurrently(
    warehouse: Warehouse,
    runs: DataFrame,
    archives: DataFrame,
    max_active_runs: int = MAX_ACTIVE_RUNS,
) -> DataFrame:
    """Execute `runs` as one daily run per date, with up to `max_active_runs` running concurrently.

    Each daily run writes to its own staging partition, so runs cannot overwrite each other. Completed partitions are
    published in date order under the history table's writer lock, batching those that are ready. No key is written
    twice, even by another application, and the resulting history does not depend on completion order.
    """
    spark = warehouse.spark
    schedule = _Schedule(warehouse, runs, archives)
    with (
        SharedPath(spark, f"{warehouse.root}/run_stages").temporary_child() as temp_dir,
        ThreadPoolExecutor(max_active_runs) as pool,
    ):
        staging_table = ParquetTable(
            spark, f"{temp_dir.location}/bars", STAGE_SCHEMA, "trade_date"
        )
        failure_table = ParquetTable(
            spark, f"{temp_dir.location}/failed", LEDGER_SCHEMA, "trade_date"
        )
        # Partition the archives by date in a single scan so each daily run reads only its own input.
        input_table = ParquetTable(
            spark, f"{temp_dir.location}/archives", ARCHIVES_SCHEMA, "trade_date"
        )
        input_table.replace(schedule.wanted(archives))
        bar_dates: dict[datetime.date, list[datetime.date]] = {}

        def stage_day(run_date: datetime.date) -> datetime.date:
            batch = ArchiveBatch(input_table.read_partitions([run_date]))
            bar_dates[run_date] = batch.dates
            failure_table.partition(run_date).replace(batch.failed())
            staging_table.partition(run_date).replace(batch.bars())
            return run_date

        # Each thread needs its own copy of the caller's job group and scheduler pool.
        futures = deque(
            pool.submit(inheritable_thread_target(spark)(stage_day), run_date)
            for run_date in schedule.dates_with_archives()
        )
        while futures:
            completed_dates = [futures.popleft().result()]
            while futures and futures[0].done():
                completed_dates.append(futures.popleft().result())
            affected_dates = set().union(*map(bar_dates.get, completed_dates))
            schedule.publish(
                staging_table.read_partitions(completed_dates),
                affected_dates,
                ["run_date", *RUN_ORDER],
            )
        return schedule.report(
            staging_table.read(), set().union(*bar_dates.values()), failure_table.read()
        )


def scheduled_runs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute each requested run against the archive available at its start time, and report the outcomes."""
    warehouse = Warehouse.scratch(spark, read_table(spark, data_dir, "txn_history"))
    runs = read_table(spark, data_dir, "job_runs")
    archives = read_table(spark, data_dir, "daily_archives")
    return run_scheduled(warehouse, runs, archives).drop("reason")


def concurrent_runs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the requested runs, processing up to 16 dates concurrently, and report the outcomes."""
    warehouse = Warehouse.scratch(spark, read_table(spark, data_dir, "txn_history"))
    runs = read_table(spark, data_dir, "job_runs")
    archives = read_table(spark, data_dir, "daily_archives")
    return run_concurrently(warehouse, runs, archives)
