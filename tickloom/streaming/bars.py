"""Streaming aggregation of ticks into minute bars, either updated by late ticks or finalized when the minute closes.

Both jobs keep their state in tables. A stateful operator would send each series to a single task, and without a
watermark it would retain every bar indefinitely.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from tickloom.filesystem import SharedPath
from tickloom.functions.clock import collect_distinct_dates, minute_number, minute_start
from tickloom.operators.bars import (
    MERGEABLE_SCHEMA,
    fill_gaps,
    bar_merge_aggregates,
    traded_minutes,
)
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BARS_SCHEMA,
    RAW_TICKS_SCHEMA,
    SERIES_KEY,
    TICK_COLUMNS,
    TICKS_SCHEMA,
)
from tickloom.settings import target_partition_count
from tickloom.sources.tables import read_table
from tickloom.stores.batches import AppendOnlyTable, MergeOnReadTable
from tickloom.streaming.job import StreamJob, batch_key_filter
from tickloom.workspace import materialize, new_scratch_dir, run_in_parallel


class LiveBars(StreamJob):
    """Maintains gap-filled minute bars that late ticks can update. Each batch recomputes only the affected series."""

    input_schema = RAW_TICKS_SCHEMA
    arrival_order = "seq"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{MERGEABLE_SCHEMA}, inserted BOOLEAN"
        self.table = MergeOnReadTable(
            spark, f"{folder}/bars", schema, BAR_KEY, "trade_date"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_valid_ticks(stream_df).select(TICK_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(traded_minutes(batch_df))
        dates = collect_distinct_dates(incoming_df, "trade_date")
        series_filter = batch_key_filter(incoming_df, SERIES_KEY)
        # A traded minute never reverts to a gap, so gap-filled rows can be filtered out before revisions are merged.
        existing_df = self.table.read(
            dates,
            batch_id,
            lambda revisions_df: series_filter(revisions_df.filter("NOT inserted")),
        )
        # An existing bar with only unpriced ticks holds forward-filled prices, which must be excluded from the merge.
        observed_high_low = {
            name: expr(f"IF(open_at IS NULL, NULL, {name})")
            for name in ("high_price", "low_price")
        }
        existing_df = existing_df.withColumns(observed_high_low).drop("inserted")
        bars_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
            existing_df.withColumn("is_new", lit(False))
        )
        # Gap-filled bars are written by the task that generates them, so range-partition the series by date first.
        bounds_df = bars_df.groupBy(SERIES_KEY).agg(
            F.min("datetime").alias("first_dt"), F.max("datetime").alias("last_dt")
        )
        (n_bars,) = bounds_df.agg(
            F.sum(minute_number("last_dt") - minute_number("first_dt") + 1)
        ).first()
        merged_df = (
            bars_df.repartitionByRange(
                target_partition_count(self.spark, n_bars or 0), *SERIES_KEY
            )
            .groupBy(BAR_KEY)
            .agg(*bar_merge_aggregates(), bool_or("is_new").alias("is_new"))
        )
        # Changes start at the gap preceding a series' first new tick, so earlier bars need no update.
        lookahead_window = (
            Window.partitionBy(SERIES_KEY)
            .orderBy("datetime")
            .rowsBetween(Window.unboundedPreceding, 1)
        )
        flagged_df = merged_df.withColumn(
            "is_revised", bool_or("is_new").over(lookahead_window)
        )
        self.table.revise(
            fill_gaps(flagged_df).filter("is_revised"), batch_id, dates, rebalance=False
        )

    def result(self) -> DataFrame:
        return self.table.read().select(BAR_COLUMNS)


class FinalizedBars(StreamJob):
    """Publishes each minute bar once, without gap filling or later updates.

    A minute closes when its series receives a tick at least `grace_minutes` after the minute ends. Subsequent ticks for
    that minute go to `late_ticks`. Unlike Spark's watermark, lateness is evaluated per tick and per series, so it is
    independent of batch boundaries. A series' last minutes have no later tick to close them and stay open until
    `close_through` is called. Files must arrive in `seq` order.
    """

    input_schema = RAW_TICKS_SCHEMA
    arrival_order = "seq"
    depends_on_order = True

    def __init__(self, spark: SparkSession, folder: str, grace_minutes: int = 5):
        super().__init__(spark, folder)
        self._is_closed = expr(
            f"latest_dt >= datetime + INTERVAL {1 + grace_minutes} MINUTES"
        )
        self.bars = AppendOnlyTable(
            spark, f"{folder}/bars", f"{BARS_SCHEMA}, ticks BIGINT"
        )
        self.last_bars = AppendOnlyTable(
            spark, f"{folder}/last_bars", f"{BARS_SCHEMA}, ticks BIGINT"
        )
        self.late_ticks = AppendOnlyTable(spark, f"{folder}/late_ticks", TICKS_SCHEMA)
        self.open_minutes = MergeOnReadTable(
            spark, f"{folder}/open_minutes", MERGEABLE_SCHEMA, BAR_KEY, "trade_date"
        )
        self._closings = SharedPath(spark, f"{folder}/closings")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            parse_valid_ticks(batch_df).selectExpr(*TICK_COLUMNS, "true AS is_new")
        )
        dates = collect_distinct_dates(incoming_df, "trade_date")
        open_bars_df = materialize(
            self.open_minutes.read(
                dates, batch_id, batch_key_filter(incoming_df, SERIES_KEY)
            )
        )
        # A series' latest tick is always in an open bar, so the open bars are enough to seed the running maximum.
        seed_df = open_bars_df.selectExpr(
            *SERIES_KEY, "last_dt AS txn_dt", "0L AS seq", "false AS is_new"
        )
        combined_df = incoming_df.unionByName(seed_df, allowMissingColumns=True)
        cutoff_dates = [
            date
            for date, last_batch_id in self._closed_days().items()
            if last_batch_id < batch_id
        ]
        is_date_closed = (
            col("trade_date") <= max(cutoff_dates) if cutoff_dates else lit(False)
        )
        ticks_df = materialize(
            running(
                combined_df,
                SERIES_KEY,
                ["is_new", "seq"],
                latest_dt=RunningAggregate("max", "txn_dt"),
            )
            .filter("is_new")
            .withColumn("datetime", minute_start("txn_dt"))
            .withColumn("is_late", self._is_closed | is_date_closed)
        )
        bars_df = materialize(
            traded_minutes(ticks_df.filter("NOT is_late"))
            .unionByName(open_bars_df)
            .groupBy(BAR_KEY)
            .agg(*bar_merge_aggregates())
            .withColumn(
                "latest_dt", F.max("last_dt").over(Window.partitionBy(SERIES_KEY))
            )
        )
        newly_closed_df = open_bars_df.join(
            bars_df.filter(~self._is_closed), BAR_KEY, "left_anti"
        )
        revisions_df = bars_df.filter(~self._is_closed).unionByName(
            newly_closed_df.withColumn("deleted", lit(True)), allowMissingColumns=True
        )
        run_in_parallel(
            self.spark,
            lambda: self.late_ticks.write(ticks_df.filter("is_late"), batch_id),
            lambda: self.open_minutes.revise(revisions_df, batch_id, dates),
        )
        self.bars.write(bars_df.filter(self._is_closed), batch_id)

    def close_through(self, last_date: datetime.date) -> None:
        """Finalize all open bars up to and including `last_date`. Subsequent ticks for those trade dates are late.

        Call this while the stream is stopped. A marker file is written first, so the next call completes an
        interrupted one.
        """
        if all(last_date > cutoff for cutoff in self._closed_days()):
            (
                self._closings / f"{last_date}_{max(self.bars.batches(), default=-1)}"
            ).touch()
        pending = self.open_minutes.dates()
        for cutoff, last_batch_id in sorted(self._closed_days().items()):
            dates, pending = [date for date in pending if date <= cutoff], [
                date for date in pending if date > cutoff
            ]
            if not self.last_bars.has(cutoff.toordinal()):
                self.last_bars.write(
                    self.open_minutes.read(dates, last_batch_id + 1), cutoff.toordinal()
                )

    def result(self) -> DataFrame:
        return self.bars.read().unionByName(self.last_bars.read()).drop("batch_id")

    def _closed_days(self) -> dict[datetime.date, int]:
        """Map each cutoff date to the last batch ID before it was closed, which keeps batch replays deterministic."""
        markers = (name.split("_") for name in self._closings.children())
        return {
            datetime.date.fromisoformat(date): int(last_batch_id)
            for date, last_batch_id in markers
        }


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the gap-filled minute bars. The result matches the batch job's output."""
    return LiveBars(spark, new_scratch_dir(spark, "live-bars")).replay(
        read_table(spark, data_dir, "raw_ticks")
    )


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the finalized bars, which exclude late ticks."""
    job = FinalizedBars(spark, new_scratch_dir(spark, "closed-bars"))
    job.replay(read_table(spark, data_dir, "raw_ticks"))
    job.close_through(datetime.date.max)
    return job.result()
