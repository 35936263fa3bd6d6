"""Streaming tick aggregations. They accept arbitrarily late data, so they set no watermark.

Latest trades use Spark's state store, since they need only one row per contract. Without a watermark, window and alert
state would grow unbounded, so it is kept in date-partitioned tables and each batch reads only the data it affects.
"""

import datetime
import math
import time
from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lead,
    lit,
    max_by,
    when,
    window,
)

from tickloom.functions.clock import calendar_date, collect_distinct_dates
from tickloom.functions.expiries import is_monthly
from tickloom.operators.bars import TRADE_POSITION
from tickloom.operators.lookback import IS_TRADED
from tickloom.operators.ticks import parse_valid_ticks
from tickloom.schemas import CONTRACT_KEY, RAW_TICKS_SCHEMA
from tickloom.sources.tables import read_table
from tickloom.stores.batches import MergeOnReadTable
from tickloom.streaming.job import StreamJob, batch_key_filter
from tickloom.workspace import materialize, new_scratch_dir


class LatestTrades(StreamJob):
    """Tracks each contract's latest trade by event time, along with its running totals."""

    input_schema = RAW_TICKS_SCHEMA
    arrival_order = "seq"
    # The key has no date component, so all rows go in one partition under this sentinel date.
    _UNDATED = datetime.date(1970, 1, 1)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "commodity_id STRING, expired_date STRING, last_seq BIGINT, last_dt TIMESTAMP_NTZ, last_price DOUBLE, "
            "last_volume BIGINT, ticks BIGINT, total_volume BIGINT"
        )
        self.table = MergeOnReadTable(
            spark, f"{folder}/table", schema, CONTRACT_KEY, f"DATE '{self._UNDATED}'"
        )

    def transform(self, raw_ticks: DataFrame) -> DataFrame:
        trades = (
            parse_valid_ticks(raw_ticks)
            .filter("price IS NOT NULL")
            .withColumn("position", expr(TRADE_POSITION))
        )
        return trades.groupBy(CONTRACT_KEY).agg(
            *[
                max_by(name, "position").alias(f"last_{name}")
                for name in ("seq", "price", "volume")
            ],
            F.max("txn_dt").alias("last_dt"),
            count("*").alias("ticks"),
            F.sum("volume").alias("total_volume"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.revise(batch, batch_id, [self._UNDATED])

    def result(self) -> DataFrame:
        return self.table.read()


class _IncrementalAggregateJob(StreamJob):
    """Aggregates each micro-batch independently and merges the result into the existing rows by key."""

    input_schema = RAW_TICKS_SCHEMA
    arrival_order = "seq"
    schema: str
    key: list[str]
    date: str
    # Maps each non-key column to the SQL expression that merges its partial aggregates.
    merges: dict[str, str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            spark, f"{folder}/table", self.schema, self.key, self.date
        )

    @abstractmethod
    def partial_rows(self, ticks: DataFrame) -> DataFrame:
        """Convert `ticks` to partial aggregates in the table's schema, with any number of rows per key."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_aggregates = materialize(
            self._merge(self.partial_rows(parse_valid_ticks(batch)))
        )
        dates = collect_distinct_dates(batch_aggregates, self.date)
        existing = self.table.read(
            dates, batch_id, batch_key_filter(batch_aggregates, self.key)
        )
        self.table.revise(
            self._merge(batch_aggregates.unionByName(existing)), batch_id, dates
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).agg(
            *[expr(agg_expr).alias(name) for name, agg_expr in self.merges.items()]
        )


class SlidingVolume(_IncrementalAggregateJob):
    """Aggregates trading volume per commodity over 15-minute windows that slide every 5 minutes."""

    schema = "commodity_id STRING, window_start TIMESTAMP_NTZ, ticks BIGINT, volume BIGINT, largest_trade BIGINT"
    key = ["commodity_id", "window_start"]
    date = "date(window_start)"
    merges = {
        "ticks": "sum(ticks)",
        "volume": "sum(volume)",
        "largest_trade": "max(largest_trade)",
    }

    def partial_rows(self, ticks: DataFrame) -> DataFrame:
        window_start = window("txn_dt", "15 minutes", "5 minutes").start
        return ticks.withColumns(
            {
                "window_start": window_start,
                "ticks": lit(1),
                "largest_trade": col("volume"),
            }
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .selectExpr(
                *self.key,
                "window_start + INTERVAL 15 MINUTES AS window_end",
                *self.merges,
            )
        )


class PriceAlerts(_IncrementalAggregateJob):
    """Emits one alert per monthly contract, date and direction when trades breach a band around the previous close.

    `read_history` returns the current history. A batch reloads the cached closes if they are older than
    `refresh_seconds`, so a long-running job picks up each daily load.
    """

    schema = (
        "commodity_id STRING, expired_date STRING, alert_date DATE, direction STRING, reference_close DOUBLE, "
        "first_dt TIMESTAMP_NTZ, first_price DOUBLE, breaches BIGINT, first_at DECIMAL(34, 0)"
    )
    key = [*CONTRACT_KEY, "alert_date", "direction"]
    date = "alert_date"
    merges = {
        "reference_close": "min_by(reference_close, first_at)",
        "first_dt": "min(first_dt)",
        "first_price": "min_by(first_price, first_at)",
        "breaches": "sum(breaches)",
        "first_at": "min(first_at)",
    }
    salts = 64

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_history: Callable[[], DataFrame],
        band: tuple[float, float] = (0.97, 1.03),
        max_broadcast_bytes: int = 64 << 20,
        refresh_seconds: float = 900,
    ):
        super().__init__(spark, folder)
        self.read_history = read_history
        self.band = band
        self.max_broadcast_bytes = max_broadcast_bytes
        self.refresh_seconds = refresh_seconds
        self._closes_read_at = -math.inf

    def _with_closes(self, ticks: DataFrame) -> DataFrame:
        """Join ticks to daily closes. If the closes are too large to broadcast, salt the join for commodity skew."""
        if time.monotonic() - self._closes_read_at > self.refresh_seconds:
            self._closes = materialize(_closes_by_day(self.read_history()))
            (self._size,) = self._closes.selectExpr(
                "sum(64 + octet_length(commodity_id) + 8 * size(closes))"
            ).first()
            self._closes_read_at = time.monotonic()
        if (self._size or 0) <= self.max_broadcast_bytes:
            return ticks.join(broadcast(self._closes), "commodity_id")
        salted_closes = self._closes.selectExpr(
            "*", f"explode(sequence(0, {self.salts - 1})) AS salt"
        )
        salted_ticks = ticks.selectExpr("*", f"pmod(hash(seq), {self.salts}) AS salt")
        return salted_ticks.join(salted_closes.hint("merge"), ["commodity_id", "salt"])

    def partial_rows(self, ticks: DataFrame) -> DataFrame:
        price, close, (lower, upper) = col("price"), col("reference_close"), self.band
        return (
            self._with_closes(ticks.filter(is_monthly()))
            .withColumn("alert_date", calendar_date("txn_dt"))
            .selectExpr(
                "*",
                "least(datediff(alert_date, first_date), size(closes)) - 1 AS day_before",
            )
            .selectExpr("*", "get(closes, day_before) AS reference_close")
            .withColumn(
                "direction",
                when(price > upper * close, "up").when(price < lower * close, "down"),
            )
            .filter("direction IS NOT NULL")
            .withColumns({"first_at": expr(TRADE_POSITION), "breaches": lit(1)})
            .withColumnsRenamed({"txn_dt": "first_dt", "price": "first_price"})
        )

    def result(self) -> DataFrame:
        return super().result().drop("first_at")


def _closes_by_day(history: DataFrame) -> DataFrame:
    """Build each commodity's array of closes, forward-filled by calendar day from `first_date` to its last trade."""
    next_date = lead("bar_date").over(
        Window.partitionBy("commodity_id").orderBy("bar_date")
    )
    return (
        history.filter(IS_TRADED)
        .groupBy("commodity_id", calendar_date("datetime").alias("bar_date"))
        .agg(max_by("close_price", "datetime").alias("close"))
        .withColumn(
            "held",
            array_repeat("close", coalesce(datediff(next_date, "bar_date"), lit(1))),
        )
        .groupBy("commodity_id")
        .agg(
            expr("min(bar_date) AS first_date"),
            expr(
                "flatten(sort_array(collect_list(struct(bar_date, held))).held) AS closes"
            ),
        )
    )


def stream_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks as a stream and return the latest trade for each contract."""
    return LatestTrades(spark, new_scratch_dir(spark, "last-trade")).replay(
        read_table(spark, data_dir, "raw_ticks")
    )


def stream_sliding_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks as a stream and return the sliding-window volume aggregates."""
    return SlidingVolume(spark, new_scratch_dir(spark, "sliding-volume")).replay(
        read_table(spark, data_dir, "raw_ticks")
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ticks as a stream and return alerts for trades more than 3% from the previous close."""
    job = PriceAlerts(
        spark,
        new_scratch_dir(spark, "price-alerts"),
        lambda: read_table(spark, data_dir, "txn_history"),
    )
    return job.replay(read_table(spark, data_dir, "raw_ticks"))
