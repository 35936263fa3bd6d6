"""Front-month history table: one bar per minute and commodity, stored as Parquet partitioned by calendar date."""

import datetime
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from tickloom.filesystem import SharedPath
from tickloom.functions.clock import calendar_date, collect_distinct_dates
from tickloom.operators.hours import (
    deduplicate_minutes,
    pack_hours,
    unpack_by_date,
    exclude_matching_minutes,
)
from tickloom.operators.keyed import first_per_key
from tickloom.schemas import HISTORY_KEY, HISTORY_SCHEMA, MEASURES
from tickloom.stores.lock import Lease, writer_lock
from tickloom.stores.parquet_table import ParquetTable, conform_to_schema
from tickloom.workspace import materialize

# Lineage columns record each bar's source archive, the load that wrote it and whether it replaced an earlier bar.
STORED_SCHEMA = f"{HISTORY_SCHEMA}, archive_id BIGINT, loaded_by STRING, restated BOOLEAN, bar_date DATE"

_READY = "_READY"
_APPLIED = "_APPLIED"


def fingerprint(df: DataFrame) -> str:
    """Compute an order-independent checksum that changes if any row is added, removed or modified."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in sorted(df.columns))
    row_count, hash_sum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28, 0)))"
    ).first()
    return f"{row_count}_{hash_sum}"


class HistoryTable:
    """Bar history table that emulates a primary key and transactions on top of Parquet.

    Writers are serialized by a lock and check incoming keys against existing ones. They read only the affected
    partitions, so load cost is independent of history size. The table is partitioned by the bar's calendar date rather
    than the trade date, because two daily files can contain the same minute.
    """

    def __init__(self, spark: SparkSession, path: str, lease_seconds: float = 300):
        self.spark = spark
        self.path = path
        self.lease_seconds = lease_seconds
        self._table = self._table_at(path)
        self._drafts = SharedPath(spark, f"{path}/_drafts")

    def read(self, dates: Iterable[datetime.date] | None = None) -> DataFrame:
        """Read the given dates (default: all). Partitions with an interrupted rewrite are read from staging."""
        staging = self._interrupted_draft()
        if staging is None:
            return (
                self._table.read()
                if dates is None
                else self._table.read_partitions(dates)
            )
        requested = (
            self._table.partitions() | staging.partitions()
            if dates is None
            else set(map(str, dates))
        )
        return self._table.read_partitions(
            requested - staging.partitions()
        ).unionByName(staging.read_partitions(requested))

    def start_from(self, bars: DataFrame) -> None:
        """Initialize an empty history table from existing bars, which must have unique keys."""
        with self._writing() as lease:
            if self._table.partitions():
                raise FileExistsError(f"there already is a history at {self.path}")
            self._table.append(self._stored_form(bars), lease.check)

    def append_new(
        self,
        bars: DataFrame,
        order_by: Sequence[str] = MEASURES,
        dates: Iterable[datetime.date] | None = None,
        archive_metadata: DataFrame | None = None,
    ) -> None:
        """Insert the first bar by `order_by` for each new key. Existing keys are unchanged (first write wins).

        Pass `dates` covering all of `bars` to avoid an extra scan. An interrupted append leaves only valid rows, and
        a retry inserts the rest. `archive_metadata` optionally provides additional columns for the bars, with one row
        per `archive_id`.
        """
        required_columns = {*self._table.schema.names, *order_by}
        candidates = pack_hours(
            bars.select([name for name in bars.columns if name in required_columns])
        )
        if archive_metadata is not None:
            candidates = candidates.join(archive_metadata, "archive_id")
        candidates = deduplicate_minutes(candidates, HISTORY_KEY, order_by)
        dates = collect_distinct_dates(bars, "datetime") if dates is None else dates
        with self._writing() as lease:
            inserts = materialize(
                exclude_matching_minutes(
                    candidates, self._table.read_partitions(dates), HISTORY_KEY
                )
            )
            self._table_at(self.path, rebalance=False).append(
                self._stored_form(unpack_by_date(inserts)), lease.check
            )

    def restate(self, bars: DataFrame, order_by: Sequence[str] = MEASURES) -> None:
        """Upsert the first bar by `order_by` for each key, rewriting only the partitions that change."""
        corrections = self._stored_form(first_per_key(bars, HISTORY_KEY, order_by))
        with self._writing() as lease:
            existing = self._to_join(collect_distinct_dates(bars, "datetime"))
            changes = materialize(
                corrections.join(
                    existing.select(*HISTORY_KEY, struct(*MEASURES).alias("old")),
                    HISTORY_KEY,
                    "left",
                )
                .filter(~struct(*MEASURES).eqNullSafe(col("old")))
                .withColumn("restated", isnotnull("old"))
                .drop("old")
            )
            if dates := collect_distinct_dates(changes, "datetime"):
                unchanged = self._table.read_partitions(dates).join(
                    changes.hint("merge"), HISTORY_KEY, "left_anti"
                )
                self._rewrite_dates(unchanged.unionByName(changes), lease)

    def compact(self, dates: Iterable[datetime.date] | None = None) -> None:
        """Compact the given dates (default: all) into a few sorted files, verifying the checksum before committing."""
        with self._writing() as lease:
            df = self.read(dates)
            self._rewrite_dates(df, lease, expected=fingerprint(df))

    def _to_join(self, dates: Iterable[datetime.date]) -> DataFrame:
        """Read with a sort-merge join hint. Gap-filled bars compress so well that Spark would broadcast millions."""
        return self._table.read_partitions(dates).hint("merge")

    def _rewrite_dates(
        self, df: DataFrame, lease: Lease, expected: str | None = None
    ) -> None:
        """Overwrite date partitions through a fully written staging table.

        Spark deletes a partition's old files before moving the new ones in. If the job fails in between, the staging
        table remains: readers use it, and the next writer reapplies it.
        """
        with self._drafts.temporary_child(keep_on_error=True) as staging_dir:
            staging = self._table_at(staging_dir.location)
            staging.append(df)
            staged_bars = staging.read()
            if expected is not None and fingerprint(staged_bars) != expected:
                raise RuntimeError(
                    f"the rows rewritten to {staging.path} differ from the history, which is unchanged"
                )
            lease.check()
            (staging_dir / _READY).touch()
            self._apply(staged_bars, staging_dir)

    def _apply(self, staged_bars: DataFrame, staging_dir: SharedPath) -> None:
        self._table.replace_partitions(staged_bars)
        (staging_dir / _READY).move_to(staging_dir / _APPLIED)

    def _interrupted_draft(self) -> ParquetTable | None:
        for name in self._drafts.children():
            staging_dir = self._drafts / name
            if (staging_dir / _READY).exists():
                return self._table_at(staging_dir.location)
        return None

    @contextmanager
    def _writing(self) -> Iterator[Lease]:
        with writer_lock(
            self.spark, f"{self.path}/_writers", self.lease_seconds
        ) as lease:
            if staging := self._interrupted_draft():
                self._apply(staging.read(), SharedPath(self.spark, staging.path))
            yield lease

    def _table_at(self, path: str, rebalance: bool = True) -> ParquetTable:
        return ParquetTable(
            self.spark,
            path,
            STORED_SCHEMA,
            "bar_date",
            ["commodity_id", "datetime"],
            rebalance,
        )

    def _stored_form(self, bars: DataFrame) -> DataFrame:
        return conform_to_schema(
            bars.withColumn("bar_date", calendar_date("datetime")), self._table.schema
        )
