"""Streaming sink tables with one directory per micro-batch, so a replayed batch overwrites its own output."""

import datetime
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from tickloom.filesystem import SharedPath
from tickloom.operators.keyed import first_per_key
from tickloom.stores.parquet_table import (
    ParquetTable,
    conform_to_schema,
    empty_dataframe,
)

_COMPLETE = "_COMPLETE"


class AppendOnlyTable:
    """An append-only table partitioned by `batch_id`."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self._table = ParquetTable(
            spark, path, f"{schema}, batch_id BIGINT", "batch_id"
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._table.partition(batch_id).replace(df)
        self._marker(batch_id).touch()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order. Only the latest batch can be incomplete."""
        batch_ids = sorted(map(int, self._table.partitions()))
        return batch_ids if not batch_ids or self.has(batch_ids[-1]) else batch_ids[:-1]

    def has(self, batch_id: int) -> bool:
        return self._marker(batch_id).exists()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), including the `batch_id` column."""
        return self._table.read_partitions(
            self.batches() if batch_ids is None else batch_ids
        )

    def _marker(self, batch_id: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{self._table.partition(batch_id).path}/{_COMPLETE}"
        )


class MergeOnReadTable:
    """A keyed table partitioned by date. Batches write only changed rows, and readers take each key's latest revision.

    `date_expr` is a SQL expression over the key columns. Revisions are tracked per date, so a batch lists, reads and
    writes only the affected partitions. Once a partition has `snapshot_every` revisions, the next batch to update it
    writes a full snapshot. This bounds read amplification, and revisions before the latest snapshot can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        date_expr: str,
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.date = date_expr
        self.snapshot_every = snapshot_every
        self._schema = StructType.fromDDL(
            f"{schema}, deleted BOOLEAN, day DATE, revision STRING"
        )
        self._root = SharedPath(spark, path)

    def revise(
        self,
        df: DataFrame,
        batch_id: int,
        dates: Iterable[datetime.date],
        rebalance: bool = True,
    ) -> None:
        """Upsert `df`, deleting rows flagged as `deleted`. Rows must have unique keys and fall within `dates`.

        Pass `rebalance=False` if the input is already partitioned by date.
        """
        snapshot_dates = [
            date
            for date in dates
            if len(self._revisions(date, batch_id)) >= self.snapshot_every
        ]
        df = df.withColumns(
            {"day": expr(self.date), "revision": lit(f"{batch_id:012}-changes")}
        )
        df = conform_to_schema(df, self._schema)
        if snapshot_dates:
            needs_snapshot = col("day").isin(snapshot_dates)
            existing = self._read_revisions(
                self._revisions(date, batch_id) for date in snapshot_dates
            )
            snapshot = self._latest(existing.unionByName(df.filter(needs_snapshot)))
            df = df.filter(~needs_snapshot).unionByName(
                snapshot.withColumn("revision", lit(f"{batch_id:012}-full"))
            )
        if rebalance or snapshot_dates:
            df = df.hint("rebalance", "day")
        writer = df.sortWithinPartitions("day", "revision", *self.key).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", ["day", "revision"]
        )
        self._marker(batch_id).touch()

    def read(
        self,
        dates: Iterable[datetime.date] | None = None,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read `dates` (default: all), optionally as they were `before` a batch. `key_filter` is applied pre-merge."""
        path_groups = [
            self._revisions(date, before)
            for date in sorted(set(self.dates() if dates is None else dates))
        ]
        # Partitions with a single revision need no merge, so they skip the sort and shuffle.
        single_rev = key_filter(
            self._read_revisions(paths for paths in path_groups if len(paths) == 1)
        )
        multi_rev = key_filter(
            self._read_revisions(paths for paths in path_groups if len(paths) > 1)
        )
        return (
            single_rev.filter("deleted IS NOT TRUE")
            .unionByName(self._latest(multi_rev))
            .drop("deleted", "day", "revision")
        )

    def dates(self) -> list[datetime.date]:
        partition_values = (name.partition("day=")[2] for name in self._root.children())
        return sorted(map(datetime.date.fromisoformat, filter(None, partition_values)))

    def _revisions(self, date: datetime.date, before: int | None) -> list[str]:
        """List the revision paths needed to read a date, latest first. Only the latest batch can be incomplete."""
        partition_dir = self._root / f"day={date}"
        paths = []
        for name in sorted(
            (name for name in partition_dir.children() if name.startswith("revision=")),
            reverse=True,
        ):
            batch_id, revision_type = name.removeprefix("revision=").split("-")
            if paths or (
                self._marker(int(batch_id)).exists()
                if before is None
                else int(batch_id) < before
            ):
                paths.append(f"{partition_dir.location}/{name}")
                if revision_type == "full":
                    break
        return paths

    def _read_revisions(self, path_groups: Iterable[list[str]]) -> DataFrame:
        if paths := [path for group in path_groups for path in group]:
            return (
                self.spark.read.schema(self._schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return empty_dataframe(self.spark, self._schema)

    def _latest(self, revisions: DataFrame) -> DataFrame:
        return first_per_key(revisions, self.key, [desc("revision")]).filter(
            "deleted IS NOT TRUE"
        )

    def _marker(self, batch_id: int) -> SharedPath:
        return self._root / f"{_COMPLETE}/{batch_id}"
