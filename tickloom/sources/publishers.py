"""Archive sources: a download site, or a table of all archive versions published by the feeds."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol
from urllib.error import URLError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.file_names import ARCHIVE_NAME_TEMPLATE, format_dated_name
from tickloom.operators.keyed import materialize_lookup
from tickloom.schemas import ARCHIVES_SCHEMA, FEED_DAY_KEY
from tickloom.workspace import materialize


class ArchiveSource(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return at most one archive per requested feed and day, in the `daily_archives` schema.

        `requests` has one row per `feed_id` and `trade_date`, with its dated `file_name` and `requested_at` in UTC.
        """


@dataclass(frozen=True)
class TableArchiveSource:
    """Source backed by a table of published archives. Returns the latest version as of each request's time."""

    copies: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        file_name_col = format_dated_name(ARCHIVE_NAME_TEMPLATE, "trade_date").alias(
            "file_name"
        )
        metadata = self.copies.select(
            "archive_id", "feed_id", file_name_col, "published_at"
        )
        available = metadata.join(requests, ["feed_id", "file_name"]).filter(
            "published_at <= requested_at"
        )
        latest_ids = available.groupBy(*FEED_DAY_KEY).agg(
            F.max("archive_id").alias("archive_id")
        )
        return self.copies.join(
            materialize_lookup(latest_ids.select("archive_id")),
            "archive_id",
            "left_semi",
        )


@dataclass(frozen=True)
class UrlArchiveSource:
    """Source that downloads archives on the executors from URLs such as `https://example.org/{feed_id}/{file_name}`.

    Missing files are skipped. Any other error fails the task, which Spark then retries.
    """

    url_template: str
    connections: int = 16
    timeout_seconds: float = 60

    def _download(self, url: str) -> bytes | None:
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.read()
        except URLError as error:
            if getattr(error, "code", None) == 404 or isinstance(
                error.reason, FileNotFoundError
            ):
                return None
            raise

    def _download_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, request in enumerate(batch.to_pylist()):
                content = self._download(self.url_template.format(**request))
                if content is not None:
                    yield batch.slice(index, 1).append_column(
                        "zip_bytes", pa.array([content], pa.binary())
                    )

    def fetch(self, requests: DataFrame) -> DataFrame:
        downloads = (
            requests.select(*FEED_DAY_KEY, "file_name")
            .repartition(self.connections, *FEED_DAY_KEY)
            .mapInArrow(
                self._download_all,
                "feed_id BIGINT, trade_date DATE, file_name STRING, zip_bytes BINARY",
            )
        )
        # Download sites provide no version IDs, so derive the archive ID from a content hash.
        archives = downloads.selectExpr(
            "xxhash64(feed_id, trade_date, zip_bytes) AS archive_id",
            "*",
            "CAST(NULL AS TIMESTAMP_NTZ) AS published_at",
        )
        return materialize(archives)


def create_archive_source(spark: SparkSession, location: str) -> ArchiveSource:
    """Create a URL source if `location` is a template containing `{file_name}`, otherwise a Parquet table source."""
    if "{file_name}" in location:
        return UrlArchiveSource(location)
    return TableArchiveSource(spark.read.schema(ARCHIVES_SCHEMA).parquet(location))
