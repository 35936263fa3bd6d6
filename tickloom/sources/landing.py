"""Landing zone that stores the raw bytes of each feed's daily archive as `feed_id=<id>/<dated name>`."""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import DataStreamReader

from tickloom.filesystem import SharedPath, create_in_task, open_in_task
from tickloom.functions.file_names import (
    ARCHIVE_NAME_TEMPLATE,
    extract_file_date,
    format_dated_name,
    build_feed_partition_path,
)
from tickloom.sources.archives import ARCHIVE
from tickloom.workspace import materialize


def land_archives(archives: DataFrame, landing_dir: str) -> DataFrame:
    """Write one archive per feed and day, overwriting only the previous version for that feed and day.

    Returns the archive identifiers with `n_bytes` and `sha256`, computed by reading the written files back.
    """
    root = SharedPath(archives.sparkSession, landing_dir).make_folder()

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for path, content in zip(batch["path"].to_pylist(), batch["zip_bytes"]):
                with create_in_task(f"{root}/{path}") as stream:
                    stream.write(content.as_buffer())
                with open_in_task(f"{root}/{path}") as stream:
                    digests.append(hashlib.file_digest(stream, "sha256").hexdigest())
                    sizes.append(stream.tell())
            yield batch.select(ARCHIVE).append_column("n_bytes", sizes).append_column(
                "sha256", digests
            )

    files = archives.select(
        *ARCHIVE,
        build_feed_partition_path(
            format_dated_name(ARCHIVE_NAME_TEMPLATE, "trade_date")
        ).alias("path"),
        "zip_bytes",
    )
    output_schema = "archive_id BIGINT, feed_id BIGINT, trade_date DATE, n_bytes BIGINT, sha256 STRING"
    return materialize(files.mapInArrow(write_archives, output_schema))


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed archives, using the file modification time as `archive_id`. Spark skips empty files."""
    return _load_landed_archives(spark.read, landing_dir)


def stream_landed(reader: DataStreamReader, landing_dir: str) -> DataFrame:
    """Stream archives as they arrive. This is the streaming equivalent of `read_landed`."""
    return _load_landed_archives(reader, landing_dir)


def _load_landed_archives(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, feed_id BIGINT"
    files = (
        reader.format("binaryFile")
        .schema(schema)
        .option("pathGlobFilter", ARCHIVE_NAME_TEMPLATE % "*")
        .load(landing_dir)
    )
    return files.select(
        unix_micros("modificationTime").alias("archive_id"),
        "feed_id",
        extract_file_date("_metadata.file_name").alias("trade_date"),
        "_metadata.file_name",
        col("content").alias("zip_bytes"),
    )
