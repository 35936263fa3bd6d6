"""Helpers for reading corpus tables and storing intermediate tables in the shared directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct, xxhash64

from tickloom.operators.keyed import first_per_key
from tickloom.sources.tables import table_path
from tickloom.workspace import new_scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Maximum number of copies of a row generated by a single explode.
COPIES_AT_ONCE = 4096

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `embeddings` (vec_id, embedding) or `pages` (page_id, url, html)."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, location: str | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back. `location` defaults to a new shared scratch directory.

    Unlike a checkpoint, the table is compressed and supports column pruning. The upstream shuffle files are no longer
    needed for recovery, so eager shuffle cleanup is enabled during the write.
    """
    spark = df.sparkSession
    location = location or new_scratch_dir(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(location, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(location)


def row_key(*columns: str) -> Column:
    """Build a compact join key that distinguishes documents even when ids are null or duplicated."""
    return struct("doc_id", *columns, xxhash64("text").alias("text_hash"))


def deduplicate_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Return one input row per `key` as a `row` struct, breaking ties deterministically."""
    keyed = documents.select(key.alias("key"), struct("*").alias("row"))
    return first_per_key(keyed, ["key"], [col("row").dropFields("text").cast("string")])


def with_copy_number(df: DataFrame) -> DataFrame:
    """Add `copy_no`, a zero-based index among identical rows, so hash partitioning can spread them across tasks.

    A window function would send each group to a single task. Instead, identical rows are counted before the shuffle
    and regenerated after it, with large groups spread over all cores. Both branches reuse the aggregation's shuffle.
    """
    counts = df.groupBy(df.columns).agg(count("*").alias("n_copies"))
    overflow = (
        counts.filter(col("n_copies") > COPIES_AT_ONCE)
        .selectExpr(
            "*",
            f"explode(sequence({COPIES_AT_ONCE}, n_copies - 1, {COPIES_AT_ONCE})) AS first_copy",
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "first_copy"
        )
    )
    copy_no = f"explode(sequence(first_copy, least(first_copy + {COPIES_AT_ONCE}, n_copies) - 1)) AS copy_no"
    return (
        counts.selectExpr("*", "0L AS first_copy")
        .unionByName(overflow)
        .select(*df.columns, expr(copy_no))
    )
