"""Key-based deduplication and lookup join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.schemas import FEED_DAY_KEY
from tickloom.settings import BROADCAST_ROWS
from tickloom.workspace import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by `order`. Spark also limits rows before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def choose_join_hint(spark: SparkSession, n_rows: int) -> str:
    """Return the join hint for a lookup table known to have at most `n_rows` narrow rows."""
    return "broadcast" if n_rows <= BROADCAST_ROWS.of(spark) else "merge"


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Hint a narrow lookup table for a broadcast join if its row count is small, or a sort-merge join otherwise.

    Spark's size estimates are poor after aggregates and generators, and adaptive query execution gets the true size
    only after it has also shuffled the large side.
    """
    return materialized_df.hint(
        choose_join_hint(materialized_df.sparkSession, materialized_df.count())
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize `df` and apply `broadcast_if_small`."""
    return broadcast_if_small(materialize(df))


def select_latest_copies(files: DataFrame, id_col: str) -> DataFrame:
    """Select the highest-ID copy of each feed's daily file. Only IDs are aggregated, to avoid shuffling contents."""
    latest_ids = (
        files.groupBy(*FEED_DAY_KEY).agg(F.max(id_col).alias(id_col)).select(id_col)
    )
    return files.join(materialize_lookup(latest_ids), id_col, "left_semi")
