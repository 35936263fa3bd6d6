"""Session settings that trade off per-task memory against parallelism. They do not affect results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A series with more rows than this is split into blocks of about this size.
BLOCK_ROWS = Setting("spark.tickloom.blockRows", 16_000)
# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = Setting("spark.tickloom.broadcastRows", 500_000)
# Number of commodities along each side of a correlation matrix tile.
TILE_COMMODITIES = Setting("spark.tickloom.tileCommodities", 256)
# Maximum input bytes per micro-batch; a larger backlog is processed in multiple batches.
TRIGGER_BYTES = Setting("spark.tickloom.triggerBytes", 16 << 30)
# Approximate maximum rows per sort or aggregation task, for steps with a known row count.
TASK_ROWS = Setting("spark.tickloom.taskRows", 500_000)


def target_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions for sorting or aggregating `row_count` rows, at least one per core.

    AQE sizes partitions by compressed bytes, but ticks and gap-filled bars are at least 10x larger in memory.
    """
    return max(
        spark.sparkContext.defaultParallelism, -(-row_count // TASK_ROWS.of(spark))
    )
