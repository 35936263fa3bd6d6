"""Default Spark session configuration for these jobs. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # One commodity can account for a third of a table, so splitting skewed join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Trade files compress about 10x and are expensive to parse, so spread even small inputs across all cores.
    "spark.sql.files.openCostInBytes": "128k",
    # Gap filling multiplies rows after the last shuffle, so a small shuffle partition can still be expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A load generates more classes than the default codegen cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams create checkpoints in every batch, which would otherwise accumulate in the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state off-heap and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tickloom", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. The master, memory and `spark.checkpoint.dir` are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
