"""Shared streaming job logic: reading a file source, restarting from a checkpoint and replaying a stored table."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tickloom.operators.keyed import materialize_lookup
from tickloom.settings import TRIGGER_BYTES
from tickloom.workspace import new_scratch_dir


def batch_key_filter(
    batch_df: DataFrame, key_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a semi-join filter that keeps only the rows whose key appears in `batch_df`."""
    keys_df = materialize_lookup(batch_df.select(*key_columns).distinct())
    return lambda existing_df: existing_df.join(keys_df, list(key_columns), "left_semi")


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from an input directory into tables under `folder`.

    The checkpoint and state are also stored in `folder`, so a new instance with the same folder resumes where the
    previous one stopped. Spark reprocesses an unfinished batch on restart, so `store` must be idempotent.
    """

    input_schema: str
    # SQL expression that defines the arrival order when replaying a stored input table.
    arrival_order: str
    depends_on_order = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def arrivals(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        return reader.schema(self.input_schema).parquet(
            input_dir, recursiveFileLookup=True
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations here emit only the groups updated by each batch."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of `transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        split_backlog: bool = True,
    ) -> StreamingQuery:
        """Process new files every `trigger_interval`, e.g. "1 minute". By default, process available files and stop.

        With `split_backlog`, a backlog is split into batches of bounded size, oldest files first.
        """
        reader_options = (
            {"maxBytesPerTrigger": TRIGGER_BYTES.of(self.spark)}
            if split_backlog
            else {}
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(
                self.arrivals(
                    self.spark.readStream.options(**reader_options), input_dir
                )
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def replay(self, df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay `df` through a new job in arrival order, in up to `deliveries` chunks, and return the result.

        The job stops after each chunk and restarts from its checkpoint, as it does when run on a schedule.
        """
        order_col = expr(self.arrival_order)
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        upper_bounds = (
            df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or []
        )
        upper_bounds = sorted(set(upper_bounds))

        input_dir = new_scratch_dir(self.spark, "replay")
        for i, upper_bound in enumerate(upper_bounds):
            # Write chunks separately: a single write partitioned by chunk would make every task sort all its input.
            remaining_df = df.filter(order_col > upper_bounds[i - 1]) if i else df
            chunk_df = (
                remaining_df.filter(order_col <= upper_bound)
                if upper_bound < upper_bounds[-1]
                else remaining_df
            )
            chunk_df.write.parquet(f"{input_dir}/{i}")
            # Files within a chunk are unordered, so order-dependent jobs must read them in a single batch.
            self.start(
                input_dir, split_backlog=not self.depends_on_order
            ).awaitTermination()
        return self.result()
