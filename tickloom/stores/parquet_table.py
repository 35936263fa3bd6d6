"""A Parquet table with an explicit schema, partitioning and sort order."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickloom.filesystem import SharedPath


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, filling any missing from `df` with nulls."""
    input_columns = set(df.columns)
    return df.selectExpr(
        *[
            (
                field.name
                if field.name in input_columns
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            )
            for field in schema
        ]
    )


class ParquetTable:
    """A table backed by a Parquet directory. Reads return an empty DataFrame until the first write.

    Writes to a partitioned table are rebalanced: a small partition produces one file and a large one is split across
    multiple tasks. Pass `rebalance=False` if the input is already partitioned by the partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.sort_by = sort_by
        self.rebalance = rebalance

    def read(self) -> DataFrame:
        if not SharedPath(self.spark, self.path).exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def partitions(self) -> set[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self.partition_by}="
        entries = SharedPath(self.spark, self.path).children()
        return {
            name.removeprefix(prefix) for name in entries if name.startswith(prefix)
        }

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions. Unlike filtering `read`, this avoids listing files in other partitions."""
        matching_values = sorted(self.partitions() & {str(value) for value in values})
        if not matching_values:
            return empty_dataframe(self.spark, self.schema)
        paths = [self._folder(value) for value in matching_values]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def partition(self, value: object) -> "ParquetTable":
        """Return one partition as a standalone table, so jobs can write different partitions concurrently."""
        data_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )
        return ParquetTable(self.spark, self._folder(value), data_schema)

    def append(
        self, df: DataFrame, before_commit: Callable[[], None] = lambda: None
    ) -> None:
        """Stage `df` in a unique hidden directory, then move the files into the table unless `before_commit` raises."""
        table_dir = SharedPath(self.spark, self.path)
        with (table_dir / "_incoming").temporary_child() as staging_dir:
            self._writer(df).parquet(staging_dir.location)
            staging_dir.move_files_into(table_dir, before_commit)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_partitions_of(self, input_df: DataFrame, output_df: DataFrame) -> None:
        """Overwrite each partition in `input_df` with its rows from `output_df`, truncating it if there are none."""
        existing = self.partitions()
        values = (
            input_df.select(self.partition_by).distinct().collect() if existing else []
        )
        old_files = {
            value: self._files(value) for (value,) in values if str(value) in existing
        }
        self.replace_partitions(output_df)
        for value, files in old_files.items():
            if self._files(value) == files:
                self.partition(value).replace(empty_dataframe(self.spark, self.schema))

    def _files(self, value: object) -> set[str]:
        return set(SharedPath(self.spark, self._folder(value)).children())

    def _folder(self, value: object) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = conform_to_schema(df, self.schema)
        if self.partition_by is None:
            return df.write
        if self.rebalance:
            df = df.hint("rebalance", self.partition_by)
        return df.sortWithinPartitions(
            self.partition_by, *self.sort_by
        ).write.partitionBy(self.partition_by)
