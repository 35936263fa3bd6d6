"""Jobs that process extracted trade files from a table of raw lines, where `trade_date` identifies the file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.functions.file_names import (
    BAR_FILE_NAME_TEMPLATE,
    TICK_FILE_NAME_TEMPLATE,
    format_dated_name,
)
from tickloom.operators.bars import build_gap_filled_bars
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.operators.strict_bars import StrictBars
from tickloom.operators.ticks import (
    PARSED_FIELDS,
    is_malformed,
    parse_lines,
    parse_valid_ticks,
)
from tickloom.schemas import (
    BAR_COLUMNS,
    CONTRACT_KEY,
    HISTORY_COLUMNS,
    MEASURES,
    TICK_COLUMNS,
)
from tickloom.sources.bar_files import read_bar_files, write_bar_files
from tickloom.sources.tables import read_table, read_ticks
from tickloom.stores.parquet_table import ParquetTable
from tickloom.stores.warehouse import Warehouse
from tickloom.workspace import new_scratch_dir, run_in_parallel

FAILURE_REPORT = "failed_tick_files"


def quarantine_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write invalid lines, unmodified and with a rejection reason, to the quarantine table and return the full table.

    Every date partition present in `lines` is overwritten, so reprocessing a corrected file clears its old rows.
    """
    # As in `parse_valid_ticks`, filter with a generator function so that each line is parsed only once.
    invalid_lines = (
        parse_lines(lines)
        .selectExpr(
            "seq",
            "trade_date",
            *PARSED_FIELDS,
            "explode(IF(fault IS NULL, NULL, array(fault))) AS fault"
        )
        .withColumn("fatal", is_malformed())
        .withColumnRenamed("fault", "reason")
    )
    table = ParquetTable(
        lines.sparkSession, path, invalid_lines.schema, "trade_date", ["seq"]
    )
    table.replace_partitions_of(lines, invalid_lines)
    return table.read().select(invalid_lines.columns)


def store_ticks(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the date partitions in `lines` with ticks sorted by contract and `seq`, and return the full table.

    Within a partition, files sorted by name contain ascending, non-overlapping ranges of `sort_no`.
    """
    ticks = parse_valid_ticks(lines).select(TICK_COLUMNS)
    numbered_ticks = running(
        ticks,
        ["trade_date"],
        [*CONTRACT_KEY, "seq"],
        sort_no=RunningAggregate("sum", lit(1)),
    )
    numbered_ticks = numbered_ticks.select(
        "seq", "trade_date", "sort_no", "txn_dt", *CONTRACT_KEY, "price", "volume"
    )
    table = ParquetTable(
        ticks.sparkSession,
        path,
        numbered_ticks.schema,
        "trade_date",
        ["sort_no"],
        rebalance=False,
    )
    table.replace_partitions_of(
        lines, numbered_ticks.repartitionByRange("trade_date", "sort_no")
    )
    return table.read().select(numbered_ticks.columns)


def build_strict_bars(lines: DataFrame) -> StrictBars:
    """Validate each daily trade file and build bars from the valid files."""
    return StrictBars(
        lines, ["trade_date"], format_dated_name(TICK_FILE_NAME_TEMPLATE, "trade_date")
    )


def export_bar_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write one bar file per valid trade file, overwriting that date's previous output, and return the failed files.

    Nothing is written for a date that fails validation. Any existing bar file for that date is preserved, so bad
    input cannot overwrite valid output.
    """
    strict_bars = build_strict_bars(lines)
    failed_files = warehouse.report_failures(FAILURE_REPORT, strict_bars.failed_files)
    valid_dates = strict_bars.of_sound_files(lines.select("trade_date").distinct())
    write_bar_files(
        strict_bars.bars(),
        valid_dates,
        format_dated_name(BAR_FILE_NAME_TEMPLATE, "trade_date"),
        warehouse.bar_files,
    )
    return failed_files


def load_tick_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Stage bars from valid trade files, load front-month bars into the history table and return the failed files."""
    return _stage_and_publish(warehouse, build_strict_bars(lines))


def _stage_and_publish(warehouse: Warehouse, strict_bars: StrictBars) -> DataFrame:
    with warehouse.stage.reserved():
        failed_files, _ = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.report_failures(FAILURE_REPORT, strict_bars.failed_files),
            lambda: warehouse.stage.replace(strict_bars.bars()),
        )
        warehouse.publish_stage("trade file load", strict_bars.dates)
    return failed_files


def tick_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trade lines as typed ticks with normalized keys and an event time."""
    return read_ticks(spark, data_dir)


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trade lines and return each with its rejection reason and whether it would fail its file."""
    return quarantine_lines(
        read_table(spark, data_dir, "raw_ticks"), new_scratch_dir(spark, "quarantine")
    )


def tick_store_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ticks to a table partitioned by date and sorted by contract, then read them back."""
    return store_ticks(
        read_table(spark, data_dir, "raw_ticks"), new_scratch_dir(spark, "ticks")
    )


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled one-minute bars for each contract and file, skipping invalid lines."""
    return build_gap_filled_bars(read_ticks(spark, data_dir)).select(BAR_COLUMNS)


def ticks_to_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bar file for each valid trade file, then read back the exported rows."""
    warehouse = Warehouse.scratch(spark)
    export_bar_files(warehouse, read_table(spark, data_dir, "raw_ticks"))
    bars = read_bar_files(spark, warehouse.bar_files)
    return bars.selectExpr(
        "file_name", "line_no", "datetime AS txn_dt", *CONTRACT_KEY, *MEASURES
    )


def ticks_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid trade files and return the bars inserted into the history table."""
    warehouse, strict_bars = run_in_parallel(
        spark,
        lambda: Warehouse.scratch(spark, read_table(spark, data_dir, "txn_history")),
        lambda: build_strict_bars(read_table(spark, data_dir, "raw_ticks")),
    )
    _stage_and_publish(warehouse, strict_bars)
    return (
        warehouse.history.read().filter("loaded_by IS NOT NULL").select(HISTORY_COLUMNS)
    )
