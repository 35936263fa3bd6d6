"""Minute bars packed by the hour, so that sorts and shuffles do not process every gap-filled minute.

Most bars in a gap-filled series repeat the previous bar. Bars in the same hour that differ only by minute are packed
losslessly into one row, where `datetime` is the start of the hour and `minutes` is a bitmask of the minutes covered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from tickloom.functions.clock import calendar_date
from tickloom.schemas import PRICES
from tickloom.settings import TASK_ROWS, target_partition_count


def to_packed_rows(bars: DataFrame) -> DataFrame:
    """Convert each bar to a packed row with a single minute bit set."""
    return bars.withColumns(
        {
            "datetime": expr("datetime - INTERVAL 1 MINUTE * minute(datetime)"),
            "minutes": expr("shiftleft(1L, coalesce(minute(datetime), 0))"),
        }
    )


def pack_hours(bars: DataFrame) -> DataFrame:
    """Pack bars that differ only by minute into one row per hour, with partial aggregation before the shuffle."""
    price_cols = [name for name in PRICES if name in bars.columns]
    # Grouping normalizes -0.0 to 0.0, so preserve the sign of zero in a separate grouping key.
    negative_zero_flags = {
        f"_minus_zero_{name}": expr(f"{name} = 0 AND string({name}) = '-0.0'")
        for name in price_cols
    }
    return (
        to_packed_rows(bars.withColumns(negative_zero_flags))
        .groupBy(*bars.columns, *negative_zero_flags)
        .agg(bit_or("minutes").alias("minutes"))
        .withColumns(
            {
                name: expr(f"IF(_minus_zero_{name}, -abs({name}), {name})")
                for name in price_cols
            }
        )
        .drop(*negative_zero_flags)
    )


def deduplicate_minutes(
    packed_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each minute only in the first packed row per key, by `order`, that has it. `keys` includes `datetime`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_mask = coalesce(bit_or("minutes").over(preceding_window), lit(0))
    return packed_df.withColumn(
        "minutes", col("minutes").bitwiseAND(bitwise_not(seen_mask))
    )


def exclude_matching_minutes(
    packed_df: DataFrame, bars: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join the minutes in `packed_df` against `bars` on `keys`, which must include `datetime`."""
    exclusion_masks = pack_hours(bars.select(*keys)).withColumnRenamed(
        "minutes", "_taken"
    )
    return (
        packed_df.join(exclusion_masks.hint("merge"), list(keys), "left")
        .withColumn("minutes", expr("minutes & ~coalesce(_taken, 0)"))
        .filter("minutes != 0")
        .drop("_taken")
    )


def unpack_hours(packed_df: DataFrame) -> DataFrame:
    """Explode each packed row into one bar per minute set in its bitmask."""
    first_minute = "bit_count((minutes & -minutes) - 1)"
    last_minute = "length(bin(minutes)) - 1"
    return (
        packed_df.selectExpr(
            "*",
            f"explode(IF(minutes = 0, NULL, sequence({first_minute}, {last_minute}))) AS _minute",
        )
        .filter("getbit(minutes, _minute) = 1")
        .withColumn("datetime", expr("datetime + INTERVAL 1 MINUTE * _minute"))
        .drop("minutes", "_minute")
    )


def unpack_by_date(packed_df: DataFrame) -> DataFrame:
    """Repartition materialized packed rows by date and unpack them, salting large dates based on their bar count."""
    spark = packed_df.sparkSession
    date_col = calendar_date("datetime")
    bars_per_date = dict(
        packed_df.groupBy(date_col).agg(F.sum(bit_count("minutes"))).collect()
    )
    rows_per_task = TASK_ROWS.of(spark)
    buckets_per_date = {
        day: -(-n_bars // rows_per_task)
        for day, n_bars in bars_per_date.items()
        if day and n_bars > rows_per_task
    }
    partition_keys = [date_col]
    if buckets_per_date:
        n_buckets = try_element_at(
            map_from_arrays(
                lit(list(buckets_per_date)), lit(list(buckets_per_date.values()))
            ),
            date_col,
        )
        partition_keys.append(pmod(xxhash64("commodity_id"), n_buckets))
    return unpack_hours(
        packed_df.repartition(
            target_partition_count(spark, sum(bars_per_date.values())), *partition_keys
        )
    )
