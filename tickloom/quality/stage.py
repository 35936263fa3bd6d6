"""Data quality checks on staged bars before they are published."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    row_number,
    struct,
    when,
)

from tickloom.functions.expiries import is_monthly
from tickloom.operators.front_month import front_month
from tickloom.schemas import (
    BAR_KEY,
    CONTRACT_KEY,
    HISTORY_KEY,
    MEASURES,
    PRICES,
    SERIES_KEY,
)
from tickloom.sources.tables import read_distinct_stage, read_table


def audit_bars(bars: DataFrame) -> DataFrame:
    """Count each series' duplicate rows, missing minutes, invalid values and minutes that overlap with another file."""
    has_null_price = " OR ".join(f"{price} IS NULL" for price in PRICES)
    prices_sql = ", ".join(PRICES)
    has_invalid_ohlc = f"NOT ({has_null_price}) AND (high_price < greatest({prices_sql}) OR low_price > least({prices_sql}))"
    checks = {
        "repeated_rows": "sum(copies - 1)",
        "missing_minutes": "(max(datetime) - min(datetime)) div INTERVAL 1 MINUTE + 1 - count(*)",
        "unpriced_bars": f"count_if({has_null_price})",
        "crossed_bars": f"count_if({has_invalid_ohlc})",
        "negative_volume_bars": "count_if(volume < 0)",
        "shared_minutes": "count_if(files > 1)",
    }
    return (
        bars.groupBy(BAR_KEY)
        .agg(
            count("*").alias("copies"),
            *[F.max(measure).alias(measure) for measure in MEASURES],
        )
        .withColumn(
            "files", count("*").over(Window.partitionBy("datetime", *CONTRACT_KEY))
        )
        .groupBy(SERIES_KEY)
        .agg(
            count("*").alias("bars"),
            *[expr(f"{count_sql} AS {name}") for name, count_sql in checks.items()],
        )
        .withColumn("clean", expr(" AND ".join(f"{name} = 0" for name in checks)))
    )


def preview_load(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Return each file's front-month bars with the expected load `outcome`: `shadowed`, `new`, `same` or `conflict`."""
    stored_bars = history.select(*HISTORY_KEY, struct(*MEASURES).alias("stored"))
    outcome = (
        when(
            col("trade_date")
            > F.min("trade_date").over(Window.partitionBy(HISTORY_KEY)),
            "shadowed",
        )
        .when(isnull("stored"), "new")
        .when(struct(*MEASURES) == col("stored"), "same")
        .otherwise("conflict")
    )
    return (
        front_month(bars)
        .join(stored_bars.hint("merge"), HISTORY_KEY, "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            *BAR_KEY,
            "close_price",
            "volume",
            "outcome",
            "stored.close_price AS history_close",
            "stored.volume AS history_volume",
        )
    )


def measure_front_month_coverage(distinct_bars: DataFrame) -> DataFrame:
    """Sum the volume included in and excluded from the front-month series, per file and commodity.

    A minute counts as masked if its front-month bar is gap-filled while a later month traded.
    """
    front_month_window = Window.partitionBy("trade_date", *HISTORY_KEY).orderBy(
        desc("monthly"), "expired_date"
    )
    minute_volumes = (
        distinct_bars.withColumn("monthly", is_monthly())
        .withColumn(
            "front", col("monthly") & (row_number().over(front_month_window) == 1)
        )
        .groupBy("trade_date", *HISTORY_KEY)
        .agg(
            expr("sum(volume) FILTER (WHERE front) AS front_volume"),
            expr(
                "sum(volume) FILTER (WHERE monthly AND NOT front) AS later_month_volume"
            ),
            expr("sum(volume) FILTER (WHERE NOT monthly) AS other_volume"),
            expr("bool_or(monthly AND volume > 0) AS traded"),
        )
    )
    volume_columns = ("front_volume", "later_month_volume", "other_volume")
    return minute_volumes.groupBy("trade_date", "commodity_id").agg(
        *[expr(f"coalesce(sum({column}), 0) AS {column}") for column in volume_columns],
        expr("count(front_volume) AS front_minutes"),
        expr("count_if(front_volume = 0 AND traded) AS masked_minutes"),
    )


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues for each staged series."""
    return audit_bars(read_table(spark, data_dir, "txn_stage"))


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load to report which staged bars would be inserted or silently skipped. Nothing is written."""
    return preview_load(
        read_table(spark, data_dir, "txn_stage"),
        read_table(spark, data_dir, "txn_history"),
    )


def front_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much trading volume the front-month rule excludes from the history."""
    return measure_front_month_coverage(read_distinct_stage(spark, data_dir))
