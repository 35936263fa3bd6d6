"""Calendar spreads and term structure across a commodity's delivery months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, max_by, row_number, when

from tickloom.functions.expiries import is_monthly
from tickloom.schemas import HISTORY_KEY, SERIES_KEY
from tickloom.sources.tables import read_distinct_stage


def compute_calendar_spreads(distinct_bars: DataFrame) -> DataFrame:
    """Return per-minute closes for the two nearest expiries, with their implied and traded calendar spreads."""
    minute_key = ["trade_date", *HISTORY_KEY]
    minute_window = Window.partitionBy(minute_key)
    expiry = when(is_monthly(), col("expired_date"))
    return (
        distinct_bars.withColumn("near_expiry", F.min(expiry).over(minute_window))
        .withColumn(
            "far_expiry",
            F.min(when(expiry > col("near_expiry"), expiry)).over(minute_window),
        )
        .filter("far_expiry IS NOT NULL")
        .groupBy(*minute_key, "near_expiry", "far_expiry")
        .agg(
            expr(
                "max(close_price) FILTER (WHERE expired_date = near_expiry) AS near_close"
            ),
            expr(
                "max(close_price) FILTER (WHERE expired_date = far_expiry) AS far_close"
            ),
            expr("far_close - near_close AS implied_spread"),
            expr(
                "max(close_price) FILTER (WHERE expired_date = near_expiry || '/' || far_expiry) AS traded_spread"
            ),
            expr(
                "bool_and(volume > 0) FILTER (WHERE expired_date IN (near_expiry, far_expiry)) AS both_traded"
            ),
        )
    )


def build_closing_curves(distinct_bars: DataFrame) -> DataFrame:
    """Return the daily close per delivery month, with annualized log carry relative to the front month."""
    expiry_window = Window.partitionBy("trade_date", "commodity_id").orderBy(
        "expired_date"
    )
    month_index = expr("int(left(expired_date, 4)) * 12 + int(right(expired_date, 2))")
    return (
        distinct_bars.filter(
            col("expired_date").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")
            & (col("close_price") > 0)
        )
        .groupBy(SERIES_KEY)
        .agg(
            F.max("datetime").alias("last_dt"),
            max_by("close_price", "datetime").alias("close_price"),
            F.sum("volume").alias("volume"),
        )
        .withColumns(
            {
                "tenor": row_number().over(expiry_window),
                "months_out": month_index - first(month_index).over(expiry_window),
                "nearest_close": first("close_price").over(expiry_window),
            }
        )
        .selectExpr(
            *SERIES_KEY,
            "tenor",
            "months_out",
            "last_dt",
            "close_price",
            "volume",
            "try_divide(12, months_out) * ln(close_price / nearest_close) AS yearly_carry",
        )
    )


def calendar_spread_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute implied and traded spreads between each commodity's two nearest expiries."""
    return compute_calendar_spreads(read_distinct_stage(spark, data_dir))


def term_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's end-of-day futures curve."""
    return build_closing_curves(read_distinct_stage(spark, data_dir))
