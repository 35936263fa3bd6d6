"""Front-month roll detection, and back-adjusted and volume-based continuous series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lead, product, struct

from tickloom.functions.expiries import is_monthly
from tickloom.operators.front_month import history_offers
from tickloom.operators.keyed import materialize_lookup
from tickloom.operators.ordered import RunningAggregate, running
from tickloom.schemas import BAR_COLUMNS, BAR_KEY, PRICES, SERIES_KEY
from tickloom.sources.tables import read_table

_COMMODITY_DAY_KEYS = ["trade_date", "commodity_id"]


def find_contract_switches(bars: DataFrame) -> DataFrame:
    """Return each minute at which a commodity's front-month contract changes, with the closes before and after."""
    previous_bar = RunningAggregate(
        "last", struct("datetime", "expired_date", "close_price"), "before"
    )
    front_month_bars = history_offers(bars).select(
        "commodity_id", "datetime", "expired_date", "close_price"
    )
    return (
        running(front_month_bars, ["commodity_id"], ["datetime"], previous=previous_bar)
        .filter("expired_date != previous.expired_date")
        .selectExpr(
            "commodity_id",
            "datetime",
            "previous.datetime AS previous_dt",
            "previous.expired_date AS from_expiry",
            "expired_date AS to_expiry",
            "previous.close_price AS from_close",
            "close_price AS to_close",
            "IF(expired_date > previous.expired_date, 'forward', 'back') AS direction",
        )
    )


def back_adjust(bars: DataFrame) -> DataFrame:
    """Return each day's front-month bars, ratio-adjusted by `factor` to remove price gaps at later rolls.

    Adjustment factors are computed from one row per contract and day, and only then joined to the minute bars.
    """
    monthly_bars = bars.filter(is_monthly())
    last_close = expr(
        "max_by(close_price, datetime) FILTER (WHERE close_price > 0) AS close"
    )
    daily_closes = monthly_bars.groupBy(SERIES_KEY).agg(last_close)
    date_window = Window.partitionBy("commodity_id").orderBy("trade_date")
    active_contracts = (
        daily_closes.groupBy(_COMMODITY_DAY_KEYS)
        .agg(F.min("expired_date").alias("held"))
        .withColumn("held_next", lead("held").over(date_window))
    )
    ratio_sql = "max(close) FILTER (WHERE expired_date = held_next) / max(close) FILTER (WHERE expired_date = held)"
    reverse_date_window = Window.partitionBy("commodity_id").orderBy(desc("trade_date"))
    factors = (
        daily_closes.join(active_contracts, _COMMODITY_DAY_KEYS)
        .groupBy(*_COMMODITY_DAY_KEYS, "held")
        .agg(expr(f"coalesce({ratio_sql}, 1) AS ratio"))
        .select(
            *_COMMODITY_DAY_KEYS,
            col("held").alias("expired_date"),
            product("ratio").over(reverse_date_window).alias("factor"),
        )
    )
    return (
        monthly_bars.join(materialize_lookup(factors), SERIES_KEY)
        .dropDuplicates(BAR_KEY)
        .selectExpr(
            *BAR_KEY,
            *[f"{price} * factor AS {price}" for price in PRICES],
            "volume",
            "factor",
        )
    )


def roll_by_volume(bars: DataFrame) -> DataFrame:
    """Build a continuous series that rolls to a later expiry the day after it leads in volume, and never rolls back."""
    monthly_bars = bars.filter(is_monthly())
    prior_days = (
        Window.partitionBy("commodity_id")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    active_contracts = (
        monthly_bars.dropDuplicates(BAR_KEY)
        .groupBy(SERIES_KEY)
        .agg(F.sum("volume").alias("volume"))
        .groupBy(_COMMODITY_DAY_KEYS)
        .agg(
            expr("min(expired_date) AS nearest"),
            expr("min_by(expired_date, struct(-volume, expired_date)) AS leader"),
        )
        .select(
            *_COMMODITY_DAY_KEYS,
            greatest("nearest", F.max("leader").over(prior_days)).alias("expired_date"),
        )
    )
    return (
        monthly_bars.join(materialize_lookup(active_contracts), SERIES_KEY)
        .dropDuplicates(BAR_KEY)
        .select(BAR_COLUMNS)
    )


def front_month_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract changes in the staged front-month series."""
    return find_contract_switches(read_table(spark, data_dir, "txn_stage"))


def back_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous series per commodity, back-adjusted to remove roll gaps."""
    return back_adjust(read_table(spark, data_dir, "txn_stage"))


def volume_led_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous series per commodity using volume-based rolls."""
    return roll_by_volume(read_table(spark, data_dir, "txn_stage"))
