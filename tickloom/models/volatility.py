"""Heterogeneous autoregressive (HAR) model of each commodity's daily log variance, with daily and weekly lags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, covar_pop, expr, lag, row_number

from tickloom.operators.lookback import COMMODITY_DAY_KEY, minute_returns
from tickloom.sources.tables import read_table

WEEK_DAYS = 5


def fit_daily_variance(history: DataFrame, min_examples: int = 10) -> DataFrame:
    """Fit least squares per commodity in closed form from covariances. Window partitions hold one row per day."""
    daily_log_variance = (
        minute_returns(history)
        .groupBy(COMMODITY_DAY_KEY)
        .agg(expr("ln(avg(log_return * log_return)) AS v"))
        .filter("v IS NOT NULL")
    )
    commodity_window = Window.partitionBy("commodity_id")
    date_window = commodity_window.orderBy("bar_date")
    examples = daily_log_variance.withColumns(
        {
            "day_no": row_number().over(date_window),
            "x1": lag("v").over(date_window),
            "x5": avg("v").over(date_window.rowsBetween(-WEEK_DAYS, -1)),
            "next_x5": avg("v").over(date_window.rowsBetween(1 - WEEK_DAYS, 0)),
        }
    ).filter(col("day_no") > WEEK_DAYS)

    pairs = [("x1", "x1"), ("x1", "x5"), ("x5", "x5"), ("x1", "v"), ("x5", "v")]
    covariances = {f"{a}_{b}": covar_pop(a, b).over(commodity_window) for a, b in pairs}
    # Exclude commodities whose regressors are constant or collinear up to floating-point error.
    nonsingular_sql = (
        "determinant > 1e-12 * x1_x1 * x5_x5 AND least(x1_x1, x5_x5) > 1e-20"
    )
    return (
        examples.withColumns(covariances)
        .selectExpr("*", "x1_x1 * x5_x5 - x1_x5 * x1_x5 AS determinant")
        .filter(nonsingular_sql)
        .selectExpr(
            "*",
            "(x1_v * x5_x5 - x5_v * x1_x5) / determinant AS day_weight",
            "(x5_v * x1_x1 - x1_v * x1_x5) / determinant AS week_weight",
            "v - day_weight * x1 - week_weight * x5 AS unexplained",
        )
        .groupBy("commodity_id", "day_weight", "week_weight")
        .agg(
            expr("count(*) AS examples"),
            expr("avg(unexplained) AS intercept"),
            expr("stddev_pop(unexplained) AS rmse"),
            expr(
                "avg(unexplained) + max_by(day_weight * v + week_weight * next_x5, bar_date) AS next_v"
            ),
        )
        .filter(col("examples") >= min_examples)
        .select(
            "commodity_id",
            "examples",
            "intercept",
            "day_weight",
            "week_weight",
            "rmse",
            "next_v",
        )
    )


def volatility_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's fitted coefficients and next-day log variance forecast."""
    return fit_daily_variance(read_table(spark, data_dir, "txn_history"))
