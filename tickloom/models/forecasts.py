"""One-minute-ahead volume and direction forecasts, using a chronological train/test split.

Every feature of a bar comes from strictly earlier bars to avoid look-ahead bias.
"""

import datetime
import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, greatest, lit, when

from tickloom.functions.clock import calendar_date, minute_of_day
from tickloom.operators.keyed import materialize_lookup
from tickloom.operators.lookback import lag_one_minute, log_return, with_lookback
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

# The most recent 1/N of the dates are held out as the test set.
TEST_SPLIT_DIVISOR = 5
# Shrinkage strength: a minute of day needs about this many training days for its seasonal mean to get 50% weight.
_PRIOR_DAYS = 5
# Fits must converge within tolerance. Reaching this iteration limit raises an error.
MAX_ITERATIONS = 1000


def first_test_date(history: DataFrame) -> datetime.date | None:
    dates = sorted(
        row[0] for row in history.select(calendar_date("datetime")).distinct().collect()
    )
    return dates[-math.ceil(len(dates) / TEST_SPLIT_DIVISOR)] if dates else None


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    label_col: str,
    features: Mapping[str, str],
) -> Column | None:
    """Fit `estimator` and return its linear predictor as a Column, or None with fewer than two distinct labels."""
    examples = train_df.select(
        col(label_col).cast("double").alias("label"),
        array_to_vector(expr(f"array({', '.join(features.values())})")).alias(
            "features"
        ),
    )
    if not examples.selectExpr("min(label) < max(label)").first()[0]:
        return None
    model = estimator.fit(examples)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise RuntimeError(
            f"the model of {label_col} did not converge in {estimator.getMaxIter()} iterations"
        )
    terms = [
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(model.coefficients, features.values())
    ]
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))


def forecast_volume(history: DataFrame) -> DataFrame:
    """Forecast ln(1 + volume) by least squares on recent volumes and the commodity's intraday seasonality."""

    def volume_features(window: WindowSpec) -> dict[str, Column]:
        rolling_means = {
            f"mean_{span}": avg("actual").over(window.rangeBetween(-span, -1))
            for span in (5, 30)
        }
        return {"naive": lag_one_minute("actual", window), **rolling_means}

    bars = history.select(
        "commodity_id", "datetime", expr("ln(1D + greatest(volume, 0)) AS actual")
    )
    examples = materialize(
        with_lookback(bars, 30, volume_features)
        .filter("naive IS NOT NULL")
        .withColumn("clock", minute_of_day("datetime"))
    )
    is_train = col("bar_date") < first_test_date(history)

    residual_sql = "actual - mean_30"
    commodity_means = (
        examples.filter(is_train)
        .groupBy("commodity_id")
        .agg(avg("actual").alias("level"))
    )
    seasonal_stats = (
        examples.filter(is_train)
        .groupBy("commodity_id", "clock")
        .agg(expr(f"sum({residual_sql}) AS surprises"), count("*").alias("days"))
    )
    # Use a leave-one-out seasonal mean for training rows to prevent target leakage.
    seasonality = when(
        is_train, expr(f"(surprises - ({residual_sql})) / (days - 1 + {_PRIOR_DAYS})")
    ).otherwise(expr(f"coalesce(surprises / (days + {_PRIOR_DAYS}), 0)"))
    examples = materialize(
        examples.join(
            materialize_lookup(seasonal_stats), ["commodity_id", "clock"], "left"
        )
        .join(materialize_lookup(commodity_means), "commodity_id", "left")
        .withColumn("season", seasonality)
    )
    features = {
        "last minute": "naive",
        "last 5 minutes": "mean_5",
        "last 30 minutes": "mean_30",
        "usual level": "coalesce(level, mean_30)",
        "time of day": "season",
    }
    estimator = LinearRegression(solver="normal", regParam=1e-6)
    score = _fit_linear_predictor(
        estimator, examples.filter(is_train), "actual", features
    )
    predicted = col("mean_30") if score is None else greatest(score, lit(0.0))
    scored = examples.filter(~is_train).withColumn("predicted", predicted)
    return scored.select("commodity_id", "datetime", "actual", "naive", "predicted")


def forecast_direction(history: DataFrame) -> DataFrame:
    """Estimate the probability that a non-zero return is positive, by logistic regression on recent price action.

    Features are bounded and scale-invariant, so one model covers all commodities and bad ticks cannot dominate it.
    """

    def price_features(window: WindowSpec) -> dict[str, Column]:
        close_in_range = expr(
            "try_divide(2 * close_price - high_price - low_price, high_price - low_price)"
        )
        return {
            "last_return": lag_one_minute("log_return", window),
            "last_body": lag_one_minute(expr("sign(close_price - open_price)"), window),
            "last_position": lag_one_minute(close_in_range, window),
            "trend": F.sum("log_return").over(window.rangeBetween(-5, -2)),
            "usual_move": avg(F.abs("log_return")).over(window.rangeBetween(-15, -1)),
        }

    examples = materialize(
        with_lookback(history, 16, log_return, price_features)
        .filter("log_return != 0")
        .selectExpr(
            "* EXCEPT (open_price, high_price, low_price, close_price, volume)",
            "log_return > 0 AS went_up",
        )
    )
    is_train = col("bar_date") < first_test_date(history)
    signals = {
        "direction of the last return": "sign(last_return)",
        "size of the last return": "tanh(try_divide(last_return, 2 * usual_move))",
        "trend before it": "tanh(try_divide(trend, 4 * usual_move))",
        "direction of the last bar": "last_body",
        "close within the last bar": "tanh(last_position)",
    }
    features = {
        name: f"coalesce(nanvl({signal}, 0), 0)" for name, signal in signals.items()
    }
    estimator = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=MAX_ITERATIONS)
    logit = _fit_linear_predictor(
        estimator, examples.filter(is_train), "went_up", features
    )
    p_up = lit(0.5) if logit is None else 1 / (1 + exp(-logit))
    return examples.filter(~is_train).select(
        "commodity_id", "datetime", "went_up", p_up.alias("p_up")
    )


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-minute volume forecasts for the latest 20% of dates, with actuals and a naive baseline."""
    return forecast_volume(read_table(spark, data_dir, "txn_history"))


def direction_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a rise for each bar with a non-zero return in the latest 20% of dates."""
    return forecast_direction(read_table(spark, data_dir, "txn_history"))
