"""Linear recurrences, y = decay * previous y + input, over a commodity's full history.

Each day's bars apply an affine transform to y, with a factor and offset that do not depend on y. All days are therefore
processed in parallel, and only one summary row per day goes through a sequential scan.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, max_by, row_number

from tickloom.operators.lookback import COMMODITY_DAY_KEY

# Below this, decay ** -1440 for a full day of minutes risks overflowing a double.
MIN_DECAY = 2 / 3


def propagate_daily_state(daily_df: DataFrame) -> DataFrame:
    """Compute the initial state array `carried` per commodity and day from the daily `factors` and `offsets` arrays."""

    def compute_initial_states(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values("bar_date")
        states = [np.zeros(len(summaries["offsets"].iloc[0]))]
        for factors, offsets in zip(summaries["factors"], summaries["offsets"]):
            states.append(factors * states[-1] + offsets)
        return summaries[COMMODITY_DAY_KEY].assign(carried=states[:-1])

    summaries = daily_df.select(*COMMODITY_DAY_KEY, "factors", "offsets")
    schema = "commodity_id STRING, bar_date DATE, carried ARRAY<DOUBLE>"
    return summaries.groupBy("commodity_id").applyInPandas(
        compute_initial_states, schema
    )


def decayed_sums(bars: DataFrame, decays: Mapping[str, float]) -> DataFrame:
    """Replace each column in `decays` with its decayed sum from 0. `bars` must have `bar_date` and unique minutes."""
    if not all(MIN_DECAY <= decay <= 1 for decay in decays.values()):
        raise ValueError(f"decays must lie between {MIN_DECAY:.3f} and 1")
    running_window = (
        Window.partitionBy(COMMODITY_DAY_KEY)
        .orderBy("datetime")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    factor_sql = {name: f"pow({decay!r}D, step)" for name, decay in decays.items()}
    intraday_df = bars.withColumn(
        "step", row_number().over(running_window)
    ).withColumns(
        {
            name: expr(factor_sql[name])
            * F.sum(expr(f"{name} / {factor_sql[name]}")).over(running_window)
            for name in decays
        }
    )
    daily_df = (
        intraday_df.groupBy(COMMODITY_DAY_KEY)
        .agg(
            F.max("step").alias("step"),
            array(*[max_by(name, "step") for name in decays]).alias("offsets"),
        )
        .selectExpr("*", f"array({', '.join(factor_sql.values())}) AS factors")
    )
    combined_cols = {
        name: expr(f"{name} + {factor_sql[name]} * carried[{index}]")
        for index, name in enumerate(decays)
    }
    joined = intraday_df.join(
        propagate_daily_state(daily_df), COMMODITY_DAY_KEY, "left"
    )
    return joined.withColumns(combined_cols).drop("step", "carried")
